"""Warehouse tables: named, day-partitioned and clustered tables.

Two back ends share one interface. ``CatalogWarehouse`` keeps tables in the
session catalog (Parquet files under a warehouse folder), which is what runs
locally and on any Spark deployment with a metastore. ``BigQueryWarehouse``
hands the same calls to the BigQuery connector by format name when its jar is
deployed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.time import utc_date, utc_hour_label
from quarry.sources.files import SAVE_MODES, layout


@dataclass(frozen=True)
class CatalogWarehouse:
    """Tables of one database (schema) in the session catalog."""

    database: str
    location: str | None = None

    def table_name(self, table: str) -> str:
        return table if "." in table else f"{self.database}.{table}"

    def ensure_database(self, spark: SparkSession) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table by name; filters on its partition column prune folders."""
        return spark.table(self.table_name(table))

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Run SQL against the warehouse and read its result."""
        return spark.sql(query)

    def read(self, spark: SparkSession, table: str | None = None, query: str | None = None) -> DataFrame:
        if (table is None) == (query is None):
            raise ValueError("give exactly one of table and query")
        return self.read_table(spark, table) if table is not None else self.read_query(spark, query)

    def write(self, df: DataFrame, table: str, mode: str = "overwrite", partition_field: str | None = None,
              clustering_fields: Sequence[str] | None = None, replace_partitions: bool = True) -> str:
        """Write a table, optionally partitioned by a date column and clustered.

        ``mode``: ``overwrite`` replaces the table (or, with a partition field
        and ``replace_partitions``, only the partitions present in ``df``),
        ``append`` adds rows, ``ignore`` leaves an existing table alone and
        ``error`` fails if it exists. Rows are laid out with
        ``quarry.sources.files.layout``: rebalanced by the partition field
        and, with clustering fields, sorted by them within each file.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {mode!r}")
        spark = df.sparkSession
        self.ensure_database(spark)
        name = self.table_name(table)
        exists = spark.catalog.tableExists(name)
        parts = [partition_field] if partition_field else []
        out = layout(df, parts, clustering_fields)
        if mode in ("error", "errorifexists") and exists:
            raise RuntimeError(f"table {name} already exists")
        if mode == "ignore" and exists:
            return name
        if exists and (mode == "append" or (parts and replace_partitions)):
            out.select(*spark.table(name).columns).write.insertInto(name, overwrite=mode == "overwrite")
            return name
        writer = out.write.format("parquet").mode("overwrite")
        if parts:
            # A property of the table: later overwrites replace only the partitions they have rows for.
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
        writer.saveAsTable(name)
        return name


@dataclass(frozen=True)
class BigQueryWarehouse:
    """BigQuery datasets through the Spark BigQuery connector."""

    project: str
    dataset: str | None = None
    temporary_bucket: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def table_name(self, table: str) -> str:
        parts = table.split(".")
        if len(parts) == 3:
            return table
        if len(parts) == 2:
            return f"{self.project}.{table}"
        if not self.dataset:
            raise ValueError(f"table {table!r} needs a dataset")
        return f"{self.project}.{self.dataset}.{table}"

    def read(self, spark: SparkSession, table: str | None = None, query: str | None = None) -> DataFrame:
        if (table is None) == (query is None):
            raise ValueError("give exactly one of table and query")
        reader = spark.read.format("bigquery").options(**self.options)
        if table is not None:
            return reader.option("table", self.table_name(table)).load()
        return reader.option("query", query).option("viewsEnabled", "true").load()

    def write(self, df: DataFrame, table: str, mode: str = "overwrite", partition_field: str | None = None,
              clustering_fields: Sequence[str] | None = None, partition_type: str = "DAY") -> str:
        """Write a table; ``partition_type`` is the width of its partitions: HOUR, DAY, MONTH or YEAR."""
        if partition_type not in ("HOUR", "DAY", "MONTH", "YEAR"):
            raise ValueError(f"unknown partition type {partition_type!r}")
        name = self.table_name(table)
        opts = {"table": name, "temporaryGcsBucket": self.temporary_bucket or f"{self.project}-temp",
                **self.options}
        if partition_field:
            opts.update(partitionField=partition_field, partitionType=partition_type)
        if clustering_fields:
            opts["clusteredFields"] = ",".join(clustering_fields)
        df.write.format("bigquery").mode(mode).options(**opts).save()
        return name


def day_partition(df: DataFrame, ts_column: str, name: str = "partition_day") -> DataFrame:
    """Add the UTC day of a timestamp as a partition column."""
    return df.withColumn(name, utc_date(ts_column))


def hour_partition(df: DataFrame, ts_column: str, name: str = "partition_hour") -> DataFrame:
    """Add the UTC hour of a timestamp (``yyyy-MM-dd-HH``) as a partition column."""
    return df.withColumn(name, utc_hour_label(ts_column))
