"""The sales table with all its earlier versions, one per load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_date
from quarry.operators.clean import nan_to_null
from quarry.plans.common import LINE_KEY, table
from quarry.session import scratch_path
from quarry.sources.files import FileStore, read_written

VALUES = ("transaction_date", "product_id", "customer_id", "amount", "quantity", "region")
REQUIRED = ("transaction_date", "product_id", "amount", "quantity")


def loads_of(raw: DataFrame) -> DataFrame:
    """The loads, one per UTC date with deliveries, numbered by date: version, load_date."""
    dates = raw.select(utc_date("ingested_at").alias("load_date")).distinct()
    return dates.select(F.row_number().over(Window.orderBy("load_date")).alias("version"), "load_date")


def line_versions(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """Every version of every sale line with the table versions that hold it: from ``since`` to before ``until``.

    A load replaces a line by the delivery loaded last; deliveries of the same
    time are merged, each column keeping its greatest value that is neither
    NULL nor NaN. Versions lacking a required value are left out, and with
    them the line, until a later load mends it.
    """
    def value(name: str) -> Column:
        return (nan_to_null(name) if name == "amount" else F.col(name)).alias(name)

    merged = (raw.select(*LINE_KEY, "ingested_at", *map(value, VALUES)).groupBy(*LINE_KEY, "ingested_at")
              .agg(*[F.max(c).alias(c) for c in VALUES])
              .withColumn("load_date", utc_date("ingested_at"))
              .join(loads, "load_date").withColumnRenamed("version", "since"))
    later = Window.partitionBy(*LINE_KEY).orderBy("ingested_at")
    versions = (merged.withColumn("until", F.lead("since").over(later))
                .where(F.col("until").isNull() | (F.col("until") > F.col("since"))))
    present = F.lit(True)
    for name in REQUIRED:
        present = present & F.col(name).isNotNull()
    return versions.where(present).drop("load_date", "ingested_at")


class SalesHistory:
    """A sales table partitioned by day that keeps every version readable."""

    def __init__(self, store: FileStore, path: str):
        self.store, self.path = store, path

    def write(self, raw: DataFrame) -> None:
        """Merge all loads of the raw lines."""
        self.store.write(loads_of(raw), f"{self.path}/loads")
        loads = self.loads(raw.sparkSession)
        self.store.write(line_versions(raw, loads), f"{self.path}/lines", partition_by=["transaction_date"])

    def loads(self, spark: SparkSession) -> DataFrame:
        return self.store.read(spark, f"{self.path}/loads", schema="version int, load_date date")

    def lines(self, spark: SparkSession) -> DataFrame:
        schema = ("transaction_id string, line_no int, product_id string, customer_id string, amount double, "
                  "quantity bigint, region string, since int, until int, transaction_date date")
        return read_written(lambda: self.store.read(spark, f"{self.path}/lines", schema=schema), schema, spark)

    def as_of(self, spark: SparkSession, version: int) -> DataFrame:
        """The sales table as it was after load ``version``."""
        held = (F.col("since") <= version) & (F.col("until").isNull() | (F.col("until") > version))
        return self.lines(spark).where(held).drop("since", "until")

    def daily(self, spark: SparkSession) -> DataFrame:
        """Lines, revenue and units of every day in every version.

        Each line adds to its day in the version that brings it and takes off
        in the one that replaces it; running sums over these few changes a day
        give all versions in one pass.
        """
        sign = F.explode(F.when(F.col("until").isNull(), F.array(F.struct(F.col("since").alias("version"), F.lit(1).alias("sign"))))
                         .otherwise(F.array(F.struct(F.col("since").alias("version"), F.lit(1).alias("sign")),
                                            F.struct(F.col("until").alias("version"), F.lit(-1).alias("sign"))))).alias("c")
        changes = (self.lines(spark).select("transaction_date", "amount", "quantity", sign)
                   .groupBy("transaction_date", "c.version")
                   .agg(F.sum("c.sign").alias("lines"),
                        F.sum(F.col("amount").cast("decimal(18,2)") * F.col("c.sign")).alias("revenue"),
                        F.sum(F.col("quantity") * F.col("c.sign")).alias("units")))
        loads = self.loads(spark)
        last = loads.agg(F.max("version")).scalar()
        days = (changes.groupBy("transaction_date").agg(F.min("version").alias("first"))
                .select("transaction_date", F.explode(F.sequence("first", last)).alias("version")))
        so_far = Window.partitionBy("transaction_date").orderBy("version")
        sums = days.join(changes, ["transaction_date", "version"], "left").select(
            "transaction_date", "version", F.sum("lines").over(so_far).alias("line_count"),
            F.sum("revenue").over(so_far).cast("decimal(18,2)").alias("revenue"),
            F.sum("units").over(so_far).alias("units"))
        return sums.where(F.col("line_count") > 0).join(loads, "version").select(
            "version", "load_date", "transaction_date", "line_count", "revenue", "units")


def sales_table_merge_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of the sales table in every version, after merging all loads."""
    history = SalesHistory(FileStore(scratch_path(spark, "sales_history")), "sales")
    history.write(table(spark, root, "raw_transactions"))
    return history.daily(spark)


SALES_TABLE_MERGE_HISTORY_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY d)::INTEGER AS version, d AS load_date
           FROM (SELECT DISTINCT CAST(timezone('UTC', ingested_at) AS DATE) AS d FROM raw_transactions)),
m AS (SELECT transaction_id, line_no, ingested_at, max(transaction_date) AS transaction_date, max(product_id) AS product_id,
             max(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS amount, max(quantity) AS quantity
      FROM raw_transactions GROUP BY 1, 2, 3),
s AS (SELECT version, load_date, m.* FROM l JOIN m ON CAST(timezone('UTC', m.ingested_at) AS DATE) <= load_date
      QUALIFY row_number() OVER (PARTITION BY version, transaction_id, line_no ORDER BY ingested_at DESC) = 1)
SELECT version, load_date, transaction_date, count(*)::BIGINT AS line_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue, sum(quantity)::BIGINT AS units
FROM s WHERE transaction_date IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1, 2, 3
"""
