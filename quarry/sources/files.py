"""File datasets in object stores or on shared file systems.

A ``FileStore`` is a root address plus default options; ``read`` and ``write``
hand them to Spark's own readers and writers, so predicate pushdown,
partition pruning and vectorized Parquet reads come from Spark. Caller options
are applied last and override the defaults.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's Avro source is addressed by class name, which works whether or not
# the short name ``avro`` is registered in the deployment.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
FORMAT_ALIASES = {"avro": AVRO_FORMAT}

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# Text formats keep timestamps to the microsecond only with an explicit pattern.
MICROSECOND_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# CSV keeps leading and trailing spaces of values (Spark's writer strips them by default).
CSV_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def spark_format(fmt: str) -> str:
    return FORMAT_ALIASES.get(fmt.lower(), fmt)


@dataclass(frozen=True)
class FileStore:
    """A root address (``gs://bucket``, ``abfss://...``, a local or HDFS folder)."""

    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def uri(self, path: str = "") -> str:
        if not path:
            return self.root.rstrip("/")
        return f"{self.root.rstrip('/')}/{path.lstrip('/')}"

    def __repr__(self) -> str:  # options may hold credentials
        return f"FileStore(root={self.root!r})"

    def read(self, spark: SparkSession, path: str = "", format: str = "parquet",
             options: Mapping[str, str] | None = None, schema: T.StructType | str | None = None,
             keep_partition_columns: bool = True) -> DataFrame:
        """Read files under ``path``; wildcards select files.

        With wildcards below ``key=value`` folders, ``basePath`` is set to the
        root so the folder columns are kept.
        """
        reader = spark.read.format(spark_format(format))
        opts = {**self._text_defaults(format), **self.options, **(options or {})}
        if keep_partition_columns and any(ch in path for ch in "*?[") and "basePath" not in opts:
            opts["basePath"] = self.uri(_static_prefix(path))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.options(**opts).load(self.uri(path))

    def write(self, df: DataFrame, path: str = "", format: str = "parquet", mode: str = "overwrite",
              partition_by: Sequence[str] | None = None, cluster_by: Sequence[str] | None = None,
              options: Mapping[str, str] | None = None) -> str:
        """Write a dataset; returns its address.

        ``mode`` is ``overwrite`` (the default), ``append``, ``ignore`` or
        ``error``. With ``partition_by``, ``overwrite`` replaces only the
        partitions present in ``df`` when the session's
        ``spark.sql.sources.partitionOverwriteMode`` is ``dynamic``, and the
        whole dataset otherwise. Partitioned writes are laid out by
        ``layout``; ``cluster_by`` also sorts rows by those keys within each
        file, storing equal keys together.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {mode!r}")
        out = layout(df, partition_by or [], cluster_by)
        writer = out.write.format(spark_format(format)).mode(mode)
        writer = writer.options(**{**self._text_defaults(format), **self.options, **(options or {})})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        target = self.uri(path)
        writer.save(target)
        return target

    @staticmethod
    def _text_defaults(format: str) -> dict:
        fmt = format.lower()
        if fmt == "csv":
            return {**MICROSECOND_TIMESTAMPS, **CSV_EXACT_TEXT}
        return dict(MICROSECOND_TIMESTAMPS) if fmt == "json" else {}


def layout(df: DataFrame, partition_cols: Sequence[str], cluster_cols: Sequence[str] | None = None) -> DataFrame:
    """Arrange rows for a partitioned (and optionally clustered) write.

    Rows are rebalanced by the partition columns: adaptive execution
    coalesces small output partitions and splits oversized ones, so each
    folder gets few files and one very large day is still written by many
    tasks. Clustering then sorts rows by partition and cluster keys within
    each file, storing equal keys together.
    """
    out = df.hint("rebalance", *partition_cols) if partition_cols else df
    keys = [*partition_cols, *(cluster_cols or [])]
    return out.sortWithinPartitions(*keys) if cluster_cols else out


def _static_prefix(path: str) -> str:
    parts = []
    for part in path.split("/"):
        if any(ch in part for ch in "*?[") or "=" in part:
            break
        parts.append(part)
    return "/".join(parts)


def blob_storage(account: str, container: str, options: Mapping[str, str] | None = None) -> FileStore:
    """Azure Blob Storage container."""
    return FileStore(f"wasbs://{container}@{account}.blob.core.windows.net", dict(options or {}))


def data_lake(account: str, container: str, options: Mapping[str, str] | None = None) -> FileStore:
    """Azure Data Lake Storage Gen2 file system."""
    return FileStore(f"abfss://{container}@{account}.dfs.core.windows.net", dict(options or {}))


def cloud_storage(bucket: str, options: Mapping[str, str] | None = None) -> FileStore:
    """Google Cloud Storage bucket."""
    return FileStore(f"gs://{bucket}", dict(options or {}))


def s3(bucket: str, options: Mapping[str, str] | None = None) -> FileStore:
    """Amazon S3 bucket through the s3a file system."""
    return FileStore(f"s3a://{bucket}", dict(options or {}))


def read_table_file(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``{folder}/{table}.parquet``, the layout of an exported table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_written(read: Callable[[], DataFrame], schema: str | T.StructType, spark: SparkSession) -> DataFrame:
    """What ``read`` returns, or an empty table of this schema if nothing was written under its path."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def staged(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as Parquet to ``path`` and read back.

    Several later steps can then read it without computing it again, from
    files that outlive any executor.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
