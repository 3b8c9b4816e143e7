"""A table whose files each hold a narrow range of several columns, so that a filter on any one of them skips most files."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that decide where the table is cut, and the most ranges it is cut into; more files share a range.
SAMPLED_ROWS = 10_000
MAX_RANGES = 1024


def cut(rows: Sequence[tuple], columns: Sequence[str], files: int, at_once: int, row_hash: Column,
        first: int = 0, turn: int = 0) -> Column:
    """The number of each row's file, from ``first``, by halving sampled ``rows`` along one column after the other.

    Each half gets files by its share of the rows, so files are of similar size although values are
    never cut apart. Ranges of ``at_once`` files, or of rows equal in all columns, are dealt out by hash.
    """
    if files > at_once:
        for k in range(turn, turn + len(columns)):
            axis = k % len(columns)
            values = sorted(r[axis] for r in rows)
            middle = values[len(values) // 2] if values else None
            ends = [e for e in (bisect_left(values, middle), bisect_right(values, middle)) if 0 < e < len(values)] if values else []
            if ends:
                end = min(ends, key=lambda e: abs(2 * e - len(values)))
                left = min(max(round(files * end / len(values)), 1), files - 1)
                below = [r for r in rows if r[axis] < values[end]]
                above = [r for r in rows if r[axis] >= values[end]]
                return F.when(F.coalesce(columns[axis], F.lit("")) < values[end],
                              cut(below, columns, left, at_once, row_hash, first, k + 1)).otherwise(
                    cut(above, columns, files - left, at_once, row_hash, first + left, k + 1))
    return F.lit(first) if files == 1 else (F.pmod(row_hash, F.lit(files)) + first).cast("int")


@dataclass(frozen=True)
class TiledTable:
    """Parquet files cut along the string columns ``columns``, and a list of what each file holds.

    The list lies at ``list_path`` with a row per file: its name, row_count, and the smallest and greatest
    value of each column, NULL ignored. Both paths must be new or a former version to replace.
    """

    path: str
    list_path: str
    columns: tuple[str, ...]

    def write(self, df: DataFrame, files: int) -> None:
        """Writes all rows into ``files`` files, one task each; fewer where rows are few.

        A bounded sample decides the cuts; every row then goes to the file whose range holds it.
        """
        row_hash = F.xxhash64(*df.columns)
        keys = [F.coalesce(c, F.lit("")) for c in self.columns]
        sample = [tuple(r) for r in df.orderBy(row_hash).select(*keys).limit(SAMPLED_ROWS).collect()]
        number = cut(sample, self.columns, files, -(-files // MAX_RANGES), row_hash)
        df.repartitionById(files, number).write.mode("overwrite").parquet(self.path)
        ranges = [f(c).alias(f"{name}_{c}") for c in self.columns for name, f in (("min", F.min), ("max", F.max))]
        (df.sparkSession.read.schema(df.schema).parquet(self.path).groupBy(F.col("_metadata.file_name").alias("file"))
         .agg(F.count("*").alias("row_count"), *ranges).write.mode("overwrite").parquet(self.list_path))

    def files(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.list_path)

    def read(self, spark: SparkSession, column: str, value: str) -> DataFrame:
        """The rows with ``value`` in one of the columns, from the files whose range holds it; others are not opened."""
        matching = self.files(spark).where(F.lit(value).between(F.col(f"min_{column}"), F.col(f"max_{column}")))
        paths = [f"{self.path}/{r.file}" for r in matching.select("file").collect()]
        schema = spark.read.parquet(self.path).schema
        found = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        return found.where(F.col(column) == value)
