"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.files import read_table_file

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table_file(spark, root, name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared scratch folder and read back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's real size when it chooses a join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def carried(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and all others packed into ``_rest``, so that no name of theirs clashes with a later one."""
    rest = [F.col(f"`{c}`").alias(c) for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def restored(df: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """The columns of ``docs`` in their order, from a table that began with ``carried``."""
    return df.select(*[F.col(c) if c in needed else F.col("_rest").getField(c).alias(c) for c in docs.columns])
