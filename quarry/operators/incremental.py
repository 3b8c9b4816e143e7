"""Totals per period (a day, an hour) kept current from loads that repeat rows and come late."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import layout, read_written

LOAD = "load_number"
#: Totals are computed for about so many rows per core at a time, so that a task's memory does not grow with the table.
ROWS_PER_CORE = 500_000


def in_values(column: str, values: Sequence) -> Column:
    """``column`` is one of ``values``, a None among them matching NULL (the NULL partition)."""
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    return cond | F.col(column).isNull() if len(known) < len(values) else cond


def overwrite_periods(path: str, period: str) -> Callable[[DataFrame], None]:
    """A writer of Parquet totals that replaces only the periods it is given rows for."""
    def write(totals: DataFrame) -> None:
        (layout(totals, [period]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(period).parquet(path))

    return write


@dataclass(frozen=True)
class IncrementalTotals:
    """Distinct rows, appended load by load, and the totals of the periods that gained rows.

    ``schema`` names the columns that make a row distinct, ``period`` among
    them; ``earliest`` names further columns of which a load keeps the
    smallest value per row. A load compares its rows with the kept rows of the
    periods it touches, writes only the new ones, into a folder of its own, and
    hands ``write_totals`` the new totals of the periods that gained rows. Kept
    files are never rewritten, so a late row costs one read of its period.
    Where many rows are kept, ``write_totals`` is called several times, each time
    for some of the periods; a period is never divided.
    Applying a load again, under its own number or another, changes nothing.
    The periods of one load are collected to the driver: days or hours, not rows.
    """

    rows_path: str
    schema: T.StructType
    period: str
    aggregate: Callable[[DataFrame], DataFrame]
    write_totals: Callable[[DataFrame], object]
    earliest: tuple[T.StructField, ...] = ()

    def rows(self, spark: SparkSession) -> DataFrame:
        """All distinct rows kept so far, with the number of the load that brought each."""
        schema = T.StructType([*self.schema, *self.earliest, T.StructField(LOAD, T.LongType())])
        return read_written(lambda: spark.read.schema(schema).parquet(self.rows_path), schema, spark)

    def apply(self, rows: DataFrame, load: int) -> None:
        spark = rows.sparkSession
        keys = self.schema.fieldNames()
        if self.earliest:
            rows = rows.groupBy(*keys).agg(*[F.min(f.name).alias(f.name) for f in self.earliest])
        else:
            rows = rows.select(*keys).distinct()
        touched = [r[0] for r in rows.select(self.period).distinct().collect()]
        if not touched:
            return
        known = self.rows(spark).where((F.col(LOAD) != load) & in_values(self.period, touched)).select(*keys)
        same = [F.col(f"new.{k}").eqNullSafe(F.col(f"known.{k}")) for k in keys]
        fresh = rows.alias("new").join(known.alias("known"), same, "left_anti")
        folder = f"{self.rows_path}/{LOAD}={load}"
        (layout(fresh, [self.period]).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(self.period).parquet(folder))
        gained = [r[0] for r in self.rows(spark).where(F.col(LOAD) == load).select(self.period).distinct().collect()]
        for some in self._groups(spark, gained) if gained else ():
            self.write_totals(self.aggregate(self.rows(spark).where(in_values(self.period, some)).drop(LOAD)))

    def _groups(self, spark: SparkSession, periods: Sequence) -> Iterator[list]:
        """The periods in order, in groups of at most ``ROWS_PER_CORE`` kept rows per core, or of one larger period."""
        most = ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        group, held = [], 0
        sizes = self.rows(spark).where(in_values(self.period, periods)).groupBy(self.period).agg(F.count("*")).orderBy(self.period)
        for period, size in sizes.collect():
            if group and held + size > most:
                yield group
                group, held = [], 0
            group.append(period)
            held += size
        yield group
