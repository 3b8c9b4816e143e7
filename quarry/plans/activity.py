"""Active customers over rolling periods, from one stored sketch per sales day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.incremental import in_values, overwrite_periods
from quarry.plans.common import real_customer, table
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.files import read_written

#: Registers of a sketch as a power of two; 2**14 keep estimates within 1% in two of three cases.
SKETCH_SIZE = 14
SKETCH_SCHEMA = "sketch binary, transaction_date date"
PERIODS = (1, 7, 28)


@dataclass(frozen=True)
class DailyCustomers:
    """A table with one distinct-count sketch of the buying customers per day.

    Sketches of 16 KB can be united, so a load reads only its own rows and the
    sketches of the days it touches, and any period is the union of its days.
    Loading rows again changes nothing. The days of one load are collected to
    the driver: days, not rows.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_written(lambda: spark.read.schema(SKETCH_SCHEMA).parquet(self.path), SKETCH_SCHEMA, spark)

    def add(self, lines: DataFrame) -> None:
        """Adds sale lines (transaction_date, customer_id, quantity); refunds and unknown customers do not count."""
        spark = lines.sparkSession
        checkpoint_root(spark)
        bought = lines.where((F.col("quantity") > 0) & F.col("transaction_date").isNotNull() & real_customer().isNotNull())
        fresh = (bought.groupBy("transaction_date").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch"))
                 .checkpoint())
        days = [r[0] for r in fresh.select("transaction_date").collect()]
        if days:
            known = self.read(spark).where(in_values("transaction_date", days))
            # Kept apart first, as the folders it is read from are replaced.
            united = (known.unionByName(fresh).groupBy("transaction_date")
                      .agg(F.hll_union_agg("sketch").alias("sketch")).checkpoint())
            overwrite_periods(self.path, "transaction_date")(united)

    def active(self, spark: SparkSession, periods: Sequence[int] = PERIODS) -> DataFrame:
        """Per day with a purchase, the estimated customers of the last so many days, as customers_{n}d."""
        sketches = self.read(spark)
        back = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("back")
        spread = sketches.select("transaction_date", "sketch", back).select(
            F.date_add("transaction_date", F.col("back")).alias("transaction_date"), "sketch", "back")
        counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("sketch")))).alias(f"customers_{n}d")
                  for n in periods]
        return spread.groupBy("transaction_date").agg(*counts, F.min("back").alias("back")).where(F.col("back") == 0).drop("back")


def active_customers_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and four-weekly buying customers from the sketches of all raw sale lines."""
    days = DailyCustomers(scratch_path(spark, "daily_customers"))
    days.add(table(spark, root, "raw_transactions"))
    return days.active(spark)


#: The exact numbers that the estimates stand for.
ACTIVE_CUSTOMERS_EXACT_SQL = """
WITH b AS (SELECT DISTINCT transaction_date, customer_id FROM raw_transactions
           WHERE quantity > 0 AND transaction_date IS NOT NULL AND customer_id <> '')
SELECT d.transaction_date, count(DISTINCT CASE WHEN b.transaction_date = d.transaction_date THEN customer_id END),
       count(DISTINCT CASE WHEN b.transaction_date > d.transaction_date - 7 THEN customer_id END), count(DISTINCT customer_id)
FROM (SELECT DISTINCT transaction_date FROM b) d
JOIN b ON b.transaction_date BETWEEN d.transaction_date - 27 AND d.transaction_date GROUP BY 1
"""
