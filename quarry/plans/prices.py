"""A gate that stops loads whose unit prices have shifted since the load before."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_date
from quarry.operators.incremental import in_values, overwrite_periods
from quarry.plans.common import table
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.files import read_written

#: Size of a quantile sketch: the share of prices up to any value is off by about 0.001.
SKETCH_SIZE = 4096
#: Prices that stand for a load when two are compared, evenly spaced by rank.
COMPARED_PRICES = 500
SUMMARY_SCHEMA = "prices long, sketch binary, load_date date"
#: A shift that is always accepted, and the factor of the one that chance explains (about 1 in 1,000 loads exceeds it).
TOLERATED_SHIFT, CHANCE_FACTOR = 0.1, 1.95


def unit_price() -> Column:
    """amount / quantity; NULL where either is missing, the amount is no finite number, or the quantity is 0."""
    amount = F.when(F.abs("amount") < F.lit(math.inf), F.col("amount"))  # NaN is greater than infinity
    return amount / F.when(F.col("quantity") != 0, F.col("quantity"))


def price_steps(sketch: str, step: int) -> Column:
    """The prices that stand for a load, each with ``step``."""
    ranks = F.array(*[F.lit((k + 0.5) / COMPARED_PRICES) for k in range(COMPARED_PRICES)])
    return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks),
                       lambda price: F.struct(price.alias("price"), F.lit(step).alias("step")))


@dataclass(frozen=True)
class PriceGate:
    """Sale lines by load date, holding only loads whose prices agree with the load before.

    ``summaries_path`` keeps one quantile sketch per load, passed or not, so that a new load reads no
    earlier lines. A load date that is loaded again replaces its summary and its lines. Load dates are
    collected to the driver: days, not rows.
    """

    summaries_path: str
    lines_path: str

    def summaries(self, spark: SparkSession) -> DataFrame:
        return read_written(lambda: spark.read.schema(SUMMARY_SCHEMA).parquet(self.summaries_path), SUMMARY_SCHEMA, spark)

    def load(self, lines: DataFrame) -> None:
        """Judges each load date among the lines (amount, quantity, ingested_at), and adds the lines of those that pass.

        A load without any price has nothing to compare and is added.
        """
        spark = lines.sparkSession
        checkpoint_root(spark)
        dated = lines.withColumn("load_date", utc_date("ingested_at"))
        priced = dated.select("load_date", unit_price().alias("price"))
        fresh = priced.groupBy("load_date").agg(F.count("price").alias("prices"),
                                                F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")).checkpoint()
        overwrite_periods(self.summaries_path, "load_date")(fresh)
        days = [r[0] for r in fresh.select("load_date").collect()]
        failed = {r[0] for r in self.report(spark).where(~F.col("passed")).select("load_date").collect()}
        good = [d for d in days if d not in failed]
        if good:
            overwrite_periods(self.lines_path, "load_date")(dated.where(in_values("load_date", good)))

    def report(self, spark: SparkSession) -> DataFrame:
        """Per load with prices: their number, the distance from the load before, its limit, and whether it passed."""
        known = self.summaries(spark).where(F.col("prices") > 0)
        # One short row per load; the sketches join afterwards.
        before = known.select("load_date", F.lag("load_date").over(Window.orderBy("load_date")).alias("before"))
        earlier = known.select(F.col("load_date").alias("before"), F.col("prices").alias("m"), F.col("sketch").alias("other"))
        pairs = known.join(before, "load_date").join(earlier, "before", "left")
        # Up by one at each price of this load, down at each of the load before: the sum so far is the gap between the
        # shares of both loads up to that price.
        steps = F.concat(price_steps("sketch", 1), F.coalesce(price_steps("other", -1), F.array()))
        gap = F.abs(F.sum("step").over(Window.partitionBy("load_date").orderBy("price")))
        gaps = pairs.select("load_date", "prices", "m", F.inline(steps)).withColumn("gap", gap)
        out = gaps.groupBy("load_date", "prices", "m").agg((F.max("gap") / COMPARED_PRICES).alias("distance"))
        limit = TOLERATED_SHIFT + CHANCE_FACTOR * F.sqrt(1 / F.col("prices") + 1 / F.col("m"))
        return out.select("load_date", "prices", F.when(F.col("m").isNotNull(), F.col("distance")).alias("distance"),
                          limit.alias("limit")).withColumn("passed", F.coalesce(F.col("distance") <= F.col("limit"), F.lit(True)))


def price_drift_gate(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every load of the raw sale lines, after adding those that passed."""
    gate = PriceGate(scratch_path(spark, "price_summaries"), scratch_path(spark, "gated_lines"))
    gate.load(table(spark, root, "raw_transactions"))
    return gate.report(spark)


#: The exact distances, from all prices of both loads.
PRICE_DRIFT_EXACT_SQL = """
WITH p AS (SELECT ingested_at::DATE AS d, amount / quantity AS x FROM raw_transactions
           WHERE isfinite(amount) AND quantity <> 0),
n AS (SELECT d, count(*) AS n, lag(d) OVER (ORDER BY d) AS b, lag(count(*)) OVER (ORDER BY d) AS m FROM p GROUP BY d),
u AS (SELECT n.d, x, 1.0::DOUBLE / n AS up FROM n JOIN p USING (d) UNION ALL
      SELECT n.d, x, -1.0::DOUBLE / m FROM n JOIN p ON p.d = n.b),
g AS (SELECT d, abs(sum(up) OVER (PARTITION BY d ORDER BY x RANGE UNBOUNDED PRECEDING)) AS gap FROM u)
SELECT d AS load_date, any_value(n)::BIGINT AS prices, CASE WHEN any_value(m) IS NOT NULL THEN max(gap) END AS distance,
       0.1 + 1.95 * sqrt(1.0 / any_value(n) + 1.0 / any_value(m)) AS "limit"
FROM n JOIN g USING (d) GROUP BY d
"""
