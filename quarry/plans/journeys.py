"""Paths of app users: events that follow each other in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.payload import accepted_events
from quarry.plans.common import table
from quarry.plans.events import EVENTS_SQL

PURCHASE_STEPS = ("page_view", "add_to_cart", "purchase")
JOURNEY_SECONDS = 3600


def ordered_paths(events: DataFrame, steps: Sequence[str], seconds: int) -> DataFrame:
    """Events of the last of ``steps`` that the same user's earlier steps led to, within ``seconds`` from first to last.

    Going back from the last step, each one before it is the latest event of its
    type that is strictly earlier. Adds ``step_1`` and so on, the times of the steps.
    Steps must be different event types; events without user or time take no part.

    Users are cut into time slots of ``seconds``, and earlier steps are offered to the
    next slot as well. A path lies in two slots at most, so a very active user
    is spread over many tasks, and one sort serves all steps.
    """
    last = len(steps)
    slot = F.floor(F.unix_micros("event_timestamp") / F.lit(seconds * 1_000_000))
    slots = F.when(F.col("event_type") == steps[-1], F.array(slot)).otherwise(F.array(slot, slot + 1))
    known = F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("event_type").isin(*steps)
    path = events.where(known).select("*", F.explode(slots).alias("__slot"), F.unix_micros("event_timestamp").alias("__us"))
    earlier = (Window.partitionBy("user_id", "__slot").orderBy("__us")
               .rangeBetween(Window.unboundedPreceding, -1))
    for k in range(1, last):
        # The latest earlier event of step k, with the times of the steps before it.
        times = F.struct(F.col("event_timestamp").alias("at"), *([F.col(f"__before_{k - 1}").alias("before")] if k > 1 else []))
        path = path.withColumn(f"__before_{k}", F.max(F.when(F.col("event_type") == steps[k - 1], times)).over(earlier))
    found = F.col(f"__before_{last - 1}")
    ats = {}
    for k in range(last - 1, 0, -1):
        ats[f"step_{k}"] = found["at"]
        found = found["before"] if k > 1 else found
    ats[f"step_{last}"] = F.col("event_timestamp")
    out = path.where(F.col("event_type") == steps[-1]).select(*events.columns, "__us", *[ats[f"step_{k}"].alias(f"step_{k}")
                                                                                      for k in range(1, last + 1)])
    return out.where(F.col("__us") - F.unix_micros("step_1") <= seconds * 1_000_000).drop("__us")


def purchase_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Purchases that a page view and then an add-to-cart led to within an hour, with the time of each step.

    Repeated deliveries of a purchase count once; those of earlier steps change nothing.
    """
    events = accepted_events(table(spark, root, "bus_messages")).drop("properties")
    return ordered_paths(events, PURCHASE_STEPS, JOURNEY_SECONDS).select(
        F.col("event_id").alias("purchase_event_id"), "user_id", F.col("step_1").alias("viewed_at"),
        F.col("step_2").alias("carted_at"), F.col("step_3").alias("purchased_at")).distinct()


PURCHASE_JOURNEYS_SQL = f"""
WITH {EVENTS_SQL},
p AS (SELECT DISTINCT event_id, user_id, event_timestamp AS purchased_at FROM events
      WHERE event_type = 'purchase' AND user_id IS NOT NULL),
c AS (SELECT p.event_id, p.user_id, purchased_at, max(e.event_timestamp) AS carted_at FROM p JOIN events e
      ON e.user_id = p.user_id AND e.event_type = 'add_to_cart' AND e.event_timestamp < purchased_at GROUP BY ALL),
v AS (SELECT c.event_id, c.user_id, purchased_at, carted_at, max(e.event_timestamp) AS viewed_at FROM c JOIN events e
      ON e.user_id = c.user_id AND e.event_type = 'page_view' AND e.event_timestamp < carted_at GROUP BY ALL)
SELECT event_id AS purchase_event_id, user_id, viewed_at, carted_at, purchased_at
FROM v WHERE viewed_at >= purchased_at - INTERVAL 60 MINUTE
"""
