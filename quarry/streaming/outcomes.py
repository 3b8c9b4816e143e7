"""Searches matched with the clicks that follow them, from two streams over the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.payload import parse_messages
from quarry.operators.relational import sql_transform
from quarry.plans.events import EVENTS_SQL
from quarry.session import scratch_path
from quarry.sources.bus import MessageFolder
from quarry.streaming.jobs import EVENT_WATERMARK, StreamTarget, accepted, bus_source, run_to_end, written
from quarry.streaming.searches import SEARCH_STATEMENT
from quarry.streaming.streams import trigger_options, with_settings

ANSWER_WITHIN = "10 minutes"
OUTCOME_SCHEMA = "search_event_id string, user_id string, term string, searched_at timestamp, clicked_at timestamp"


def match_clicks(searches: DataFrame, clicks: DataFrame, within: str = ANSWER_WITHIN) -> DataFrame:
    """Each search (event_id, user_id, term, event_timestamp) with the user's first click after it, or NULL.

    Both are streams with a watermark on event_timestamp. The time bound lets
    Spark drop searches and clicks that can no longer match; a search leaves
    once no click can answer it any more, so it is appended exactly once.
    """
    s = searches.select(F.col("event_id").alias("search_event_id"), "user_id", "term", F.col("event_timestamp").alias("searched_at"))
    c = clicks.select(F.col("user_id").alias("clicking_user"), F.col("event_timestamp").alias("clicked_at"))
    answers = ((F.col("user_id") == F.col("clicking_user")) & (F.col("clicked_at") > F.col("searched_at"))
               & (F.col("clicked_at") <= F.col("searched_at") + F.expr(f"INTERVAL {within}")))
    return (s.join(c, answers, "left_outer").groupBy("search_event_id", "user_id", "term", "searched_at")
            .agg(F.min("clicked_at").alias("clicked_at")))


def start_search_outcomes(spark: SparkSession, source: MessageFolder, target: StreamTarget, delay: str = EVENT_WATERMARK,
                          trigger: str = "available-now") -> StreamingQuery:
    """Append the outcome of every search once it is known. Events later than ``delay`` may be left out.

    Both streams read one bus, so the one that is further on tells the time: a pause in searches holds nothing back.
    """
    spark = with_settings(spark, {"spark.sql.streaming.multipleWatermarkPolicy": "max"})

    def known_users() -> DataFrame:
        return accepted(parse_messages(source.read_stream(spark))).where(F.col("user_id").isNotNull())

    searches = sql_transform(known_users(), SEARCH_STATEMENT, "events").withWatermark("event_timestamp", delay)
    clicks = known_users().where(F.col("event_type") == "click").withWatermark("event_timestamp", delay)
    return (match_clicks(searches, clicks).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", target.checkpoint).trigger(**trigger_options(trigger)).start(target.path))


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every search with the first click within ten minutes after it, after streaming the whole bus."""
    base = scratch_path(spark, "search_outcomes")
    target = StreamTarget(f"{base}/data", f"{base}/checkpoint")
    run_to_end(start_search_outcomes(spark, bus_source(root), target))
    return written(spark, target.path, OUTCOME_SCHEMA)


#: Outcomes if no event came late; the stream may miss late events and the last half hour of searches.
SEARCH_OUTCOMES_SQL = f"""
WITH {EVENTS_SQL},
s AS (SELECT DISTINCT event_id AS search_event_id, user_id, event_timestamp AS searched_at,
             lower(regexp_replace(trim(json_extract_string(properties, '$.query'), ' '), ' +', ' ', 'g')) AS term
      FROM events WHERE event_type = 'search' AND user_id IS NOT NULL AND json_type(properties, '$.query') = 'VARCHAR')
SELECT search_event_id, s.user_id, term, searched_at, min(c.event_timestamp) AS clicked_at
FROM s LEFT JOIN events c ON c.event_type = 'click' AND c.user_id = s.user_id AND c.event_timestamp > searched_at
                         AND c.event_timestamp <= searched_at + INTERVAL 10 MINUTE
WHERE term <> '' GROUP BY ALL
"""
