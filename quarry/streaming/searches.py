"""Hourly table of the terms that app users search for, kept current from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.payload import parse_messages
from quarry.functions.time import utc_hour_label, utc_hour_start
from quarry.operators.incremental import IncrementalTotals
from quarry.operators.relational import sql_transform
from quarry.plans.events import DISTINCT_EVENTS_SQL
from quarry.session import scratch_path, unique_name
from quarry.sources.bus import MessageFolder
from quarry.sources.warehouse import CatalogWarehouse
from quarry.streaming.jobs import accepted, bus_source, run_to_end
from quarry.streaming.streams import trigger_options

#: Turns accepted events (view ``events``) into searches: one search event and its term per row.
SEARCH_STATEMENT = """
WITH queries AS (
  SELECT event_id, user_id, event_timestamp, try_variant_get(try_parse_json(properties), '$.query', 'variant') AS query
  FROM events WHERE event_type = 'search'),
terms AS (
  SELECT event_id, user_id, event_timestamp,
         lower(regexp_replace(trim(try_variant_get(query, '$', 'string')), ' +', ' ')) AS term
  FROM queries WHERE schema_of_variant(query) = 'STRING')
SELECT event_id, user_id, event_timestamp, term FROM terms WHERE term <> ''
"""

SEARCH_SCHEMA = T.StructType([
    T.StructField("event_hour", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("term", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
])
TABLE = "search_terms"


def count_terms(searches: DataFrame) -> DataFrame:
    """Per hour and term: distinct search events and distinct known users."""
    return searches.groupBy("hour_start", "term", "event_hour").agg(
        F.count_distinct("event_id").alias("searches"), F.count_distinct("user_id").alias("users"))


def start_search_terms(spark: SparkSession, source: MessageFolder, warehouse: CatalogWarehouse, searches_path: str,
                       checkpoint: str, statement: str = SEARCH_STATEMENT,
                       trigger: str = "available-now") -> StreamingQuery:
    """Keep the warehouse table ``search_terms``, partitioned by hour, current from the bus.

    ``statement`` is SQL over the view ``events`` and returns event_id,
    user_id, event_timestamp and term. A late search updates its own hour.
    """
    events = accepted(parse_messages(source.read_stream(spark)))
    searches = sql_transform(events, statement, "events").select(
        utc_hour_label("event_timestamp").alias("event_hour"), utc_hour_start("event_timestamp").alias("hour_start"),
        "term", "event_id", "user_id")
    totals = IncrementalTotals(searches_path, SEARCH_SCHEMA, "event_hour", count_terms,
                               lambda df: warehouse.write(df, TABLE, partition_field="event_hour"))
    return (searches.writeStream.foreachBatch(totals.apply).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())


def search_terms_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Searches and searching users per hour and term, after streaming the whole bus."""
    base = scratch_path(spark, "search_terms")
    warehouse = CatalogWarehouse(unique_name("searches"), f"{base}/warehouse")
    run_to_end(start_search_terms(spark, bus_source(root), warehouse, f"{base}/searches", f"{base}/checkpoint"))
    if not spark.catalog.tableExists(warehouse.table_name(TABLE)):  # no search was ever made
        return spark.createDataFrame([], "hour_start timestamp, term string, searches long, users long")
    return warehouse.read_table(spark, TABLE).select("hour_start", "term", "searches", "users")


SEARCH_TERMS_HOURLY_SQL = f"""
WITH {DISTINCT_EVENTS_SQL},
t AS (SELECT event_id, user_id, date_trunc('hour', event_timestamp) AS hour_start,
             lower(regexp_replace(trim(json_extract_string(properties, '$.query'), ' '), ' +', ' ', 'g')) AS term
      FROM events WHERE event_type = 'search' AND json_type(properties, '$.query') = 'VARCHAR')
SELECT hour_start, term, count(DISTINCT event_id)::BIGINT AS searches, count(DISTINCT user_id)::BIGINT AS users
FROM t WHERE term <> '' GROUP BY 1, 2
"""
