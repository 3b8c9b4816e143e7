"""Batch jobs over the app-event bus: deliveries, per-user order, attribution, sessions,
lateness, one-hot and flattened properties, item counts, daily users and funnels.

Events are the accepted messages of the bus (valid UTF-8 JSON objects with an
event id, an event type and a parseable event time). Two views exist:
*per message* (each messageId once; publisher retries under a new id count
again) and *per event* (each event_id once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payload import (PAYLOAD_FIELDS, PAYLOAD_SCHEMA, accepted_events, as_written, parse_messages, payload_text,
                                      read_objects)
from quarry.functions.time import utc_date, utc_hour_start
from quarry.operators import ordered
from quarry.operators.features import one_hot
from quarry.plans.common import table
from quarry.session import scratch_path
from quarry.sources.files import FileStore, staged

# Event types of the app, in their documented order.
EVENT_TYPES = ("page_view", "click", "search", "add_to_cart", "purchase", "login", "logout")

# Expected-result SQL (DuckDB): accepted events, each messageId once.
EVENTS_SQL = r"""
msg AS (SELECT DISTINCT ON (messageId) messageId, data, publishTime FROM bus_messages),
txt AS (SELECT messageId, publishTime, try(decode(data)) AS t FROM msg),
obj AS (SELECT messageId, publishTime,
               CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j FROM txt),
raw AS (SELECT messageId, publishTime, json_extract_string(j, '$.event_id') AS event_id,
               json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.event_type') AS event_type,
               json_extract_string(j, '$.timestamp') AS ts_text, json_extract_string(j, '$.properties') AS properties
        FROM obj WHERE j IS NOT NULL),
parsed AS (SELECT *, CASE
             WHEN regexp_full_match(ts_text, '-?[0-9]{1,18}') THEN epoch_ms(ts_text::BIGINT)::TIMESTAMPTZ
             WHEN regexp_full_match(ts_text,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?')
               THEN try_cast(ts_text AS TIMESTAMPTZ) END AS event_timestamp FROM raw),
events AS (SELECT * FROM parsed WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL)"""

# Expected-result SQL (DuckDB): accepted events, each event_id once.
DISTINCT_EVENTS_SQL = EVENTS_SQL + """,
dev AS (SELECT DISTINCT ON (event_id) * FROM events)"""


def bus(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "bus_messages")


def events_per_message(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted events, each messageId once (redeliveries repeat whole rows).

    Parsed first, so that only the fields a job needs are shuffled, not whole payloads.
    """
    return accepted_events(bus(spark, root), keep=(*keep, "messageId")).dropDuplicates(["messageId"]).drop("messageId")


def events_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events, each event_id once (retried copies carry equal values)."""
    return accepted_events(bus(spark, root)).dropDuplicates(["event_id"])


# ---------------------------------------------------------------- deliveries


def first_delivery_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Per event id: the first delivery (publish time, then message id) and the number of deliveries.

    One grouped aggregate over all bus rows carrying an event id; the minimum
    of a (publishTime, messageId) struct picks the first delivery, and both
    are combined map-side, so a much-retried event costs no skewed shuffle.
    """
    parsed = parse_messages(bus(spark, root)).where(F.col("is_object") & F.col("event_id").isNotNull())
    first = F.min(F.struct(F.col("publishTime").alias("t"), F.col("messageId").alias("m")))
    out = parsed.groupBy("event_id").agg(first.alias("__first"), F.count(F.lit(1)).alias("deliveries"))
    return out.select("event_id", F.col("__first.m").alias("message_id"), F.col("__first.t").alias("publish_time"),
                      "deliveries")


FIRST_DELIVERY_PER_EVENT_SQL = """
WITH txt AS (SELECT messageId, publishTime, try(decode(data)) AS t FROM bus_messages),
obj AS (SELECT messageId, publishTime,
               CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j FROM txt),
e AS (SELECT messageId, publishTime, json_extract_string(j, '$.event_id') AS event_id FROM obj WHERE j IS NOT NULL)
SELECT event_id, arg_min(messageId, (publishTime, messageId)) AS message_id, min(publishTime) AS publish_time,
       count(*)::BIGINT AS deliveries
FROM e WHERE event_id IS NOT NULL GROUP BY event_id
"""


# ---------------------------------------------------------------- per-user order


# Width of the time slots that split one user's events across tasks (seconds).
USER_SLOT_SECONDS = 3600


def next_user_event(spark: SparkSession, root: str, slot_seconds: int = USER_SLOT_SECONDS) -> DataFrame:
    """Each user event with the type and time of the user's next event.

    Ordered per (user, time slot) and carried across slots through a
    per-slot summary, so one very active user is spread over many tasks;
    narrow ``slot_seconds`` when a single user's slot grows too large.
    """
    ev = events_per_event(spark, root).where(F.col("user_id").isNotNull())
    out = ordered.neighbour(ev, ["user_id"], ["event_timestamp", "event_id"],
                            bucket=ordered.time_bucket("event_timestamp", slot_seconds),
                            carry=["event_type", "event_timestamp"], prefix="next_", null_keys=False)
    return out.select("event_id", "user_id", "event_timestamp", "next_event_type",
                      F.col("next_event_timestamp").alias("next_event_at"))


NEXT_USER_EVENT_SQL = f"""
WITH {DISTINCT_EVENTS_SQL}
SELECT event_id, user_id, event_timestamp,
       lead(event_type) OVER w AS next_event_type, lead(event_timestamp) OVER w AS next_event_at
FROM dev WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
"""


def user_running_event_count(spark: SparkSession, root: str, slot_seconds: int = USER_SLOT_SECONDS) -> DataFrame:
    """Running count of each user's events of each type in event-time order (ties share the count)."""
    ev = events_per_event(spark, root).where(F.col("user_id").isNotNull())
    out = ordered.running_count(ev, ["user_id", "event_type"], ["event_timestamp"],
                                bucket=ordered.time_bucket("event_timestamp", slot_seconds), name="running_count",
                                ties_share=True, null_keys=False)
    return out.select("event_id", "user_id", "event_type", "event_timestamp", "running_count")


USER_RUNNING_EVENT_COUNT_SQL = f"""
WITH {DISTINCT_EVENTS_SQL}
SELECT event_id, user_id, event_type, event_timestamp,
       count(*) OVER (PARTITION BY user_id, event_type ORDER BY event_timestamp
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_count
FROM dev WHERE user_id IS NOT NULL
"""

ATTRIBUTION_WINDOW_MINUTES = 30


def purchase_view_attribution(spark: SparkSession, root: str, minutes: int = ATTRIBUTION_WINDOW_MINUTES) -> DataFrame:
    """Pairs of a purchase and each of the same user's page views in the ``minutes`` before it.

    A range join done as an equi-join on (user, time slot): slots are
    ``minutes`` wide and each view is offered to its own slot and the next,
    so only views that can fall in the window meet a purchase, and a very
    active user's rows spread over their slots instead of one join key. Both
    sides read one narrow copy of the two event types, parsed once.
    """
    ev = (accepted_events(bus(spark, root))
          .where(F.col("user_id").isNotNull() & F.col("event_type").isin("purchase", "page_view"))
          .select("event_id", "user_id", "event_type", "event_timestamp",
                  F.get_json_object("properties", "$.page").alias("page")).dropDuplicates(["event_id"]))
    ev = staged(ev, scratch_path(spark, "purchases_and_views"))
    slot = ordered.time_bucket("event_timestamp", minutes * 60)
    purchases = ev.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_event_id"), "user_id", F.col("event_timestamp").alias("purchase_at"),
        slot.alias("__slot"))
    views = ev.where(F.col("event_type") == "page_view").select(
        F.col("event_id").alias("view_event_id"), "user_id", F.col("event_timestamp").alias("view_at"),
        "page", F.explode(F.array(slot, slot + 1)).alias("__slot"))
    window = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    pairs = purchases.join(views, ["user_id", "__slot"]).where(
        (F.col("view_at") >= F.col("purchase_at") - window) & (F.col("view_at") < F.col("purchase_at")))
    return pairs.select("purchase_event_id", "view_event_id", "user_id", "purchase_at", "view_at", "page")


PURCHASE_VIEW_ATTRIBUTION_SQL = f"""
WITH {DISTINCT_EVENTS_SQL}
SELECT p.event_id AS purchase_event_id, v.event_id AS view_event_id, p.user_id,
       p.event_timestamp AS purchase_at, v.event_timestamp AS view_at, json_extract_string(v.properties, '$.page') AS page
FROM dev p JOIN dev v ON p.user_id = v.user_id
WHERE p.event_type = 'purchase' AND v.event_type = 'page_view'
  AND v.event_timestamp >= p.event_timestamp - INTERVAL 30 MINUTE AND v.event_timestamp < p.event_timestamp
"""

SESSION_GAP_SECONDS = 30 * 60


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
             slot_seconds: int = USER_SLOT_SECONDS) -> DataFrame:
    """Per user, sessions closed by a gap longer than ``gap_seconds``, with bounds and counts."""
    started = ordered.session_starts(events, ["user_id"], "event_timestamp", gap_seconds,
                                     bucket_seconds=slot_seconds, null_keys=False)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    return started.groupBy("user_id", "session_start").agg(
        (F.max("event_timestamp") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("event_type") == "purchase").cast("long").alias("purchase_count"))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user: start, end (last event + 30 minutes), events and purchases."""
    ev = events_per_message(spark, root).where(F.col("user_id").isNotNull())
    return sessions(ev).select("user_id", "session_start", "session_end", "event_count", "purchase_count")


USER_SESSIONS_SQL = f"""
WITH {EVENTS_SQL},
u AS (SELECT user_id, event_timestamp, event_type,
             lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
      FROM events WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY event_timestamp
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM u)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS event_count, count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count
FROM s GROUP BY user_id, sid
"""


# ---------------------------------------------------------------- lateness


LATE_AFTER_MINUTES = 10


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per publish hour: events, events over 10 minutes behind publish time, largest delay in seconds."""
    ev = events_per_message(spark, root, keep=("publishTime",))
    delay = (F.unix_micros("publishTime") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    return (ev.withColumn("hour_start", utc_hour_start("publishTime"))
            .groupBy("hour_start").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(delay > LATE_AFTER_MINUTES * 60).cast("long").alias("late_events"),
                F.max(delay).alias("max_delay_seconds")))


LATE_EVENT_REPORT_SQL = f"""
WITH {EVENTS_SQL}
SELECT date_trunc('hour', publishTime) AS hour_start, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(publishTime) - epoch_us(event_timestamp) > 600000000)::BIGINT AS late_events,
       max((epoch_us(publishTime) - epoch_us(event_timestamp)) / 1000000.0)::DOUBLE AS max_delay_seconds
FROM events GROUP BY 1
"""


# ---------------------------------------------------------------- features of events


def event_type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """0/1 columns for the known event types (exact, case-sensitive) for each distinct event."""
    ev = events_per_event(spark, root).select("event_id", "event_type")
    return one_hot(ev, "event_type", EVENT_TYPES)


EVENT_TYPE_ONE_HOT_SQL = f"""
WITH {DISTINCT_EVENTS_SQL}
SELECT event_id, event_type,
       (event_type = 'page_view')::INTEGER AS event_type_page_view, (event_type = 'click')::INTEGER AS event_type_click,
       (event_type = 'search')::INTEGER AS event_type_search,
       (event_type = 'add_to_cart')::INTEGER AS event_type_add_to_cart,
       (event_type = 'purchase')::INTEGER AS event_type_purchase, (event_type = 'login')::INTEGER AS event_type_login,
       (event_type = 'logout')::INTEGER AS event_type_logout
FROM dev
"""


def _typed(variant, path: str, kind: str):
    """A value of the properties variant at ``path`` if its JSON type is ``kind``, else NULL."""
    value = F.try_variant_get(variant, path, "variant")
    shape = F.schema_of_variant(value)
    if kind == "string":
        return F.when(shape == "STRING", F.try_variant_get(variant, path, "string"))
    if kind == "number":
        return F.when(shape.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"),
                      F.try_variant_get(variant, path, "double"))
    if kind == "array_size":
        return F.when(shape.startswith("ARRAY"), F.array_size(F.try_variant_get(variant, path, "array<variant>")))
    raise ValueError(kind)


def event_properties_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns from the nested properties of each distinct event; wrong JSON types give NULL."""
    ev = events_per_event(spark, root)
    v = F.try_parse_json("properties")
    return ev.select(
        "event_id", "event_type",
        _typed(v, "$.session_id", "string").alias("session_id"),
        _typed(v, "$.device", "string").alias("device"),
        _typed(v, "$.page", "string").alias("page"),
        _typed(v, "$.order_value", "number").alias("order_value"),
        _typed(v, "$.currency", "string").alias("currency"),
        _typed(v, "$.query", "string").alias("query"),
        _typed(v, "$.items", "array_size").cast("int").alias("item_count"),
        _typed(v, "$.context.app_version", "string").alias("app_version"),
    )


EVENT_PROPERTIES_FLATTEN_SQL = f"""
WITH {DISTINCT_EVENTS_SQL}
SELECT event_id, event_type,
  CASE WHEN json_type(properties, '$.session_id') = 'VARCHAR' THEN json_extract_string(properties, '$.session_id') END AS session_id,
  CASE WHEN json_type(properties, '$.device') = 'VARCHAR' THEN json_extract_string(properties, '$.device') END AS device,
  CASE WHEN json_type(properties, '$.page') = 'VARCHAR' THEN json_extract_string(properties, '$.page') END AS page,
  CASE WHEN json_type(properties, '$.order_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN json_extract(properties, '$.order_value')::DOUBLE END AS order_value,
  CASE WHEN json_type(properties, '$.currency') = 'VARCHAR' THEN json_extract_string(properties, '$.currency') END AS currency,
  CASE WHEN json_type(properties, '$.query') = 'VARCHAR' THEN json_extract_string(properties, '$.query') END AS query,
  CASE WHEN json_type(properties, '$.items') = 'ARRAY' THEN json_array_length(properties, '$.items')::INTEGER END AS item_count,
  CASE WHEN json_type(properties, '$.context.app_version') = 'VARCHAR'
       THEN json_extract_string(properties, '$.context.app_version') END AS app_version
FROM dev
"""


def purchase_items(events: DataFrame) -> DataFrame:
    """One row per purchase event and item: item_position from 1 and the item text as product_id."""
    items = F.try_variant_get(F.try_parse_json("properties"), "$.items", "array<string>")
    return (events.where(F.col("event_type") == "purchase")
            .select("*", F.posexplode(items).alias("__pos", "product_id"))
            .withColumn("item_position", (F.col("__pos") + 1).cast("int")).drop("__pos"))


def purchased_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per product: purchase events listing it, mentions, and distinct buyers."""
    items = purchase_items(events_per_event(spark, root)).where(F.col("product_id").isNotNull())
    return items.groupBy("product_id").agg(
        F.count_distinct("event_id").alias("purchases"), F.count(F.lit(1)).alias("item_mentions"),
        F.count_distinct("user_id").alias("buyers"))


PURCHASED_ITEM_COUNTS_SQL = f"""
WITH {DISTINCT_EVENTS_SQL},
it AS (SELECT event_id, user_id, unnest(json_extract_string(properties, '$.items[*]')) AS product_id
       FROM dev WHERE event_type = 'purchase' AND json_type(properties, '$.items') = 'ARRAY')
SELECT product_id, count(DISTINCT event_id)::BIGINT AS purchases, count(*)::BIGINT AS item_mentions,
       count(DISTINCT user_id)::BIGINT AS buyers
FROM it WHERE product_id IS NOT NULL GROUP BY product_id
"""


# ---------------------------------------------------------------- daily activity


def daily_unique_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: exact events and an approximate distinct user count (HyperLogLog++, 1% error)."""
    ev = events_per_message(spark, root)
    return ev.groupBy(utc_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", 0.01).alias("approx_users"))


def event_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: users who viewed, added to cart, purchased, and both viewed and purchased.

    Two grouped aggregates (per day and user, then per day) instead of
    distinct counts, so each level is combined map-side.
    """
    ev = events_per_message(spark, root).where(F.col("user_id").isNotNull())
    per_user = ev.groupBy(utc_date("event_timestamp").alias("day"), "user_id").agg(
        F.max((F.col("event_type") == "page_view").cast("int")).alias("v"),
        F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("c"),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("p"))
    return per_user.groupBy("day").agg(
        F.sum("v").cast("long").alias("viewers"), F.sum("c").cast("long").alias("carters"),
        F.sum("p").cast("long").alias("buyers"), F.sum(F.col("v") * F.col("p")).cast("long").alias("converted"))


EVENT_FUNNEL_DAILY_SQL = f"""
WITH {EVENTS_SQL},
d AS (SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, user_id,
             bool_or(event_type = 'page_view') AS v, bool_or(event_type = 'add_to_cart') AS c,
             bool_or(event_type = 'purchase') AS p
      FROM events WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT day, count(*) FILTER (WHERE v)::BIGINT AS viewers, count(*) FILTER (WHERE c)::BIGINT AS carters,
       count(*) FILTER (WHERE p)::BIGINT AS buyers, count(*) FILTER (WHERE v AND p)::BIGINT AS converted
FROM d GROUP BY day
"""


# ---------------------------------------------------------------- JSON-lines landing


def land_payloads(messages: DataFrame, store: FileStore, path: str) -> str:
    """Write each message's payload (valid UTF-8 only, each messageId once) as one line of text files.

    Line breaks become spaces: between JSON tokens they mean the same, and
    inside a JSON string they are not allowed.
    """
    lines = (messages.dropDuplicates(["messageId"])
             .select(F.translate(payload_text(F.col("data")), "\r\n", "  ").alias("value")).where(F.col("value").isNotNull()))
    return store.write(lines, path, format="text")


def scan_payloads(spark: SparkSession, store: FileStore, path: str) -> DataFrame:
    """Read landed JSON lines with declared fields: one row per line.

    A line that is not exactly one JSON object keeps its text in
    ``raw_record`` and has no fields. Nested objects are re-serialized
    compactly; numbers stay as they were written.
    """
    lines = store.read(spark, path, format="text", schema="value STRING")
    read = lines.select("value", read_objects(F.col("value"), PAYLOAD_SCHEMA).alias("read"))
    parsed = read.select("value", F.when(F.size("read") == 1, F.get("read", F.lit(0))).alias("p"))
    return parsed.select(*[as_written(F.col("p")[n]).alias(n) for n in PAYLOAD_FIELDS],
                         F.when(F.col("p").isNull(), F.col("value")).alias("raw_record"))


def event_payload_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Land the bus payloads as JSON-lines files and scan them back with a declared schema."""
    store = FileStore(scratch_path(spark, "event_payloads"))
    land_payloads(bus(spark, root), store, "payloads")
    return scan_payloads(spark, store, "payloads")


EVENT_PAYLOAD_JSON_SCAN_SQL = """
WITH msg AS (SELECT DISTINCT ON (messageId) messageId, data FROM bus_messages),
txt AS (SELECT try(decode(data)) AS t FROM msg),
obj AS (SELECT t, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j
        FROM txt WHERE t IS NOT NULL)
SELECT json_extract_string(j, '$.event_id') AS event_id, json_extract_string(j, '$.user_id') AS user_id,
       json_extract_string(j, '$.event_type') AS event_type, json_extract_string(j, '$.timestamp') AS timestamp,
       json_extract_string(j, '$.properties') AS properties, CASE WHEN j IS NULL THEN t END AS raw_record
FROM obj
"""


def bus_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC publish hour and reason: bus messages (each messageId once) the ingestion quarantines.

    Reasons: ``invalid_utf8``, ``not_json_object``, ``missing_event_id``,
    ``missing_event_type``, ``bad_timestamp``; a rising count points at a
    publisher sending malformed payloads.
    """
    parsed = parse_messages(bus(spark, root))
    rejected = (parsed.where(F.col("reject_reason").isNotNull()).select("messageId", "publishTime", "reject_reason")
                .dropDuplicates(["messageId"]))
    return rejected.groupBy(utc_hour_start("publishTime").alias("hour_start"),
                            F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


BUS_QUARANTINE_REPORT_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (messageId) messageId, data, publishTime FROM bus_messages),
txt AS (SELECT messageId, publishTime, try(decode(data)) AS t FROM msg),
obj AS (SELECT messageId, publishTime, t,
               CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j FROM txt),
f AS (SELECT *, json_extract_string(j, '$.event_id') AS event_id, json_extract_string(j, '$.event_type') AS event_type,
             json_extract_string(j, '$.timestamp') AS ts_text FROM obj),
p AS (SELECT *, CASE
        WHEN regexp_full_match(ts_text, '-?[0-9]{1,18}') THEN epoch_ms(ts_text::BIGINT)::TIMESTAMPTZ
        WHEN regexp_full_match(ts_text,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?')
          THEN try_cast(ts_text AS TIMESTAMPTZ) END AS event_timestamp FROM f),
r AS (SELECT publishTime, CASE WHEN t IS NULL THEN 'invalid_utf8' WHEN j IS NULL THEN 'not_json_object'
                               WHEN event_id IS NULL THEN 'missing_event_id'
                               WHEN event_type IS NULL THEN 'missing_event_type'
                               WHEN event_timestamp IS NULL THEN 'bad_timestamp' END AS reason FROM p)
SELECT date_trunc('hour', publishTime) AS hour_start, reason, count(*)::BIGINT AS messages
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""
