"""Structured Streaming jobs over the message bus and the sales landing folder.

Every job reads its source as a stream, keeps its progress in a checkpoint
under the shared checkpoint folder, and writes either a file sink (append;
exactly once through the sink's commit log) or an upserted table
(``foreachBatch``; replaying a batch rewrites the same rows). Stopping and
restarting a job on the same checkpoint resumes where it stopped.

Every ``start_*`` function takes a trigger: a duration ("10 seconds") keeps the
job running, "available-now" ends it once everything available is done. The
``(spark, root)`` functions do the latter and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.payload import parse_messages
from quarry.functions.time import utc_hour_label
from quarry.operators.clean import drop_nulls, standardize_names, trim_strings
from quarry.operators.incremental import IncrementalTotals, in_values, overwrite_periods
from quarry.plans.events import DISTINCT_EVENTS_SQL, EVENTS_SQL, purchase_items
from quarry.plans.loads import IDENTIFIERS, aggregate_daily
from quarry.plans.common import table
from quarry.session import scratch_path
from quarry.sources.bus import MessageFolder
from quarry.sources.files import read_written
from quarry.streaming.streams import trigger_options

# Event-time lateness tolerated by the windowed jobs.
EVENT_WATERMARK = "10 minutes"
EVENT_COLUMNS = ("event_id", "event_timestamp", "event_type", "user_id", "properties")
EVENT_SCHEMA = "event_id string, event_timestamp timestamp, event_type string, user_id string, properties string"


def bus_source(root: str, max_files_per_trigger: int | None = None) -> MessageFolder:
    """The bus messages landed in ``root`` (the ``bus_messages*.parquet`` files)."""
    return MessageFolder(root, file_pattern="bus_messages*.parquet", max_files_per_trigger=max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------- stream shapes


def messages_once(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop bus redeliveries: each messageId once, however late its first delivery comes.

    All ids are remembered in the state store, about 40 bytes each. A
    ``horizon`` of publish time bounds that state, but then also drops every
    message that first arrives later than that behind the newest one.
    """
    if horizon is None:
        return messages.dropDuplicates(["messageId"])
    return messages.withWatermark("publishTime", horizon).dropDuplicatesWithinWatermark(["messageId"])


def accepted(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS, *keep)


def event_stream_per_message(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted events of a message stream, each messageId once."""
    return accepted(parse_messages(messages_once(messages)), keep)


def event_time_stream(messages: DataFrame, delay: str = EVENT_WATERMARK) -> DataFrame:
    """Accepted events with an event-time watermark, each messageId once.

    Redeliveries are dropped within the same event-time watermark, so one
    watermark governs the whole query (a second one on publish time would
    hold windows back by its own delay).
    """
    parsed = accepted(parse_messages(messages), keep=("messageId",))
    return (parsed.withWatermark("event_timestamp", delay)
            .dropDuplicatesWithinWatermark(["messageId"]).drop("messageId"))


def written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream wrote to ``path``; an empty table if that was nothing."""
    return read_written(lambda: spark.read.schema(schema).parquet(path), schema, spark)


# ---------------------------------------------------------------- realtime events table


def with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("event_hour", utc_hour_label("event_timestamp"))


@dataclass(frozen=True)
class StreamTarget:
    """A file-sink table: its data folder and its checkpoint folder."""

    path: str
    checkpoint: str


def start_realtime_events_load(spark: SparkSession, source: MessageFolder, events: StreamTarget,
                               quarantine: StreamTarget, trigger: str = "available-now") -> list[StreamingQuery]:
    """Parse the bus stream into the realtime events table (append, partitioned by hour).

    Messages that are not valid UTF-8, not a JSON object, or lack event id,
    type or a parseable time go to the quarantine with messageId and reason.
    """
    parsed = parse_messages(messages_once(source.read_stream(spark)))
    # Contiguous (hour, event id) ranges per task: each task writes few hour folders, and a busy
    # hour is still spread over many tasks.
    good = with_hour(accepted(parsed)).repartitionByRange("event_hour", "event_id")
    bad = parsed.where(F.col("reject_reason").isNotNull()).select(
        "messageId", "publishTime", F.col("reject_reason").alias("reason"), "payload")
    q1 = (good.writeStream.format("parquet").outputMode("append").partitionBy("event_hour")
          .option("checkpointLocation", events.checkpoint).trigger(**trigger_options(trigger)).start(events.path))
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", quarantine.checkpoint).trigger(**trigger_options(trigger)).start(quarantine.path))
    return [q1, q2]


def _target(spark: SparkSession, name: str) -> StreamTarget:
    base = scratch_path(spark, name)
    return StreamTarget(f"{base}/data", f"{base}/checkpoint")


def realtime_events_load(spark: SparkSession, root: str) -> DataFrame:
    """The realtime events table after streaming the whole bus into it."""
    events, quarantine = _target(spark, "realtime_events"), _target(spark, "realtime_events_quarantine")
    for q in start_realtime_events_load(spark, bus_source(root), events, quarantine):
        run_to_end(q)
    return written(spark, events.path, EVENT_SCHEMA).select(*EVENT_COLUMNS)


REALTIME_EVENTS_LOAD_SQL = f"""
WITH {EVENTS_SQL}
SELECT event_id, event_timestamp, event_type, user_id, properties FROM events
"""


# ---------------------------------------------------------------- windowed counts


def start_window_counts(spark: SparkSession, source: MessageFolder, target: StreamTarget,
                        window: str = "5 minutes", delay: str = EVENT_WATERMARK,
                        trigger: str = "available-now") -> StreamingQuery:
    """Events per user and type in tumbling windows, appended once each window closes."""
    ev = event_time_stream(source.read_stream(spark), delay)
    counts = (ev.groupBy(F.window("event_timestamp", window), "user_id", "event_type")
              .agg(F.count(F.lit(1)).alias("event_count"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "user_id", "event_type", "event_count"))
    return (counts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", target.checkpoint).trigger(**trigger_options(trigger)).start(target.path))


def realtime_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """5-minute event counts per user and type, as appended by the stream (closed windows)."""
    target = _target(spark, "window_counts")
    run_to_end(start_window_counts(spark, bus_source(root), target))
    return written(spark, target.path, "window_start timestamp, window_end timestamp, user_id string, event_type string, "
                                       "event_count long")


def start_event_dedup(spark: SparkSession, source: MessageFolder, target: StreamTarget,
                      delay: str = EVENT_WATERMARK, trigger: str = "available-now") -> StreamingQuery:
    """Each event_id once (first arrival), with duplicate state bounded by the event-time watermark."""
    ev = (accepted(parse_messages(source.read_stream(spark)))
          .withWatermark("event_timestamp", delay).dropDuplicatesWithinWatermark(["event_id"]))
    return (ev.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", target.checkpoint).trigger(**trigger_options(trigger)).start(target.path))


def stream_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events of the bus stream, deduplicated by event_id."""
    target = _target(spark, "event_dedup")
    run_to_end(start_event_dedup(spark, bus_source(root), target))
    return written(spark, target.path, EVENT_SCHEMA)


STREAM_EVENT_DEDUP_SQL = f"""
WITH {DISTINCT_EVENTS_SQL}
SELECT event_id, event_timestamp, event_type, user_id, properties FROM dev
"""


# ---------------------------------------------------------------- lateness monitor


def start_late_event_report(spark: SparkSession, source: MessageFolder, target: StreamTarget,
                            horizon: str = "1 hour", late_after_seconds: int = 600,
                            trigger: str = "available-now") -> StreamingQuery:
    """Hourly lateness of the bus, appended once each publish hour closes.

    One watermark on publish time both drops redeliveries and closes hours,
    so state holds only the open hours and the recent message ids. Each row:
    hour_start, events, late_events (more than ``late_after_seconds`` behind
    publish time) and max_delay_seconds; hours still open when the stream
    stops are emitted by the next run.
    """
    ev = accepted(parse_messages(messages_once(source.read_stream(spark), horizon)), keep=("publishTime",))
    delay = (F.unix_micros("publishTime") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    hourly = (ev.groupBy(F.window("publishTime", "1 hour"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_if(delay > late_after_seconds).cast("long").alias("late_events"),
                   F.max(delay).alias("max_delay_seconds"))
              .select(F.col("window.start").alias("hour_start"), "events", "late_events", "max_delay_seconds"))
    return (hourly.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", target.checkpoint).trigger(**trigger_options(trigger)).start(target.path))


# ---------------------------------------------------------------- upserted tables


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table kept current by key from the changed rows of each micro-batch.

    Use as ``writeStream.foreachBatch(UpsertTable(...))``. With
    ``partition_by``, only the partitions a batch touches are read and
    rewritten (dynamic partition overwrite); the merged rows are
    checkpointed first, since a folder cannot be overwritten while it is
    read. Keys are compared null-safely. Replaying a batch gives the same
    table, so the sink is idempotent.
    """

    path: str
    keys: tuple[str, ...]
    partition_by: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(list(self.keys))
        writer_opts = {"partitionOverwriteMode": "dynamic"}
        current = read_written(lambda: spark.read.parquet(self.path), T.StructType(), spark)
        if not current.columns:  # the first batch
            self._write(batch, writer_opts)
            return
        if self.partition_by:
            touched = [r[0] for r in batch.select(self.partition_by).distinct().collect()]
            current = current.where(in_values(self.partition_by, touched))
        cond = None
        for k in self.keys:
            c = current[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        kept = current.join(batch, cond, "left_anti")
        merged = kept.unionByName(batch.select(*current.columns)).checkpoint()
        self._write(merged, writer_opts if self.partition_by else {})

    def _write(self, df: DataFrame, opts: dict) -> None:
        writer = df.write.mode("overwrite").options(**opts)
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(self.path)


BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table kept current by appending each micro-batch's changed rows (merge on read).

    Use as ``writeStream.foreachBatch(ChangeLog(...))`` with update mode:
    every batch writes only the rows that changed, into its own
    ``batch_id`` folder (a replayed batch overwrites the same folder, so the
    sink is idempotent), and ``read`` returns the latest row per key. Write
    cost per batch grows with the changes, not with the table; a periodic
    ``compact`` folds the log back into one version per key.
    """

    path: str
    keys: tuple[str, ...]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.path))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The current table: for each key (NULL is a key), the row of its latest batch.

        With ``schema`` given, a log that no batch has written to yet is an empty table.
        """
        if schema is None:
            log = spark.read.parquet(self.path)
        else:
            full = f"{schema}, {BATCH_COLUMN} long"
            log = written(spark, self.path, full)
        w = Window.partitionBy(*self.keys).orderBy(F.col(BATCH_COLUMN).desc())
        return log.withColumn("__latest", F.row_number().over(w)).where(F.col("__latest") == 1) \
            .drop("__latest", BATCH_COLUMN)

    def compact(self, spark: SparkSession, target: str) -> str:
        """Write the current table to ``target`` (a new folder) as one version per key."""
        self.read(spark).write.mode("overwrite").parquet(target)
        return target


def start_sliding_counts(spark: SparkSession, source: MessageFolder, table_path: str, checkpoint: str,
                         length: str = "10 minutes", slide: str = "5 minutes",
                         trigger: str = "available-now") -> StreamingQuery:
    """Events per type in sliding windows, kept current in update mode (late events included)."""
    ev = event_stream_per_message(source.read_stream(spark))
    counts = (ev.groupBy(F.window("event_timestamp", length, slide), "event_type")
              .agg(F.count(F.lit(1)).alias("event_count"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "event_type", "event_count"))
    sink = ChangeLog(table_path, ("window_start", "event_type"))
    return (counts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def sliding_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """10-minute windows sliding by 5 minutes: events per type, final state of the upserted table."""
    base = scratch_path(spark, "sliding_counts")
    run_to_end(start_sliding_counts(spark, bus_source(root), f"{base}/data", f"{base}/checkpoint"))
    table_now = ChangeLog(f"{base}/data", ("window_start", "event_type")).read(
        spark, "window_start timestamp, window_end timestamp, event_type string, event_count long")
    return table_now.select("window_start", "window_end", "event_type", "event_count")


SLIDING_EVENT_COUNTS_SQL = f"""
WITH {EVENTS_SQL},
w AS (SELECT event_type, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS b FROM events),
x AS (SELECT event_type, b AS window_start FROM w UNION ALL SELECT event_type, b - INTERVAL 5 MINUTE FROM w)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, event_type, count(*)::BIGINT AS event_count
FROM x GROUP BY 1, 2, 3
"""


def start_user_totals(spark: SparkSession, source: MessageFolder, table_path: str, checkpoint: str,
                      trigger: str = "available-now") -> StreamingQuery:
    """Running totals per user (NULL user is a group), upserted in update mode."""
    ev = event_stream_per_message(source.read_stream(spark))
    is_purchase = F.col("event_type") == "purchase"
    value = F.get_json_object("properties", "$.order_value").try_cast("double")
    totals = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(is_purchase).cast("long").alias("purchase_count"),
        F.sum(F.when(is_purchase, value)).alias("purchase_value"),
        F.max("event_timestamp").alias("last_event_at"))
    sink = ChangeLog(table_path, ("user_id",))
    return (totals.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def realtime_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per user: events, purchases, purchase value and last event time, final state of the stream."""
    base = scratch_path(spark, "user_totals")
    run_to_end(start_user_totals(spark, bus_source(root), f"{base}/data", f"{base}/checkpoint"))
    schema = "user_id string, event_count long, purchase_count long, purchase_value double, last_event_at timestamp"
    return ChangeLog(f"{base}/data", ("user_id",)).read(spark, schema).select(
        "user_id", "event_count", "purchase_count", "purchase_value", "last_event_at")


REALTIME_USER_TOTALS_SQL = f"""
WITH {EVENTS_SQL}
SELECT user_id, count(*)::BIGINT AS event_count, count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_count,
       sum(CASE WHEN event_type = 'purchase' THEN try_cast(json_extract_string(properties, '$.order_value') AS DOUBLE) END)
         AS purchase_value,
       max(event_timestamp) AS last_event_at
FROM events GROUP BY user_id
"""


# ---------------------------------------------------------------- enrichment


def start_purchases_enriched(spark: SparkSession, source: MessageFolder, catalog: DataFrame,
                             target: StreamTarget, trigger: str = "available-now") -> StreamingQuery:
    """Purchase events exploded to one row per item, joined to the catalog (stream-static join)."""
    ev = event_stream_per_message(source.read_stream(spark))
    items = purchase_items(ev).withColumn(
        "order_value", F.get_json_object("properties", "$.order_value").try_cast("double"))
    cat = catalog.select("product_id", "product_name", "category", "unit_price")
    out = items.join(cat, "product_id", "left").select(
        "event_id", "user_id", "event_timestamp", "item_position", "product_id", "product_name", "category",
        "unit_price", "order_value")
    return (out.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", target.checkpoint).trigger(**trigger_options(trigger)).start(target.path))


def stream_purchases_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Streamed purchase items with catalog attributes."""
    target = _target(spark, "purchases_enriched")
    run_to_end(start_purchases_enriched(spark, bus_source(root), table(spark, root, "product_catalog"), target))
    return written(spark, target.path, "event_id string, user_id string, event_timestamp timestamp, item_position int, "
                                       "product_id string, product_name string, category string, unit_price double, "
                                       "order_value double")


STREAM_PURCHASES_ENRICHED_SQL = f"""
WITH {EVENTS_SQL},
it AS (SELECT event_id, user_id, event_timestamp, properties,
              unnest(json_extract_string(properties, '$.items[*]')) AS product_id,
              generate_subscripts(json_extract_string(properties, '$.items[*]'), 1) AS item_position
       FROM events WHERE event_type = 'purchase' AND json_type(properties, '$.items') = 'ARRAY')
SELECT event_id, user_id, event_timestamp, item_position::INTEGER AS item_position, it.product_id, p.product_name,
       p.category, p.unit_price, try_cast(json_extract_string(properties, '$.order_value') AS DOUBLE) AS order_value
FROM it LEFT JOIN product_catalog p ON p.product_id = it.product_id
"""


# ---------------------------------------------------------------- incremental daily sales


RAW_LINE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])


CLEAN_LINE_SCHEMA = T.StructType([f for f in RAW_LINE_SCHEMA if f.name != "ingested_at"])
DAILY_SCHEMA = ("product_id string, amount_sum decimal(18,2), quantity_sum bigint, transaction_id_count_distinct bigint, "
                "customer_id_count_distinct bigint, transaction_date date")


def daily_sales_updater(clean_path: str, daily_path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` step of the incremental daily sales job.

    Each batch of landed lines is cleaned like the batch job. Lines not seen
    before are appended to the clean lines, and the days that gained lines get
    new totals. Late files thus update their old days; a replayed batch
    changes nothing.
    """
    totals = IncrementalTotals(clean_path, CLEAN_LINE_SCHEMA, "transaction_date", aggregate_daily,
                               overwrite_periods(daily_path, "transaction_date"))

    def update(batch: DataFrame, batch_id: int) -> None:
        totals.apply(drop_nulls(trim_strings(standardize_names(batch)), IDENTIFIERS), batch_id)

    return update


def start_streaming_daily_sales(spark: SparkSession, landing: str, clean_path: str, daily_path: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                schema: T.StructType = RAW_LINE_SCHEMA,
                                trigger: str = "available-now") -> StreamingQuery:
    """Read new landing files as a stream with a declared schema and keep the daily totals current."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(landing).writeStream.foreachBatch(daily_sales_updater(clean_path, daily_path))
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


DAILY_COLUMNS = ("product_id", "transaction_date", "amount_sum", "quantity_sum",
                 "transaction_id_count_distinct", "customer_id_count_distinct")


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return written(spark, daily_path, DAILY_SCHEMA).select(*DAILY_COLUMNS)
