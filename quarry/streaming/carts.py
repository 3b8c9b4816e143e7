"""Shopping sessions that end with something left in the cart, watched on the event stream."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quarry.functions.payload import parse_messages
from quarry.plans.events import EVENTS_SQL, SESSION_GAP_SECONDS
from quarry.session import scratch_path
from quarry.sources.bus import MessageFolder
from quarry.streaming.jobs import ChangeLog, accepted, bus_source, run_to_end
from quarry.streaming.streams import StreamingPipeline, with_settings

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: How far the bus may deliver out of the order of publishing.
DISORDER = "10 minutes"
GAP = SESSION_GAP_SECONDS * 1_000_000
KEYS = ("user_id", "session_start")
CART_SCHEMA = ("user_id string, session_start timestamp, session_end timestamp, left_at timestamp, pages array<string>, "
               "is_closed boolean")
CHANGE_SCHEMA = "user_id string, session_start long, session_end long, left_at long, pages array<string>, is_closed boolean"

#: First event, last event, last purchase or None, and [time, page] of what was put in the cart after it.
Session = list


def joined_sessions(sessions: list[Session], gap: int = GAP) -> list[Session]:
    """Sessions in order of time, those no more than ``gap`` apart made one. Single events are sessions too."""
    out: list[Session] = []
    for start, last, bought, left in sorted(sessions, key=lambda s: s[:2]):
        if out and start - out[-1][1] <= gap:
            one = out[-1]
            one[1], one[3] = max(one[1], last), one[3] + left
            one[2] = max((x for x in (one[2], bought) if x is not None), default=None)
        else:
            out.append([start, last, bought, left])
    for one in out:
        one[3] = sorted({(at, page) for at, page in one[3] if one[2] is None or at > one[2]}, key=lambda x: (x[0], x[1] or ""))
    return out


class CartWatch(StatefulProcessor):
    """Keeps every user's sessions and returns what changes in the table of abandoned carts.

    A timer closes a session when the bus has moved past its end, without a
    further event of the user. Late events extend, join or clear sessions at
    any time, so a session stays in the state after it is reported.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("sessions", "sessions string")

    def _sessions(self) -> list[Session]:
        return json.loads(self.state.get()[0]) if self.state.exists() else []

    @staticmethod
    def _rows(key, sessions: list[Session], now: int) -> dict[int, tuple]:
        return {s[0]: (key[0], s[0], s[1] + GAP, max(at for at, _ in s[3]), sorted({p for _, p in s[3] if p is not None}, key=str.encode),
                       s[1] + GAP <= now) for s in sessions if s[3]}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        before = self._sessions()
        events: list[Session] = []
        for part in rows:
            for at, kind, page in zip(part["at"].tolist(), part["event_type"], part["page"]):
                events.append([at, at, at if kind == "purchase" else None, [(at, page)] if kind == "add_to_cart" else []])
            events = joined_sessions(events)
        old = self._rows(key, before, now)
        after = joined_sessions(before + events)
        self.state.update((json.dumps(after),))
        for session in after:
            if session[3] and session[1] + GAP > now:
                self.handle.registerTimer((session[1] + GAP) // 1000 + 1)
        new = self._rows(key, after, now)
        changed = [row for start, row in new.items() if old.get(start) != row]
        yield _changes(changed + [(key[0], start, None, None, None, False) for start in old if start not in new])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        expired = expiredTimerInfo.getExpiryTimeInMs()
        rows = self._rows(key, self._sessions(), expired * 1000)
        yield _changes([row for row in rows.values() if row[2] // 1000 + 1 == expired])

    def close(self) -> None:
        pass


def _changes(rows: list[tuple]) -> pd.DataFrame:
    names = [x.split()[0] for x in CHANGE_SCHEMA.split(", ")]
    out = pd.DataFrame(rows, columns=names)
    return out.astype({"session_start": "Int64", "session_end": "Int64", "left_at": "Int64", "is_closed": "boolean"})


def cart_events(messages: DataFrame, disorder: str = DISORDER) -> DataFrame:
    """Events of known users: time in microseconds, type and page. The clock of the stream is the time of publishing."""
    page = F.expr("try_variant_get(try_parse_json(properties), '$.page', 'variant')")
    events = accepted(parse_messages(messages), keep=("publishTime",)).where(F.col("user_id").isNotNull()).withColumn("page", page)
    return events.select(
        "user_id", F.unix_micros("event_timestamp").alias("at"), "event_type", "publishTime",
        F.when(F.schema_of_variant("page") == "STRING", F.try_variant_get("page", "$", "string")).alias("page")
    ).withWatermark("publishTime", disorder)


def watch_carts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").transformWithStateInPandas(CartWatch(), CHANGE_SCHEMA, "Update", "EventTime")


def cart_pipeline(source: MessageFolder, table_path: str, checkpoint: str, trigger: str = "10 seconds") -> StreamingPipeline:
    """The named stream that keeps the table of abandoned carts; ``start`` it, ``stop`` it, and start it again to go on."""
    log = ChangeLog(table_path, KEYS)

    def save(batch: DataFrame, batch_id: int) -> None:
        times = {c: F.timestamp_micros(c) for c in ("session_start", "session_end", "left_at")}
        # A session can change and time out in one batch; its closed form is the later one.
        rest = F.struct("session_end", "left_at", "pages", "is_closed")
        last = batch.withColumns(times).groupBy(*KEYS).agg(F.max_by(rest, "is_closed").alias("last"))
        log(last.select(*KEYS, "last.*"), batch_id)

    pipeline = StreamingPipeline("abandoned_carts", source.read_stream, checkpoint, {"foreach_batch": save},
                                 output_mode="update", trigger=trigger)
    return pipeline.transform(cart_events, "events").transform(watch_carts, "sessions")


def carts_left(spark: SparkSession, table_path: str) -> DataFrame:
    """Sessions with something left in the cart; ``is_closed`` tells those that have timed out."""
    return ChangeLog(table_path, KEYS).read(spark, CART_SCHEMA).where(F.col("left_at").isNotNull())


def cart_session(spark: SparkSession) -> SparkSession:
    """A session whose streams keep their state in RocksDB, which timers need."""
    return with_settings(spark, {"spark.sql.streaming.stateStore.providerClass": STATE_STORE})


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that ended with something left in the cart, after streaming the whole bus."""
    base = scratch_path(spark, "abandoned_carts")
    run_to_end(cart_pipeline(bus_source(root), f"{base}/data", f"{base}/checkpoint", "available-now").start(cart_session(spark)))
    return carts_left(spark, f"{base}/data").drop("is_closed")


ABANDONED_CARTS_SQL = f"""
WITH {EVENTS_SQL},
u AS (SELECT user_id, event_timestamp, event_type, properties,
             lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev
      FROM events WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY event_timestamp
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM u),
b AS (SELECT *, min(event_timestamp) OVER w AS session_start, max(event_timestamp) OVER w + INTERVAL 30 MINUTE AS session_end,
             max(CASE WHEN event_type = 'purchase' THEN event_timestamp END) OVER w AS bought
      FROM s WINDOW w AS (PARTITION BY user_id, sid))
SELECT user_id, session_start, session_end, max(event_timestamp) AS left_at,
       list_sort(coalesce(list(DISTINCT json_extract_string(properties, '$.page'))
                            FILTER (WHERE json_type(properties, '$.page') = 'VARCHAR'), [])) AS pages
FROM b WHERE event_type = 'add_to_cart' AND (bought IS NULL OR event_timestamp > bought)
GROUP BY user_id, session_start, session_end
"""
