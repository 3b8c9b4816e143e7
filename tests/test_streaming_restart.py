"""Streams resumed from their checkpoints: late rows, restarts, no duplicates."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from quarry.sources.bus import MESSAGE_SCHEMA, MessageFolder
from quarry.streaming import jobs
from quarry.streaming.streams import StreamingPipeline, trigger_options

T0 = dt.datetime(2024, 1, 1, 0, 0)


def land(spark, folder, name, minutes, user="u1"):
    # Made-up bus messages: one click per given minute offset (minutes may be fractional).
    rows = []
    for m in minutes:
        ts = T0 + dt.timedelta(minutes=m)
        payload = {"event_id": f"e-{name}-{m}", "user_id": user, "event_type": "click",
                   "timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")}
        rows.append((f"{name}-{m}", json.dumps(payload).encode(), ts))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_window_counts_late_rows_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="quarry-wc-")
    source = MessageFolder(f"{base}/bus/*")
    target = jobs.StreamTarget(f"{base}/out", f"{base}/ckpt")

    def run():
        jobs.run_to_end(jobs.start_window_counts(spark, source, target))
        return sorted((r.window_start, r.event_count) for r in spark.read.parquet(target.path).collect())

    land(spark, f"{base}/bus", "b1", [1, 4 + 59 / 60, 5, 30])
    assert run() == [(T0, 2), (T0 + dt.timedelta(minutes=5), 1)]
    land(spark, f"{base}/bus", "b2", [2, 26, 60])
    assert run() == [(T0, 2), (T0 + dt.timedelta(minutes=5), 1), (T0 + dt.timedelta(minutes=25), 1),
                     (T0 + dt.timedelta(minutes=30), 1)]
    assert run() == [(T0, 2), (T0 + dt.timedelta(minutes=5), 1), (T0 + dt.timedelta(minutes=25), 1),
                     (T0 + dt.timedelta(minutes=30), 1)]


def test_events_load_resumes_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="quarry-load-")
    source = MessageFolder(f"{base}/bus/*")
    events = jobs.StreamTarget(f"{base}/events", f"{base}/events_ckpt")
    quarantine = jobs.StreamTarget(f"{base}/q", f"{base}/q_ckpt")

    def run():
        for q in jobs.start_realtime_events_load(spark, source, events, quarantine):
            jobs.run_to_end(q)
        return spark.read.parquet(events.path).count()

    land(spark, f"{base}/bus", "b1", [1, 2, 3])
    assert run() == 3
    land(spark, f"{base}/bus", "b2", [4, 5])
    assert run() == 5
    assert run() == 5


def test_streaming_pipeline_start_stop_resume(spark):
    base = tempfile.mkdtemp(prefix="quarry-sp-")
    land(spark, f"{base}/bus", "b1", [1, 2])
    pipe = StreamingPipeline("clicks", MessageFolder(f"{base}/bus/*").read_stream, f"{base}/ckpt",
                             {"path": f"{base}/out"}, trigger="available-now")
    pipe.transform(lambda df: df.select("messageId", "publishTime"), "project")
    pipe.start(spark).awaitTermination()
    land(spark, f"{base}/bus", "b2", [3])
    pipe.start(spark).awaitTermination()
    pipe.stop()
    assert spark.read.parquet(f"{base}/out").count() == 3
    assert trigger_options("10 seconds") == {"processingTime": "10 seconds"}


def test_user_totals_change_log_across_batches(spark):
    base = tempfile.mkdtemp(prefix="quarry-ut-")
    source = MessageFolder(f"{base}/bus/*")
    log = jobs.ChangeLog(f"{base}/log", ("user_id",))

    def run():
        jobs.run_to_end(jobs.start_user_totals(spark, source, log.path, f"{base}/ckpt"))
        return {r.user_id: r.event_count for r in log.read(spark).collect()}

    land(spark, f"{base}/bus", "b1", [1, 2], user="a")
    assert run() == {"a": 2}
    land(spark, f"{base}/bus", "b2", [3], user="b")
    land(spark, f"{base}/bus", "b3", [4], user="a")
    assert run() == {"a": 3, "b": 1}
    assert run() == {"a": 3, "b": 1}


def test_stream_to_table_and_whole_table_operators_refuse_streams(spark):
    import pytest

    from quarry.operators import clean, features, relational
    from quarry.streaming.streams import write_stream

    base = tempfile.mkdtemp(prefix="quarry-tt-")
    land(spark, f"{base}/bus", "b1", [1, 2, 3])
    stream = MessageFolder(f"{base}/bus/*").read_stream(spark)
    q = write_stream(stream.select("messageId", "publishTime"), f"{base}/ckpt", table="quarry_stream_sink",
                     trigger="available-now")
    q.awaitTermination()
    assert spark.table("quarry_stream_sink").count() == 3
    with pytest.raises(ValueError, match="stream"):
        features.scale_minmax(stream.selectExpr("1.0 AS x"), "x")
    with pytest.raises(ValueError, match="stream"):
        clean.fill_statistic(stream.selectExpr("1.0 AS x"), ["x"], "mean")
    with pytest.raises(ValueError, match="stream"):
        relational.add_window_functions(stream, "messageId", "publishTime", {"r": "rank"})
    with pytest.raises(ValueError):
        write_stream(stream, f"{base}/c2", trigger="processingTime='10 seconds'", path=f"{base}/o")


def test_upsert_sinks_are_idempotent(spark):
    base = tempfile.mkdtemp(prefix="quarry-up-")
    schema = "k string, day string, n long"
    b0 = spark.createDataFrame([("a", "d1", 1), ("b", "d2", 1), (None, "d1", 5), ("c", None, 1)], schema)
    b1 = spark.createDataFrame([("a", "d1", 2), (None, "d1", 6), ("e", None, 3)], schema)
    upsert = jobs.UpsertTable(f"{base}/t", ("k",), partition_by="day")
    log = jobs.ChangeLog(f"{base}/log", ("k",))
    for sink in (upsert, log):
        sink(b0, 0)
        sink(b1, 1)
        sink(b1, 1)  # a replayed batch
    want = [("a", "d1", 2), ("b", "d2", 1), (None, "d1", 6), ("c", None, 1), ("e", None, 3)]
    got_upsert = sorted(map(tuple, spark.read.parquet(upsert.path).select("k", "day", "n").collect()), key=repr)
    got_log = sorted(map(tuple, log.read(spark).select("k", "day", "n").collect()), key=repr)
    assert got_upsert == got_log == sorted(want, key=repr)
    compacted = log.compact(spark, f"{base}/compact")
    assert spark.read.parquet(compacted).count() == 5
