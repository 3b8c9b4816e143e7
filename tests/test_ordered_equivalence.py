"""The bucketed order operators equal plain single-window results, including for a hot key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import ordered


def events(spark, seed: int):
    # Made-up events: key "hot" holds about a third of the rows; times collide on purpose; one NULL key.
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.34 else (None if rng.random() < 0.05 else f"k{rng.randrange(12)}")
        minutes = rng.choice([rng.randrange(0, 3000), rng.randrange(0, 3000) // 45 * 45])
        rows.append((key, f"e{i:04d}", base + dt.timedelta(minutes=minutes), rng.choice("ab")))
    return spark.createDataFrame(rows, "k string, id string, ts timestamp, t string")


@pytest.mark.parametrize("seed", [1, 2])
def test_running_count_and_neighbours_equal_plain_windows(spark, seed):
    df = events(spark, seed)
    bucket = ordered.time_bucket("ts", 3600)
    got = ordered.running_count(df, ["k", "t"], ["ts"], bucket, "n", ties_share=True)
    want = df.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k", "t").orderBy("ts")))
    assert sorted(map(tuple, got.select("id", "n").collect())) == sorted(map(tuple, want.select("id", "n").collect()))

    pos = ordered.running_count(df, ["k"], ["ts", "id"], bucket, "n", ties_share=False)
    want_pos = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("ts", "id")))
    assert sorted(map(tuple, pos.select("id", "n").collect())) == \
        sorted(map(tuple, want_pos.select("id", F.col("n").cast("long")).collect()))

    for direction, fn in (("next", F.lead), ("previous", F.lag)):
        got_n = ordered.neighbour(df, ["k"], ["ts", "id"], bucket, ["id", "ts"], "x_", direction)
        w = Window.partitionBy("k").orderBy("ts", "id")
        want_n = df.withColumn("x_id", fn("id").over(w)).withColumn("x_ts", fn("ts").over(w))
        assert sorted(map(tuple, got_n.select("id", "x_id", "x_ts").collect())) == \
            sorted(map(tuple, want_n.select("id", "x_id", "x_ts").collect()))


@pytest.mark.parametrize("seed", [3, 4])
def test_session_starts_equal_gap_rule(spark, seed):
    df = events(spark, seed).where(F.col("k").isNotNull())
    got = {r.id: r.session_start for r in ordered.session_starts(df, ["k"], "ts", 1800, bucket_seconds=3600).collect()}
    per_key: dict = {}
    for r in df.collect():
        per_key.setdefault(r.k, []).append((r.ts, r.id))
    for rows in per_key.values():
        rows.sort()
        start, prev = None, None
        for ts, eid in rows:
            if prev is None or (ts - prev).total_seconds() > 1800:
                start = ts
            prev = ts
            assert got[eid] == start
