"""Jobs that report UTC days and hours give the same result in a session with another time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.time import utc_date, utc_hour_label, utc_hour_start
from quarry.plans import events
from tests.conftest import rows_of


@pytest.fixture
def kolkata(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_parts(kolkata):
    df = kolkata.createDataFrame([(1,)], "x int").select(
        F.lit("2024-11-01T23:45:00Z").cast("timestamp").alias("ts"))
    r = df.select(utc_date("ts").alias("d"), utc_hour_label("ts").alias("h"),
                  F.unix_micros(utc_hour_start("ts")).alias("s")).first()
    assert r.d == dt.date(2024, 11, 1) and r.h == "2024-11-01-23"
    assert r.s == int(dt.datetime(2024, 11, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("job", [events.event_funnel_daily, events.late_event_report])
def test_reports_do_not_move_with_session_time_zone(spark, sf001, job):
    utc = rows_of(job(spark, sf001).select(*[F.col(c).cast("string") if c == "hour_start" else F.col(c)
                                             for c in job(spark, sf001).columns if c != "hour_start"]))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = rows_of(job(spark, sf001).select(*[c for c in job(spark, sf001).columns if c != "hour_start"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_partition_helpers_use_utc(kolkata):
    from quarry.sources.warehouse import day_partition, hour_partition
    df = kolkata.createDataFrame([(1,)], "x int").select(F.lit("2024-11-01T23:45:00Z").cast("timestamp").alias("ts"))
    r = hour_partition(day_partition(df, "ts"), "ts").first()
    assert r.partition_day == dt.date(2024, 11, 1) and r.partition_hour == "2024-11-01-23"
