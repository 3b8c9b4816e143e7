"""Sources and sinks: round trips per format, save modes, partition folders, presets."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from quarry.sources import files, warehouse


def sample(spark):
    # Made-up rows: a microsecond timestamp, Unicode text, a NULL.
    rows = [(1, "Zoë  ", dt.datetime(2024, 11, 1, 10, 0, 0, 123456), dt.date(2024, 11, 1), 1.5),
            (2, None, dt.datetime(2024, 11, 2, 0, 0, 0, 1), dt.date(2024, 11, 2), None)]
    return spark.createDataFrame(rows, "id int, name string, ts timestamp, day date, x double")


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "avro"])
def test_round_trip_keeps_values(spark, fmt):
    store = files.FileStore(tempfile.mkdtemp(prefix="quarry-rt-"))
    df = sample(spark)
    opts = {"header": "true"} if fmt == "csv" else {}
    store.write(df, "t", format=fmt, options=opts)
    back = store.read(spark, "t", format=fmt, schema=df.schema if fmt in ("csv", "json") else None, options=opts)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))


def test_save_modes(spark):
    store = files.FileStore(tempfile.mkdtemp(prefix="quarry-modes-"))
    df = sample(spark)
    store.write(df, "t")
    store.write(df, "t", mode="append")
    assert store.read(spark, "t").count() == 4
    store.write(df.limit(1), "t", mode="ignore")
    assert store.read(spark, "t").count() == 4
    with pytest.raises(Exception, match="already exists"):
        store.write(df, "t", mode="error")
    store.write(df, "t")
    assert store.read(spark, "t").count() == 2
    with pytest.raises(ValueError):
        store.write(df, "t", mode="merge")


def test_partitioned_write_and_wildcard_read_keep_folder_columns(spark):
    store = files.FileStore(tempfile.mkdtemp(prefix="quarry-parts-"))
    df = sample(spark)
    store.write(df, "t", partition_by=["day"], cluster_by=["id"])
    back = store.read(spark, "t/day=2024-11-01/*.parquet")
    assert back.count() == 1 and "day" in back.columns


def test_warehouse_partition_overwrite_replaces_only_present_days(spark):
    wh = warehouse.CatalogWarehouse("quarry_wh_test", tempfile.mkdtemp(prefix="quarry-wh-"))
    df = sample(spark)
    wh.write(df, "t", partition_field="day")
    wh.write(df.where("id = 1").selectExpr("10 AS id", "name", "ts", "day", "x"), "t", partition_field="day")
    assert sorted(r.id for r in wh.read_table(spark, "t").collect()) == [2, 10]
    wh.write(df.where("id = 2"), "t", mode="append", partition_field="day")
    assert wh.read_table(spark, "t").count() == 3
    with pytest.raises(RuntimeError):
        wh.write(df, "t", mode="error")
