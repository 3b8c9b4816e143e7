"""Ingestion of unusual input: late first deliveries, odd payloads, long CSV fields, emptied buckets, nothing at all."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.functions.csvline import split_fields, well_formed
from quarry.functions.payload import parse_messages
from quarry.plans import customers, events, loads
from quarry.session import scratch_path, unique_name
from quarry.sources.bus import MESSAGE_SCHEMA, MessageFolder
from quarry.sources.files import FileStore
from quarry.sources.warehouse import CatalogWarehouse
from quarry.streaming import jobs
from tests.test_streaming_restart import land


def test_late_first_deliveries_are_kept(spark):
    base = tempfile.mkdtemp(prefix="quarry-late-")
    source = MessageFolder(f"{base}/bus/*")
    target, quarantine = jobs.StreamTarget(f"{base}/out", f"{base}/ckpt"), jobs.StreamTarget(f"{base}/q", f"{base}/q_ckpt")
    for name, minutes in (("b1", [600, 601]), ("b2", [1, 2]), ("b3", [3, 700])):
        land(spark, f"{base}/bus", name, minutes)
        for q in jobs.start_realtime_events_load(spark, source, target, quarantine):
            jobs.run_to_end(q)
    assert spark.read.parquet(target.path).select("event_id").distinct().count() == spark.read.parquet(target.path).count() == 6


# Made-up payloads; "" stands for accepted.
GOOD = '{"event_id":"a","event_type":"x","timestamp":%s}'
PAYLOADS = {
    GOOD % "1730000000000": "", GOOD % '"2024-11-01 00:00:00"': "", GOOD % '"1730000000000"': "bad_timestamp",
    GOOD % "99999999999999999": "bad_timestamp", GOOD % "1730000000000" + " garbage": "not_json_object",
    GOOD % "1730000000000" + '{"a":1}': "not_json_object", "{'event_id':'a'}": "not_json_object",
    '{"event_id":NaN}': "not_json_object", "[]": "not_json_object", "": "not_json_object", "7": "not_json_object"}


def test_payloads_are_parsed_strictly(spark):
    df = parse_messages(spark.createDataFrame([(bytearray(p.encode()),) for p in PAYLOADS], "data binary"))
    assert {r.payload: r.reject_reason or "" for r in df.collect()} == PAYLOADS


def test_every_landed_line_gives_one_row(spark):
    lines = ['{"event_id": "a",\n "properties": {"b": 1}}', "[]", '[{"event_id":"b"},{"event_id":"c"}]', "", '{"event_id":"d"} garbage']
    messages = spark.createDataFrame([(str(k), bytearray(x.encode()), None) for k, x in enumerate(lines)], MESSAGE_SCHEMA)
    store = FileStore(scratch_path(spark, "lines"))
    events.land_payloads(messages, store, "p")
    rows = events.scan_payloads(spark, store, "p").collect()
    assert sorted(r.raw_record for r in rows if r.raw_record is not None) == sorted(lines[1:])
    assert [(r.event_id, r.properties) for r in rows if r.raw_record is None] == [("a", '{"b":1}')]


def test_long_quoted_fields(spark):
    line = 'a,"' + 'x,""' * 250_000 + '",b'
    row = spark.createDataFrame([(line,)], "line string").select(well_formed(F.col("line")).alias("ok"), split_fields(F.col("line")).alias("f")).first()
    assert row.ok and row.f == ["a", 'x,"' * 250_000, "b"]


def test_deleting_a_whole_bucket(spark, sf001):
    accounts = spark.read.parquet(f"{sf001}/customer_accounts.parquet").limit(3)
    warehouse = CatalogWarehouse(unique_name("crm"), scratch_path(spark, "crm"))
    customers.create_merge_target(warehouse, "customers", accounts, 64)
    gone = accounts.orderBy("customer_id").first().customer_id
    feed = spark.read.parquet(f"{sf001}/customer_updates.parquet")
    delete = feed.where("op = 'D'").limit(1).withColumn("customer_id", F.lit(gone))
    for _ in range(2):
        name = customers.merge_into_table(spark, warehouse, "customers", delete, 64)
        left = {r.customer_id for r in spark.table(name).collect()}
        assert len(left) == 2 and gone not in left


def test_gate_loads_only_clean_lines(spark, sf001, monkeypatch):
    loaded = []
    monkeypatch.setattr(loads, "load_sales_table", lambda spark, lines, *_: loaded.append(lines))
    assert loads.sales_quality_gate(spark, sf001).where("not passed").count() > 0 and not loaded
    monkeypatch.setattr(loads, "sales_rules", lambda: [loads.not_null("transaction_id")])
    assert loads.sales_quality_gate(spark, sf001).where("not passed").count() == 0 and len(loaded) == 1


@pytest.mark.parametrize("job", [loads.landing_partition_scan, jobs.realtime_events_load], ids=lambda j: j.__name__)
def test_nothing_landed_gives_an_empty_table(spark, sf001, job, tmp_path):
    for name in ("raw_transactions", "bus_messages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).columns == job(spark, sf001).columns
    assert job(spark, str(tmp_path)).count() == 0
