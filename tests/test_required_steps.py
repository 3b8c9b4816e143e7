"""Steps the jobs must take besides their result: quarantines, layouts, bucketed windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarry.functions.payload import parse_messages
from quarry.plans import events, loads, sales, stores
from quarry.session import scratch_path
from quarry.sources.files import FileStore
from quarry.sources.warehouse import CatalogWarehouse
from quarry.streaming import jobs
from tests.conftest import duck_rows


def test_sales_quarantine_names_the_missing_column(spark, sf01):
    wh = CatalogWarehouse("quarry_q_test", scratch_path(spark, "q_wh"))
    qpath = scratch_path(spark, "q")
    raw = loads.table(spark, sf01, "raw_transactions")
    name = loads.load_sales_table(spark, raw, wh, qpath)
    quarantined = spark.read.parquet(qpath)
    total = sales.current_lines(raw).count()
    assert spark.table(name).count() + quarantined.count() == total
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {f"missing {c}" for c in ("transaction_id", "transaction_date", "product_id", "amount",
                                                 "quantity")}
    assert "missing amount" in reasons
    files = [p for p in spark.table(name).inputFiles()]
    assert all(re.search(r"transaction_date=\d{4}-\d{2}-\d{2}|__HIVE_DEFAULT_PARTITION__", p) for p in files)


def test_store_quarantine_keeps_file_line_text_and_reason(spark, sf01):
    store = FileStore(scratch_path(spark, "store_q"))
    stores.ingest_store_csv(loads.table(spark, sf01, "store_csv_lines"), store, "rows", "quarantine")
    bad = store.read(spark, "quarantine")
    assert bad.columns == ["source_file", "line_number", "text", "reason"]
    data_lines = duck_rows(sf01, r"""SELECT count(*) FROM store_csv_lines
                                     WHERE line_number > 1 AND regexp_replace(line, '\r$', '') <> ''""")[0][0]
    assert bad.count() + store.read(spark, "rows").count() == data_lines
    assert bad.where(F.col("reason").isNull() | F.col("text").isNull()).count() == 0


def _target(spark, name):
    base = scratch_path(spark, name)
    return jobs.StreamTarget(f"{base}/data", f"{base}/checkpoint")


def test_bus_quarantine_and_hour_partitions(spark, sf01):
    events_t, quarantine = _target(spark, "events"), _target(spark, "events_quarantine")
    for q in jobs.start_realtime_events_load(spark, jobs.bus_source(sf01), events_t, quarantine):
        jobs.run_to_end(q)
    bus = loads.table(spark, sf01, "bus_messages").dropDuplicates(["messageId"])
    rejected = parse_messages(bus).where(F.col("reject_reason").isNotNull()).count()
    q = spark.read.parquet(quarantine.path)
    assert q.count() == rejected and {"messageId", "reason"} <= set(q.columns)
    assert spark.read.parquet(events_t.path).count() + rejected == bus.count()
    hours = [r.event_hour for r in spark.read.parquet(events_t.path).select("event_hour").distinct().collect()]
    assert all(re.fullmatch(r"\d{4}-\d{2}-\d{2}-\d{2}", str(h)) for h in hours)


def test_hot_key_windows_partition_by_key_and_bucket(spark, sf001):
    for df in (events.next_user_event(spark, sf001), events.user_running_event_count(spark, sf001),
               sales.customer_order_sequence(spark, sf001)):
        text = df._jdf.queryExecution().executedPlan().toString()
        windows = [line for line in text.splitlines() if "Window [" in line]
        assert windows and any("__quarry_bucket" in line.split("], [", 1)[-1] for line in windows)


def test_sales_table_files_are_sorted_by_cluster_keys(spark, sf001):
    wh = CatalogWarehouse("quarry_cluster_test", scratch_path(spark, "cluster_wh"))
    name = loads.load_sales_table(spark, loads.table(spark, sf001, "raw_transactions"), wh,
                                  scratch_path(spark, "cluster_q"))
    files = spark.table(name).inputFiles()
    assert files
    for path in files[:20]:
        keys = [(r.product_id, r.region or "") for r in spark.read.parquet(path).select("product_id", "region")
                .collect()]
        assert keys == sorted(keys), path
