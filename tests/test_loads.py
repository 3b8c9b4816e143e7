"""The flagship load, the detail table, the sales table and the warehouse jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import loads
from tests.conftest import assert_same, duck_rows

CASES = [
    (loads.daily_sales_etl, loads.DAILY_SALES_ETL_SQL),
    (loads.clean_sales_detail, loads.CLEAN_SALES_DETAIL_SQL),
    (loads.sales_table_load, loads.SALES_TABLE_LOAD_SQL),
    (loads.sales_warehouse_table_read, loads.SALES_WAREHOUSE_TABLE_READ_SQL),
    (loads.daily_sales_warehouse_query, loads.DAILY_SALES_WAREHOUSE_QUERY_SQL),
    (loads.daily_sales_warehouse_write, loads.DAILY_SALES_ETL_SQL),
    (loads.sales_quality_gate, loads.SALES_QUALITY_GATE_SQL),
    (loads.landing_partition_scan, loads.LANDING_PARTITION_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_step_audit_counts_each_step(spark, sf001):
    audit = loads.run_step_audit(spark, sf001).orderBy("step_position").collect()
    assert [r.step_name for r in audit] == [
        "read_source", "standardize_names", "trim_strings", "drop_nulls", "drop_repeats",
        "date_features", "bin_amount", "aggregate", "write_target"]
    assert [r.step_kind for r in audit] == [
        "source", "transform", "transform", "quality", "transform", "transform", "transform", "transform", "sink"]
    raw = duck_rows(sf001, "SELECT count(*) FROM raw_transactions")[0][0]
    groups = len(duck_rows(sf001, loads.DAILY_SALES_ETL_SQL))
    kept = duck_rows(sf001, """SELECT count(*) FROM raw_transactions WHERE transaction_id IS NOT NULL
                               AND product_id IS NOT NULL AND customer_id IS NOT NULL""")[0][0]
    rows = [r.rows_out for r in audit]
    assert rows[0] == rows[1] == rows[2] == raw
    assert rows[3] == kept
    assert rows[4] == rows[5] == rows[6] <= kept
    assert rows[7] == rows[8] == groups


def test_rerun_replaces_days(spark, sf001):
    wh = loads._warehouse(spark, "rerun_wh")
    landing = loads.FileStore(sf001)
    loads.daily_sales_pipeline(landing, "raw_transactions*.parquet", wh).run(spark)
    loads.daily_sales_pipeline(landing, "raw_transactions*.parquet", wh).run(spark)
    n = wh.read_table(spark, "daily_sales").count()
    assert n == len(duck_rows(sf001, loads.DAILY_SALES_ETL_SQL))


def test_quality_gate_stops_later_steps(spark, sf001, tmp_path):
    from quarry.operators.quality import QualityGateError
    wh = loads._warehouse(spark, "gate_wh")
    raw = loads.table(spark, sf001, "raw_transactions")
    with pytest.raises(QualityGateError):
        loads.gated_sales_load(spark, raw, wh, str(tmp_path / "q"))
    assert not spark.catalog.tableExists(wh.table_name("sales"))
    clean = raw.where(F.col("transaction_date").isNotNull() & F.col("product_id").isNotNull()
                      & (F.trim("product_id") != "") & F.col("amount").isNotNull() & ~F.isnan("amount")
                      & F.col("quantity").isNotNull())
    name = loads.gated_sales_load(spark, clean, wh, str(tmp_path / "q2"))
    assert spark.table(name).count() > 0
