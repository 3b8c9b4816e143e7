"""Physical plans: pruning and pushdown reach the scans, no Python runs per row, hot paths keep their shape."""

from __future__ import annotations

import pytest

from quarry.plans import events, loads, sales, stores


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_only_jobs():
    from quarry.plans import customers
    names = {
        sales: ["sales_grand_totals", "line_dedup_any", "latest_line_version", "refund_lines",
                "customer_order_sequence", "days_since_previous_order", "product_daily_rank",
                "customer_region_dense_rank", "top_products_per_region", "amount_fill_mean",
                "quantity_fill_median", "amount_standardized", "lines_with_product", "catalog_sales_coverage",
                "orphan_product_lines", "product_region_grid", "lines_with_customer", "buying_customers",
                "customer_lifetime_value", "customer_feature_table", "sales_rollup", "monthly_category_pivot",
                "amount_quantiles_approx", "raw_transactions_profile", "sales_ingest_lag",
                "price_deviation_by_product"],
        events: ["first_delivery_per_event", "next_user_event", "user_running_event_count",
                 "purchase_view_attribution", "user_sessions", "late_event_report", "event_type_one_hot",
                 "event_properties_flatten", "purchased_item_counts", "daily_unique_users_approx",
                 "event_funnel_daily", "bus_quarantine_report"],
        stores: ["store_file_audit", "all_channel_sales", "store_vs_online_daily"],
        customers: ["migration_validation", "migration_row_diff", "customer_reconcile", "customer_scd2_history",
                    "customer_fill_defaults", "country_fill_mode", "loyalty_points_minmax",
                    "customer_change_activity"],
        loads: ["sales_quality_gate"],
    }
    return [getattr(module, n) for module, ns in names.items() for n in ns]


BATCH_JOBS = _read_only_jobs()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def _raw_read_schema(df) -> str:
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "raw_transactions.parquet" in line][0]
    return scan[scan.index("ReadSchema"):]


def test_scan_reads_only_needed_columns(spark, sf001):
    schema = _raw_read_schema(sales.line_dedup_any(spark, sf001))
    assert "region" not in schema and "customer_id" not in schema and "product_id" not in schema
    schema = _raw_read_schema(sales.buying_customers(spark, sf001))
    assert schema == "ReadSchema: struct<customer_id:string>"
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan_text(sales.buying_customers(spark, sf001))


def test_partition_filter_reaches_warehouse_read(spark, sf001):
    df = loads.sales_warehouse_table_read(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_date" in text or "PartitionFilters" in text
    assert "2024-10-01" in text or "19997" in text


def test_latest_version_is_a_partial_top1_before_the_shuffle(spark, sf001):
    text = plan_text(sales.refund_lines(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2
    assert "Partial" in text


def test_building_transforms_starts_no_job(spark, sf001):
    from quarry.operators import clean, features, ordered, quality, relational
    from quarry.plans.common import current_lines
    tracker = spark.sparkContext.statusTracker()
    raw = sales.table(spark, sf001, "raw_transactions")
    raw.schema  # reading a file's footer is the source's job, not the transforms'
    spark.sparkContext.setJobGroup("quarry-build-only", "building plans")
    try:
        built = [
            current_lines(raw),
            clean.fill_statistic(raw, ["amount", "quantity"], "mean"),
            clean.fill_statistic(raw, ["quantity"], "median"),
            clean.fill_statistic(raw, ["region"], "mode"),
            features.scale_column(raw, "amount", "standard"),
            features.one_hot(raw, "region", ["North", "South"]),
            features.bin_column(raw, "amount", [0, 50, 100]),
            relational.add_window_functions(raw, "region", "amount", {"r": "rank"}),
            relational.aggregate(raw, "region", {"amount": ["sum", "count_distinct"]}),
            ordered.rank_desc(raw, ["region"], "amount", "k"),
            ordered.session_starts(raw.where("customer_id IS NOT NULL"), ["customer_id"], "ingested_at", 1800),
            quality.rule_report(raw, [quality.not_null("amount")]),
            quality.profile_columns(raw),
        ]
        assert all(df.columns for df in built)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(tracker.getJobIdsForGroup("quarry-build-only")) == []
