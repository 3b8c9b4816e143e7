"""Jobs whose result is not fixed row for row: checked by property against brute force."""

from __future__ import annotations

import os

import pytest

from quarry.plans import customers, loads, sales
from tests.conftest import assert_same, duck, duck_rows, rows_of
from tests.test_customers import _union_find_groups


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_line_dedup_any_keeps_one_real_row_per_key(spark, sf01, where):
    root = sf01 if where == "sf01" else odd_dir()
    got = rows_of(sales.line_dedup_any(spark, root))
    raw = set(duck_rows(root, "SELECT transaction_id, line_no, amount, quantity, ingested_at FROM raw_transactions"))
    keys = duck_rows(root, "SELECT DISTINCT transaction_id, line_no FROM raw_transactions")
    assert len(got) == len(keys)
    assert {(r[0], r[1]) for r in got} == set(keys)
    assert all(r in raw for r in got)


def _rank_ok(value, values, q):
    n = len(values)
    lo = sum(1 for v in values if v < value)
    hi = sum(1 for v in values if v <= value)
    return value in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_quantity_median_is_observed_within_rank_error(spark, sf01):
    from quarry.plans.common import CURRENT_LINES_SQL
    got = {(r.transaction_id, r.line_no): r.quantity for r in sales.quantity_fill_median(spark, sf01).collect()}
    cur = duck_rows(sf01, f"WITH {CURRENT_LINES_SQL} SELECT transaction_id, line_no, quantity FROM cur")
    present = sorted(q for _, _, q in cur if q is not None)
    fills = {got[(t, n)] for t, n, q in cur if q is None}
    assert len(fills) == 1
    assert _rank_ok(fills.pop(), present, 0.5)
    assert all(got[(t, n)] == q for t, n, q in cur if q is not None)


def test_amount_quantiles_within_rank_error(spark, sf01):
    from quarry.plans.common import CURRENT_LINES_SQL
    rows = duck_rows(sf01, f"""WITH {CURRENT_LINES_SQL}
        SELECT p.category, c.amount FROM cur c LEFT JOIN product_catalog p ON p.product_id = trim(c.product_id, ' ')
        WHERE c.amount IS NOT NULL AND NOT isnan(c.amount)""")
    groups: dict = {}
    for cat, amt in rows:
        groups.setdefault(cat, []).append(amt)
    out = sales.amount_quantiles_approx(spark, sf01).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[r.category])
        assert r.lines == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, values, q)


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_profile_matches_sql(spark, sf01, where):
    root = sf01 if where == "sf01" else odd_dir()
    assert_same(sales.raw_transactions_profile(spark, root), root, sales.RAW_TRANSACTIONS_PROFILE_SQL)


def test_duplicate_groups_on_odd_rows(spark):
    root = odd_dir()
    rows = duck(root).execute("SELECT customer_id, email, full_name, signup_date FROM customer_accounts").fetchall()
    assert rows_of(customers.duplicate_customer_groups(spark, root)) == _union_find_groups(rows)


def test_custom_step_is_named_and_audited(spark, sf001):
    audit = loads.custom_step(spark, sf001).orderBy("step_position").collect()
    assert [(r.step_name, r.step_kind) for r in audit] == [("current_lines", "source"),
                                                          ("flag_high_value", "transform")]
    assert audit[0].rows_out == audit[1].rows_out > 0


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_landing_monitors_match_sql(spark, sf01, where):
    root = sf01 if where == "sf01" else odd_dir()
    assert_same(sales.sales_ingest_lag(spark, root), root, sales.SALES_INGEST_LAG_SQL)
    assert_same(customers.customer_change_activity(spark, root), root, customers.CUSTOMER_CHANGE_ACTIVITY_SQL)
    assert_same(sales.price_deviation_by_product(spark, root), root, sales.PRICE_DEVIATION_BY_PRODUCT_SQL)


def test_cleaning_is_idempotent(spark, sf001):
    from quarry.operators import clean
    raw = clean.standardize_names(loads.table(spark, sf001, "raw_transactions"))
    once = clean.drop_nulls(clean.trim_strings(raw), loads.IDENTIFIERS)
    twice = clean.drop_nulls(clean.trim_strings(clean.standardize_names(once)), loads.IDENTIFIERS)
    assert rows_of(once) == rows_of(twice)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from quarry.plans.common import current_lines
    raw = loads.table(spark, sf001, "raw_transactions")
    a = loads.aggregate_daily(loads.drop_repeats(raw.where("customer_id IS NOT NULL")))
    b = loads.aggregate_daily(loads.drop_repeats(raw.repartition(7, "region").where("customer_id IS NOT NULL")))
    assert rows_of(a) == rows_of(b)
    assert rows_of(current_lines(raw)) == rows_of(current_lines(raw.repartition(5)))
