"""Customer jobs against expected-result SQL, plus brute-force checks where SQL cannot state the result."""

from __future__ import annotations

import pytest

from quarry.plans import customers
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (customers.customer_jdbc_table_read, customers.CUSTOMER_JDBC_TABLE_READ_SQL),
    (customers.customer_jdbc_query_read, customers.CUSTOMER_JDBC_QUERY_READ_SQL),
    (customers.customer_jdbc_write, customers.CUSTOMER_JDBC_WRITE_SQL),
    (customers.customer_migration, customers.CUSTOMER_MIGRATION_SQL),
    (customers.migration_validation, customers.MIGRATION_VALIDATION_SQL),
    (customers.migration_row_diff, customers.MIGRATION_ROW_DIFF_SQL),
    (customers.customer_reconcile, customers.CUSTOMER_RECONCILE_SQL),
    (customers.customer_updates_merge, customers.CUSTOMER_UPDATES_MERGE_SQL),
    (customers.customer_scd2_history, customers.CUSTOMER_SCD2_HISTORY_SQL),
    (customers.customer_fill_defaults, customers.CUSTOMER_FILL_DEFAULTS_SQL),
    (customers.country_fill_mode, customers.COUNTRY_FILL_MODE_SQL),
    (customers.loyalty_points_minmax, customers.LOYALTY_POINTS_MINMAX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def _union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, email, name, day in rows:
        find(cid)
        keys = []
        if email is not None:
            keys.append(("e", email.strip(" ").lower()))
        if name is not None and day is not None:
            keys.append(("n", " ".join(p for p in name.strip(" ").split(" ") if p != "").lower(), day))
        for k in keys:
            if k in by_key:
                union(cid, by_key[k])
            else:
                by_key[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = []
    for members in groups.values():
        if len(members) > 1:
            gid = min(members)
            out += [(m, gid, len(members)) for m in members]
    return sorted(out)


def test_duplicate_groups_match_union_find(spark, sf01):
    rows = duck(sf01).execute("SELECT customer_id, email, full_name, signup_date FROM customer_accounts").fetchall()
    got = rows_of(customers.duplicate_customer_groups(spark, sf01))
    assert got == _union_find_groups(rows)


def test_duplicate_groups_follow_long_chains(spark):
    # Made-up accounts: a chain a-b (email), b-c (name and date), c-d (email, with case and padding).
    import datetime as dt
    day = dt.date(2024, 1, 1)
    rows = [("C1", "x@ex.org", "Ann  Lee", dt.date(2020, 1, 1)),
            ("C2", " X@EX.ORG ", "Bob Roe", day),
            ("C3", "z@ex.org", " bob   roe ", day),
            ("C4", "Z@ex.org", "Cid", None),
            ("C5", None, "Solo", day)]
    df = spark.createDataFrame(rows, "customer_id string, email string, full_name string, signup_date date")
    got = sorted(tuple(r) for r in customers.duplicate_groups(df).collect())
    assert got == [("C1", "C1", 4), ("C2", "C1", 4), ("C3", "C1", 4), ("C4", "C1", 4)]


def test_merge_is_idempotent(spark, sf001):
    from quarry.sources.warehouse import CatalogWarehouse
    from quarry.session import scratch_path, unique_name
    wh = CatalogWarehouse(unique_name("crm_test"), scratch_path(spark, "crm_test"))
    customers.create_merge_target(wh, "customers", customers._accounts(spark, sf001), buckets=16)
    updates = customers.table(spark, sf001, "customer_updates")
    name = customers.merge_into_table(spark, wh, "customers", updates, buckets=16)
    once = rows_of(spark.table(name))
    customers.merge_into_table(spark, wh, "customers", updates, buckets=16)
    assert rows_of(spark.table(name)) == once


def test_merge_rewrites_only_touched_buckets(spark, sf001):
    import os
    from quarry.sources.warehouse import CatalogWarehouse
    from quarry.session import scratch_path, unique_name
    location = scratch_path(spark, "crm_buckets")
    wh = CatalogWarehouse(unique_name("crm_b"), location)
    accounts = customers._accounts(spark, sf001)
    customers.create_merge_target(wh, "customers", accounts, buckets=16)
    one = accounts.limit(1).selectExpr("9999 AS change_id", "customer_id", "'U' AS op",
                                       "TIMESTAMP'2030-01-01 00:00:00' AS changed_at", "full_name", "email",
                                       "country", "segment", "loyalty_points", "is_active")
    bucket = one.select(customers.customer_bucket(16)).first()[0]
    local = location.removeprefix("file:")
    folders = {}
    for root, _, names in os.walk(local):
        for n in names:
            if n.endswith(".parquet"):
                folders.setdefault(os.path.basename(root), set()).add(n)
    before = {k: set(v) for k, v in folders.items()}
    customers.merge_into_table(spark, wh, "customers", one, buckets=16)
    after = {}
    for root, _, names in os.walk(local):
        for n in names:
            if n.endswith(".parquet"):
                after.setdefault(os.path.basename(root), set()).add(n)
    changed = {k for k in after if after[k] != before.get(k)}
    assert len(before) == 16 and changed == {f"customer_bucket={bucket}"}
    assert spark.table(wh.table_name("customers")).count() == accounts.count()
