"""Jobs that follow customers over time: as-of versions, carts, answered searches, rolling activity."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest

from quarry.operators.ordered import as_of_join
from quarry.plans import activity, versions
from quarry.sources.bus import MESSAGE_SCHEMA, MessageFolder
from quarry.streaming import carts, jobs, outcomes
from tests.conftest import assert_same, data_dir, duck_rows, rows_of

T0 = dt.datetime(2024, 1, 1)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def land(spark, folder: str, name: str, events: list[tuple], published: float) -> None:
    """Made-up bus messages from (minute, type, properties) of one user, all published at the same minute."""
    rows = [(f"{name}-{k}", json.dumps({"event_id": f"{name}-{k}", "user_id": "u", "event_type": kind, "properties": more,
                                        "timestamp": at(m).strftime("%Y-%m-%dT%H:%M:%SZ")}).encode(), at(published))
            for k, (m, kind, more) in enumerate(events)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


# ---------------------------------------------------------------- as of


@pytest.mark.parametrize("slot", [1, 50, 10_000])
def test_as_of_join_matches_brute_force(spark, slot):
    dice = random.Random(slot)
    left = [(dice.choice(["a", "b", None]), dice.choice([None, *range(300)]), k) for k in range(200)]
    right = [(dice.choice(["a", "b", "c", None]), dice.choice([None, *range(300)]), k) for k in range(40)]

    def frame(rows, value):
        df = spark.createDataFrame(rows, f"k string, s long, {value} long")
        return df.selectExpr("k", "timestamp_seconds(s) AS t", value)

    got = as_of_join(frame(left, "id"), frame(right, "v"), "k", "t", "t", ["v"], slot).select("id", "v")
    want = [(i, max(((s, v) for k2, s, v in right if k is not None and k2 == k and None not in (s, t) and s <= t),
                    default=(0, None))[1]) for k, t, i in left]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_customer_as_of_load(spark, scale):
    root = data_dir(scale)
    assert_same(versions.sales_customer_as_of_load(spark, root), root, versions.SALES_CUSTOMER_AS_OF_LOAD_SQL,
                ["transaction_id", "line_no", "transaction_date", "customer_id", "amount", "ingested_at",
                 "version", "segment", "country", "loyalty_points"])


def test_sides_of_the_as_of_join_are_worked_out_once(spark, tmp_path):
    """The joined table reads stored lines and versions, and no source table again; odd keys keep their lines."""
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    put("raw_transactions", [("t1", 1, T0.date(), "p", "c", 1.0, 1, "r", at(5)), ("t1", 1, None, "p", "c", float("nan"), 1, "r", at(20)),
                             ("t1", 1, None, "p", None, 3.0, 1, "r", at(20)), ("t2", 1, None, "p", None, 4.0, 1, "r", at(20)),
                             ("t3", 1, None, "p", "", 5.0, 1, "r", at(20)), ("t4", 1, None, "p", "c", None, 1, "r", at(40))],
        jobs.RAW_LINE_SCHEMA)
    put("customer_accounts", [("c", "C", None, "DE", "basic", T0.date(), 7, True, at(10))],
        "customer_id string, full_name string, email string, country string, segment string, signup_date date, "
        "loyalty_points long, is_active boolean, updated_at timestamp")
    put("customer_updates", [(1, "U", "c", "C", None, None, "gold", 8, True, at(30))] * 2,
        "change_id long, op string, customer_id string, full_name string, email string, country string, segment string, "
        "loyalty_points long, is_active boolean, changed_at timestamp")
    got = versions.sales_customer_as_of_load(spark, str(tmp_path))
    assert not [f for f in got.inputFiles() if str(tmp_path) in f]
    assert rows_of(got.select("transaction_id", "customer_id", "amount", "version", "segment", "country")) == [
        ("t1", "c", 3.0, 1, "basic", "DE"), ("t2", None, 4.0, None, None, None), ("t3", "", 5.0, None, None, None),
        ("t4", "c", None, 2, "gold", None)]


# ---------------------------------------------------------------- carts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_abandoned_carts(spark, scale):
    root = data_dir(scale)
    assert_same(carts.abandoned_carts(spark, root), root, carts.ABANDONED_CARTS_SQL,
                ["user_id", "session_start", "session_end", "left_at", "pages"])


def test_carts_time_out_and_late_events_correct_them(spark):
    base = tempfile.mkdtemp(prefix="quarry-carts-")
    land(spark, f"{base}/bus", "b0", [(0, "add_to_cart", {"page": "/a"}), (100, "add_to_cart", {"page": 5})], 0)

    def table():
        pipeline = carts.cart_pipeline(MessageFolder(f"{base}/bus/*"), f"{base}/out", f"{base}/state", "available-now")
        jobs.run_to_end(pipeline.start(carts.cart_session(spark)))
        return sorted((r.session_start, r.session_end, r.pages, r.is_closed) for r in carts.carts_left(spark, f"{base}/out").collect())

    first, second = (at(0), at(30), ["/a"]), (at(100), at(130), [])
    assert table() == [(*first, False), (*second, False)]
    land(spark, f"{base}/bus", "b1", [(55, "login", None)], 60)  # the bus moves on, the first session times out
    assert table() == [(*first, True), (*second, False)]
    land(spark, f"{base}/bus", "b2", [(28, "click", None)], 70)  # late: joins the first session with the login
    assert table() == [(at(0), at(85), ["/a"], False), (*second, False)]
    land(spark, f"{base}/bus", "b3", [(80, "purchase", None)], 200)  # joins all, and clears what came before it
    assert [r[:3] for r in table()] == [(at(0), at(130), [])]
    land(spark, f"{base}/bus", "b4", [(101, "purchase", None)], 201)
    assert table() == []


# ---------------------------------------------------------------- searches


def test_search_outcomes_keep_to_the_allowed_error(spark, sf01):
    got, want = rows_of(outcomes.search_outcomes(spark, sf01)), duck_rows(sf01, _ordered(outcomes.SEARCH_OUTCOMES_SQL))
    assert len({r[:4] for r in got}) == len(got)
    assert {r[:4] for r in got} <= {r[:4] for r in want}
    assert len(set(got) & set(want)) > 0.93 * len(want)


def _ordered(sql: str) -> str:
    return f"SELECT search_event_id, user_id, term, searched_at, clicked_at FROM ({sql})"


def test_search_outcomes_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="quarry-outcomes-")
    target = jobs.StreamTarget(f"{base}/out", f"{base}/state")

    def table():
        jobs.run_to_end(outcomes.start_search_outcomes(spark, MessageFolder(f"{base}/bus/*"), target))
        return sorted((r.searched_at, r.clicked_at) for r in jobs.written(spark, target.path, outcomes.OUTCOME_SCHEMA).collect())

    land(spark, f"{base}/bus", "b0", [(0, "search", {"query": "Mill"}), (0, "click", None), (1, "search", {"query": " "})], 1)
    table()
    land(spark, f"{base}/bus", "b1", [(9, "click", None), (10, "click", None), (12, "search", {"query": "x"}), (23, "click", None)], 23)
    table()
    land(spark, f"{base}/bus", "b2", [(90, "login", None), (95, "click", None)], 95)
    assert table() == [(at(0), at(9)), (at(12), None)]
    assert table() == [(at(0), at(9)), (at(12), None)]


# ---------------------------------------------------------------- activity


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_customers_within_five_percent(spark, scale):
    root = data_dir(scale)
    got = {r[0]: r[1:] for r in rows_of(activity.active_customers_rolling(spark, root))}
    want = {r[0]: r[1:] for r in duck_rows(root, activity.ACTIVE_CUSTOMERS_EXACT_SQL)}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for day in want for a, b in zip(got[day], want[day]))


def test_loads_in_any_order_give_the_same_activity(spark):
    day = dt.date(2024, 5, 1)
    loads = [[(day, "a", 1), (day + dt.timedelta(7), "b", 1)], [(day, "a", 1), (day, "c", 2), (day, "d", -1), (None, "e", 1), (day, "", 1)], []]
    tables = []
    for order in (loads, loads[::-1], [*loads, loads[0]]):
        kept = activity.DailyCustomers(f"{tempfile.mkdtemp(prefix='quarry-activity-')}/days")
        for rows in order:
            kept.add(spark.createDataFrame(rows, "transaction_date date, customer_id string, quantity long"))
        tables.append(rows_of(kept.active(spark)))
    assert tables[0] == tables[1] == tables[2] == [(day, 2, 2, 2), (day + dt.timedelta(7), 1, 1, 3)]
