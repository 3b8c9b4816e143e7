"""Ordered event paths, misspelt emails, frequent terms and the price gate, against brute force."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.spelling import misspelt_pairs, remainder_hashes
from quarry.plans import journeys, misspellings, prices, terms
from tests.conftest import assert_same, data_dir, duck_rows, rows_of

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


# ---------------------------------------------------------------- paths


@SCALES
def test_purchase_journeys(spark, scale):
    root = data_dir(scale)
    assert_same(journeys.purchase_journeys(spark, root), root, journeys.PURCHASE_JOURNEYS_SQL,
                ["purchase_event_id", "user_id", "viewed_at", "carted_at", "purchased_at"])


@pytest.mark.parametrize("steps", ["ab", "abc", "abcd"])
def test_ordered_paths_match_brute_force(spark, steps):
    dice = random.Random(len(steps))
    rows = [(k, dice.choice(["u", "v", None]), dice.choice("abcde"), dice.choice([None, *range(400)])) for k in range(300)]
    events = spark.createDataFrame(rows, "id int, user_id string, event_type string, s int").selectExpr(
        "*", "timestamp_seconds(s) AS event_timestamp")

    def path(user, second):
        times = [second]
        for step in reversed(steps[:-1]):
            times.append(max((s for _, u, t, s in rows if u == user and t == step and s is not None and s < times[-1]), default=None))
            if times[-1] is None:
                return None
        return tuple(reversed(times))

    want = [(k, *found) for k, u, t, s in rows if u and t == steps[-1] and s is not None
            and (found := path(u, s)) and s - found[0] <= 20]
    got = journeys.ordered_paths(events, list(steps), 20).select(
        "id", *[F.unix_seconds(f"step_{k}") for k in range(1, len(steps) + 1)])
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


# ---------------------------------------------------------------- misspellings


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_pairs_match_brute_force(spark):
    # Made-up texts over few letters, so that many are close; some are empty or a single character.
    dice = random.Random(3)
    texts = {"".join(dice.choice("abé😀") for _ in range(dice.randrange(8))) for _ in range(150)} | {"", "a"}
    got = misspelt_pairs(spark.createDataFrame([(t,) for t in [*texts, None, "a"]], "t string"), "t")
    want = {(a, b, edit_distance(a, b)) for a in texts for b in texts if a.encode() < b.encode() and edit_distance(a, b) <= 2}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_remainders_of_close_texts_have_equal_hashes():
    hashes = {t: set(remainder_hashes(np.array([[*map(ord, t)]], np.uint32))[0].tolist()) for t in ("abcdef", "abdf", "axcdyf", "uvwxyz")}
    assert len(hashes["abcdef"]) == 1 + 6 + 15
    assert len(hashes["abcdef"] & hashes["abdf"]) == 1 and len(hashes["abcdef"] & hashes["axcdyf"]) == 1
    assert not hashes["abcdef"] & hashes["uvwxyz"]


def test_remainders_of_texts_are_made_once(spark):
    """Texts that share a remainder are found without joining all remainders with themselves."""
    got = misspelt_pairs(spark.createDataFrame([(t,) for t in ["user1", "user2", "user3", "user2", "", "x", None, None]], "t string"), "t")
    assert got._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(map(tuple, got.collect())) == [("", "x", 1), ("user1", "user2", 1), ("user1", "user3", 1), ("user2", "user3", 1)]


@SCALES
def test_similar_customer_emails(spark, scale):
    root = data_dir(scale)
    got = [r for r in rows_of(misspellings.similar_customer_emails(spark, root)) if (r[0] + r[1]).isascii()]
    want = [r for r in duck_rows(root, misspellings.SIMILAR_CUSTOMER_EMAILS_ASCII_SQL) if (r[0] + r[1]).isascii()]
    assert got == want


# ---------------------------------------------------------------- frequent terms


def assert_frequent(found, exact) -> None:
    """Terms from 0.5% of a day's searches on are listed, those below 0.3% are not, and counts are within 0.1%."""
    exact = {(day, term): (n, total) for day, term, n, total in exact}
    listed = {(day, term): (n, total) for day, term, n, total in found}
    assert listed and len(listed) == len(found)
    for key, (n, total) in exact.items():
        assert key in listed or n < 0.005 * total
    for key, (n, total) in listed.items():
        assert exact[key][1] == total and exact[key][0] >= 0.003 * total and abs(exact[key][0] - n) <= 0.001 * total


@SCALES
def test_frequent_search_terms(spark, scale):
    root = data_dir(scale)
    assert_frequent(rows_of(terms.frequent_search_terms(spark, root)), duck_rows(root, terms.SEARCH_TERMS_EXACT_SQL))


def test_frequent_terms_among_many_rare_ones(spark):
    # 200,000 made-up searches: one in four is for one of 40 terms, all others differ. They come in three loads.
    searches = spark.range(200_000).selectExpr(
        "DATE'2024-01-01' AS day", "id % 3 AS load", "CASE WHEN id % 4 = 0 THEN concat('t', id DIV 4 % 40) ELSE concat('r', id) END AS term")
    daily = terms.DailyTerms(tempfile.mkdtemp(prefix="terms-") + "/daily")
    for load in range(3):
        daily.add(searches.where(F.col("load") == load).drop("load"))
    exact = searches.groupBy("day", "term").count().withColumn("total", F.lit(200_000))
    found = rows_of(daily.frequent(spark))
    assert len(found) == 40
    assert_frequent(found, rows_of(exact))
    assert daily.read(spark).select(F.max(F.length("terms.sketch"))).first()[0] < 1 << 20


# ---------------------------------------------------------------- price gate


@SCALES
def test_price_drift_gate(spark, scale):
    root = data_dir(scale)
    got = {r.load_date: r for r in prices.price_drift_gate(spark, root).collect()}
    exact = duck_rows(root, prices.PRICE_DRIFT_EXACT_SQL)
    assert len(got) == len(exact) > 1
    for day, n, distance, limit in exact:
        r = got[day]
        assert r.prices == n and (r.distance is None) == (distance is None)
        if distance is None:
            assert r.passed and r.limit is None
        else:
            assert abs(r.distance - distance) <= 0.01 and abs(r.limit - limit) < 1e-6
            assert r.passed == (distance <= limit) or abs(distance - limit) <= 0.01


def test_shifted_prices_stop_their_load(spark):
    # Made-up loads of 5,000 lines; the third sells everything at a higher price, the fourth has no prices at all.
    base = tempfile.mkdtemp(prefix="gate-")
    gate = prices.PriceGate(f"{base}/summaries", f"{base}/lines")
    for day, factor in enumerate(["1", "1", "1.5", "NULL", "1.5"], 1):
        gate.load(spark.range(5000).selectExpr(
            "id", f"(10 + id * 7919 % 1000 / 100D) * {factor} AS amount", "1L AS quantity", f"TIMESTAMP'2024-01-0{day} 12:00:00' AS ingested_at"))
    report = {r.load_date.day: r.passed for r in gate.report(spark).collect()}
    assert report == {1: True, 2: True, 3: False, 5: True}
    kept = spark.read.parquet(gate.lines_path).groupBy("load_date").count()
    assert rows_of(kept) == [(dt.date(2024, 1, d), 5000) for d in (1, 2, 4, 5)]
