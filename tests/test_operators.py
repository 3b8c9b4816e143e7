"""Edge cases of the generic operators on small tables built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.payload import parse_messages
from quarry.operators import clean, features, incremental, ordered, quality, relational


def col_values(df, name, order="id"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_drop_nulls_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0), (3, None)], "id int, x double")
    assert col_values(clean.drop_nulls(df, ["x"]), "x") == [1.0]


def test_fill_mean_keeps_integer_type_and_leaves_all_null_alone(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, None, None)], "id int, x int, y double")
    out = clean.fill_statistic(df, ["x", "y"], "mean")
    assert out.schema["x"].dataType.simpleString() == "int"
    assert col_values(out, "x") == [1, 2, 1]
    assert col_values(out, "y") == [None, None, None]


def test_fill_median_is_an_observed_value_and_mode_takes_smallest_tie(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, None])], "id int, x long")
    assert col_values(clean.fill_statistic(df, ["x"], "median"), "x")[-1] == 2
    assert col_values(clean.fill_statistic(df, ["x"], "median", exact=True), "x")[-1] == 2
    assert col_values(clean.fill_statistic(df, ["x"], "mode"), "x")[-1] == 1


def test_fill_value_casts_to_column_type(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", 5)], "id int, c string, n long")
    out = clean.fill_value(df, {"c": "UNKNOWN", "n": 0})
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "UNKNOWN", 0), (2, "", 5)]


def test_standardize_names_and_clash(spark):
    df = spark.createDataFrame([(1, 2)], "`Transaction ID` int, `Customer-ID` int")
    assert clean.standardize_names(df).columns == ["transaction_id", "customer_id"]
    with pytest.raises(ValueError):
        clean.standardize_names(spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int"))


def test_trim_strips_spaces_only(spark):
    df = spark.createDataFrame([(" \ta\n ", 1)], "s string, n int")
    assert clean.trim_strings(df).first().s == "\ta\n"


def test_cast_columns_gives_null_for_bad_values(spark):
    df = spark.createDataFrame([("x", 1.7, 3000000000), ("1.7", 1.7, 1)], "s string, d double, l long")
    out = clean.cast_columns(df, {"s": "int", "d": "int", "l": "int"}).collect()
    assert [tuple(r) for r in out] == [(None, 1, None), (None, 1, 1)]


def test_join_suffixes_clashing_right_columns(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    right = spark.createDataFrame([(1, "b"), (None, "m")], "k int, v string")
    out = relational.join(left, right, "k")
    assert out.columns == ["k", "v", "v_right"]
    assert [tuple(r) for r in out.collect()] == [(1, "a", "b")]
    full = relational.join(left, right, "k", how="full")
    assert full.count() == 3
    cond = relational.join(left, right, left["k"] < right["k"], how="left")
    assert cond.columns == ["k", "v", "k_right", "v_right"]


def test_aggregate_names_and_errors(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "g string, x double")
    out = relational.aggregate(df, "g", {"x": ["sum", "mean", "count", "count_distinct"]})
    assert out.columns == ["g", "x_sum", "x_avg", "x_count", "x_count_distinct"]
    with pytest.raises(ValueError):
        relational.aggregate(df, "g", {"x": "median_of_medians"})
    assert relational.aggregate(df, [], {"x": "max"}).first().x_max == 3.0


def test_window_ranks_and_running_count_with_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "id int, v int")
    out = relational.add_window_functions(df, None, "v", {"r": "rank", "d": "dense_rank", "c": "count",
                                                          "prev": "lag"})
    rows = out.orderBy("id").collect()
    assert [r.r for r in rows] == [1, 1, 3]
    assert [r.d for r in rows] == [1, 1, 2]
    assert [r.c for r in rows] == [2, 2, 3]
    assert rows[2].prev == 10


def test_dedup_first_and_last_by_order(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), (None, 1, "n"), (None, 3, "m")],
                               "k string, t int, v string")
    first = {r.k: r.v for r in relational.dedup_ordered(df, ["k"], ["t"], "first").collect()}
    last = {r.k: r.v for r in relational.dedup_ordered(df, ["k"], ["t"], "last").collect()}
    assert first == {"k": "a", None: "n"} and last == {"k": "b", None: "m"}
    with pytest.raises(ValueError):
        relational.dedup_ordered(df, ["k"], ["t"], "middle")


def test_date_features_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    r = features.date_features(df, "d").first()
    assert (r.d_year, r.d_dayofweek, r.d_weekofyear) == (2021, 1, 53)


def test_bins_are_half_open_and_null_outside(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([-1.0, 0.0, 50.0, 100.0, None, float("nan")])],
                               "id int, x double")
    out = features.bin_column(df, "x", [0, 50, 100])
    assert col_values(out, "x_binned") == [None, "bin_0", "bin_1", None, None, None]
    inf = features.bin_column(df, "x", [0, 50, math.inf])
    assert col_values(inf, "x_binned")[3] == "bin_1"


def test_one_hot_given_and_discovered(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "x"), (3, None)], "id int, c string")
    out = features.one_hot(df, "c")
    assert out.columns == ["id", "c", "c_a_b", "c_x"]
    assert [tuple(r)[2:] for r in out.orderBy("id").collect()] == [(1, 0), (0, 1), (0, 0)]
    with pytest.raises(ValueError):
        features.one_hot(df, "c", ["a b", "a_b"])


def test_scalers(spark):
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id int, x double")
    assert col_values(features.scale_minmax(const, "x"), "x_scaled") == [None, None]
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "id int, x double")
    assert col_values(features.scale_standard(df, "x"), "x_scaled") == [-1.0, 0.0, 1.0, None]


def test_bad_payloads_are_quarantined(spark):
    # Made-up bus payloads: truncated JSON, invalid UTF-8, an array, a missing event id.
    rows = [("m1", b'{bad', dt.datetime(2024, 1, 1)), ("m2", b'\xff\xfe', dt.datetime(2024, 1, 1)),
            ("m3", b'[1, 2]', dt.datetime(2024, 1, 1)),
            ("m4", b'{"event_type": "click", "timestamp": "2024-11-01 00:00:00"}', dt.datetime(2024, 1, 1)),
            ("m5", b'{"event_id": "e", "event_type": "click", "timestamp": 1730419200000, "user_id": 7}',
             dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "messageId string, data binary, publishTime timestamp")
    got = {r.messageId: (r.reject_reason, r.event_id, r.user_id, r.event_timestamp)
           for r in parse_messages(df).collect()}
    assert got["m1"][0] == "not_json_object" and got["m1"][1] is None
    assert got["m2"][0] == "invalid_utf8"
    assert got["m3"][0] == "not_json_object"
    assert got["m4"][0] == "missing_event_id"
    assert got["m5"][:3] == (None, "e", "7")
    assert got["m5"][3] == dt.datetime(2024, 11, 1, 0, 0)


def test_rule_report_counts_null_predicates_as_violations(spark):
    df = spark.createDataFrame([("a", 1.0), (" ", float("nan")), (None, None)], "p string, x double")
    rep = {r.rule_name: (r.violations, r.total_rows, r.passed) for r in quality.rule_report(
        df, [quality.not_null("p", blank_is_null=True), quality.not_null("x", nan_is_null=True)]).collect()}
    assert rep == {"p_not_null": (2, 3, False), "x_not_null": (2, 3, False)}


def test_compare_and_diff_count_multiplicity(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    rep = quality.compare_tables(src, tgt).first()
    assert (rep.missing_rows, rep.extra_rows, rep.schema_match, rep.passed) == (1, 1, True, False)
    diff = sorted(tuple(r) for r in quality.row_diff(src, tgt).collect())
    assert diff == [("extra_in_target", 3, "c"), ("missing_in_target", 1, "a")]
    with pytest.raises(quality.QualityGateError):
        quality.validate_copy(src, tgt)


def test_bucketed_rank_equals_plain_window(spark):
    from pyspark.sql import Window
    rows = [("r%d" % (i % 3), float((i * 37) % 50)) for i in range(400)] + [("r0", None)]
    rows += [(None, float(i % 7)) for i in range(30)]  # a NULL group ranks as a group of its own
    df = spark.createDataFrame(rows, "g string, v double")
    for dense in (False, True):
        fn = F.dense_rank() if dense else F.rank()
        want = sorted((tuple(r) for r in df.where("v IS NOT NULL").withColumn(
            "k", fn.over(Window.partitionBy("g").orderBy(F.col("v").desc()))).collect()), key=repr)
        got = sorted((tuple(r) for r in ordered.rank_desc(df, ["g"], "v", "k", dense=dense)
                      .where("v IS NOT NULL").collect()), key=repr)
        assert got == want


def test_sessions_across_bucket_borders(spark):
    base = dt.datetime(2024, 1, 1, 0, 50)
    offsets = [0, 20, 50, 81, 111, 200, 200]  # minutes; gaps of 20, 30, 31, 30, 89, 0
    df = spark.createDataFrame([("u", base + dt.timedelta(minutes=m)) for m in offsets], "user_id string, ts timestamp")
    starts = sorted({r.session_start for r in ordered.session_starts(df, ["user_id"], "ts", 1800,
                                                                     bucket_seconds=3600).collect()})
    assert starts == [base, base + dt.timedelta(minutes=81), base + dt.timedelta(minutes=200)]


def test_totals_of_many_rows_are_made_some_periods_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_CORE", 20 / spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(d, k) for d, n in [("a", 8), ("b", 8), ("c", 30), ("d", 12), (None, 8)] for k in range(n)], "day string, k int")
    calls = []
    incremental.IncrementalTotals(str(tmp_path / "rows"), rows.schema, "day", lambda df: df.groupBy("day").count(),
                                  lambda df: calls.append({r.day: r["count"] for r in df.collect()})).apply(rows, 0)
    assert calls == [{None: 8, "a": 8}, {"b": 8}, {"c": 30}, {"d": 12}]
