"""Pipelines: order of steps, several sinks, failures naming their step, SQL steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import QualityGateError, not_null
from quarry.operators.relational import sql_transform
from quarry.plans.pipeline import Pipeline, StepError


def small(spark):
    return spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")


def test_several_sinks_see_each_step_and_counts(spark):
    seen = []
    run = (Pipeline("p")
           .source(small)
           .sink(lambda df: seen.append(df.count()), "raw_count")
           .transform(lambda df: df.where(F.col("v").isNotNull()), "keep_values")
           .sink(lambda df: seen.append(df.count()), "kept_count")
           .run(spark))
    assert seen == [3, 2]
    assert [(r[1], r[2], r[3]) for r in run.audit_rows] == [
        ("source_1", "source", 3), ("raw_count", "sink", 3), ("keep_values", "transform", 2),
        ("kept_count", "sink", 2)]


def test_failed_step_is_named(spark):
    pipe = Pipeline("p").source(small).transform(lambda df: df.select("missing"), "broken")
    with pytest.raises(StepError, match="broken"):
        pipe.run(spark)


def test_quality_rules_stop_the_run(spark):
    written = []
    pipe = (Pipeline("p").source(small).quality([not_null("v")], "values_present")
            .sink(lambda df: written.append(1), "write"))
    with pytest.raises(QualityGateError):
        pipe.run(spark)
    assert written == []


def test_one_source_only(spark):
    with pytest.raises(ValueError):
        Pipeline("p").source(small).source(small)


def test_sql_step_leaves_no_view(spark):
    # JSON braces in the SQL text must reach Spark unchanged.
    query = """SELECT id, get_json_object('{"k": 1}', '$.k') AS k FROM events"""
    out = sql_transform(small(spark), query, view_name="events")
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "1"), (2, "1"), (3, "1")]
    assert not spark.catalog.tableExists("events")


def test_boolean_quality_check_and_file_migration(spark, tmp_path):
    from quarry.operators.quality import QualityGateError
    from quarry.plans.pipeline import migrate
    from quarry.sources.files import FileStore

    ok = Pipeline("p").source(small).quality(lambda df: df.count() == 3, "three_rows").run(spark)
    assert ok.output.count() == 3
    with pytest.raises(QualityGateError, match="not_empty_values"):
        Pipeline("p").source(small).quality(lambda df: df.where("v IS NULL").count() == 0, "not_empty_values") \
            .run(spark)
    store = FileStore(str(tmp_path))
    copy = migrate(small(spark), lambda df: store.write(df, "copy", format="avro"),
                   lambda: store.read(spark, "copy", format="avro"))
    assert copy.count() == 3
    with pytest.raises(QualityGateError):
        migrate(small(spark), lambda df: store.write(df.limit(2), "bad"), lambda: store.read(spark, "bad"))
