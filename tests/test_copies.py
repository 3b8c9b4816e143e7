"""Copies of tables: repaired by key range, and split between stores."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from quarry.operators.quality import QualityGateError
from quarry.operators.ranges import RangedTable, differing_ranges, repair
from quarry.plans import customers, residency
from quarry.sources.files import FileStore
from tests.conftest import assert_same, data_dir, rows_of

SCHEMA = "id string, v long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_copy_repair(spark, scale):
    root = data_dir(scale)
    assert_same(customers.customer_copy_repair(spark, root), root, customers.CUSTOMER_COPY_REPAIR_SQL,
                ["customer_id", "action", "target_rows", "changed_columns"])


def tables(spark, source: list[tuple], target: list[tuple]) -> tuple:
    base = tempfile.mkdtemp(prefix="quarry-ranges-")
    pair = RangedTable(f"{base}/source", "id"), RangedTable(f"{base}/target", "id")
    for table, rows in zip(pair, (source, target)):
        table.write(spark.createDataFrame(rows, SCHEMA))
    return base, *pair


def test_one_changed_row_rewrites_one_range(spark):
    rows = [(f"k{n}", n) for n in range(2000)]
    base, source, target = tables(spark, rows, [*rows[:-1], ("k1999", None)])
    schema = spark.createDataFrame([], SCHEMA).schema
    before = {f: os.stat(f).st_ino for f in glob.glob(f"{base}/target/rows/*/*.parquet")}
    assert len(differing_ranges(spark, source, target)) == 1 and len(before) > 200
    assert rows_of(repair(spark, source, target, schema, f"{base}/changes")) == [("k1999", "replace", 1, ["v"])]
    after = {f: os.stat(f).st_ino for f in glob.glob(f"{base}/target/rows/*/*.parquet")}
    assert len(before.items() - after.items()) == 1
    assert rows_of(target.rows(spark, schema)) == sorted(rows, key=repr)
    assert repair(spark, source, target, schema, f"{base}/again").count() == 0


def test_repair_of_surplus_missing_and_emptied_ranges(spark):
    base, source, target = tables(spark, [("a", 1), ("b", None)], [("b", None), ("b", None), ("gone", 3), ("gone", 4)])
    schema = spark.createDataFrame([], SCHEMA).schema
    assert rows_of(repair(spark, source, target, schema, f"{base}/changes")) == [
        ("a", "insert", 0, []), ("b", "replace", 2, []), ("gone", "delete", 2, [])]
    assert rows_of(target.rows(spark, schema)) == [("a", 1), ("b", None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_residency_split(spark, scale):
    root = data_dir(scale)
    assert_same(residency.customer_residency_split(spark, root), root, residency.CUSTOMER_RESIDENCY_SPLIT_SQL)


def test_split_fails_when_rows_get_lost(spark):
    people = spark.createDataFrame([("c", " de "), ("d", None)], "customer_id string, country string")
    lines = spark.createDataFrame([("t", "c"), ("t", None)], "transaction_id string, customer_id string")
    with pytest.raises(QualityGateError, match="4 rows read, 2 written"):
        residency.split_by_residency(spark, people, lines, {"DE": "eu"}, {"default": FileStore(tempfile.mkdtemp())})
