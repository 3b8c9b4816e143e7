"""Tables cut along several columns: no row is lost, files are alike in size, and filters skip most of them."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from quarry.plans.clustering import SALES_FILTERS, recluster_sales
from quarry.plans.loads import SALES_TABLE_LOAD_SQL
from quarry.sources.tiled import TiledTable
from tests.conftest import data_dir, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_filters_skip_most_files(spark, scale):
    root = data_dir(scale)
    tiled = recluster_sales(spark, root)
    want = duck_rows(root, SALES_TABLE_LOAD_SQL)
    rows = spark.read.parquet(tiled.path)
    assert rows_of(rows) == want
    files = tiled.files(spark).collect()
    assert sum(f.row_count for f in files) == len(want)
    assert len(files) >= min(64, len(want))
    if scale != "odd":
        assert max(f.row_count for f in files) <= 3 * min(f.row_count for f in files)
    for column in SALES_FILTERS:
        counts = Counter(r[column] for r in rows.select(column).collect() if r[column] is not None)
        if max(counts.values()) > len(want) / 4:
            continue
        held = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
        share = sum(lo <= v <= hi for v in counts for lo, hi in held) / len(counts) / len(files)
        assert share <= 0.5, column
        value, count = counts.most_common(1)[0]
        found = tiled.read(spark, column, value)
        assert found.count() == count and len(found.inputFiles()) < len(files)


@pytest.mark.parametrize("rows", [[], [("a", None)], [("a", "b")] * 50, [(None, None)] * 9 + [("x", "é")]])
def test_few_equal_or_missing_values(spark, rows):
    base = tempfile.mkdtemp(prefix="tiled-")
    tiled = TiledTable(f"{base}/rows", f"{base}/files", ("a", "b"))
    df = spark.createDataFrame(rows, "a string, b string")
    tiled.write(df, 8)
    assert rows_of(spark.read.parquet(tiled.path)) == rows_of(df)
    assert tiled.read(spark, "a", "a").count() == sum(a == "a" for a, _ in rows)
