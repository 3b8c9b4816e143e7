"""Every job on empty tables: no failure, and one-row reports still give one row."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from quarry.plans import customers, events, exchange, history, loads, people, sales, shopping, store_files, stores
from quarry.streaming import jobs, searches, topics
from tests.conftest import TABLES


def jobs_of(module) -> list:
    """The module's public functions of (spark, root)."""
    return [f for name, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
            and all(p.default is not p.empty for p in list(inspect.signature(f).parameters.values())[2:])]


MODULES = (customers, events, exchange, history, loads, people, sales, shopping, store_files, stores, jobs, searches, topics)
HELPERS = ("run_daily_sales", "bus", "bus_source", "events_per_message", "events_per_event")
ALL_JOBS = [f for module in MODULES for f in jobs_of(module) if f.__name__ not in HELPERS]


@pytest.fixture(scope="module")
def empty_dir(spark, sf001):
    folder = tempfile.mkdtemp(prefix="quarry-empty-")
    for name in TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_grand_totals_is_one_row(spark, empty_dir):
    rows = sales.sales_grand_totals(spark, empty_dir).collect()
    assert len(rows) == 1 and rows[0].lines == 0 and rows[0].revenue is None


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda j: j.__name__)
def test_runs_on_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).count() >= 0
