"""Customers and their sale lines split between the stores of several clouds by country."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import QualityGateError
from quarry.plans.common import table
from quarry.plans.pipeline import Pipeline
from quarry.session import scratch_path
from quarry.sources.files import FileStore

DEFAULT_STORE = "default"
COUNTRY_STORES = {"DE": "europe", "FR": "europe", "GB": "europe"}
KINDS = ("customer", "line")


def by_residency(customers: DataFrame, lines: DataFrame, stores: Mapping[str, str]) -> DataFrame:
    """All rows of both tables as (store, customer, line); a line follows the customer it names."""
    country = F.upper(F.trim("country"))
    store = F.coalesce(*[F.when(country == c, F.lit(s)) for c, s in stores.items()], F.lit(DEFAULT_STORE))
    homes = customers.select("customer_id", store.alias("store")).where(F.col("store") != DEFAULT_STORE)
    placed = lines.join(homes, "customer_id", "left").select(
        F.coalesce("store", F.lit(DEFAULT_STORE)).alias("store"), F.struct(*lines.columns).alias("line"))
    return customers.select(store.alias("store"), F.struct(*customers.columns).alias("customer")).unionByName(
        placed, allowMissingColumns=True)


def split_by_residency(spark: SparkSession, customers: DataFrame, lines: DataFrame, stores: Mapping[str, str],
                       targets: Mapping[str, FileStore]) -> dict[str, DataFrame]:
    """Writes each store's customers and lines to its target in one run, and returns the lines of every store.

    Raises ``QualityGateError`` if the rows written do not add up to those read.
    """
    def save(df: DataFrame, store: str, kind: str) -> None:
        rows = df.where((F.col("store") == store) & F.col(kind).isNotNull())
        targets[store].write(rows.select(f"{kind}.*"), f"{kind}s")

    run = Pipeline("residency").source(lambda _: by_residency(customers, lines, stores), "place")
    for store in targets:
        for kind in KINDS:
            run.sink(partial(save, store=store, kind=kind), f"{store}_{kind}s")
    read = run.run(spark).audit_rows[0][3]
    written = {(s, k): target.read(spark, f"{k}s") for s, target in targets.items() for k in KINDS}
    if read != (total := sum(df.count() for df in written.values())):
        raise QualityGateError(f"{read} rows read, {total} written")
    return {s: written[s, "line"] for s in targets}


def customer_residency_split(spark: SparkSession, root: str) -> DataFrame:
    """The sale lines of both stores after the split, with their store."""
    base = scratch_path(spark, "residency")
    stores = {s: FileStore(f"{base}/{s}") for s in dict.fromkeys([*COUNTRY_STORES.values(), DEFAULT_STORE])}
    lines = split_by_residency(spark, table(spark, root, "customer_accounts"), table(spark, root, "raw_transactions"),
                               COUNTRY_STORES, stores)
    first, *rest = [df.select(F.lit(s).alias("store"), "*") for s, df in lines.items()]
    for df in rest:
        first = first.unionByName(df)
    return first


CUSTOMER_RESIDENCY_SPLIT_SQL = """
SELECT CASE WHEN upper(trim(c.country, ' ')) IN ('DE', 'FR', 'GB') THEN 'europe' ELSE 'default' END AS store,
       t.transaction_id, t.line_no, t.transaction_date, t.product_id, t.customer_id, t.amount, t.quantity, t.region, t.ingested_at
FROM raw_transactions t LEFT JOIN customer_accounts c ON c.customer_id = t.customer_id
"""
