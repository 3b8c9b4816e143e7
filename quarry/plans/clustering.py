"""The sales table laid out for filters on product, region or customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.loads import sales_table_load
from quarry.session import scratch_path
from quarry.sources.tiled import TiledTable

SALES_FILTERS = ("product_id", "region", "customer_id")
#: Six halvings, so two for each column; raise it with the table, to files of 256 MB or so.
SALES_FILES = 64


def recluster_sales(spark: SparkSession, root: str, files: int = SALES_FILES) -> TiledTable:
    """Rewrites the loaded sales table, every row once, and returns the new table."""
    tiled = TiledTable(scratch_path(spark, "sales_tiled"), scratch_path(spark, "sales_tiled_files"), SALES_FILTERS)
    tiled.write(sales_table_load(spark, root), files)
    return tiled


def sales_table_recluster(spark: SparkSession, root: str) -> DataFrame:
    """What each file of the rewritten sales table holds: rows, and the range of product, region and customer."""
    return recluster_sales(spark, root).files(spark)
