"""Building blocks shared by the retail jobs: table access, current lines, money sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clean import nan_to_null
from quarry.operators.relational import dedup_ordered
from quarry.sources.files import read_table_file

LINE_KEY = ("transaction_id", "line_no")
# Columns that break ties between versions loaded at the same time, in this order.
VERSION_TIEBREAK = ("transaction_date", "product_id", "customer_id", "amount", "quantity", "region")

# Expected-result SQL fragments (DuckDB) shared by the per-query statements.
CURRENT_LINES_SQL = (
    "cur AS (SELECT * FROM raw_transactions QUALIFY row_number() OVER "
    "(PARTITION BY transaction_id, line_no ORDER BY ingested_at DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_TIEBREAK) + ") = 1)"
)
AMOUNT_SQL = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
MONEY_SUM_SQL = f"CAST(sum(CAST({AMOUNT_SQL} AS DECIMAL(18,2))) AS DECIMAL(18,2))"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of an exported table folder (``{root}/{name}.parquet``)."""
    return read_table_file(spark, root, name)


def current_lines(raw: DataFrame) -> DataFrame:
    """Per (transaction_id, line_no), the delivered row with the greatest ingested_at.

    Re-deliveries and corrections collapse to the newest version. Rows loaded
    at the same time are ordered by their values (greatest first, NULL
    last), so the choice is deterministic: a task recomputed after a lost
    executor picks the same row. The plan is a partial top-1 per key before
    the shuffle and a final top-1 after it.
    """
    order = [F.col("ingested_at").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in VERSION_TIEBREAK]
    return dedup_ordered(raw, list(LINE_KEY), order, keep="first")


def amount(col: str = "amount") -> Column:
    """The amount with NaN as NULL."""
    return nan_to_null(col)


def money(col: str | Column = "amount") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return nan_to_null(c).cast("decimal(18,2)")


def money_sum(col: str | Column = "amount") -> Column:
    """Sum of amounts as decimal(18,2), NULL and NaN ignored; NULL when there are none."""
    return F.sum(money(col)).cast("decimal(18,2)")


def trimmed(col: str) -> Column:
    """Leading and trailing spaces removed (only spaces)."""
    return F.trim(F.col(col))


def region_norm(col: str = "region") -> Column:
    """Region trimmed of spaces and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def real_customer(col: str = "customer_id") -> Column:
    """The customer id, NULL when missing or empty."""
    return F.when(F.col(col) != F.lit(""), F.col(col))
