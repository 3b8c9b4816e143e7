"""Sale lines with the customer data of the time they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clean import nan_to_null
from quarry.operators.ordered import as_of_join
from quarry.plans.common import LINE_KEY, table
from quarry.plans.customers import CUSTOMER_SCD2_HISTORY_SQL, customer_scd2_history
from quarry.session import scratch_path
from quarry.sources.files import staged

LINE_COLUMNS = ("transaction_date", "customer_id", "amount")
CUSTOMER_COLUMNS = ("version", "segment", "country", "loyalty_points")


def latest_values(raw: DataFrame) -> DataFrame:
    """One row per sale line as last loaded; of rows loaded at the same time, each column's greatest known value."""
    known = raw.withColumn("amount", nan_to_null("amount"))
    # A struct without value sorts below one with a value, so one combining aggregate finds both.
    newest = [F.max(F.struct("ingested_at", c)).getField(c).alias(c) for c in LINE_COLUMNS]
    return known.groupBy(*LINE_KEY).agg(*newest, F.max("ingested_at").alias("ingested_at"))


def customers_as_of(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``lines`` with the customer version valid at ingested_at; NULL before the first and after a deletion."""
    lasting = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    joined = as_of_join(lines, lasting, "customer_id", "ingested_at", "valid_from", [*CUSTOMER_COLUMNS, "valid_to"])
    valid = F.col("valid_to").isNull() | (F.col("ingested_at") < F.col("valid_to"))
    return joined.withColumns({c: F.when(valid, F.col(c)) for c in CUSTOMER_COLUMNS}).drop("valid_to")


def sales_customer_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line with segment, country and points of its customer when the line was loaded.

    The as-of join reads both sides several times, so both are worked out once and kept in the shared scratch folder.
    """
    lines = staged(latest_values(table(spark, root, "raw_transactions")), scratch_path(spark, "latest_lines"))
    history = customer_scd2_history(spark, root).select("customer_id", *CUSTOMER_COLUMNS, "valid_from", "valid_to")
    return customers_as_of(lines, staged(history, scratch_path(spark, "customer_history")))


SALES_CUSTOMER_AS_OF_LOAD_SQL = f"""
WITH history AS ({CUSTOMER_SCD2_HISTORY_SQL}),
newest AS (SELECT *, max(ingested_at) OVER (PARTITION BY transaction_id, line_no) AS last_load FROM raw_transactions),
lines AS (SELECT transaction_id, line_no, max(transaction_date) AS transaction_date, max(customer_id) AS customer_id,
                 max(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS amount, last_load AS ingested_at
          FROM newest WHERE ingested_at = last_load GROUP BY transaction_id, line_no, last_load)
SELECT l.transaction_id, l.line_no, l.transaction_date, l.customer_id, l.amount, l.ingested_at,
       h.version, h.segment, h.country, h.loyalty_points
FROM lines l LEFT JOIN history h ON h.customer_id = l.customer_id AND l.ingested_at >= h.valid_from
                                AND (h.valid_to IS NULL OR l.ingested_at < h.valid_to)
"""
