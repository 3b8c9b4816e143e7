"""Shopping behaviour: products bought together, and how many customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.common import table, trimmed
from quarry.plans.stores import STORE_ROWS_SQL, store_rows
from quarry.session import scratch_path
from quarry.sources.files import staged


def product_pairs(items: DataFrame) -> DataFrame:
    """Per pair of products in a common basket: baskets with both, with each, and the lift.

    ``items`` holds each (transaction_id, product_id) once. Lift above 1 means
    that the two are bought together more often than by chance.
    """
    each = items.groupBy("product_id").agg(F.count("*").alias("n"))
    baskets = items.agg(F.count_distinct("transaction_id")).scalar()
    a = items.select("transaction_id", F.col("product_id").alias("product_a"))
    b = items.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "transaction_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("transactions")))
    return (pairs.join(each.select(F.col("product_id").alias("product_a"), F.col("n").alias("a_transactions")), "product_a")
            .join(each.select(F.col("product_id").alias("product_b"), F.col("n").alias("b_transactions")), "product_b")
            .select("product_a", "product_b", "transactions", "a_transactions", "b_transactions",
                    (F.col("transactions").cast("double") * baskets
                     / (F.col("a_transactions").cast("double") * F.col("b_transactions"))).alias("lift")))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share a sale, refunds left out; repeated lines change nothing."""
    items = (table(spark, root, "raw_transactions").where(F.col("quantity") > 0)
             .select("transaction_id", trimmed("product_id").alias("product_id"))
             .where(F.col("product_id") != "").distinct())
    return product_pairs(staged(items, scratch_path(spark, "baskets")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT transaction_id, trim(product_id, ' ') AS p FROM raw_transactions
           WHERE quantity > 0 AND trim(product_id, ' ') <> ''),
e AS (SELECT p, count(*) AS n FROM i GROUP BY p),
x AS (SELECT a.p AS pa, b.p AS pb, count(*) AS t FROM i a JOIN i b ON a.transaction_id = b.transaction_id AND a.p < b.p
      GROUP BY 1, 2)
SELECT pa AS product_a, pb AS product_b, t::BIGINT AS transactions, ea.n::BIGINT AS a_transactions,
       eb.n::BIGINT AS b_transactions,
       t::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM i) / (ea.n::DOUBLE * eb.n) AS lift
FROM x JOIN e ea ON ea.p = pa JOIN e eb ON eb.p = pb
"""


def retention(purchases: DataFrame) -> DataFrame:
    """Per cohort and week: customers of the cohort who bought, and their share of it.

    ``purchases`` has customer_id and transaction_date. A cohort is all
    customers with their first purchase in the same week, from Monday.
    """
    day = F.col("transaction_date")
    weeks = purchases.select("customer_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    # At most one row per customer and week is left, so a customer's window stays small.
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    active = (weeks.withColumn("cohort_week", cohort)
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .agg(F.count("*").alias("active_customers")))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of customers over the online and the store channel."""
    store, _ = store_rows(table(spark, root, "store_csv_lines"))
    columns = ("customer_id", "transaction_date", "quantity")
    both = table(spark, root, "raw_transactions").select(*columns).unionByName(store.select(*columns))
    return retention(both.where((F.col("quantity") > 0) & (F.col("customer_id") != "")
                                & F.col("transaction_date").isNotNull()))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {STORE_ROWS_SQL},
p AS (SELECT customer_id, transaction_date, quantity FROM raw_transactions
      UNION ALL SELECT customer_id, transaction_date, quantity FROM store_rows),
w AS (SELECT DISTINCT customer_id, date_trunc('week', transaction_date)::DATE AS week FROM p
      WHERE quantity > 0 AND customer_id <> '' AND transaction_date IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM w),
s AS (SELECT cohort_week, count(DISTINCT customer_id) AS n FROM c GROUP BY 1)
SELECT c.cohort_week, ((week - c.cohort_week) / 7)::INTEGER AS weeks_since, n::BIGINT AS cohort_size,
       count(*)::BIGINT AS active_customers, count(*) / n::DOUBLE AS retention
FROM c JOIN s ON s.cohort_week = c.cohort_week GROUP BY 1, 2, n
"""
