"""Sales jobs over the point-of-sale lines: totals, rankings, fills, joins with the catalog
and customers, rollups and quantiles.

Every job starts from the *current lines*: for each (transaction_id, line_no)
the delivered row with the greatest ingested_at, so re-deliveries and later
corrections count once, in their newest version. Each job takes the session
and the folder holding the tables and returns a lazy DataFrame.

The ``*_SQL`` constants state each result as DuckDB SQL over the same tables;
the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import utc_date
from quarry.operators import ordered
from quarry.operators.clean import fill_statistic
from quarry.operators.features import SALES_AMOUNT_EDGES, bin_expression, one_hot, scale_column
from quarry.operators.quality import profile_columns
from quarry.plans.common import (AMOUNT_SQL, CURRENT_LINES_SQL, MONEY_SUM_SQL, VERSION_TIEBREAK, amount,
                                 current_lines, money_sum, real_customer, region_norm, table, trimmed)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return current_lines(table(spark, root, "raw_transactions"))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "product_catalog")


# ---------------------------------------------------------------- totals


def sales_grand_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row of totals over all current lines (one row even for an empty table)."""
    return _lines(spark, root).agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum().alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct(real_customer()).alias("customers"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


SALES_GRAND_TOTALS_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT count(*)::BIGINT AS lines, {MONEY_SUM_SQL} AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT transaction_id)::BIGINT AS transactions,
       count(DISTINCT CASE WHEN customer_id <> '' THEN customer_id END)::BIGINT AS customers,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM cur
"""


def line_dedup_any(spark: SparkSession, root: str) -> DataFrame:
    """One arbitrary delivered row per sale line key: the cheap dedup (a hash aggregate)."""
    raw = table(spark, root, "raw_transactions")
    return (raw.dropDuplicates(["transaction_id", "line_no"])
            .select("transaction_id", "line_no", "amount", "quantity", "ingested_at"))


def latest_line_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest delivered version of each sale line, with the number of versions.

    One grouped aggregate, combined map-side before the shuffle: the maximum
    of (ingested_at, then the other values) keeps the newest version with the
    same deterministic tie-break as ``current_lines``, and ``count`` the
    versions.
    """
    raw = table(spark, root, "raw_transactions")
    cols = [c for c in raw.columns if c not in ("transaction_id", "line_no")]
    newest = F.max(F.struct("ingested_at", *VERSION_TIEBREAK)).alias("__row")
    out = raw.groupBy("transaction_id", "line_no").agg(newest, F.count(F.lit(1)).alias("versions"))
    return out.select("transaction_id", "line_no", *[F.col(f"__row.{c}").alias(c) for c in cols], "versions")


LATEST_LINE_VERSION_SQL = f"""
WITH {CURRENT_LINES_SQL},
v AS (SELECT transaction_id, line_no, count(*)::BIGINT AS versions FROM raw_transactions GROUP BY 1, 2)
SELECT transaction_id, line_no, transaction_date, product_id, customer_id, amount, quantity, region,
       ingested_at, versions
FROM cur JOIN v USING (transaction_id, line_no)
"""


def refund_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines with a negative amount (NULL and NaN are not refunds)."""
    cur = _lines(spark, root)
    return cur.where(F.col("amount") < 0).select(
        "transaction_id", "line_no", "transaction_date", trimmed("product_id").alias("product_id"),
        "customer_id", "amount", "quantity")


REFUND_LINES_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT transaction_id, line_no, transaction_date, trim(product_id, ' ') AS product_id, customer_id, amount, quantity
FROM cur WHERE amount < 0 AND NOT isnan(amount)
"""


# ---------------------------------------------------------------- transactions per customer


def _transactions(cur: DataFrame) -> DataFrame:
    """One row per transaction with its customer and date; those lacking either are left out."""
    tx = cur.groupBy("transaction_id").agg(
        F.max(real_customer()).alias("customer_id"), F.min("transaction_date").alias("transaction_date"))
    return tx.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


_TRANSACTIONS_SQL = f"""{CURRENT_LINES_SQL},
tx AS (SELECT transaction_id, max(CASE WHEN customer_id <> '' THEN customer_id END) AS customer_id,
              min(transaction_date) AS transaction_date
       FROM cur GROUP BY transaction_id),
t AS (SELECT * FROM tx WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)"""


def customer_order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Number each customer's transactions 1, 2, ... by date, then transaction id.

    A customer's transactions are numbered per day in parallel and offset by
    the counts of earlier days, so one very active customer is not ranked in
    a single task.
    """
    tx = _transactions(_lines(spark, root))
    seq = ordered.running_count(tx, ["customer_id"], ["transaction_date", "transaction_id"],
                                bucket=F.col("transaction_date"), name="order_seq", ties_share=False,
                                null_keys=False)
    return seq.select("customer_id", "transaction_id", "transaction_date", F.col("order_seq").cast("int"))


CUSTOMER_ORDER_SEQUENCE_SQL = f"""
WITH {_TRANSACTIONS_SQL}
SELECT customer_id, transaction_id, transaction_date,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS INTEGER)
         AS order_seq
FROM t
"""


def days_since_previous_order(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the date of the customer's previous one and the days between."""
    tx = _transactions(_lines(spark, root))
    out = ordered.neighbour(tx, ["customer_id"], ["transaction_date", "transaction_id"],
                            bucket=F.col("transaction_date"), carry=["transaction_date"], prefix="previous_",
                            direction="previous", null_keys=False)
    return out.select("customer_id", "transaction_id", "transaction_date",
                      F.col("previous_transaction_date").alias("previous_date"),
                      F.datediff("transaction_date", "previous_transaction_date").cast("int")
                      .alias("days_since_previous"))


DAYS_SINCE_PREVIOUS_ORDER_SQL = f"""
WITH {_TRANSACTIONS_SQL},
p AS (SELECT *, lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)
        AS previous_date FROM t)
SELECT customer_id, transaction_id, transaction_date, previous_date,
       CAST(transaction_date - previous_date AS INTEGER) AS days_since_previous
FROM p
"""


# ---------------------------------------------------------------- rankings


def product_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by revenue within each day (gaps after ties).

    The window runs over the per-(day, product) aggregate, whose size per
    day is bounded by the number of products.
    """
    cur = _lines(spark, root).withColumn("product_id", trimmed("product_id"))
    rev = (cur.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
           .groupBy("transaction_date", "product_id").agg(money_sum().alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("transaction_date").orderBy(F.col("revenue").desc())
    return rev.withColumn("revenue_rank", F.rank().over(w).cast("int"))


PRODUCT_DAILY_RANK_SQL = f"""
WITH {CURRENT_LINES_SQL},
r AS (SELECT transaction_date, trim(product_id, ' ') AS product_id, {MONEY_SUM_SQL} AS revenue
      FROM cur WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT transaction_date, product_id, revenue,
       CAST(rank() OVER (PARTITION BY transaction_date ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM r WHERE revenue IS NOT NULL
"""


def customer_region_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by spend within each region, without gaps.

    There are only a few regions, so a plain window would rank each region's
    customers in one task; ``rank_desc`` splits every region by spend range.
    """
    cur = _lines(spark, root)
    spend = (cur.select(region_norm().alias("region"), real_customer().alias("customer_id"), "amount")
             .where(F.col("region").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("region", "customer_id").agg(money_sum().alias("spend"))
             .where(F.col("spend").isNotNull()))
    return ordered.rank_desc(spend, ["region"], "spend", "spend_rank", dense=True, null_keys=False) \
        .select("region", "customer_id", "spend", "spend_rank")


CUSTOMER_REGION_DENSE_RANK_SQL = f"""
WITH {CURRENT_LINES_SQL},
s AS (SELECT upper(trim(region, ' ')) AS region, customer_id, {MONEY_SUM_SQL} AS spend
      FROM cur WHERE region IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> '' GROUP BY 1, 2)
SELECT region, customer_id, spend,
       CAST(dense_rank() OVER (PARTITION BY region ORDER BY spend DESC) AS INTEGER) AS spend_rank
FROM s WHERE spend IS NOT NULL
"""


def top_products_per_region(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top ``k`` products by revenue in each region; ties at the cut are all kept.

    ``rank() <= k`` plans as a partial top-k per region before the shuffle.
    """
    cur = _lines(spark, root)
    rev = (cur.select(region_norm().alias("region"), trimmed("product_id").alias("product_id"), "amount")
           .where(F.col("region").isNotNull() & F.col("product_id").isNotNull())
           .groupBy("region", "product_id").agg(money_sum().alias("revenue"))
           .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    return rev.withColumn("revenue_rank", F.rank().over(w).cast("int")).where(F.col("revenue_rank") <= k)


TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH {CURRENT_LINES_SQL},
r AS (SELECT upper(trim(region, ' ')) AS region, trim(product_id, ' ') AS product_id, {MONEY_SUM_SQL} AS revenue
      FROM cur WHERE region IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
      FROM r WHERE revenue IS NOT NULL)
SELECT * FROM k WHERE revenue_rank <= 10
"""


# ---------------------------------------------------------------- fills and scaling


def amount_fill_mean(spark: SparkSession, root: str) -> DataFrame:
    """Missing (NULL or NaN) amounts filled with the mean amount of all current lines."""
    cur = _lines(spark, root).select("transaction_id", "line_no", "amount")
    return fill_statistic(cur, ["amount"], "mean")


AMOUNT_FILL_MEAN_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT transaction_id, line_no,
       coalesce({AMOUNT_SQL}, (SELECT avg({AMOUNT_SQL}) FROM cur)) AS amount
FROM cur
"""


def quantity_fill_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing quantities filled with an approximate median: an observed value within 0.1% rank error."""
    cur = _lines(spark, root).select("transaction_id", "line_no", "quantity")
    return fill_statistic(cur, ["quantity"], "median")


def amount_standardized(spark: SparkSession, root: str) -> DataFrame:
    """(amount - mean) / sample standard deviation over all current lines."""
    cur = _lines(spark, root).select("transaction_id", "line_no", amount().alias("amount"))
    return scale_column(cur, "amount", "standard")


AMOUNT_STANDARDIZED_SQL = f"""
WITH {CURRENT_LINES_SQL},
c AS (SELECT transaction_id, line_no, {AMOUNT_SQL} AS amount FROM cur),
s AS (SELECT avg(amount) AS mu, stddev_samp(amount) AS sd FROM c)
SELECT transaction_id, line_no, amount,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (amount - s.mu) / s.sd END AS amount_scaled
FROM c, s
"""


# ---------------------------------------------------------------- joins with the catalog


def _lines_with_trimmed_product(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).withColumn("product_id", trimmed("product_id"))


def lines_with_product(spark: SparkSession, root: str) -> DataFrame:
    """Current lines joined to the catalog (inner) for product name, category and list price.

    The catalog is a dimension of a few thousand rows, so Spark broadcasts it
    by its size estimate; a hot product then causes no skewed shuffle.
    """
    cur = _lines_with_trimmed_product(spark, root).where(F.col("product_id").isNotNull())
    cat = _catalog(spark, root).select("product_id", "product_name", "category", "unit_price")
    return cur.join(cat, "product_id", "inner").select(
        "product_id", "transaction_id", "line_no", "transaction_date", amount().alias("amount"), "quantity",
        "product_name", "category", "unit_price")


LINES_WITH_PRODUCT_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT p.product_id, c.transaction_id, c.line_no, c.transaction_date,
       CASE WHEN isnan(c.amount) THEN NULL ELSE c.amount END AS amount, c.quantity,
       p.product_name, p.category, p.unit_price
FROM cur c JOIN product_catalog p ON trim(c.product_id, ' ') = p.product_id
"""


def catalog_sales_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog product with its current lines, or one row of NULL line columns.

    The same rows as lines RIGHT JOIN catalog, built so that a hot product
    never gathers in one task: matched lines come from an inner join with
    the (small, broadcast) catalog, and products without lines from an anti
    join of the catalog with the distinct sold product ids (combined
    map-side). A plain right join could neither broadcast the line side nor
    split its skewed key.
    """
    cur = (_lines_with_trimmed_product(spark, root).where(F.col("product_id").isNotNull())
           .select("product_id", "transaction_id", "line_no", "amount"))
    cat = _catalog(spark, root).select("product_id", "product_name", "is_active")
    matched = cur.join(cat, "product_id", "inner")
    sold = cur.select("product_id").distinct()
    unsold = (cat.join(sold, "product_id", "left_anti")
              .withColumns({"transaction_id": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int"),
                            "amount": F.lit(None).cast("double")}))
    cols = ["product_id", "transaction_id", "line_no", "amount", "product_name", "is_active"]
    return matched.select(*cols).unionByName(unsold.select(*cols))


CATALOG_SALES_COVERAGE_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT p.product_id, c.transaction_id, c.line_no, c.amount, p.product_name, p.is_active
FROM cur c RIGHT JOIN product_catalog p ON trim(c.product_id, ' ') = p.product_id
"""


def orphan_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose (trimmed) product is not in the catalog: an anti join."""
    cur = _lines_with_trimmed_product(spark, root).where(F.col("product_id").isNotNull())
    cat = _catalog(spark, root).select("product_id")
    return cur.join(cat, "product_id", "left_anti").select(
        "transaction_id", "line_no", "transaction_date", "product_id", amount().alias("amount"))


ORPHAN_PRODUCT_LINES_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT transaction_id, line_no, transaction_date, trim(product_id, ' ') AS product_id, {AMOUNT_SQL} AS amount
FROM cur
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = trim(cur.product_id, ' '))
"""


def product_region_grid(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines for every catalog product in every sales region, zero where none.

    The grid is the catalog with the array of distinct regions exploded
    onto each product (the region set comes from a scalar subquery and is a
    handful of values); sales aggregated per (product, region) are then
    left-joined onto it.
    """
    cur = _lines(spark, root).select(trimmed("product_id").alias("product_id"),
                                     region_norm().alias("region"), "amount")
    regions = cur.select(F.array_sort(F.collect_set("region"))).scalar()
    grid = _catalog(spark, root).select("product_id").withColumn("region", F.explode(regions))
    sold = (cur.where(F.col("region").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id", "region")
            .agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines")))
    out = grid.join(sold, ["product_id", "region"], "left")
    return out.select("product_id", "region",
                      F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")).alias("revenue"),
                      F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


PRODUCT_REGION_GRID_SQL = f"""
WITH {CURRENT_LINES_SQL},
c AS (SELECT trim(product_id, ' ') AS product_id, upper(trim(region, ' ')) AS region, amount FROM cur),
regions AS (SELECT DISTINCT region FROM c WHERE region IS NOT NULL),
sold AS (SELECT product_id, region, {MONEY_SUM_SQL} AS revenue, count(*) AS lines FROM c
         WHERE region IS NOT NULL GROUP BY 1, 2)
SELECT p.product_id, r.region, coalesce(s.revenue, 0)::DECIMAL(18,2) AS revenue,
       coalesce(s.lines, 0)::BIGINT AS lines
FROM product_catalog p CROSS JOIN regions r
LEFT JOIN sold s ON s.product_id = p.product_id AND s.region = r.region
"""


# ---------------------------------------------------------------- joins with customers


def lines_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Current lines left-joined to customer accounts for country and segment.

    Lines without a customer id, or with an empty one, cannot match, so they
    bypass the join and are added back with NULL account columns: neither
    becomes one hot shuffle partition.
    """
    cur = _lines(spark, root).select("customer_id", "transaction_id", "line_no", "transaction_date",
                                     amount().alias("amount"))
    acc = table(spark, root, "customer_accounts").select("customer_id", "country", "segment")
    keyed = cur.where(F.col("customer_id") != "").join(acc, "customer_id", "left")
    unkeyed = (cur.where(F.coalesce(F.col("customer_id"), F.lit("")) == "")
               .withColumns({"country": F.lit(None).cast("string"), "segment": F.lit(None).cast("string")}))
    return keyed.unionByName(unkeyed).select(
        "customer_id", "transaction_id", "line_no", "transaction_date", "amount", "country", "segment")


LINES_WITH_CUSTOMER_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT c.customer_id, c.transaction_id, c.line_no, c.transaction_date,
       CASE WHEN isnan(c.amount) THEN NULL ELSE c.amount END AS amount, a.country, a.segment
FROM cur c LEFT JOIN customer_accounts a ON a.customer_id = c.customer_id
"""


def buying_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts with at least one sale line (a semi join on distinct buyer ids)."""
    buyers = table(spark, root, "raw_transactions").select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    return table(spark, root, "customer_accounts").join(buyers, "customer_id", "left_semi")


BUYING_CUSTOMERS_SQL = """
SELECT * FROM customer_accounts a
WHERE EXISTS (SELECT 1 FROM raw_transactions r WHERE r.customer_id = a.customer_id)
"""


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last purchase, transactions, lines, net revenue, refunds, known flag."""
    cur = _lines(spark, root).withColumn("customer_id", real_customer()).where(F.col("customer_id").isNotNull())
    per = cur.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count_distinct("transaction_id").alias("transactions"), F.count(F.lit(1)).alias("lines"),
        money_sum().alias("revenue"), F.count_if(F.col("amount") < 0).alias("refund_lines"))
    known = table(spark, root, "customer_accounts").select("customer_id", F.lit(True).alias("known_customer"))
    return (per.join(known, "customer_id", "left")
            .withColumn("known_customer", F.coalesce("known_customer", F.lit(False)))
            .select("customer_id", "first_date", "last_date", "transactions", F.col("lines").cast("long"),
                    "revenue", F.col("refund_lines").cast("long"), "known_customer"))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT c.customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT transaction_id)::BIGINT AS transactions, count(*)::BIGINT AS lines,
       {MONEY_SUM_SQL} AS revenue, count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount))::BIGINT AS refund_lines,
       bool_or(a.customer_id IS NOT NULL) AS known_customer
FROM cur c LEFT JOIN customer_accounts a ON a.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL AND c.customer_id <> ''
GROUP BY c.customer_id
"""

# Date from which customer tenure is counted.
TENURE_REFERENCE_DATE = "2024-12-01"
# Customer segments flagged in the feature table.
SEGMENTS = ("consumer", "small_business", "enterprise")


def customer_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: signup parts, tenure, segment flags, transactions, spend and spend bin."""
    acc = table(spark, root, "customer_accounts")
    cur = _lines(spark, root).where(F.col("customer_id").isNotNull())
    per = cur.groupBy("customer_id").agg(F.count_distinct("transaction_id").alias("transactions"),
                                         money_sum().alias("spend"))
    out = acc.join(per, "customer_id", "left").transform(lambda d: one_hot(d, "segment", SEGMENTS))
    spend = F.coalesce("spend", F.lit(0).cast("decimal(18,2)"))
    return out.select(
        "customer_id",
        F.year("signup_date").alias("signup_year"), F.month("signup_date").alias("signup_month"),
        F.datediff(F.lit(TENURE_REFERENCE_DATE).cast("date"), "signup_date").cast("int").alias("tenure_days"),
        *[F.col(f"segment_{s}") for s in SEGMENTS],
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        spend.alias("spend"),
        bin_expression(spend, SALES_AMOUNT_EDGES).alias("spend_binned"),
    )


CUSTOMER_FEATURE_TABLE_SQL = f"""
WITH {CURRENT_LINES_SQL},
per AS (SELECT customer_id, count(DISTINCT transaction_id) AS transactions, {MONEY_SUM_SQL} AS spend
        FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT a.*, coalesce(p.transactions, 0)::BIGINT AS transactions,
             coalesce(p.spend, 0)::DECIMAL(18,2) AS spend
      FROM customer_accounts a LEFT JOIN per p ON p.customer_id = a.customer_id)
SELECT customer_id, year(signup_date)::INTEGER AS signup_year, month(signup_date)::INTEGER AS signup_month,
       (DATE '2024-12-01' - signup_date)::INTEGER AS tenure_days,
       (segment = 'consumer')::INTEGER AS segment_consumer,
       (segment = 'small_business')::INTEGER AS segment_small_business,
       (segment = 'enterprise')::INTEGER AS segment_enterprise,
       transactions, spend,
       CASE WHEN spend < 0 THEN NULL WHEN spend < 50 THEN 'bin_0' WHEN spend < 100 THEN 'bin_1'
            WHEN spend < 500 THEN 'bin_2' WHEN spend < 1000 THEN 'bin_3' ELSE 'bin_4' END AS spend_binned
FROM j
"""


# ---------------------------------------------------------------- catalog rollups


def _lines_with_category(spark: SparkSession, root: str) -> DataFrame:
    cur = _lines_with_trimmed_product(spark, root)
    cat = _catalog(spark, root).select("product_id", "category")
    return cur.join(cat, "product_id", "left")


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by region and category with region subtotals (level 1) and a grand total (level 0)."""
    rows = _lines_with_category(spark, root).withColumn("region", region_norm())
    out = rows.rollup("region", "category").agg(
        F.grouping_id().alias("__g"), money_sum().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    level = F.when(F.col("__g") == 0, 2).when(F.col("__g") == 1, 1).otherwise(0).cast("int")
    return out.select(level.alias("level"), "region", "category", "revenue", F.col("lines").cast("long"))


SALES_ROLLUP_SQL = f"""
WITH {CURRENT_LINES_SQL},
c AS (SELECT upper(trim(cur.region, ' ')) AS region, p.category, cur.amount
      FROM cur LEFT JOIN product_catalog p ON p.product_id = trim(cur.product_id, ' '))
SELECT CAST(2 - grouping(region) - grouping(category) AS INTEGER) AS level, region, category,
       {MONEY_SUM_SQL} AS revenue, count(*)::BIGINT AS lines
FROM c GROUP BY ROLLUP (region, category)
"""

# Sales months reported by the monthly pivot.
PIVOT_MONTHS = ("2024-09", "2024-10", "2024-11")


def monthly_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category, one column per sales month (fixed months: no extra pass)."""
    rows = (_lines_with_category(spark, root).where(F.col("transaction_date").isNotNull())
            .withColumn("month", F.date_format("transaction_date", "yyyy-MM")))
    out = rows.groupBy("category").pivot("month", list(PIVOT_MONTHS)).agg(money_sum())
    return out.select("category", *[F.col(f"`{m}`").alias("rev_" + m.replace("-", "_")) for m in PIVOT_MONTHS])


MONTHLY_CATEGORY_PIVOT_SQL = f"""
WITH {CURRENT_LINES_SQL},
c AS (SELECT p.category, strftime(cur.transaction_date, '%Y-%m') AS month, cur.amount
      FROM cur LEFT JOIN product_catalog p ON p.product_id = trim(cur.product_id, ' ')
      WHERE cur.transaction_date IS NOT NULL)
SELECT category,
       CAST(sum(CAST(CASE WHEN month = '2024-09' AND NOT isnan(amount) THEN amount END AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS rev_2024_09,
       CAST(sum(CAST(CASE WHEN month = '2024-10' AND NOT isnan(amount) THEN amount END AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS rev_2024_10,
       CAST(sum(CAST(CASE WHEN month = '2024-11' AND NOT isnan(amount) THEN amount END AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS rev_2024_11
FROM c GROUP BY category
"""


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of line amounts per category (rank error below 1%).

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across partitions, so a large category needs no sort.
    """
    rows = _lines_with_category(spark, root).withColumn("amount", amount()).where(F.col("amount").isNotNull())
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], 1000).alias("__q"))
    return out.select("category", "lines", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# ---------------------------------------------------------------- profiling


def raw_transactions_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw lines: type, rows, NULLs, NaNs, blanks and distinct values."""
    return profile_columns(table(spark, root, "raw_transactions"))


RAW_TRANSACTIONS_PROFILE_SQL = """
SELECT * FROM (
  SELECT 'transaction_id' AS column_name, 'string' AS data_type, count(*) AS row_count,
         count(*) - count(transaction_id) AS null_count, 0 AS nan_count,
         count(*) FILTER (WHERE trim(transaction_id, ' ') = '') AS blank_count, count(DISTINCT transaction_id) AS distinct_count
  FROM raw_transactions UNION ALL
  SELECT 'line_no', 'int', count(*), count(*) - count(line_no), 0, 0, count(DISTINCT line_no) FROM raw_transactions UNION ALL
  SELECT 'transaction_date', 'date', count(*), count(*) - count(transaction_date), 0, 0, count(DISTINCT transaction_date)
  FROM raw_transactions UNION ALL
  SELECT 'product_id', 'string', count(*), count(*) - count(product_id), 0,
         count(*) FILTER (WHERE trim(product_id, ' ') = ''), count(DISTINCT product_id) FROM raw_transactions UNION ALL
  SELECT 'customer_id', 'string', count(*), count(*) - count(customer_id), 0,
         count(*) FILTER (WHERE trim(customer_id, ' ') = ''), count(DISTINCT customer_id) FROM raw_transactions UNION ALL
  SELECT 'amount', 'double', count(*), count(*) - count(amount), count(*) FILTER (WHERE isnan(amount)), 0,
         count(DISTINCT amount) FROM raw_transactions UNION ALL
  SELECT 'quantity', 'bigint', count(*), count(*) - count(quantity), 0, 0, count(DISTINCT quantity) FROM raw_transactions UNION ALL
  SELECT 'region', 'string', count(*), count(*) - count(region), 0,
         count(*) FILTER (WHERE trim(region, ' ') = ''), count(DISTINCT region) FROM raw_transactions UNION ALL
  SELECT 'ingested_at', 'timestamp', count(*), count(*) - count(ingested_at), 0, 0, count(DISTINCT ingested_at)
  FROM raw_transactions)
"""


# ---------------------------------------------------------------- landing monitors

# Lines loaded more than this many days after their sale date count as late.
LATE_LOAD_DAYS = 10


def sales_ingest_lag(spark: SparkSession, root: str, late_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per sale date: delivered rows, rows loaded more than ``late_days`` days later, and the largest lag.

    The lag is the UTC date of ingested_at minus the sale date, over every
    delivered row (re-deliveries and corrections included), so the report
    shows how long each day keeps changing after it closes.
    """
    raw = table(spark, root, "raw_transactions").where(F.col("transaction_date").isNotNull())
    lag = F.datediff(utc_date("ingested_at"), F.col("transaction_date"))
    return raw.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(lag > late_days).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"))


SALES_INGEST_LAG_SQL = """
SELECT transaction_date, count(*)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - transaction_date > 10)::BIGINT AS late_rows,
       max(CAST(timezone('UTC', ingested_at) AS DATE) - transaction_date)::INTEGER AS max_lag_days
FROM raw_transactions WHERE transaction_date IS NOT NULL GROUP BY 1
"""


# Lines whose unit price differs from the list price by more than this share are flagged.
PRICE_TOLERANCE = 0.2


def price_deviation_by_product(spark: SparkSession, root: str, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Per catalog product with a list price: priced lines, lines off the list price, largest deviation.

    A current line is priced when its amount (not NULL or NaN) and quantity
    are positive; its unit price is amount / quantity and its deviation
    |unit price - list price| / list price. Lines deviating by more than
    ``tolerance`` point at wrong prices or mistyped quantities at the till.
    The catalog side is small and broadcast; lines are aggregated per
    product with partial aggregation.
    """
    cur = _lines_with_trimmed_product(spark, root).withColumn("amount", amount())
    priced = cur.where((F.col("amount") > 0) & (F.col("quantity") > 0))
    cat = _catalog(spark, root).where(F.col("unit_price") > 0).select("product_id", "unit_price")
    dev = F.abs(F.col("amount") / F.col("quantity") - F.col("unit_price")) / F.col("unit_price")
    return (priced.join(cat, "product_id").withColumn("deviation", dev)
            .groupBy("product_id").agg(
                F.count(F.lit(1)).alias("priced_lines"),
                F.count_if(F.col("deviation") > tolerance).cast("long").alias("off_price_lines"),
                F.round(F.max("deviation"), 6).alias("max_deviation")))


PRICE_DEVIATION_BY_PRODUCT_SQL = f"""
WITH {CURRENT_LINES_SQL},
p AS (SELECT trim(c.product_id, ' ') AS product_id, c.amount / c.quantity AS unit_amount, k.unit_price
      FROM cur c JOIN product_catalog k ON k.product_id = trim(c.product_id, ' ')
      WHERE c.amount > 0 AND NOT isnan(c.amount) AND c.quantity > 0 AND k.unit_price > 0)
SELECT product_id, count(*)::BIGINT AS priced_lines,
       count(*) FILTER (WHERE abs(unit_amount - unit_price) / unit_price > 0.2)::BIGINT AS off_price_lines,
       round(max(abs(unit_amount - unit_price) / unit_price), 6) AS max_deviation
FROM p GROUP BY product_id
"""
