"""Customer jobs: database reads and writes, migration and validation, change-feed merge,
type-2 history, missing-value fills, scaling and duplicate detection.

Each ``(spark, root)`` function reads the customer tables from ``root``; jobs
that need a database or warehouse create their own (an in-process database,
a catalog database under the shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.time import utc_date
from quarry.operators import ordered
from quarry.operators.clean import fill_statistic, fill_value
from quarry.operators.features import scale_column
from quarry.operators.graph import connected_components
from quarry.operators.quality import compare_tables, row_diff
from quarry.operators.ranges import RangedTable, repair
from quarry.operators.relational import join
from quarry.plans.common import table
from quarry.plans.pipeline import migrate as migrate_dataset
from quarry.session import scratch_path, unique_name
from quarry.sources.jdbc import JdbcDatabase, embedded_database
from quarry.sources.warehouse import CatalogWarehouse

CUSTOMER_COLUMNS = ("customer_id", "full_name", "email", "country", "segment", "signup_date",
                    "loyalty_points", "is_active", "updated_at")
CHANGE_VALUES = ("full_name", "email", "country", "segment", "loyalty_points", "is_active")


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "customer_accounts")


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "customer_snapshot")


# ---------------------------------------------------------------- relational database


def load_and_read_partitioned(spark: SparkSession, customers: DataFrame, db: JdbcDatabase,
                              table_name: str = "CUSTOMERS", partitions: int = 8) -> DataFrame:
    """Load customers into the database, then read the table back in parallel ranges of signup_date.

    The bounds come from a one-row query run in the database; the outer
    ranges are open, so every row is read once even beyond the bounds.
    """
    db.write(customers, table_name, mode="overwrite")
    bounds = db.read_query(spark, f'SELECT MIN("signup_date") AS lo, MAX("signup_date") AS hi FROM {table_name}').first()
    lo = bounds[0] or "1970-01-01"
    hi = bounds[1] or "1970-01-02"
    return db.read_table(spark, table_name, partition_column="signup_date", lower_bound=lo, upper_bound=hi,
                         num_partitions=max(4, partitions))


def customer_jdbc_table_read(spark: SparkSession, root: str) -> DataFrame:
    """The customer table loaded into an in-process database and read back in parallel ranges."""
    db = embedded_database(unique_name("customers"))
    return load_and_read_partitioned(spark, _accounts(spark, root), db).select(*CUSTOMER_COLUMNS)


CUSTOMER_TABLE_SQL = "SELECT * FROM customer_accounts"
CUSTOMER_JDBC_TABLE_READ_SQL = CUSTOMER_TABLE_SQL

# The filtering query sent to the customer database (columns are quoted: the table is created by Spark).
ACTIVE_RECENT_CUSTOMERS_QUERY = (
    'SELECT "customer_id", "email", "signup_date" FROM {table} '
    "WHERE \"is_active\" = TRUE AND \"signup_date\" >= DATE('2024-01-01')"
)


def customer_jdbc_query_read(spark: SparkSession, root: str) -> DataFrame:
    """Active customers who signed up in 2024 or later, selected by a query run in the database."""
    db = embedded_database(unique_name("customers"))
    db.write(_accounts(spark, root), "CUSTOMERS", mode="overwrite")
    return db.read_query(spark, ACTIVE_RECENT_CUSTOMERS_QUERY.format(table="CUSTOMERS"))


CUSTOMER_JDBC_QUERY_READ_SQL = """
SELECT customer_id, email, signup_date FROM customer_accounts
WHERE is_active AND signup_date >= DATE '2024-01-01'
"""


def write_with_modes(spark: SparkSession, db: JdbcDatabase, table_name: str, accounts: DataFrame,
                     snapshot: DataFrame) -> DataFrame:
    """Exercise the four save modes and return the table afterwards.

    Writes the snapshot (overwrite), the accounts (overwrite), the snapshot
    again (ignore: the table exists, nothing changes) and the accounts in
    mode error, which must fail naming the table.
    """
    db.write(snapshot, table_name, mode="overwrite")
    db.write(accounts, table_name, mode="overwrite")
    db.write(snapshot, table_name, mode="ignore")
    try:
        db.write(accounts, table_name, mode="error")
    except AnalysisException as exc:
        if "already exists" not in str(exc):
            raise
    else:
        raise RuntimeError(f"mode error did not fail on existing table {table_name}")
    return db.read_table(spark, table_name)


def customer_jdbc_write(spark: SparkSession, root: str) -> DataFrame:
    """The database table after overwrite, overwrite, ignore and a refused error-mode write."""
    db = embedded_database(unique_name("customers"))
    out = write_with_modes(spark, db, "CUSTOMERS", _accounts(spark, root), _snapshot(spark, root))
    return out.select(*CUSTOMER_COLUMNS)


CUSTOMER_JDBC_WRITE_SQL = CUSTOMER_TABLE_SQL


# ---------------------------------------------------------------- migration


def migrate(source: DataFrame, target: CatalogWarehouse, table_name: str) -> DataFrame:
    """Copy a table to a warehouse table (replacing it), then validate the copy.

    Validation compares schema, row count and an order-independent checksum
    of all columns; any difference raises ``QualityGateError``.
    """
    spark = source.sparkSession
    name = target.table_name(table_name)
    return migrate_dataset(source, lambda df: target.write(df, table_name, mode="overwrite"),
                           lambda: spark.table(name))


def customer_migration(spark: SparkSession, root: str) -> DataFrame:
    """The customer table copied to a warehouse table and validated; the target read back."""
    target = CatalogWarehouse(unique_name("customer_data"), scratch_path(spark, "customer_data"))
    return migrate(_accounts(spark, root), target, "customers").select(*CUSTOMER_COLUMNS)


CUSTOMER_MIGRATION_SQL = CUSTOMER_TABLE_SQL


def migration_validation(spark: SparkSession, root: str) -> DataFrame:
    """Schema, row counts and multiset differences between the customer table and its copy."""
    return compare_tables(_accounts(spark, root), _snapshot(spark, root))


_MULTISET_SQL = """
c AS (SELECT customer_id, full_name, email, country, segment, signup_date, loyalty_points, is_active, updated_at,
             sum(s) AS n_source, sum(t) AS n_target
      FROM (SELECT *, 1 AS s, 0 AS t FROM customer_accounts UNION ALL SELECT *, 0, 1 FROM customer_snapshot)
      GROUP BY ALL)"""

MIGRATION_VALIDATION_SQL = f"""
WITH {_MULTISET_SQL}
SELECT sum(n_source)::BIGINT AS source_rows, sum(n_target)::BIGINT AS target_rows,
       sum(greatest(n_source - n_target, 0))::BIGINT AS missing_rows,
       sum(greatest(n_target - n_source, 0))::BIGINT AS extra_rows,
       true AS schema_match,
       sum(greatest(n_source - n_target, 0)) = 0 AND sum(greatest(n_target - n_source, 0)) = 0 AS content_match,
       sum(greatest(n_source - n_target, 0)) = 0 AND sum(greatest(n_target - n_source, 0)) = 0 AS passed
FROM c
"""


def migration_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows on either side of the customer table and its copy, marked by side."""
    return row_diff(_accounts(spark, root), _snapshot(spark, root))


MIGRATION_ROW_DIFF_SQL = f"""
WITH {_MULTISET_SQL}
SELECT CASE WHEN n_source > n_target THEN 'missing_in_target' ELSE 'extra_in_target' END AS side,
       customer_id, full_name, email, country, segment, signup_date, loyalty_points, is_active, updated_at
FROM c, range(CAST(abs(n_source - n_target) AS BIGINT)) AS r(i)
WHERE n_source <> n_target
"""


def customer_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of the customer table and its copy on customer_id, copy columns suffixed."""
    return join(_accounts(spark, root), _snapshot(spark, root), "customer_id", how="full", suffix="_right")


CUSTOMER_RECONCILE_SQL = """
SELECT coalesce(a.customer_id, s.customer_id) AS customer_id, a.full_name, a.email, a.country, a.segment,
       a.signup_date, a.loyalty_points, a.is_active, a.updated_at,
       s.full_name AS full_name_right, s.email AS email_right, s.country AS country_right,
       s.segment AS segment_right, s.signup_date AS signup_date_right, s.loyalty_points AS loyalty_points_right,
       s.is_active AS is_active_right, s.updated_at AS updated_at_right
FROM customer_accounts a FULL OUTER JOIN customer_snapshot s ON a.customer_id = s.customer_id
"""


# ---------------------------------------------------------------- change feed


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per customer: the deciding change (newest changed_at, then greatest change_id) and the first change time.

    One grouped aggregate (``max_by`` over a struct), combined map-side, so a
    customer with many changes is never gathered raw into one task; repeated
    deliveries of a change are copies and do not alter the result.
    """
    decide = F.struct(F.col("changed_at"), F.col("change_id"))
    values = F.struct(*[F.col(c) for c in ("op", "changed_at", *CHANGE_VALUES)])
    return updates.groupBy("customer_id").agg(
        F.max_by(values, decide).alias("__last"), F.min("changed_at").alias("__first_change"))


def merge_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed to the customer table (upsert I and U, remove D).

    Customers without changes keep their row; for the others the deciding
    change gives every value exactly (NULLs included) and updated_at; the
    signup date stays, or is the UTC date of the first change for new
    customers. Applying the same feed twice gives the same table.
    """
    last = latest_changes(updates)
    j = current.join(last, "customer_id", "full")
    changed = F.col("__last").isNotNull()
    out = j.where(~changed | (F.col("__last.op") != "D")).select(
        "customer_id",
        *[F.when(changed, F.col(f"__last.{c}")).otherwise(F.col(c)).alias(c)
          for c in ("full_name", "email", "country", "segment")],
        F.coalesce(F.col("signup_date"), utc_date("__first_change")).alias("signup_date"),
        *[F.when(changed, F.col(f"__last.{c}")).otherwise(F.col(c)).alias(c) for c in ("loyalty_points", "is_active")],
        F.when(changed, F.col("__last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return out


BUCKET_COLUMN = "customer_bucket"


def customer_bucket(buckets: int):
    """Hash bucket of customer_id, the partition column of a merge target."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def create_merge_target(warehouse: CatalogWarehouse, table_name: str, customers: DataFrame, buckets: int) -> str:
    """Write the customer table partitioned by hash bucket of customer_id, ready for merges."""
    return warehouse.write(customers.withColumn(BUCKET_COLUMN, customer_bucket(buckets)), table_name,
                           mode="overwrite", partition_field=BUCKET_COLUMN)


def merge_into_table(spark: SparkSession, warehouse: CatalogWarehouse, table_name: str, updates: DataFrame,
                     buckets: int) -> str:
    """Merge a change feed into a bucket-partitioned warehouse table.

    Only the buckets holding a changed customer are read (partition pruning)
    and rewritten (dynamic partition overwrite); the rest of the table is
    untouched. The merged buckets are checkpointed in the shared folder
    first, since a partition cannot be overwritten while it is read. The
    list of touched buckets (at most ``buckets`` numbers) is the only thing
    collected to the driver.
    """
    name = warehouse.table_name(table_name)
    touched = [r[0] for r in updates.select(customer_bucket(buckets).alias("b")).distinct().collect()]
    if not touched:
        return name
    current = spark.table(name).where(F.col(BUCKET_COLUMN).isin(touched)).drop(BUCKET_COLUMN)
    merged = merge_changes(current, updates).withColumn(BUCKET_COLUMN, customer_bucket(buckets)).checkpoint()
    warehouse.write(merged, table_name, mode="overwrite", partition_field=BUCKET_COLUMN)
    left = {r[0] for r in merged.select(BUCKET_COLUMN).distinct().collect()}
    for bucket in sorted(set(touched) - left):
        clear_bucket(spark, name, merged, bucket)
    return name


def clear_bucket(spark: SparkSession, name: str, merged: DataFrame, bucket: int) -> None:
    """Empty one bucket of a merge target, which a dynamic overwrite without rows for it leaves as it was."""
    view = unique_name("no_customers")
    merged.drop(BUCKET_COLUMN).where(F.lit(False)).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({BUCKET_COLUMN} = {bucket}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def customer_updates_merge(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """The customer table after merging its change feed into it.

    ``buckets`` sets how finely the table is split for merges; size it so a
    bucket holds a few hundred megabytes (for example 1024 for a 300 GB
    customer table).
    """
    warehouse = CatalogWarehouse(unique_name("crm"), scratch_path(spark, "crm"))
    create_merge_target(warehouse, "customers", _accounts(spark, root), buckets)
    updates = table(spark, root, "customer_updates")
    name = merge_into_table(spark, warehouse, "customers", updates, buckets)
    return spark.table(name).select(*CUSTOMER_COLUMNS)


CUSTOMER_UPDATES_MERGE_SQL = """
WITH last AS (SELECT * FROM customer_updates
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1),
first AS (SELECT customer_id, min(changed_at) AS first_change FROM customer_updates GROUP BY 1)
SELECT coalesce(a.customer_id, l.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NULL THEN a.full_name ELSE l.full_name END AS full_name,
       CASE WHEN l.customer_id IS NULL THEN a.email ELSE l.email END AS email,
       CASE WHEN l.customer_id IS NULL THEN a.country ELSE l.country END AS country,
       CASE WHEN l.customer_id IS NULL THEN a.segment ELSE l.segment END AS segment,
       coalesce(a.signup_date, CAST(timezone('UTC', f.first_change) AS DATE)) AS signup_date,
       CASE WHEN l.customer_id IS NULL THEN a.loyalty_points ELSE l.loyalty_points END AS loyalty_points,
       CASE WHEN l.customer_id IS NULL THEN a.is_active ELSE l.is_active END AS is_active,
       CASE WHEN l.customer_id IS NULL THEN a.updated_at ELSE l.changed_at END AS updated_at
FROM customer_accounts a FULL OUTER JOIN last l ON a.customer_id = l.customer_id
LEFT JOIN first f ON f.customer_id = coalesce(a.customer_id, l.customer_id)
WHERE l.customer_id IS NULL OR l.op <> 'D'
"""


def scd2_history(current: DataFrame, updates: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Type-2 history: one row per customer version with its validity interval.

    Versions in order: the table row (valid from its updated_at), then each
    distinct change by changed_at and change_id. A delete adds no version and
    ends the one before. valid_to is the time of the next event of the
    customer. The ordering windows run per (customer, day) and carry across
    days through a small per-day summary, so a customer with a very long
    history is still processed in parallel.
    """
    base = current.select(
        "customer_id", F.lit(None).cast("long").alias("change_id"), F.lit("A").alias("op"),
        *CHANGE_VALUES, F.col("updated_at").alias("valid_from"), F.lit(0).alias("__src"))
    changes = updates.dropDuplicates(["change_id"]).select(
        "customer_id", "change_id", "op", *CHANGE_VALUES, F.col("changed_at").alias("valid_from"),
        F.lit(1).alias("__src"))
    events = base.unionByName(changes).withColumn("__seq", F.coalesce("change_id", F.lit(-1).cast("long")))
    # The table row comes first whatever its time, so it gets its own bucket before all days.
    bucket = F.when(F.col("__src") == 0, F.lit(-(2 ** 62))).otherwise(
        ordered.time_bucket("valid_from", bucket_seconds))
    order = ["__src", "valid_from", "__seq"]
    with_next = ordered.neighbour(events, ["customer_id"], order, bucket, carry=["valid_from"], prefix="__next_",
                                  direction="next", null_keys=False)
    versions = with_next.where(F.col("op") != "D")
    numbered = ordered.running_count(versions, ["customer_id"], order, bucket, "version", ties_share=False,
                                     null_keys=False)
    return numbered.select(
        "customer_id", F.col("version").cast("int"), "change_id", *CHANGE_VALUES, "valid_from",
        F.col("__next_valid_from").alias("valid_to"),
        F.col("__next_valid_from").isNull().alias("is_current"))


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of every customer from the table and its change feed."""
    return scd2_history(_accounts(spark, root), table(spark, root, "customer_updates"))


CUSTOMER_SCD2_HISTORY_SQL = """
WITH ev AS (
  SELECT customer_id, NULL::BIGINT AS change_id, 'A' AS op, full_name, email, country, segment, loyalty_points,
         is_active, updated_at AS valid_from, 0 AS src FROM customer_accounts
  UNION ALL
  SELECT DISTINCT ON (change_id) customer_id, change_id, op, full_name, email, country, segment, loyalty_points,
         is_active, changed_at, 1 FROM customer_updates),
o AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY src, valid_from, coalesce(change_id, -1))
          AS valid_to FROM ev)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY src, valid_from, coalesce(change_id, -1)) AS INTEGER)
         AS version,
       change_id, full_name, email, country, segment, loyalty_points, is_active, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM o WHERE op <> 'D'
"""


# ---------------------------------------------------------------- repair of the copy


def customer_copy_repair(spark: SparkSession, root: str) -> DataFrame:
    """What had to change to make the warehouse copy equal to the customer table again."""
    base = scratch_path(spark, "customer_copy")
    accounts, copy = RangedTable(f"{base}/accounts", "customer_id"), RangedTable(f"{base}/copy", "customer_id")
    accounts.write(_accounts(spark, root))
    copy.write(_snapshot(spark, root))
    return repair(spark, accounts, copy, _accounts(spark, root).schema, f"{base}/changes")


_COMPARED = ("full_name", "email", "country", "segment", "signup_date", "loyalty_points", "is_active", "updated_at")
CUSTOMER_COPY_REPAIR_SQL = f"""
WITH d AS (SELECT coalesce(a.customer_id, s.customer_id) AS customer_id, count(a.customer_id) AS sources,
                  count(s.customer_id)::BIGINT AS target_rows,
                  list_filter([{", ".join(f"CASE WHEN bool_or(a.{c} IS DISTINCT FROM s.{c}) THEN '{c}' END" for c in _COMPARED)}],
                              lambda c: c IS NOT NULL) AS changed
           FROM customer_accounts a FULL JOIN customer_snapshot s ON a.customer_id = s.customer_id GROUP BY 1)
SELECT customer_id, CASE WHEN target_rows = 0 THEN 'insert' WHEN sources = 0 THEN 'delete' ELSE 'replace' END AS action,
       target_rows, CASE WHEN target_rows = 0 OR sources = 0 THEN [] ELSE changed END AS changed_columns
FROM d WHERE target_rows <> 1 OR sources = 0 OR len(changed) > 0
"""


# ---------------------------------------------------------------- fills and scaling


def customer_fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """NULL country becomes 'UNKNOWN' and NULL loyalty points 0; blanks are values and stay."""
    return fill_value(_accounts(spark, root), {"country": "UNKNOWN", "loyalty_points": 0})


CUSTOMER_FILL_DEFAULTS_SQL = """
SELECT customer_id, full_name, email, coalesce(country, 'UNKNOWN') AS country, segment, signup_date,
       coalesce(loyalty_points, 0) AS loyalty_points, is_active, updated_at
FROM customer_accounts
"""


def country_fill_mode(spark: SparkSession, root: str) -> DataFrame:
    """NULL country filled with the most frequent exact country value (ties: smallest value)."""
    return fill_statistic(_accounts(spark, root), ["country"], "mode")


COUNTRY_FILL_MODE_SQL = """
WITH m AS (SELECT country FROM customer_accounts WHERE country IS NOT NULL
           GROUP BY country ORDER BY count(*) DESC, country COLLATE "binary" ASC LIMIT 1)
SELECT customer_id, full_name, email, coalesce(country, (SELECT country FROM m)) AS country, segment, signup_date,
       loyalty_points, is_active, updated_at
FROM customer_accounts
"""


def loyalty_points_minmax(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty points scaled to [0, 1] over the whole table."""
    acc = _accounts(spark, root).select("customer_id", "loyalty_points")
    return scale_column(acc, "loyalty_points", "minmax")


LOYALTY_POINTS_MINMAX_SQL = """
WITH s AS (SELECT min(loyalty_points) AS lo, max(loyalty_points) AS hi FROM customer_accounts)
SELECT customer_id, loyalty_points,
       CASE WHEN s.hi = s.lo THEN NULL ELSE (loyalty_points - s.lo) / (s.hi - s.lo) END AS loyalty_points_scaled
FROM customer_accounts, s
"""


# ---------------------------------------------------------------- duplicates


def normalized_email(col: str = "email"):
    return F.lower(F.trim(F.col(col)))


def normalized_name(col: str = "full_name"):
    return F.lower(F.regexp_replace(F.trim(F.col(col)), " +", " "))


def star_links(df: DataFrame, keys: list[str]) -> DataFrame:
    """Link each record to the smallest id sharing its keys: one edge per record, never all pairs."""
    rooted = df.groupBy(*keys).agg(F.min("customer_id").alias("dst"))
    return df.join(rooted, keys).select(F.col("customer_id").alias("src"), "dst").where(F.col("src") != F.col("dst"))


def duplicate_groups(accounts: DataFrame) -> DataFrame:
    """Accounts linked by a shared normalized email, or by normalized name and signup date.

    Groups are connected components of the links, however long the chains;
    each account of a group of two or more gets the group's smallest
    customer_id and its size.
    """
    keyed = accounts.select("customer_id", normalized_email().alias("email_key"),
                            normalized_name().alias("name_key"), "signup_date")
    by_email = star_links(keyed.where(F.col("email_key").isNotNull()), ["email_key"])
    by_name = star_links(keyed.where(F.col("name_key").isNotNull() & F.col("signup_date").isNotNull()),
                          ["name_key", "signup_date"])
    labels = connected_components(by_email.unionByName(by_name))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("long")))


def duplicate_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customer accounts that likely denote one person."""
    return duplicate_groups(_accounts(spark, root))


def customer_change_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the change feed: distinct changes by operation, customers touched, repeat deliveries.

    A change counts once however often it is delivered; ``redeliveries``
    counts the extra copies, to watch the feed's delivery quality.
    """
    updates = table(spark, root, "customer_updates")
    per_change = updates.groupBy("change_id").agg(
        F.first("op").alias("op"), F.first("customer_id").alias("customer_id"),
        F.first("changed_at").alias("changed_at"), F.count(F.lit(1)).alias("copies"))
    return per_change.groupBy(utc_date("changed_at").alias("day")).agg(
        F.count_if(F.col("op") == "I").cast("long").alias("inserts"),
        F.count_if(F.col("op") == "U").cast("long").alias("updates"),
        F.count_if(F.col("op") == "D").cast("long").alias("deletes"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("copies") - 1).cast("long").alias("redeliveries"))


CUSTOMER_CHANGE_ACTIVITY_SQL = """
WITH c AS (SELECT change_id, any_value(op) AS op, any_value(customer_id) AS customer_id,
                  any_value(changed_at) AS changed_at, count(*) AS copies
           FROM customer_updates GROUP BY change_id)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day,
       count(*) FILTER (WHERE op = 'I')::BIGINT AS inserts, count(*) FILTER (WHERE op = 'U')::BIGINT AS updates,
       count(*) FILTER (WHERE op = 'D')::BIGINT AS deletes, count(DISTINCT customer_id)::BIGINT AS customers,
       sum(copies - 1)::BIGINT AS redeliveries
FROM c GROUP BY 1
"""
