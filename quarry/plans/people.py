"""Customers across systems: one master record per person, and erasure of deleted customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.plans.common import table
from quarry.plans.customers import CUSTOMER_COLUMNS, normalized_name, star_links
from quarry.session import scratch_path
from quarry.sources.files import FileStore, staged


def crosswalk(accounts: DataFrame) -> DataFrame:
    """Each customer_id with its master_id: the smallest customer_id of the same person.

    Accounts belong to one person when a shared customer_id, email, or name
    and signup date links them, directly or through others. Emails and names
    are compared in lower case with single inner spaces and no outer ones.
    """
    keyed = accounts.select("customer_id", normalized_name("email").alias("email_key"),
                            normalized_name("full_name").alias("name_key"), "signup_date")
    links = star_links(keyed.where(F.col("email_key") != ""), ["email_key"]).unionByName(
        star_links(keyed.where((F.col("name_key") != "") & F.col("signup_date").isNotNull()), ["name_key", "signup_date"]))
    people = connected_components(links).withColumnRenamed("node", "customer_id")
    return accounts.select("customer_id").distinct().join(people, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("master_id"))


def master_records(accounts: DataFrame, ids: DataFrame) -> DataFrame:
    """One record per person: the newest value of each attribute that is neither NULL nor blank.

    ``accounts`` carries ``source_rank``, which decides between accounts of
    the same time and id.
    """
    age = F.struct(-F.unix_micros("updated_at"), "customer_id", "source_rank")

    def newest(name: str) -> Column:
        return F.min_by(name, F.when(F.trim(name) != "", age)).alias(name)

    return accounts.join(ids, "customer_id").groupBy("master_id").agg(
        F.count("*").alias("account_count"), *map(newest, ("full_name", "email", "country", "segment")),
        F.min("signup_date").alias("signup_date"), F.sum("loyalty_points").alias("loyalty_points"),
        F.coalesce(F.bool_or("is_active"), F.lit(False)).alias("is_active"), F.max("updated_at").alias("updated_at"))


def merge_people(database: DataFrame, app: DataFrame, store: FileStore, crosswalk_path: str) -> DataFrame:
    """Master records of both account tables; also writes the crosswalk from every account to its master_id."""
    accounts = (database.select(*CUSTOMER_COLUMNS, F.lit(0).alias("source_rank"))
                .unionByName(app.select(*CUSTOMER_COLUMNS, F.lit(1).alias("source_rank"))))
    store.write(crosswalk(accounts), crosswalk_path)
    return master_records(accounts, store.read(database.sparkSession, crosswalk_path))


def customer_master_merge(spark: SparkSession, root: str) -> DataFrame:
    """One master record per person of the customer database and the app."""
    return merge_people(table(spark, root, "customer_accounts"), table(spark, root, "app_accounts"),
                        FileStore(scratch_path(spark, "people")), "crosswalk")


# ---------------------------------------------------------------- erasure


def erased_customers(updates: DataFrame) -> DataFrame:
    """Customers whose last change is a delete: one column, customer_id."""
    last = F.max_by("op", F.struct("changed_at", "change_id"))
    return updates.groupBy("customer_id").agg(last.alias("op")).where(F.col("op") == "D").select("customer_id")


def without_customers(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """``lines`` with customer_id NULL where it is in ``erased``."""
    # Lines without a customer get a key of their own, so they are spread and match nothing.
    named = F.coalesce(F.col("customer_id"), F.lit("")) != ""
    keyed = lines.withColumn("_key", F.when(named, F.col("customer_id")).otherwise(F.col("transaction_id"))) \
        .withColumn("_named", named)
    gone = erased.where(F.col("customer_id") != "").select(F.col("customer_id").alias("_erased"), F.lit(True).alias("_is"))
    joined = keyed.join(gone, (F.col("_key") == F.col("_erased")) & (F.col("_named") == F.col("_is")), "left")
    return joined.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id"))).select(*lines.columns)


def erase_customers(lines: DataFrame, copy: DataFrame, updates: DataFrame, store: FileStore, lines_path: str,
                    copy_path: str) -> None:
    """Write sale lines and customer copy without the deleted customers; raise if one is still named."""
    spark = lines.sparkSession
    erased = staged(erased_customers(updates), scratch_path(spark, "erased_customers"))
    store.write(without_customers(lines, erased), lines_path)
    store.write(copy.join(erased, "customer_id", "left_anti"), copy_path)
    for path in (lines_path, copy_path):
        if not store.read(spark, path).where(F.col("customer_id") != "").join(erased, "customer_id", "left_semi").isEmpty():
            raise RuntimeError(f"{store.uri(path)} still names a deleted customer")


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The sale lines after deleted customers were erased from them and from the warehouse copy."""
    store = FileStore(scratch_path(spark, "erasure"))
    lines = table(spark, root, "raw_transactions")
    erase_customers(lines, table(spark, root, "customer_snapshot"), table(spark, root, "customer_updates"), store,
                    "sale_lines", "customers")
    return store.read(spark, "sale_lines", schema=lines.schema)


CUSTOMER_ERASURE_SQL = """
WITH e AS (SELECT customer_id FROM (SELECT customer_id, arg_max(op, (changed_at, change_id)) AS op
                                    FROM customer_updates GROUP BY 1) WHERE op = 'D')
SELECT * REPLACE (CASE WHEN customer_id NOT IN (SELECT customer_id FROM e) THEN customer_id END AS customer_id)
FROM raw_transactions
"""
