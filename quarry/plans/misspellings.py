"""Customers who may have registered twice because they misspelt their email."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.spelling import misspelt_pairs
from quarry.plans.common import table
from quarry.session import scratch_path
from quarry.sources.files import staged


def similar_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of emails one or two typing errors apart, over database and app accounts, with the accounts of each."""
    both = table(spark, root, "customer_accounts").select("email").unionByName(
        table(spark, root, "app_accounts").select("email"))
    emails = (both.select(F.lower(F.trim("email")).alias("email")).where(F.col("email") != "")
              .groupBy("email").agg(F.count("email").alias("accounts")))
    emails = staged(emails, scratch_path(spark, "emails"))
    pairs = misspelt_pairs(emails, "email").select(F.col("a").alias("email_a"), F.col("b").alias("email_b"), "edits")
    for side in ("a", "b"):
        pairs = pairs.join(emails.select(F.col("email").alias(f"email_{side}"), F.col("accounts").alias(f"accounts_{side}")),
                           f"email_{side}")
    return pairs.select("email_a", "email_b", "edits", "accounts_a", "accounts_b")


#: All pairs compared; its edit distance counts bytes, which are characters only in plain ASCII.
SIMILAR_CUSTOMER_EMAILS_ASCII_SQL = """
WITH e AS (SELECT lower(trim(email, ' ')) AS email, count(*)::BIGINT AS accounts
           FROM (SELECT email FROM customer_accounts UNION ALL SELECT email FROM app_accounts)
           WHERE trim(email, ' ') <> '' GROUP BY 1)
SELECT a.email AS email_a, b.email AS email_b, levenshtein(a.email, b.email)::INTEGER AS edits,
       a.accounts AS accounts_a, b.accounts AS accounts_b
FROM e a JOIN e b ON a.email < b.email AND abs(length(a.email) - length(b.email)) <= 2
WHERE levenshtein(a.email, b.email) <= 2
"""
