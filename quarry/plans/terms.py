"""Frequent search terms from one bounded summary per day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.payload import accepted_events
from quarry.functions.time import utc_date
from quarry.operators.incremental import in_values, overwrite_periods
from quarry.operators.relational import sql_transform
from quarry.plans.common import table
from quarry.plans.events import EVENTS_SQL
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.files import read_written
from quarry.streaming.searches import SEARCH_STATEMENT

#: Counters of a summary. Counts are off by at most 3.5 / 16,384 of the day's searches, about 0.02%.
COUNTERS = 16_384
#: Share of a day's searches from which a term counts as frequent.
FREQUENT_SHARE = 0.004
SUMMARY_SCHEMA = ("terms struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>, "
                  "day_searches long, day date")


@dataclass(frozen=True)
class DailyTerms:
    """A table with one heavy-hitter sketch of the search terms per day.

    A sketch keeps ``COUNTERS`` terms at most, however many different ones a day has, and
    sketches made from parts of a day unite with the same error. Rows that are
    added twice count twice. The days of one load are collected to the driver: days, not rows.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_written(lambda: spark.read.schema(SUMMARY_SCHEMA).parquet(self.path), SUMMARY_SCHEMA, spark)

    def add(self, searches: DataFrame) -> None:
        """Adds searches (day, term) to the summaries of their days."""
        spark = searches.sparkSession
        checkpoint_root(spark)
        fresh = searches.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(term, {COUNTERS})").alias("terms"),
                                            F.count("term").alias("day_searches")).checkpoint()
        days = [r[0] for r in fresh.select("day").collect()]
        if days:
            known = self.read(spark).where(in_values("day", days))
            # Kept apart first, as the folders it is read from are replaced.
            united = known.unionByName(fresh).groupBy("day").agg(
                F.expr(f"approx_top_k_combine(terms, {COUNTERS})").alias("terms"),
                F.sum("day_searches").alias("day_searches")).checkpoint()
            overwrite_periods(self.path, "day")(united)

    def frequent(self, spark: SparkSession, share: float = FREQUENT_SHARE) -> DataFrame:
        """Per day, the terms with at least ``share`` of its searches, and their estimated number."""
        # At most 1 / share terms can be that frequent, and a few more by the error of their counts.
        most = int(2 / share)
        found = self.read(spark).select("day", "day_searches",
                                        F.expr(f"inline(approx_top_k_estimate(terms, {most}))").alias("term", "searches"))
        return found.where(F.col("searches") >= F.col("day_searches") * share).select("day", "term", "searches", "day_searches")


def frequent_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Each day's frequent search terms, from the summaries of all delivered searches."""
    events = accepted_events(table(spark, root, "bus_messages"))
    searches = sql_transform(events, SEARCH_STATEMENT, "events").select(utc_date("event_timestamp").alias("day"), "term")
    terms = DailyTerms(scratch_path(spark, "daily_terms"))
    terms.add(searches)
    return terms.frequent(spark)


#: The exact number of each term's searches, frequent or not.
SEARCH_TERMS_EXACT_SQL = f"""
WITH {EVENTS_SQL.replace("SELECT DISTINCT ON (messageId) messageId", "SELECT messageId")},
t AS (SELECT event_timestamp::DATE AS day, lower(regexp_replace(trim(json_extract_string(properties, '$.query'), ' '), ' +', ' ', 'g')) AS term
      FROM events WHERE event_type = 'search' AND json_type(properties, '$.query') = 'VARCHAR')
SELECT day, term, count(*)::BIGINT AS searches, sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_searches
FROM t WHERE term <> '' GROUP BY day, term
"""
