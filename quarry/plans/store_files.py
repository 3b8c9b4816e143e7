"""Store CSV files after their first parsing: repair of quarantined lines, and replay in landing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.csvline import split_fields
from quarry.operators.clean import drop_nulls, trim_strings
from quarry.operators.incremental import IncrementalTotals, overwrite_periods
from quarry.operators.relational import with_columns_once
from quarry.plans.common import MONEY_SUM_SQL, table
from quarry.plans.loads import IDENTIFIERS, aggregate_daily
from quarry.plans.stores import STORE_CSV_SCHEMA, STORE_ROWS_SQL, ingest_store_csv, store_rows, typed_fields
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.files import FileStore, read_written

US_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
COMMA_AMOUNT = r"^-?\d+,\d+$"
SALES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("repair", T.StringType()), *STORE_CSV_SCHEMA.fields])


def repaired_lines(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines that are valid once a US-style date or a decimal comma, or both, is rewritten.

    ``repair`` names what was rewritten: ``date``, ``amount`` or ``date,amount``.
    """
    date = F.get("fields", F.lit(1)).rlike(US_DATE)
    amount = F.get("fields", F.lit(4)).rlike(COMMA_AMOUNT)
    mended = F.transform("fields", lambda x, i: (
        F.when((i == 1) & date, F.regexp_replace(x, US_DATE, "$3-$1-$2"))
        .when((i == 4) & amount, F.translate(x, ",", ".")).otherwise(x)))
    lines = (quarantine.select("source_file", "line_number", "text", split_fields(F.col("text")).alias("fields"))
             .where(date | amount)
             .withColumn("repair", F.concat_ws(",", F.when(date, "date"), F.when(amount, "amount")))
             .withColumn("mended", mended))
    typed = with_columns_once(lines, typed_fields(F.col("text"), F.col("mended")))
    return typed.where(F.col("reason").isNull()).select(*SALES_SCHEMA.fieldNames())


def repair_quarantine(spark: SparkSession, store: FileStore, table_path: str, quarantine_path: str) -> DataFrame:
    """Move repairable lines from the quarantine to the store sales table; returns that table.

    Lines that the table already has are not added again, so a run that broke
    off between the two steps can simply be repeated.
    """
    checkpoint_root(spark)
    line = ["source_file", "line_number"]
    quarantine = store.read(spark, quarantine_path)
    sales = store.read(spark, table_path, schema=SALES_SCHEMA)
    mended = repaired_lines(quarantine).checkpoint()
    rest = quarantine.join(mended, line, "left_anti").checkpoint()  # its folder is replaced below
    store.write(mended.join(sales, line, "left_anti"), table_path, mode="append")
    store.write(rest, quarantine_path)
    return store.read(spark, table_path, schema=SALES_SCHEMA)


def store_quarantine_repair(spark: SparkSession, root: str) -> DataFrame:
    """The store rows that come from repaired lines, after a load and a repair of its quarantine."""
    store = FileStore(scratch_path(spark, "store_repair"))
    ingest_store_csv(table(spark, root, "store_csv_lines"), store, "rows", "quarantine")
    return repair_quarantine(spark, store, "rows", "quarantine").where(F.col("repair").isNotNull())


STORE_QUARANTINE_REPAIR_SQL = r"""
WITH f AS (SELECT file_path AS source_file, line_number, regexp_replace(line, '\r$', '') AS text
           FROM store_csv_lines WHERE line_number > 1),
g AS (SELECT *, list_transform(
               regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
               lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
      FROM f WHERE regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')),
m AS (SELECT *, regexp_full_match(v[2], '[0-9]{2}/[0-9]{2}/[0-9]{4}') AS d,
             regexp_full_match(v[5], '-?[0-9]+,[0-9]+') AS a FROM g WHERE len(v) = 7),
t AS (SELECT source_file, line_number, concat_ws(',', CASE WHEN d THEN 'date' END, CASE WHEN a THEN 'amount' END) AS repair,
             v[1] AS transaction_id,
             CASE WHEN d THEN try_strptime(v[2], '%m/%d/%Y')::DATE
                  WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v[2], '%Y-%m-%d')::DATE
                  END AS transaction_date,
             v[3] AS product_id, nullif(v[4], '') AS customer_id,
             CASE WHEN a THEN replace(v[5], ',', '.')::DOUBLE
                  WHEN regexp_full_match(v[5], '-?[0-9]+(\.[0-9]+)?') THEN v[5]::DOUBLE END AS amount,
             CASE WHEN regexp_full_match(v[6], '-?[0-9]+') THEN try_cast(v[6] AS BIGINT) END AS quantity,
             nullif(v[7], '') AS region
      FROM m WHERE d OR a)
SELECT * FROM t WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND quantity IS NOT NULL
"""


# ---------------------------------------------------------------- replay in landing order

LANDED = T.StructField("landed_at", T.TimestampType())
TOTALS_SCHEMA = ("product_id string, amount_sum decimal(18,2), quantity_sum bigint, transaction_id_count_distinct bigint, "
                 "customer_id_count_distinct bigint, first_landed_at timestamp, last_landed_at timestamp, "
                 "transaction_date date")


def store_daily_totals(rows: DataFrame) -> DataFrame:
    """Daily totals per product, with the first and last landing time of their rows."""
    landed = rows.groupBy("product_id", "transaction_date").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    same = F.col("t.product_id").eqNullSafe(F.col("l.product_id")) & F.col("t.transaction_date").eqNullSafe(
        F.col("l.transaction_date"))
    return aggregate_daily(rows).alias("t").join(landed.alias("l"), same).select(
        "t.*", "first_landed_at", "last_landed_at")


class StoreFileReplay:
    """Daily store totals, brought up to date by one batch of landed files after the other.

    Batches must come in landing order. A late file updates its own days, and
    a file that landed before, or has a copy that did, adds nothing.
    """

    def __init__(self, folder: str):
        self.totals_path = f"{folder}/daily"
        self.totals = IncrementalTotals(f"{folder}/rows", STORE_CSV_SCHEMA, "transaction_date", store_daily_totals,
                                        overwrite_periods(self.totals_path, "transaction_date"), (LANDED,))

    def load(self, lines: DataFrame, landings: DataFrame, number: int) -> None:
        """Load the files that ``landings`` (file_path, landed_at) announces, as load ``number``."""
        first = landings.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
        good, _ = store_rows(lines.join(first, "file_path", "left_semi"))
        clean = drop_nulls(trim_strings(good), IDENTIFIERS)
        self.totals.apply(clean.join(first.withColumnRenamed("file_path", "source_file"), "source_file"), number)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_written(lambda: spark.read.schema(TOTALS_SCHEMA).parquet(self.totals_path), TOTALS_SCHEMA, spark)


def store_late_file_replay(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Daily store totals after replaying all landings in ``runs`` equal spans of time, oldest first."""
    lines, landings = table(spark, root, "store_csv_lines"), table(spark, root, "store_file_landings")
    replay = StoreFileReplay(scratch_path(spark, "store_replay"))
    first, last = landings.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    if first is not None:
        width = (last - first) // runs + 1
        span = F.floor((F.unix_micros("landed_at") - first) / width)
        for number in range(runs):
            replay.load(lines, landings.where(span == number), number)
    return replay.read(spark).select(
        "product_id", "transaction_date", "amount_sum", "quantity_sum", "transaction_id_count_distinct",
        "customer_id_count_distinct", "first_landed_at", "last_landed_at")


STORE_LATE_FILE_REPLAY_SQL = f"""
WITH {STORE_ROWS_SQL},
l AS (SELECT file_path, min(landed_at) AS landed_at FROM store_file_landings GROUP BY 1),
r AS (SELECT trim(transaction_id, ' ') AS transaction_id, transaction_date, trim(product_id, ' ') AS product_id,
             trim(customer_id, ' ') AS customer_id, amount, quantity, trim(region, ' ') AS region, min(landed_at) AS landed_at
      FROM store_rows JOIN l ON l.file_path = source_file GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT product_id, transaction_date, {MONEY_SUM_SQL} AS amount_sum, sum(quantity)::BIGINT AS quantity_sum,
       count(DISTINCT transaction_id)::BIGINT AS transaction_id_count_distinct,
       count(DISTINCT customer_id)::BIGINT AS customer_id_count_distinct,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM r WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
"""
