"""Store CSV exports: typed parsing with quarantine, per-file audit, and both sales channels.

Store files are landed as a table of raw lines (file path, line number,
text). Parsing works on that table directly with column expressions, so
every row keeps its file and line number and no file is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.csvline import (parse_date, parse_decimal_text, parse_integer, split_fields,
                                      strip_line_end, well_formed)
from quarry.operators.relational import with_columns_once
from quarry.plans.common import (AMOUNT_SQL, CURRENT_LINES_SQL, MONEY_SUM_SQL, amount, current_lines, money_sum,
                                 real_customer, region_norm, table, trimmed)
from quarry.session import scratch_path
from quarry.sources.files import FileStore, staged

# The declared layout of a store export: seven columns in this order, with their types.
STORE_CSV_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("region", T.StringType()),
])
RETRY_SUFFIX = "_retry.csv"


def _typed(field: T.StructField, text):
    if isinstance(field.dataType, T.DateType):
        return parse_date(text)
    if isinstance(field.dataType, T.DoubleType):
        return parse_decimal_text(text)
    if isinstance(field.dataType, T.LongType):
        return parse_integer(text)
    return text


def parse_store_lines(lines: DataFrame, schema: T.StructType = STORE_CSV_SCHEMA) -> DataFrame:
    """Parse raw export lines against a declared schema.

    Line 1 of a file is its header; a trailing carriage return is removed and
    empty lines are skipped. Returns every data line with ``source_file``,
    ``line_number``, ``text``, the typed columns of ``schema`` and ``reason``
    (NULL for a valid line). A line is valid with exactly as many fields as
    the schema, no unclosed or stray quote, and every typed field parsing
    (date ``yyyy-MM-dd``, decimal amount, integer quantity). Empty customer
    or region text becomes NULL; other text is kept exactly.
    """
    text = strip_line_end(F.col("line"))
    data = (lines.where(F.col("line_number") > 1)
            .select(F.col("file_path").alias("source_file"), "line_number", text.alias("text"))
            .where(F.col("text") != ""))
    data = data.withColumn("__f", split_fields(F.col("text")))
    return with_columns_once(data, typed_fields(F.col("text"), F.col("__f"), schema)).drop("__f")


def typed_fields(text: Column, fields: Column, schema: T.StructType = STORE_CSV_SCHEMA) -> dict[str, Column]:
    """The typed columns of a line split into ``fields``, and ``reason``: why the line is not valid, else NULL."""
    cols: dict = {}
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        value = _typed(field, raw)
        if field.name in ("customer_id", "region"):
            value = F.when(raw != "", raw)
        cols[field.name] = value.cast(field.dataType)
    typed_ok = [cols[f.name].isNotNull() for f in schema.fields
                if isinstance(f.dataType, (T.DateType, T.DoubleType, T.LongType))]
    cols["reason"] = (
        F.when(~well_formed(text), F.lit("unbalanced quotes"))
        .when(F.size(fields) != len(schema.fields),
              F.concat(F.lit("expected 7 fields, found "), F.size(fields).cast("string")))
        .when(~typed_ok[0], F.lit("bad transaction_date"))
        .when(~typed_ok[1], F.lit("bad amount"))
        .when(~typed_ok[2], F.lit("bad quantity")))
    return cols


STORE_ROW_COLUMNS = ("source_file", "line_number", *[f.name for f in STORE_CSV_SCHEMA.fields])


def store_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantine with file, line number, text and reason)."""
    parsed = parse_store_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select(*STORE_ROW_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("source_file", "line_number", "text", "reason")
    return good, bad


def ingest_store_csv(lines: DataFrame, store: FileStore, table_path: str, quarantine_path: str) -> str:
    """Write valid store rows as a Parquet table and malformed lines to the quarantine."""
    parsed = staged(parse_store_lines(lines), scratch_path(lines.sparkSession, "parsed_store_lines"))
    store.write(parsed.where(F.col("reason").isNotNull())
                .select("source_file", "line_number", "text", "reason"), quarantine_path)
    return store.write(parsed.where(F.col("reason").isNull()).select(*STORE_ROW_COLUMNS), table_path)


def store_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed store rows from the landed CSV lines, written as a table and read back."""
    store = FileStore(scratch_path(spark, "store_sales"))
    ingest_store_csv(table(spark, root, "store_csv_lines"), store, "rows", "quarantine")
    return store.read(spark, "rows").select(*STORE_ROW_COLUMNS)


# Expected-result SQL (DuckDB): valid store rows, parsed with the same rules.
STORE_ROWS_SQL = r"""
d AS (SELECT file_path AS source_file, line_number, regexp_replace(line, '\r$', '') AS text
      FROM store_csv_lines WHERE line_number > 1),
f AS (SELECT *, list_transform(
               regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
               lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
      FROM d WHERE text <> ''
        AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')),
t AS (SELECT source_file, line_number, v[1] AS transaction_id,
             CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(v[2], '%Y-%m-%d')::DATE END
               AS transaction_date,
             v[3] AS product_id, nullif(v[4], '') AS customer_id,
             CASE WHEN regexp_full_match(v[5], '-?[0-9]+(\.[0-9]+)?') THEN v[5]::DOUBLE END AS amount,
             CASE WHEN regexp_full_match(v[6], '-?[0-9]+') THEN try_cast(v[6] AS BIGINT) END AS quantity,
             nullif(v[7], '') AS region
      FROM f WHERE len(v) = 7),
store_rows AS (SELECT * FROM t WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND quantity IS NOT NULL)"""

STORE_CSV_INGEST_SQL = f"WITH {STORE_ROWS_SQL} SELECT * FROM store_rows"


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, valid and bad rows, byte-order mark, and repeated uploads.

    A file repeats another when both have the same number of lines and the
    same text at every line number. Each file is summarized by its line
    count and two order-independent sums of per-line hashes (64 and 32 bit);
    files sharing the summary are repeats. Only one small row per file is
    grouped, however large the files.
    """
    parsed = parse_store_lines(lines)
    quality = parsed.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"))
    shape = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum(F.xxhash64("line_number", "line").cast("decimal(38,0)")).alias("__h1"),
        F.sum(F.hash("line", "line_number").cast("long")).alias("__h2"),
        F.max(F.when(F.col("line_number") == 1, F.col("line").startswith("﻿"))).alias("has_bom"))
    copies = shape.groupBy("__lines", "__h1", "__h2").agg(F.count(F.lit(1)).alias("__copies"))
    shape = shape.join(copies, ["__lines", "__h1", "__h2"]).withColumn("repeats_other", F.col("__copies") > 1)
    out = shape.join(quality, "file_path", "left")
    return out.select(
        "file_path",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("valid_rows", F.lit(0))).cast("long").alias("bad_lines"),
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        "repeats_other")


def store_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed store file: data lines, valid rows, bad lines, BOM and repeated-upload flags."""
    return file_audit(table(spark, root, "store_csv_lines"))


STORE_FILE_AUDIT_SQL = f"""
WITH {STORE_ROWS_SQL},
dl AS (SELECT file_path, count(*) AS data_lines FROM store_csv_lines
       WHERE line_number > 1 AND regexp_replace(line, '\\r$', '') <> '' GROUP BY 1),
vr AS (SELECT source_file AS file_path, count(*) AS valid_rows FROM store_rows GROUP BY 1),
fp AS (SELECT file_path, count(*) AS n, string_agg(line, chr(10) ORDER BY line_number) AS body,
              bool_or(line_number = 1 AND starts_with(line, chr(65279))) AS has_bom
       FROM store_csv_lines GROUP BY 1),
rep AS (SELECT n, body, count(*) AS copies FROM fp GROUP BY 1, 2)
SELECT fp.file_path, coalesce(dl.data_lines, 0)::BIGINT AS data_lines, coalesce(vr.valid_rows, 0)::BIGINT AS valid_rows,
       (coalesce(dl.data_lines, 0) - coalesce(vr.valid_rows, 0))::BIGINT AS bad_lines, fp.has_bom,
       rep.copies > 1 AS repeats_other
FROM fp JOIN rep USING (n, body) LEFT JOIN dl USING (file_path) LEFT JOIN vr USING (file_path)
"""


# ---------------------------------------------------------------- both channels


def _store_side(spark: SparkSession, root: str) -> DataFrame:
    good, _ = store_rows(table(spark, root, "store_csv_lines"))
    return good.where(~F.col("source_file").endswith(RETRY_SUFFIX))


CHANNEL_COLUMNS = ("transaction_id", "transaction_date", "product_id", "customer_id", "amount", "quantity", "region")


def all_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current online lines and valid store rows (repeat uploads left out) in one table, by channel."""
    def shape(df: DataFrame, channel: str) -> DataFrame:
        return df.select(F.lit(channel).alias("channel"), "transaction_id", "transaction_date",
                         trimmed("product_id").alias("product_id"), real_customer().alias("customer_id"),
                         amount().alias("amount"), "quantity", region_norm().alias("region"))
    online = shape(current_lines(table(spark, root, "raw_transactions")), "online")
    store = shape(_store_side(spark, root).select(*CHANNEL_COLUMNS), "store")
    return online.unionByName(store)


ALL_CHANNEL_SALES_SQL = f"""
WITH {CURRENT_LINES_SQL}, {STORE_ROWS_SQL}
SELECT 'online' AS channel, transaction_id, transaction_date, trim(product_id, ' ') AS product_id,
       nullif(customer_id, '') AS customer_id, {AMOUNT_SQL} AS amount, quantity, upper(trim(region, ' ')) AS region
FROM cur
UNION ALL
SELECT 'store', transaction_id, transaction_date, trim(product_id, ' '), nullif(customer_id, ''), amount, quantity,
       upper(trim(region, ' '))
FROM store_rows WHERE NOT ends_with(source_file, '_retry.csv')
"""


def store_vs_online_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day present in both channels: online and store amounts and line counts."""
    online = (current_lines(table(spark, root, "raw_transactions"))
              .withColumn("product_id", trimmed("product_id"))
              .where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
              .groupBy("product_id", "transaction_date")
              .agg(money_sum().alias("online_amount"), F.count(F.lit(1)).alias("online_lines")))
    store = (_store_side(spark, root).withColumn("product_id", trimmed("product_id"))
             .where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("product_id", "transaction_date")
             .agg(money_sum().alias("store_amount"), F.count(F.lit(1)).alias("store_lines")))
    return online.join(store, ["product_id", "transaction_date"]).select(
        "product_id", "transaction_date", "online_amount", F.col("online_lines").cast("long"),
        "store_amount", F.col("store_lines").cast("long"))


STORE_VS_ONLINE_DAILY_SQL = f"""
WITH {CURRENT_LINES_SQL}, {STORE_ROWS_SQL},
o AS (SELECT trim(product_id, ' ') AS product_id, transaction_date, {MONEY_SUM_SQL} AS online_amount,
             count(*)::BIGINT AS online_lines
      FROM cur WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT trim(product_id, ' ') AS product_id, transaction_date, {MONEY_SUM_SQL} AS store_amount,
             count(*)::BIGINT AS store_lines
      FROM store_rows WHERE NOT ends_with(source_file, '_retry.csv') AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT o.product_id, o.transaction_date, online_amount, online_lines, store_amount, store_lines
FROM o JOIN s USING (product_id, transaction_date)
"""
