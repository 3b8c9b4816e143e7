"""Loading jobs: the daily sales flagship, the cleaned detail table, the sales table
load with quarantine, the quality gate, landing folders, and warehouse reads and writes.

The building blocks (``daily_sales_pipeline``, ``daily_sales_with_detail``,
``load_sales_table``, ``gated_sales_load``, ``land_by_month``) take their
target locations from the caller. The ``(spark, root)`` functions run them
against fresh locations under the session's shared checkpoint folder and
return what the job wrote, read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.clean import drop_nulls, standardize_names, trim_strings
from quarry.operators.features import SALES_AMOUNT_EDGES, bin_column, bin_expression, date_features
from quarry.operators.quality import conform, not_null, rule_report
from quarry.plans.common import (AMOUNT_SQL, CURRENT_LINES_SQL, MONEY_SUM_SQL, amount, current_lines,
                                 money_sum, table)
from quarry.plans.pipeline import Pipeline, RunResult
from quarry.session import checkpoint_root, scratch_path, unique_name
from quarry.sources.files import FileStore, layout, read_written, staged
from quarry.sources.warehouse import CatalogWarehouse

# The warehouse sales table: column order, types and required (non-nullable) columns.
SALES_TABLE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("transaction_date", T.DateType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("amount", T.DoubleType(), False),
    T.StructField("quantity", T.LongType(), False),
    T.StructField("region", T.StringType(), True),
])

DAILY_KEYS = ("product_id", "transaction_date")
IDENTIFIERS = ("transaction_id", "product_id", "customer_id")


def _warehouse(spark: SparkSession, name: str) -> CatalogWarehouse:
    return CatalogWarehouse(unique_name(name), scratch_path(spark, name))


# ---------------------------------------------------------------- the flagship


def aggregate_daily(df: DataFrame) -> DataFrame:
    """Per (product_id, transaction_date): amount and quantity sums, distinct transactions and customers."""
    return df.groupBy(*DAILY_KEYS).agg(
        money_sum("amount").alias("amount_sum"),
        F.sum("quantity").cast("long").alias("quantity_sum"),
        F.count_distinct("transaction_id").alias("transaction_id_count_distinct"),
        F.count_distinct("customer_id").alias("customer_id_count_distinct"),
    )


def drop_repeats(df: DataFrame, ignore: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """Keep once the rows equal in every column except the load time."""
    return df.dropDuplicates([c for c in df.columns if c not in ignore])


def daily_sales_pipeline(landing: FileStore, pattern: str, warehouse: CatalogWarehouse,
                         target: str = "daily_sales") -> Pipeline:
    """The daily sales job as a pipeline.

    Reads the landing files matching ``pattern``, standardizes names, trims
    strings, drops rows missing an identifier, drops repeated rows, adds date
    features and amount bins, aggregates per product and day, and writes the
    target partitioned by day: a rerun replaces the days it covers.
    """
    return (Pipeline("daily_sales")
            .source(lambda spark: landing.read(spark, pattern), "read_source")
            .transform(standardize_names, "standardize_names")
            .transform(trim_strings, "trim_strings")
            .quality(lambda df: drop_nulls(df, IDENTIFIERS), "drop_nulls")
            .transform(drop_repeats, "drop_repeats")
            .transform(lambda df: date_features(df, "transaction_date"), "date_features")
            .transform(lambda df: bin_column(df, "amount", SALES_AMOUNT_EDGES), "bin_amount")
            .transform(aggregate_daily, "aggregate")
            .sink(lambda df: warehouse.write(df, target, mode="overwrite", partition_field="transaction_date"),
                  "write_target"))


def run_daily_sales(spark: SparkSession, root: str) -> tuple[RunResult, CatalogWarehouse]:
    warehouse = _warehouse(spark, "daily_sales_wh")
    run = daily_sales_pipeline(FileStore(root), "raw_transactions*.parquet", warehouse).run(spark)
    return run, warehouse


def daily_sales_etl(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: clean the raw lines and load daily per-product totals; returns the loaded table."""
    _, warehouse = run_daily_sales(spark, root)
    return warehouse.read_table(spark, "daily_sales").select(
        "product_id", "transaction_date", "amount_sum", "quantity_sum",
        "transaction_id_count_distinct", "customer_id_count_distinct")


DAILY_SALES_ETL_SQL = f"""
WITH t AS (SELECT trim(transaction_id, ' ') AS transaction_id, line_no, transaction_date,
                  trim(product_id, ' ') AS product_id, trim(customer_id, ' ') AS customer_id,
                  amount, quantity, trim(region, ' ') AS region
           FROM raw_transactions),
d AS (SELECT DISTINCT * FROM t
      WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT product_id, transaction_date, {MONEY_SUM_SQL} AS amount_sum, sum(quantity)::BIGINT AS quantity_sum,
       count(DISTINCT transaction_id)::BIGINT AS transaction_id_count_distinct,
       count(DISTINCT customer_id)::BIGINT AS customer_id_count_distinct
FROM d GROUP BY product_id, transaction_date
"""


def run_step_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lineage and per-step row counts of one flagship run, counted during the run."""
    run, _ = run_daily_sales(spark, root)
    return run.audit(spark)


# ---------------------------------------------------------------- cleaned detail, same run


def clean_detail(standardized: DataFrame) -> DataFrame:
    """One current row per sale line with trimmed product and region, date features and amount bin."""
    cur = current_lines(standardized)
    cur = cur.where(F.col("transaction_date").isNotNull() & F.col("product_id").isNotNull()
                    & F.col("customer_id").isNotNull())
    cur = cur.withColumns({"product_id": F.trim("product_id"), "region": F.trim("region"),
                           "amount": amount()})
    cur = date_features(cur, "transaction_date")
    return cur.withColumn("amount_binned", bin_expression(F.col("amount"), SALES_AMOUNT_EDGES))


@dataclass
class SalesLoadResult:
    daily: RunResult
    detail_path: str
    warehouse: CatalogWarehouse


def daily_sales_with_detail(spark: SparkSession, landing: FileStore, pattern: str, warehouse: CatalogWarehouse,
                            detail_path: str) -> SalesLoadResult:
    """Write the daily aggregate and the cleaned detail table from one read of the input.

    The standardized input is written once to the shared scratch folder, and
    both branches read that copy.
    """
    source = staged(standardize_names(landing.read(spark, pattern)), scratch_path(spark, "standardized_sales"))
    layout(clean_detail(source), ["transaction_date"]).write.mode("overwrite").partitionBy("transaction_date") \
        .parquet(detail_path)
    daily = (Pipeline("daily_sales")
             .source(lambda _: source, "read_source")
             .transform(trim_strings, "trim_strings")
             .quality(lambda df: drop_nulls(df, IDENTIFIERS), "drop_nulls")
             .transform(drop_repeats, "drop_repeats")
             .transform(lambda df: date_features(df, "transaction_date"), "date_features")
             .transform(lambda df: bin_column(df, "amount", SALES_AMOUNT_EDGES), "bin_amount")
             .transform(aggregate_daily, "aggregate")
             .sink(lambda df: warehouse.write(df, "daily_sales", mode="overwrite",
                                              partition_field="transaction_date"), "write_target")
             .run(spark))
    return SalesLoadResult(daily, detail_path, warehouse)


DETAIL_COLUMNS = ("transaction_id", "line_no", "transaction_date", "product_id", "customer_id", "amount",
                  "quantity", "region", "ingested_at", "transaction_date_year", "transaction_date_month",
                  "transaction_date_day", "transaction_date_dayofweek", "transaction_date_quarter",
                  "transaction_date_weekofyear", "amount_binned")


def clean_sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned sale-line table, written beside the daily aggregate in one run; read back."""
    result = daily_sales_with_detail(spark, FileStore(root), "raw_transactions*.parquet",
                                     _warehouse(spark, "sales_detail_wh"), scratch_path(spark, "sales_detail"))
    schema = clean_detail(table(spark, root, "raw_transactions")).schema
    return read_written(lambda: spark.read.schema(schema).parquet(result.detail_path), schema, spark).select(*DETAIL_COLUMNS)


CLEAN_SALES_DETAIL_SQL = f"""
WITH {CURRENT_LINES_SQL},
c AS (SELECT transaction_id, line_no, transaction_date, trim(product_id, ' ') AS product_id, customer_id,
             {AMOUNT_SQL} AS amount, quantity, trim(region, ' ') AS region, ingested_at
      FROM cur WHERE transaction_date IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT *, year(transaction_date)::INTEGER AS transaction_date_year,
       month(transaction_date)::INTEGER AS transaction_date_month,
       day(transaction_date)::INTEGER AS transaction_date_day,
       (dayofweek(transaction_date) + 1)::INTEGER AS transaction_date_dayofweek,
       quarter(transaction_date)::INTEGER AS transaction_date_quarter,
       weekofyear(transaction_date)::INTEGER AS transaction_date_weekofyear,
       CASE WHEN amount < 0 THEN NULL WHEN amount < 50 THEN 'bin_0' WHEN amount < 100 THEN 'bin_1'
            WHEN amount < 500 THEN 'bin_2' WHEN amount < 1000 THEN 'bin_3' WHEN amount >= 1000 THEN 'bin_4'
            END AS amount_binned
FROM c
"""


# ---------------------------------------------------------------- the sales table


def sales_table_rows(cur: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current lines conformed to the sales table: (rows, quarantine with the missing column)."""
    shaped = cur.withColumns({"product_id": F.trim("product_id"), "region": F.trim("region"),
                              "amount": amount()})
    return conform(shaped, SALES_TABLE_SCHEMA)


def load_sales_table(spark: SparkSession, raw: DataFrame, warehouse: CatalogWarehouse,
                     quarantine_path: str, table_name: str = "sales") -> str:
    """Conform, quarantine and write the sales table, partitioned by day and clustered.

    Rows are stored partitioned by transaction_date and clustered by
    product_id and region within each day; an overwrite replaces only the
    days present in the input. The quarantine holds the rejected lines of the
    last load.
    """
    cur = staged(current_lines(raw), scratch_path(raw.sparkSession, "current_lines"))
    good, bad = sales_table_rows(cur)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return warehouse.write(good, table_name, mode="overwrite", partition_field="transaction_date",
                           clustering_fields=["product_id", "region"])


def _loaded_sales(spark: SparkSession, root: str) -> tuple[CatalogWarehouse, str]:
    warehouse = _warehouse(spark, "sales_wh")
    name = load_sales_table(spark, table(spark, root, "raw_transactions"), warehouse,
                            scratch_path(spark, "sales_quarantine"))
    return warehouse, name


SALES_COLUMNS = tuple(f.name for f in SALES_TABLE_SCHEMA.fields)


def sales_table_load(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse sales table after a load, read back in the table's column order."""
    warehouse, name = _loaded_sales(spark, root)
    return warehouse.read_table(spark, name).select(*SALES_COLUMNS)


SALES_TABLE_SQL = f"""
WITH {CURRENT_LINES_SQL},
s AS (SELECT transaction_id, transaction_date, trim(product_id, ' ') AS product_id, customer_id,
             {AMOUNT_SQL} AS amount, quantity, trim(region, ' ') AS region FROM cur)
SELECT * FROM s WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND product_id IS NOT NULL
  AND amount IS NOT NULL AND quantity IS NOT NULL
"""

SALES_TABLE_LOAD_SQL = SALES_TABLE_SQL


def sales_warehouse_table_read(spark: SparkSession, root: str) -> DataFrame:
    """Read the sales table by name, pruned to the October 2024 day partitions."""
    warehouse, name = _loaded_sales(spark, root)
    return (warehouse.read_table(spark, name)
            .where((F.col("transaction_date") >= F.lit("2024-10-01").cast("date"))
                   & (F.col("transaction_date") < F.lit("2024-11-01").cast("date")))
            .select(*SALES_COLUMNS))


SALES_WAREHOUSE_TABLE_READ_SQL = f"""
WITH s AS ({SALES_TABLE_SQL})
SELECT * FROM s WHERE transaction_date >= DATE '2024-10-01' AND transaction_date < DATE '2024-11-01'
"""


def daily_sales_warehouse_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and units per region, computed by a query run in the warehouse."""
    warehouse, name = _loaded_sales(spark, root)
    return warehouse.read_query(spark, f"""
        SELECT transaction_date, upper(region) AS region,
               CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
               CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
        FROM {warehouse.table_name(name)}
        GROUP BY transaction_date, upper(region)""")


DAILY_SALES_WAREHOUSE_QUERY_SQL = f"""
WITH s AS ({SALES_TABLE_SQL})
SELECT transaction_date, upper(region) AS region, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       sum(quantity)::BIGINT AS units, count(*)::BIGINT AS lines
FROM s GROUP BY 1, 2
"""

# The date that splits the two loads of the daily-aggregate write.
SECOND_LOAD_FROM = "2024-10-15"


def daily_sales_warehouse_write(spark: SparkSession, root: str) -> DataFrame:
    """Append the daily aggregates in two loads to a day-partitioned table clustered by product; read back."""
    run, source_wh = run_daily_sales(spark, root)
    daily = source_wh.read_table(spark, "daily_sales")
    target = _warehouse(spark, "daily_sales_append_wh")
    cut = F.lit(SECOND_LOAD_FROM).cast("date")
    first = daily.where(F.col("transaction_date").isNull() | (F.col("transaction_date") < cut))
    second = daily.where(F.col("transaction_date") >= cut)
    for part in (first, second):
        target.write(part, "daily_sales", mode="append", partition_field="transaction_date",
                     clustering_fields=["product_id"])
    return target.read_table(spark, "daily_sales").select(
        "product_id", "transaction_date", "amount_sum", "quantity_sum",
        "transaction_id_count_distinct", "customer_id_count_distinct")


# ---------------------------------------------------------------- quality gate


def sales_rules() -> list:
    """Rules named after the sales table's required columns."""
    return [
        not_null("transaction_id"),
        not_null("transaction_date"),
        not_null("product_id", blank_is_null=True),
        not_null("amount", nan_is_null=True),
        not_null("quantity"),
    ]


def sales_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Loads the sales table if every rule holds on the current lines; returns the violations per rule.

    The report is computed once and kept in the shared checkpoint folder, and
    the load only starts when it shows no violation.
    """
    checkpoint_root(spark)
    lines = current_lines(table(spark, root, "raw_transactions"))
    report = rule_report(lines, sales_rules()).checkpoint()
    if report.where(~F.col("passed")).isEmpty():
        load_sales_table(spark, lines, _warehouse(spark, "gated"), scratch_path(spark, "gated_quarantine"))
    return report


SALES_QUALITY_GATE_SQL = f"""
WITH {CURRENT_LINES_SQL},
v AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE transaction_id IS NULL) AS a,
             count(*) FILTER (WHERE transaction_date IS NULL) AS b,
             count(*) FILTER (WHERE product_id IS NULL OR trim(product_id, ' ') = '') AS c,
             count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS d,
             count(*) FILTER (WHERE quantity IS NULL) AS e FROM cur)
SELECT rule_name, violations::BIGINT AS violations, total::BIGINT AS total_rows, violations = 0 AS passed FROM (
  SELECT 'transaction_id_not_null' AS rule_name, a AS violations, total FROM v UNION ALL
  SELECT 'transaction_date_not_null', b, total FROM v UNION ALL
  SELECT 'product_id_not_null', c, total FROM v UNION ALL
  SELECT 'amount_not_null', d, total FROM v UNION ALL
  SELECT 'quantity_not_null', e, total FROM v)
"""


def gated_sales_load(spark: SparkSession, raw: DataFrame, warehouse: CatalogWarehouse, quarantine_path: str) -> str:
    """Load the sales table only when every rule passes on the current lines."""
    cur = current_lines(raw)
    return (Pipeline("gated_sales_load")
            .source(lambda _: cur, "current_lines")
            .quality(sales_rules(), "sales_rules")
            .sink(lambda df: load_sales_table(spark, df, warehouse, quarantine_path), "write_sales")
            .run(spark).sink_results["write_sales"])


# ---------------------------------------------------------------- landing folders


def land_by_month(raw: DataFrame, store: FileStore, path: str) -> str:
    """Write raw lines as Parquet in year=Y/month=M folders of their transaction date."""
    shaped = raw.withColumns({"year": F.year("transaction_date"), "month": F.month("transaction_date")})
    return store.write(shaped, path, partition_by=["year", "month"])


def landing_partition_scan(spark: SparkSession, root: str) -> DataFrame:
    """Land raw lines by year and month, then read only November 2024 through a wildcard path."""
    landing = FileStore(scratch_path(spark, "landing"))
    raw = table(spark, root, "raw_transactions")
    land_by_month(raw, landing, "sales")
    schema = T.StructType([*raw.schema, T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
    return read_written(lambda: landing.read(spark, "sales/year=2024/month=11/*.parquet"), schema, spark)


LANDING_PARTITION_SCAN_SQL = """
SELECT *, 2024 AS year, 11 AS month FROM raw_transactions
WHERE transaction_date >= DATE '2024-11-01' AND transaction_date < DATE '2024-12-01'
"""


# ---------------------------------------------------------------- exports and custom steps


def export_avro_round_trip(spark: SparkSession, catalog: DataFrame, store: FileStore, path: str) -> DataFrame:
    """Write a table as Avro files (overwriting the folder) and read the folder back as Avro."""
    store.write(catalog, path, format="avro", mode="overwrite")
    return store.read(spark, path, format="avro")


def product_catalog_avro_copy(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog exported to Avro in object storage and read back unchanged."""
    catalog = table(spark, root, "product_catalog")
    back = export_avro_round_trip(spark, catalog, FileStore(scratch_path(spark, "catalog_export")), "catalog")
    return back.select(*catalog.columns)


PRODUCT_CATALOG_AVRO_COPY_SQL = "SELECT * FROM product_catalog"

# Lines at or above this amount count as high value in the example custom step.
HIGH_VALUE_AMOUNT = 1000.0


def flag_high_value(df: DataFrame) -> DataFrame:
    """Example caller step: flag lines whose amount is at least ``HIGH_VALUE_AMOUNT``."""
    return df.withColumn("is_high_value", F.coalesce(amount() >= F.lit(HIGH_VALUE_AMOUNT), F.lit(False)))


def run_custom_step(spark: SparkSession, raw: DataFrame, step, name: str | None = None) -> RunResult:
    """Run a caller-supplied table-to-table function as a named, audited step over the current lines."""
    return (Pipeline("custom_step")
            .source(lambda _: current_lines(raw), "current_lines")
            .transform(step, name or getattr(step, "__name__", None))
            .run(spark))


def custom_step(spark: SparkSession, root: str) -> DataFrame:
    """Audit of a job whose second step is a caller's function (here: flag high-value lines)."""
    run = run_custom_step(spark, table(spark, root, "raw_transactions"), flag_high_value)
    return run.audit(spark)
