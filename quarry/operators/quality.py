"""Data quality: rule checks, schema conformance, table comparison.

Checks compute all their counts in one aggregate (one pass over the data,
partially aggregated on every executor), and only a report with one row per
rule reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityGateError(RuntimeError):
    """A quality gate failed; later steps must not run."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


@dataclass(frozen=True)
class Rule:
    """A named row-level rule: ``predicate`` is true for a good row.

    A NULL predicate counts as a violation.
    """

    name: str
    predicate: Column


def not_null(column: str, blank_is_null: bool = False, nan_is_null: bool = False) -> Rule:
    """Rule ``{column}_not_null``; optionally blank strings or NaN also violate."""
    c = F.col(column)
    ok = c.isNotNull()
    if blank_is_null:
        ok = ok & (F.trim(c) != F.lit(""))
    if nan_is_null:
        ok = ok & ~F.isnan(c)
    return Rule(f"{column}_not_null", ok)


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule_name, violations, total_rows, passed."""
    if not rules:
        raise ValueError("rule_report needs at least one rule")
    counts = [F.count_if(~F.coalesce(r.predicate, F.lit(False))).alias(f"v{i}") for i, r in enumerate(rules)]
    totals = df.agg(F.count(F.lit(1)).alias("total"), *counts)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.col(f"v{i}").cast("long").alias("violations"))
        for i, r in enumerate(rules)
    ])).alias("r")
    return (totals.select(stacked, F.col("total").cast("long").alias("total_rows"))
            .select("r.rule_name", "r.violations", "total_rows")
            .withColumn("passed", F.col("violations") == 0))


def enforce(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list]:
    """Run the rules; raise ``QualityGateError`` if any fails, else pass rows on unchanged.

    Returns the unchanged DataFrame and the collected report (one small row per rule).
    """
    report = rule_report(df, rules).collect()
    failed = [r.rule_name for r in report if not r.passed]
    if failed:
        raise QualityGateError(f"quality rules failed: {', '.join(failed)}", report)
    return df, report


def conform(df: DataFrame, schema: T.StructType, required: Sequence[str] | None = None,
            reason_column: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Fit rows to a target table schema.

    Selects the schema's columns in its order, cast with ``try_cast`` (a value
    that does not convert becomes NULL). Rows missing a required column (the
    non-nullable fields, or ``required``) go to the quarantine with
    ``reason`` naming the first missing column; the rest are the output.
    Both are lazy and share one plan; write them in one job with ``persist``
    or a checkpoint if the input is expensive.
    """
    needed = list(required) if required is not None else [f.name for f in schema.fields if not f.nullable]
    cast = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    missing = None
    for name in reversed(needed):
        missing = F.when(F.col(name).isNull(), F.lit(f"missing {name}")).otherwise(missing) \
            if missing is not None else F.when(F.col(name).isNull(), F.lit(f"missing {name}"))
    if missing is None:
        return cast, cast.limit(0).withColumn(reason_column, F.lit(None).cast("string"))
    tagged = cast.withColumn(reason_column, missing)
    good = tagged.where(F.col(reason_column).isNull()).drop(reason_column)
    bad = tagged.where(F.col(reason_column).isNotNull())
    return good, bad


def schema_matches(a: DataFrame, b: DataFrame) -> bool:
    """Same column names, order and types (nullability ignored)."""
    return [(f.name, f.dataType.simpleString()) for f in a.schema.fields] == \
        [(f.name, f.dataType.simpleString()) for f in b.schema.fields]


def _row_hash(df: DataFrame) -> Column:
    # Hash each value together with its NULL flag, so (NULL, 'a') and ('a', NULL) differ.
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def checksum(df: DataFrame) -> Column:
    """An order-independent checksum aggregate over all columns (exact decimal sum of row hashes)."""
    return F.sum(_row_hash(df).cast("decimal(38,0)"))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: rows and checksum of the table."""
    return df.agg(F.count(F.lit(1)).alias("rows"), checksum(df).alias("checksum"))


def multiset_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct row (NULLs equal), its count in source and in target.

    One shuffle on the whole row: each side is partially aggregated first,
    so repeated rows are combined before they cross the network.
    """
    cols = source.columns
    tagged = (source.withColumn("__side", F.lit(0)).unionByName(target.withColumn("__side", F.lit(1))))
    return tagged.groupBy(*cols).agg(
        F.count_if(F.col("__side") == 0).alias("__n_source"),
        F.count_if(F.col("__side") == 1).alias("__n_target"))


def compare_tables(source: DataFrame, target: DataFrame) -> DataFrame:
    """One-row comparison of a copy with its source.

    source_rows, target_rows; missing_rows (source rows without a matching
    target row, with multiplicity) and extra_rows (the other way); the schema
    match; content_match when nothing is missing or extra; passed when both
    match.
    """
    same_schema = schema_matches(source, target)
    if same_schema:
        counts = multiset_counts(source, target)
        report = counts.agg(
            F.sum("__n_source").alias("source_rows"),
            F.sum("__n_target").alias("target_rows"),
            F.sum(F.greatest(F.col("__n_source") - F.col("__n_target"), F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(F.col("__n_target") - F.col("__n_source"), F.lit(0))).alias("extra_rows"),
        ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ("source_rows", "target_rows", "missing_rows", "extra_rows")])
    else:
        sides = source.select(F.lit(0).alias("s")).unionByName(target.select(F.lit(1).alias("s")))
        report = sides.agg(F.count_if(F.col("s") == 0).alias("source_rows"),
                           F.count_if(F.col("s") == 1).alias("target_rows")).select(
            F.col("source_rows").cast("long"), F.col("target_rows").cast("long"),
            F.col("source_rows").cast("long").alias("missing_rows"),
            F.col("target_rows").cast("long").alias("extra_rows"))
    content = (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
    return (report.withColumn("schema_match", F.lit(same_schema))
            .withColumn("content_match", content)
            .withColumn("passed", F.col("schema_match") & F.col("content_match")))


def row_diff(source: DataFrame, target: DataFrame, side_column: str = "side") -> DataFrame:
    """Rows that differ between two tables, as a multiset difference.

    A row n times in source and m times in target gives n - m rows marked
    ``missing_in_target`` when n > m, and m - n rows ``extra_in_target`` when
    m > n. Surplus copies are regenerated with ``explode(array_repeat(...))``
    from the aggregated counts, so no group is ever collected.
    """
    cols = source.columns
    counts = multiset_counts(source, target).withColumn("__d", F.col("__n_source") - F.col("__n_target"))
    diff = counts.where(F.col("__d") != 0).withColumn(
        side_column, F.when(F.col("__d") > 0, F.lit("missing_in_target")).otherwise(F.lit("extra_in_target")))
    expanded = diff.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.abs(F.col("__d")).cast("int"))))
    return expanded.select(side_column, *cols)


def validate_copy(source: DataFrame, target: DataFrame) -> dict:
    """Compare schema, row count and checksum of a copy; raise when any differs.

    Runs one aggregate per side and returns the collected figures.
    """
    if not schema_matches(source, target):
        raise QualityGateError(
            f"schema differs: source {source.schema.simpleString()} target {target.schema.simpleString()}")
    s = table_fingerprint(source).first()
    t = table_fingerprint(target).first()
    figures = {"source_rows": s["rows"], "target_rows": t["rows"],
               "source_checksum": s["checksum"], "target_checksum": t["checksum"]}
    if s["rows"] != t["rows"]:
        raise QualityGateError(f"row count differs: source {s['rows']} target {t['rows']}", [figures])
    if s["checksum"] != t["checksum"]:
        raise QualityGateError("checksum differs between source and target", [figures])
    return figures


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, NULLs, NaNs, blanks, distinct values.

    All counts come from one aggregate. Distinct counts are exact; NaN counts
    as one value (Spark normalizes NaN in grouping and distinct).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_str = isinstance(f.dataType, T.StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(c)) if is_float else F.lit(0)).alias(f"nan{i}"),
            (F.count_if(F.trim(c) == "") if is_str else F.lit(0)).alias(f"b{i}"),
            F.count_distinct(c).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__rows").cast("long").alias("row_count"), F.col(f"n{i}").cast("long").alias("null_count"),
                 F.col(f"nan{i}").cast("long").alias("nan_count"), F.col(f"b{i}").cast("long").alias("blank_count"),
                 F.col(f"d{i}").cast("long").alias("distinct_count"))
        for i, f in enumerate(df.schema.fields)
    ])).alias("p")
    return wide.select(rows).select("p.*")
