"""Feature columns: date parts, bins, one-hot flags and scaled values.

All features are built-in expressions, so they stay inside whole-stage code
generation. Scalers read whole-table statistics through a scalar subquery
computed once per job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.clean import nan_to_null
from quarry.operators.relational import refuse_stream

# Amount bin edges of the daily sales job: 0, 50, 100, 500, 1000, infinity.
SALES_AMOUNT_EDGES = (0.0, 50.0, 100.0, 500.0, 1000.0, math.inf)


def date_features(df: DataFrame, date_column: str) -> DataFrame:
    """Add year, month, day, day of week (Sunday = 1), quarter and ISO week."""
    c = F.col(date_column)
    return df.withColumns({
        f"{date_column}_year": F.year(c),
        f"{date_column}_month": F.month(c),
        f"{date_column}_day": F.dayofmonth(c),
        f"{date_column}_dayofweek": F.dayofweek(c),
        f"{date_column}_quarter": F.quarter(c),
        f"{date_column}_weekofyear": F.weekofyear(c),
    })


def bin_expression(value: Column, edges: Sequence[float], labels: Sequence[str] | None = None) -> Column:
    """The bin label of ``value``: every bin is ``[low, high)``, the last too.

    Labels default to ``bin_0``, ``bin_1``, ...; NULL, NaN or a value outside
    the edges gives NULL. Edges may be infinite.
    """
    edges = [float(e) for e in edges]
    if len(edges) < 2:
        raise ValueError("bins need at least two edges")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("bin edges must increase strictly")
    labels = list(labels) if labels is not None else [f"bin_{i}" for i in range(len(edges) - 1)]
    if len(labels) != len(edges) - 1:
        raise ValueError(f"{len(edges) - 1} bins need as many labels, got {len(labels)}")
    expr = None
    for low, high, label in zip(edges, edges[1:], labels):
        cond = value >= F.lit(low)
        if not math.isinf(high):
            cond = cond & (value < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def bin_column(df: DataFrame, column: str, bins: Sequence[float], labels: Sequence[str] | None = None) -> DataFrame:
    """Add ``{column}_binned`` with the label of each value's bin."""
    value = nan_to_null(column) if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)) \
        else F.col(column)
    return df.withColumn(f"{column}_binned", bin_expression(value, bins, labels))


def one_hot_name(column: str, value: str) -> str:
    return f"{column}_{str(value).replace(' ', '_')}"


def one_hot(df: DataFrame, column: str, categories: Sequence[str] | None = None,
            max_categories: int = 1000) -> DataFrame:
    """Add a 0/1 integer column ``{column}_{value}`` per category.

    Give ``categories`` to fix the columns (the usual case: the output schema
    should not depend on the data). Without them, the distinct non-NULL values
    are read first, sorted, and refused beyond ``max_categories`` so a
    high-cardinality column cannot blow up the schema or the driver. A value
    outside the categories, or NULL, gives all zeros. Names are the value with
    spaces turned into ``_``; two values mapping to one name raise.
    """
    if categories is None:
        refuse_stream(df, "one-hot encoding without given categories")
        values = (df.select(F.col(column).cast("string").alias("v")).where(F.col("v").isNotNull())
                  .distinct().orderBy("v").limit(max_categories + 1).collect())
        if len(values) > max_categories:
            raise ValueError(f"{column!r} has more than {max_categories} categories; pass them explicitly")
        categories = [r.v for r in values]
    names = [one_hot_name(column, v) for v in categories]
    dupes = {n for n in names if names.count(n) > 1} | (set(names) & set(df.columns))
    if dupes:
        raise ValueError(f"one-hot columns clash: {sorted(dupes)}")
    c = F.col(column)
    return df.withColumns({
        name: F.when(c == F.lit(v), F.lit(1)).otherwise(F.lit(0)).cast("int")
        for name, v in zip(names, categories)
    })


def scale_column(df: DataFrame, column: str, method: str = "minmax") -> DataFrame:
    """Add ``{column}_scaled`` over whole-table statistics.

    ``minmax``: (x - min) / (max - min); ``standard``: (x - mean) / sample
    standard deviation. NaN counts as missing. A NULL value, or a zero or
    undefined spread, gives NULL.
    """
    refuse_stream(df, "scaling")
    x = nan_to_null(F.col(column).cast("double"))
    if method == "minmax":
        stats = df.select(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
        lo, hi = stats.getField("lo"), stats.getField("hi")
        scaled = F.try_divide(x - lo, F.when(hi != lo, hi - lo))
    elif method == "standard":
        stats = df.select(F.struct(F.avg(x).alias("mu"), F.stddev_samp(x).alias("sd"))).scalar()
        mu, sd = stats.getField("mu"), stats.getField("sd")
        scaled = F.try_divide(x - mu, F.when(sd != 0, sd))
    else:
        raise ValueError(f"unknown scaling method {method!r}")
    return df.withColumn(f"{column}_scaled", scaled)


def scale_minmax(df: DataFrame, column: str) -> DataFrame:
    return scale_column(df, column, "minmax")


def scale_standard(df: DataFrame, column: str) -> DataFrame:
    return scale_column(df, column, "standard")
