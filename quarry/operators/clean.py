"""Cleaning operators: missing values, names, padding, casts.

Statistic-based fills (mean, median, mode) compute every requested statistic
in one aggregate and attach it to the rows as a scalar subquery: the plan
stays lazy, the statistic is computed once with map-side partial aggregation,
and no cross join or driver round trip is needed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import refuse_stream

FILL_STRATEGIES = ("value", "mean", "median", "mode")


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def nan_to_null(col: str | Column) -> Column:
    """The column with NaN turned into NULL (a no-op for non-float columns)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def missing(df: DataFrame, column: str) -> Column:
    """True where the value is NULL, or NaN in a float column."""
    c = F.col(column)
    if _is_float(df.schema[column].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN) in any listed column; all columns when none are listed."""
    subset = list(columns) if columns else None
    return df.dropna(how="any", subset=subset)


def fill_value(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in float columns) with a constant per column.

    The constant is cast to the column's type, so the column type never changes.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    new = {}
    for column, value in values.items():
        if column not in fields:
            raise ValueError(f"unknown column {column!r}")
        dtype = fields[column]
        filled = F.lit(value).cast(dtype)
        new[column] = F.when(missing(df, column), filled).otherwise(F.col(column))
    return df.withColumns(new)


def _statistic(df: DataFrame, column: str, strategy: str, exact: bool) -> Column:
    dtype = df.schema[column].dataType
    value = nan_to_null(column) if _is_float(dtype) else F.col(column)
    if strategy == "mean":
        if not isinstance(dtype, T.NumericType):
            raise ValueError(f"mean needs a numeric column, {column!r} is {dtype.simpleString()}")
        return F.avg(value)
    if strategy == "median":
        if not isinstance(dtype, T.NumericType):
            raise ValueError(f"median needs a numeric column, {column!r} is {dtype.simpleString()}")
        if exact:
            # The exact lower median, an observed value; it sorts each group in one task.
            ordered = _quote(column)
            if _is_float(dtype):
                ordered = f"nanvl({ordered}, CAST(NULL AS DOUBLE))"
            return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {ordered})")
        # An observed value within 0.1% rank error (accuracy 1000), inside the usual 1% allowance.
        return F.percentile_approx(value, 0.5, 1000)
    raise ValueError(f"unknown fill strategy {strategy!r}")


def mode_value(df: DataFrame, column: str):
    """The most frequent non-NULL (non-NaN) value as a scalar subquery; ties go to the smallest value.

    Counted per value (partially aggregated before the shuffle) and reduced
    with a top-1, so any number of distinct values works; NULL when the
    column has no value.
    """
    dtype = df.schema[column].dataType
    value = nan_to_null(column) if _is_float(dtype) else F.col(column)
    counts = df.select(value.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("v").asc()).limit(1).select("v").scalar()


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fill_statistic(df: DataFrame, columns: Sequence[str], strategy: str = "mean",
                   exact: bool = False) -> DataFrame:
    """Fill missing values with a statistic of the whole column.

    ``strategy`` is ``mean``, ``median`` (an observed value, approximate within
    0.1% rank error unless ``exact``) or ``mode`` (smallest value wins ties).
    NaN counts as missing. The filled value is cast back to the column type,
    so an integer column keeps its type (a mean of 1.5 becomes 1). A column
    that is missing everywhere stays as it is.
    """
    if strategy not in ("mean", "median", "mode"):
        raise ValueError(f"unknown fill strategy {strategy!r}")
    refuse_stream(df, f"filling with the {strategy}")
    columns = list(columns)
    if not columns:
        return df
    if strategy == "mode":
        return df.withColumns({c: F.when(missing(df, c), mode_value(df, c).cast(df.schema[c].dataType))
                               .otherwise(F.col(c)) for c in columns})
    stats = df.select(F.struct(*[_statistic(df, c, strategy, exact).alias(f"s{i}")
                                 for i, c in enumerate(columns)])).scalar()
    new = {}
    for i, column in enumerate(columns):
        dtype = df.schema[column].dataType
        value = stats.getField(f"s{i}").cast(dtype)
        new[column] = F.when(missing(df, column), value).otherwise(F.col(column))
    return df.withColumns(new)


def fill_nulls(df: DataFrame, fill: Mapping[str, object] | Sequence[str], strategy: str = "value",
               exact: bool = False) -> DataFrame:
    """Fill missing values by constant (``value``) or by a column statistic."""
    if strategy == "value":
        if not isinstance(fill, Mapping):
            raise ValueError("strategy 'value' needs a mapping of column to constant")
        return fill_value(df, fill)
    cols = list(fill.keys()) if isinstance(fill, Mapping) else list(fill)
    return fill_statistic(df, cols, strategy, exact)


def standard_name(name: str) -> str:
    """Lower-case a column name and turn each space and hyphen into ``_``."""
    return re.sub(r"[ -]", "_", name.lower())


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name; raise when two names collide."""
    names = [standard_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces (only spaces) from string columns.

    With no list, every string column is trimmed. Tabs, newlines and case stay.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = list(columns) if columns else strings
    for c in targets:
        if c not in strings:
            raise ValueError(f"column {c!r} is not a string column")
    return df.withColumns({c: F.trim(F.col(c)) for c in targets}) if targets else df


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType], strict: bool = False) -> DataFrame:
    """Cast columns in place from ``{column: type}``.

    Values that do not convert become NULL (``try_cast``); with ``strict`` a
    bad value fails the job instead.
    """
    new = {}
    for column, dtype in types.items():
        c = F.col(column)
        new[column] = c.cast(dtype) if strict else c.try_cast(dtype)
    return df.withColumns(new)
