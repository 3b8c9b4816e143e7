"""Relational operators: projection, filtering, joins, grouping, deduplication, windows.

Each operator takes a DataFrame and returns a DataFrame; none starts a Spark job,
so chains of them compile into one plan that Catalyst optimizes as a whole
(predicate pushdown, column pruning, partial aggregation before shuffles).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Aggregate names accepted by ``aggregate``; ``mean`` is an alias of ``avg``.
AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "count_distinct": F.count_distinct,
}

# Join types accepted by ``join`` (Spark's names plus the usual synonyms).
JOIN_TYPES = {
    "inner", "left", "left_outer", "right", "right_outer", "outer", "full", "full_outer",
    "cross", "left_semi", "semi", "left_anti", "anti",
}


def _as_list(value: str | Sequence[str] | None) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value]
    return list(value)


def refuse_stream(df: DataFrame, operator: str) -> None:
    """Raise a clear error for operators that need the whole table (statistics, analytic windows)."""
    if df.isStreaming:
        raise ValueError(f"{operator} needs the whole table and cannot run on a stream; "
                         "apply it per micro-batch with foreachBatch instead")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*columns)


def filter_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows where the predicate is true; NULL drops the row."""
    return df.where(F.expr(condition) if isinstance(condition, str) else condition)


def aggregate(df: DataFrame, group_by: str | Sequence[str] | None,
              aggregations: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Group and aggregate; outputs are named ``{column}_{function}``.

    ``aggregations`` maps a column to one function name or a list of them
    (``sum``, ``avg``/``mean``, ``count``, ``min``, ``max``, ``count_distinct``).
    ``mean`` is reported as ``_avg``. With no keys the result is one row for the
    whole table. Spark plans a partial aggregate before the shuffle, so a hot
    key is combined map-side rather than funnelled raw into one task.
    """
    exprs = []
    for column, funcs in aggregations.items():
        for func in _as_list(funcs):
            key = func.lower()
            if key not in AGGREGATES:
                raise ValueError(f"unknown aggregate function {func!r} for column {column!r}")
            suffix = "avg" if key == "mean" else key
            exprs.append(AGGREGATES[key](F.col(column)).alias(f"{column}_{suffix}"))
    if not exprs:
        raise ValueError("aggregate needs at least one aggregation")
    keys = _as_list(group_by)
    return df.groupBy(*keys).agg(*exprs) if keys else df.agg(*exprs)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows that are equal in every column."""
    return df.distinct()


def dedup_any(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one arbitrary row per key (all columns when no key is given)."""
    keys = _as_list(columns)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def dedup_ordered(df: DataFrame, columns: Sequence[str] | None, order_by: Sequence[str | Column],
                  keep: str = "first") -> DataFrame:
    """Keep the first (or last) row per key by an explicit order.

    NULL keys form a group of their own. The plan is a ``row_number`` window
    filtered to 1, which Spark turns into a partial top-1 per key before the
    shuffle (``WindowGroupLimit``), so repeated deliveries shrink map-side.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    refuse_stream(df, "ordered deduplication")
    keys = _as_list(columns) or [c for c in df.columns]
    orders = [F.col(o) if isinstance(o, str) else o for o in order_by]
    if not orders:
        raise ValueError("dedup_ordered needs an order; use dedup_any when any row will do")
    if keep == "last":
        orders = [o.desc_nulls_last() for o in orders]
    helper = "__quarry_keep_rank"
    w = Window.partitionBy(*keys).orderBy(*orders)
    return df.withColumn(helper, F.row_number().over(w)).where(F.col(helper) == 1).drop(helper)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key (ties: any one of them)."""
    return dedup_ordered(df, keys, [order_col], keep="last")


def join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column | None = None,
         how: str = "inner", suffix: str = "_right") -> DataFrame:
    """Join two tables, suffixing right-hand names that clash with the left.

    ``on`` is a key name, a list of key names, or a Column condition. With key
    names, each key appears once, first; for a full join the key is the
    coalesce of both sides. Left names never change. NULL keys never match.
    With a condition, both sides keep all their columns and clashing right
    names get the suffix. ``how="cross"`` without ``on`` is a Cartesian
    product, meant for inputs whose size is known to be small.
    """
    how = how.lower()
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    if how in ("left_semi", "semi", "left_anti", "anti"):
        if isinstance(on, Column):
            return left.join(right, on, how)
        return left.join(right, _as_list(on), how)
    if on is None:
        if how != "cross":
            raise ValueError("a join other than cross needs keys or a condition")
        clashes = set(left.columns) & set(right.columns)
        right = right.withColumnsRenamed({c: c + suffix for c in clashes})
        return left.crossJoin(right)
    if isinstance(on, Column):
        lhs, rhs = left.alias("__l"), right.alias("__r")
        joined = lhs.join(rhs, on, how)
        left_names = set(left.columns)
        cols = [F.col(f"__l.`{c}`").alias(c) for c in left.columns]
        cols += [F.col(f"__r.`{c}`").alias(c + suffix if c in left_names else c) for c in right.columns]
        return joined.select(*cols)
    keys = _as_list(on)
    clashes = (set(left.columns) & set(right.columns)) - set(keys)
    right = right.withColumnsRenamed({c: c + suffix for c in clashes})
    joined = left.join(right, keys, "inner" if how == "cross" else how)
    return joined


WINDOW_FUNCTIONS = ("row_number", "rank", "dense_rank", "lag", "lead", "count")


def add_window_functions(df: DataFrame, partition_by: str | Sequence[str] | None,
                         order_by: str | Sequence[str | Column],
                         functions: Mapping[str, str | tuple]) -> DataFrame:
    """Add ranking and offset columns over one window.

    ``functions`` maps an output name to ``row_number``, ``rank``,
    ``dense_rank``, ``count`` (running count; rows tied in order share it), or
    ``lag`` / ``lead``. ``lag`` and ``lead`` default to the first order column
    and an offset of 1; give ``("lag", column, offset)`` for another. Order
    columns given by name sort ascending.

    A window without partition keys runs in one task; on large tables give
    keys, or use the bucketed operators in ``quarry.operators.ordered``.
    """
    refuse_stream(df, "window functions")
    specs = [order_by] if isinstance(order_by, Column) else _as_list(order_by)
    if not specs:
        raise ValueError("window functions need an order")
    orders = [F.col(o) if isinstance(o, str) else o for o in specs]
    first_order = specs[0] if isinstance(specs[0], str) else None
    w = Window.partitionBy(*_as_list(partition_by)).orderBy(*orders)
    new = {}
    for name, spec in functions.items():
        func, *args = (spec,) if isinstance(spec, str) else spec
        if func == "row_number":
            new[name] = F.row_number().over(w)
        elif func == "rank":
            new[name] = F.rank().over(w)
        elif func == "dense_rank":
            new[name] = F.dense_rank().over(w)
        elif func == "count":
            new[name] = F.count(F.lit(1)).over(w)
        elif func in ("lag", "lead"):
            column = args[0] if args else first_order
            if column is None:
                raise ValueError(f"{func} needs a column when the order is an expression")
            offset = args[1] if len(args) > 1 else 1
            fn = F.lag if func == "lag" else F.lead
            new[name] = fn(column, offset).over(w)
        else:
            raise ValueError(f"unknown window function {func!r}")
    return df.withColumns(new)


def sql_transform(df: DataFrame, query: str, view_name: str = "df") -> DataFrame:
    """Run Spark SQL over ``df``, visible under ``view_name``.

    The view is dropped again once the query is analyzed, so it does not leak
    into the session; the returned DataFrame keeps the resolved plan.
    """
    spark: SparkSession = df.sparkSession
    df.createOrReplaceTempView(view_name)
    try:
        result = spark.sql(query)
        result.schema  # resolve the plan while the view exists
    finally:
        spark.catalog.dropTempView(view_name)
    return result


def custom_transform(df: DataFrame, fn, *args, **kwargs) -> DataFrame:
    """Apply a caller's DataFrame-to-DataFrame function."""
    result = df.transform(fn, *args, **kwargs)
    if not isinstance(result, DataFrame):
        raise TypeError(f"transform {getattr(fn, '__name__', fn)!r} did not return a DataFrame")
    return result


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are computed once per row, even when later filters use them.

    Spark pushes a filter below the projection that defines the columns it
    tests, substituting their expressions; an expensive expression (a JSON
    parse, a regular-expression split) referenced by several columns and by
    the filter is then evaluated many times per row. Emitting the columns
    from a generator (``inline`` of a one-element array) keeps every filter
    on them above it, so each expression runs once.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables, matching columns by name."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
