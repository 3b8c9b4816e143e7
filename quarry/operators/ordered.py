"""Order-dependent operators that stay parallel when one key is hot.

A window partitioned by a key sends all of that key's rows to one task. When
one user, customer or region holds a large share of the table, that task
becomes the whole job. The operators here cut each key's ordered rows into
buckets (of time, or of value) and work in two levels:

* a fine window partitioned by (key, bucket), which spreads a hot key over
  as many tasks as it has buckets;
* a coarse window over the small per-(key, bucket) summary, which carries
  what crosses bucket borders (rows before, the neighbouring row, the open
  session) in bucket order.

A bucket must never decrease along the order (a time slot of the order
column, a day of a date). The summary has one row per non-empty bucket, so
it grows with the time span, not with the rows. Results equal the plain
single-window formulation exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__quarry_bucket"


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    """Index of the ``bucket_seconds``-wide slot of a timestamp, from the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              null_keys: bool = True) -> DataFrame:
    """Join on keys, treating NULL keys as equal.

    With ``null_keys=False`` (the caller knows the keys are never NULL) the
    join is on plain equality, which lets Spark reuse the hash partitioning of
    the preceding (key, bucket) window instead of shuffling the large side
    again; otherwise keys are compared null-safely.
    """
    if not null_keys or not any(left.schema[k].nullable for k in keys):
        return left.join(right, list(keys), how)
    lhs, rhs = left.alias("__kl"), right.alias("__kr")
    cond = None
    for k in keys:
        c = F.col(f"__kl.`{k}`").eqNullSafe(F.col(f"__kr.`{k}`"))
        cond = c if cond is None else cond & c
    right_cols = [F.col(f"__kr.`{c}`") for c in right.columns if c not in keys]
    return lhs.join(rhs, cond, how).select(*[F.col(f"__kl.`{c}`") for c in left.columns], *right_cols)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  name: str, ties_share: bool = True, null_keys: bool = True) -> DataFrame:
    """Add the number of rows of the same key up to this one in ``order``.

    With ``ties_share`` rows equal in ``order`` share the count (a range
    frame); otherwise the count is the row's position (``row_number``, with
    ``order`` unique within a key). Order columns must not be NULL.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn(_B, bucket)
    per_bucket = (rows.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__n"))
                  .withColumn("__before", F.coalesce(F.sum("__n").over(
                      Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)))
                  .drop("__n"))
    fine = Window.partitionBy(*keys, _B).orderBy(*order)
    local = F.count(F.lit(1)).over(fine) if ties_share else F.row_number().over(fine)
    out = _key_join(rows.withColumn("__local", local), per_bucket, [*keys, _B], null_keys=null_keys)
    return (out.withColumn(name, (F.col("__before") + F.col("__local")).cast("long"))
            .drop(_B, "__local", "__before"))


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              carry: Sequence[str], prefix: str, direction: str = "next", null_keys: bool = True) -> DataFrame:
    """Add the ``carry`` columns of the next (or previous) row of the same key.

    ``order`` must be unique within a key and non-NULL. The last (first) row
    of a key gets NULLs. NULL keys are compared as equal.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction is 'next' or 'previous'")
    keys, order, carry = list(keys), list(order), list(carry)
    rows = df.withColumn(_B, bucket)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    fine = Window.partitionBy(*keys, _B).orderBy(*order)
    shift = F.lead if direction == "next" else F.lag
    rows = rows.withColumn("__near", shift(packed).over(fine))
    sort_key = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)], packed.alias("__v"))
    edge = F.min(sort_key) if direction == "next" else F.max(sort_key)
    summary = rows.groupBy(*keys, _B).agg(edge.alias("__edge"))
    summary = summary.withColumn("__across", shift(F.col("__edge.__v")).over(
        Window.partitionBy(*keys).orderBy(_B))).drop("__edge")
    joined = _key_join(rows, summary, [*keys, _B], null_keys=null_keys)
    value = F.coalesce(F.col("__near"), F.col("__across"))
    return joined.withColumns({f"{prefix}{c}": value.getField(c) for c in carry}).drop(_B, "__near", "__across")


def session_starts(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                   name: str = "session_start", bucket_seconds: int = 3600, null_keys: bool = True) -> DataFrame:
    """Add the start time of each row's session.

    Within a key, rows ordered by ``ts`` belong to one session while the gap
    to the previous row is at most ``gap_seconds``; a longer gap opens a new
    session, whose start is that row's ``ts``. Equal times share a session.
    """
    keys = list(keys)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    rows = df.withColumn(_B, time_bucket(ts, bucket_seconds))
    fine = Window.partitionBy(*keys, _B).orderBy(ts)
    rows = rows.withColumn("__prev", F.lag(ts).over(fine))
    local_start = F.col("__prev").isNotNull() & (F.col(ts) > F.col("__prev") + gap)
    per_bucket = rows.groupBy(*keys, _B).agg(
        F.min(ts).alias("__min"), F.max(ts).alias("__max"),
        F.max(F.when(local_start, F.col(ts))).alias("__last_local"))
    coarse = Window.partitionBy(*keys).orderBy(_B)
    per_bucket = per_bucket.withColumn("__prev_max", F.lag("__max").over(coarse))
    first_starts = F.col("__prev_max").isNull() | (F.col("__min") > F.col("__prev_max") + gap)
    per_bucket = (per_bucket.withColumn("__first_starts", first_starts)
                  .withColumn("__bucket_last", F.coalesce(F.col("__last_local"),
                                                          F.when(F.col("__first_starts"), F.col("__min"))))
                  .withColumn("__carried", F.last("__bucket_last", ignorenulls=True).over(
                      coarse.rowsBetween(Window.unboundedPreceding, -1)))
                  .select(*keys, _B, "__min", "__first_starts", "__carried"))
    joined = _key_join(rows, per_bucket, [*keys, _B], null_keys=null_keys)
    starts_here = local_start | (F.col("__first_starts") & (F.col(ts) == F.col("__min")))
    running = F.max(F.when(starts_here, F.col(ts))).over(
        Window.partitionBy(*keys, _B).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn(name, F.coalesce(running, F.col("__carried")))
            .drop(_B, "__prev", "__min", "__first_starts", "__carried"))


def value_band(value: Column, per_doubling: int = 16) -> Column:
    """A number that never falls as ``value`` grows: each doubling of the value is cut into this many bands."""
    v = value.cast("double")
    # The shift keeps the bands of the smallest positive double above 0, the band of 0 itself.
    size = F.floor(F.log2(F.least(F.abs(v), F.lit(sys.float_info.max))) * per_doubling) + 1100 * per_doubling
    return (F.when(F.isnan(v), F.lit(4000 * per_doubling)).when(v > 0, size).when(v < 0, -size).otherwise(F.lit(0))
            .cast("long"))


def rank_desc(df: DataFrame, keys: Sequence[str], value: str, name: str, dense: bool = False,
              null_keys: bool = True) -> DataFrame:
    """Rank rows by ``value`` descending within each key, splitting keys by value range.

    ``rank``: 1 + the number of rows of the key with a strictly greater
    value; ``dense``: 1 + the number of distinct greater values. Rows with a
    NULL value get a NULL rank. Each key's values fall into fixed bands; ranks
    are local ranks plus the counts of all higher bands, so a key with few
    distinct values (a handful of regions over millions of customers) still
    ranks in parallel. The band depends on the value alone, so a task that
    runs again after a lost executor puts its rows where they were.
    """
    keys = list(keys)
    rows = df.withColumn(_B, value_band(F.col(value)))
    valued = rows.where(F.col(value).isNotNull())
    stat = F.count_distinct(value) if dense else F.count(F.lit(1))
    per_bucket = valued.groupBy(*keys, _B).agg(stat.alias("__n"))
    per_bucket = per_bucket.withColumn("__above", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*keys).orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("__n")
    local_fn = F.dense_rank() if dense else F.rank()
    local = local_fn.over(Window.partitionBy(*keys, _B).orderBy(F.col(value).desc()))
    ranked = (_key_join(valued.withColumn("__local", local), per_bucket, [*keys, _B], null_keys=null_keys)
              .withColumn(name, (F.col("__above") + F.col("__local")).cast("int"))
              .drop(_B, "__local", "__above"))
    unvalued = rows.where(F.col(value).isNull()).drop(_B).withColumn(name, F.lit(None).cast("int"))
    return ranked.unionByName(unvalued)


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, columns: Sequence[str],
               bucket_seconds: int = 86400) -> DataFrame:
    """``left`` with the ``columns`` of its key's last ``right`` row at or before its time, NULL where there is none.

    Of right rows at the same time, the one with the greatest columns counts. Rows without key or time match nothing.
    The last right row of earlier time slots is carried forward through the per-slot summary, so neither side's rows
    of one key meet in one task, and no pairs are made.
    """
    found = F.struct(*columns)
    dated = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    values = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        key, F.col(right_time).alias("__at"), found.alias("__found"), time_bucket(right_time, bucket_seconds).alias(_B))
    asked = left.where(dated).withColumns({"__at": F.col(left_time), "__asked": F.lit(True), _B: time_bucket(left_time, bucket_seconds)})
    slots = (values.groupBy(key, _B).agg(F.max(F.struct("__at", "__found")).alias("__last"))
             .unionByName(asked.select(key, _B).distinct(), allowMissingColumns=True)
             .groupBy(key, _B).agg(F.max("__last").alias("__last")))
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = (slots.withColumn("__last", F.last("__last", ignorenulls=True).over(earlier)).where(F.col("__last").isNotNull())
               .select(key, _B, "__last.__at", "__last.__found"))
    rows = asked.unionByName(values.unionByName(carried), allowMissingColumns=True)
    upto = (Window.partitionBy(key, _B).orderBy("__at", F.col("__asked").asc_nulls_first(), "__found")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = rows.withColumn("__found", F.last("__found", ignorenulls=True).over(upto)).where(F.col("__asked"))
    out = matched.select(*left.columns, *[F.col("__found").getField(c).alias(c) for c in columns])
    return out.unionByName(left.where(~dated), allowMissingColumns=True)
