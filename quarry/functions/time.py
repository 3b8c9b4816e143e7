"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``;
these compute from epoch microseconds, so a job gives the same days and hours
whatever time zone its session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(ts: str | Column) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def utc_hour_label(ts: str | Column) -> Column:
    """``yyyy-MM-dd-HH`` of the UTC hour, for hour partition folders."""
    hour = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)) % 24
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))
