"""Time keys in UTC, independent of the session time zone.

``to_utc_timestamp(ts, current_timezone())`` shifts an instant so that the
session renders its UTC wall clock; with a UTC session it is the identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: str | Column) -> Column:
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_format(ts: str | Column, pattern: str) -> Column:
    """Format an instant as UTC text with a datetime pattern."""
    return F.date_format(utc_wall(ts), pattern)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall(ts))


def utc_hour_key(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH`` in UTC, the stratum of the hourly sample."""
    return utc_format(ts, "yyyy-MM-dd HH")


def utc_minute_start(ts: str | Column) -> Column:
    """The instant at the start of the UTC minute holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(60_000_000)) * 60)


def parse_utc(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; null otherwise."""
    t = _col(text)
    full = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t)
    return F.try_to_timestamp(F.concat(full, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def with_time_keys(df: DataFrame, ts: str = "action_time") -> DataFrame:
    """Key each row by UTC day ``yyyyMMdd``, hour ``yyyy-MM-dd HH`` and minute ``yyyyMMddHHmm``.

    Rows without a time have no keys and are left out.
    """
    return (df.where(F.col(ts).isNotNull())
              .withColumn("day_key", utc_format(ts, "yyyyMMdd"))
              .withColumn("hour_key", utc_format(ts, "yyyy-MM-dd HH"))
              .withColumn("minute_key", utc_format(ts, "yyyyMMddHHmm")))
