"""Parsing raw ad-click messages.

A message is ``epoch_ms province city user_id ad_id``. It is trimmed and split
on runs of white space; it parses when it has at least five fields and the
first, fourth and fifth are decimal integers, the fifth fitting 32 bits.
Fields after the fifth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.timekeys import utc_date

#: The first and last millisecond of the years 1 to 9999, which timestamps and dates can hold.
_EPOCH_MS = (-62_135_596_800_000, 253_402_300_799_999)
_INTEGER = r"^[+-]?[0-9]+$"


def _int_field(fields: Column, i: int, type_: str) -> Column:
    f = F.get(fields, i)
    return F.when(f.rlike(_INTEGER), f.try_cast(type_))


def with_parsed_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add typed fields and a ``reason`` that is null exactly when the line parses.

    The line is tokenised once (runs of non-space characters, which is
    trimming and splitting on white space). The typed fields are built inside
    a one-element generator, so a filter on ``reason`` stays above it and
    the tokens are not recomputed for each field.
    """
    tokens = lines.withColumn("_f", F.regexp_extract_all(F.col(value), F.lit(r"\S+"), 0))
    f = F.col("_f")
    n = F.size(f)
    epoch, user, ad = _int_field(f, 0, "bigint"), _int_field(f, 3, "bigint"), _int_field(f, 4, "int")
    reason = (F.when(F.col(value).isNull(), "null message")
               .when(n == 0, "empty message")
               .when(n < 5, F.concat(F.lit("only "), n.cast("string"), F.lit(" fields")))
               .when(epoch.isNull(), "epoch_ms is not an integer")
               .when(~epoch.between(*_EPOCH_MS), "epoch_ms is outside the years 1 to 9999")
               .when(user.isNull(), "user_id is not an integer")
               .when(ad.isNull(), "ad_id is not a 32-bit integer"))
    parsed = F.struct(reason.alias("reason"),
                      F.timestamp_millis(F.when(epoch.between(*_EPOCH_MS), epoch)).alias("event_time"),
                      F.get(f, 1).alias("province"),
                      F.get(f, 2).alias("city"),
                      user.alias("user_id"),
                      ad.alias("ad_id"))
    return tokens.select(*lines.columns, F.inline(F.array(parsed)))


def parse_ad_clicks(lines: DataFrame) -> DataFrame:
    """One row per parsing message: log_offset, event_time, province, city, user_id, ad_id."""
    return (with_parsed_fields(lines).where(F.col("reason").isNull())
            .select("log_offset", "event_time", "province", "city", "user_id", "ad_id"))


def ad_line_rejects(lines: DataFrame) -> DataFrame:
    """Messages that do not parse, kept with their raw text and a reason."""
    return (with_parsed_fields(lines).where(F.col("reason").isNotNull())
            .select("log_offset", "arrival_time", "value", "reason"))


def arrival_batch(arrival_time: str | Column, batch_seconds: int = 2) -> Column:
    """Micro-batch number of a message: whole ``batch_seconds`` periods of arrival time."""
    a = F.col(arrival_time) if isinstance(arrival_time, str) else arrival_time
    return F.floor(F.unix_micros(a) / F.lit(batch_seconds * 1_000_000)).cast("bigint")


def event_date(event_time: str | Column = "event_time") -> Column:
    return utc_date(event_time)
