"""Ad-click traffic: abusive-user detection, screening and regional totals.

Clicks are parsed messages with a unique ``log_offset``. A user is abusive
when some (UTC day, user, ad) count exceeds a threshold. Two screenings are
offered: against the final blacklist (everything the log reveals), and
batch by batch as a stream sees it, where a user's clicks are removed only
from batches after the one in which the user offended.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.adlines import arrival_batch, event_date, with_parsed_fields

CLICK_COLUMNS = ["log_offset", "arrival_time", "batch", "event_time", "date", "province", "city",
                 "user_id", "ad_id"]
USER_AD_KEY = ["date", "user_id", "ad_id"]
GEO_KEY = ["date", "province", "city", "ad_id"]
PROVINCE_KEY = ["date", "province", "ad_id"]


def parsed_clicks(lines: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Parsing messages with event date and arrival batch, redeliveries included."""
    return (with_parsed_fields(lines).where(F.col("reason").isNull())
            .withColumn("date", event_date("event_time"))
            .withColumn("batch", arrival_batch("arrival_time", batch_seconds))
            .select(*CLICK_COLUMNS))


def valid_clicks(lines: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Parsing messages, each ``log_offset`` once.

    Redelivered copies are identical rows, so whole raw rows are
    deduplicated before parsing: a hash aggregate on the raw columns with
    map-side combining, which every consumer of the log shares.
    """
    raw = lines.select("log_offset", "arrival_time", "value").dropDuplicates()
    return parsed_clicks(raw, batch_seconds)


def user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, user, ad)."""
    return clicks.groupBy(*USER_AD_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def abusive_users(counts: DataFrame, threshold: int) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one day, each once."""
    return counts.where(F.col("click_count") > threshold).select("user_id").distinct()


def new_offenders(flagged: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Flagged users not yet on the blacklist, each once."""
    return flagged.select("user_id").distinct().join(blacklist.select("user_id"), "user_id", "left_anti")


def final_blacklist(clicks: DataFrame, blacklist: DataFrame, threshold: int) -> DataFrame:
    """Listed users plus every user the clicks reveal as abusive."""
    return (blacklist.select("user_id").unionByName(abusive_users(user_ad_counts(clicks), threshold))
            .distinct())


def exclude_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the blacklist (anti join; AQE splits a hot user's partition)."""
    return clicks.join(blacklist.select("user_id").distinct(), "user_id", "left_anti")


def geo_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, province, city, ad)."""
    return clicks.groupBy(*GEO_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def province_clicks(geo: DataFrame) -> DataFrame:
    """City totals summed to (day, province, ad)."""
    return geo.groupBy(*PROVINCE_KEY).agg(F.sum("click_count").alias("click_count"))


def top_ads_by_province(counts: DataFrame, n: int = 3, per_day: bool = False) -> DataFrame:
    """Per province (and day with ``per_day``) the ``n`` leading rows by clicks, with ``rank``.

    Ties go to the earlier day, then the smaller ad id.
    """
    if per_day:
        w = Window.partitionBy("date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
    else:
        w = Window.partitionBy("province").orderBy(F.desc("click_count"), F.asc("date"), F.asc("ad_id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def first_offense_batches(clicks: DataFrame, threshold: int) -> DataFrame:
    """Per user, the first arrival batch after which some (day, user, ad) count exceeds ``threshold``.

    That is the batch of a key's ``threshold + 1``-th click in batch order, so only the first clicks of a key
    are ranked: the literal bound keeps even a bot's key to a few rows per task before the shuffle.
    """
    limit = threshold + 1
    w = Window.partitionBy(*USER_AD_KEY).orderBy("batch")
    ranked = (clicks.select(*USER_AD_KEY, "batch").withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= limit))
    return ranked.where(F.col("_rn") == limit).groupBy("user_id").agg(F.min("batch").alias("first_batch"))


def screen_by_batch(clicks: DataFrame, offenders: DataFrame) -> DataFrame:
    """Clicks that pass: the user is not an offender from before the click's batch.

    ``offenders`` has one row per user with ``first_batch``; a null
    ``first_batch`` marks a user listed before any batch. The batch in which
    a user offends still passes.
    """
    o = offenders.select("user_id", F.col("first_batch").alias("_first"), F.lit(True).alias("_listed"))
    passes = F.col("_listed").isNull() | (F.col("_first").isNotNull() & (F.col("batch") <= F.col("_first")))
    return clicks.join(o, "user_id", "left").where(passes).drop("_first", "_listed")


def batch_blacklist(clicks: DataFrame, listed: DataFrame, threshold: int) -> DataFrame:
    """Listed users (``first_batch`` null) and each new offender with its first offending batch."""
    static = listed.select("user_id").distinct().withColumn("first_batch", F.lit(None).cast("bigint"))
    found = first_offense_batches(clicks, threshold).join(static.select("user_id"), "user_id", "left_anti")
    return static.unionByName(found)


def windows_from_panes(panes: DataFrame, panes_per_window: int = 2, pane_seconds: int = 2) -> DataFrame:
    """Sliding-window counts from clicks counted once per ``pane``, minute and ad.

    A window is as long as ``panes_per_window`` neighbouring panes and begins with each pane.
    """
    starts = F.array(*[F.col("pane") - F.expr(f"INTERVAL {k * pane_seconds} SECONDS") for k in range(panes_per_window)])
    return (panes.select(F.explode(starts).alias("window_start"), "minute", "ad_id", "click_count")
            .groupBy("window_start", "minute", "ad_id").agg(F.sum("click_count").alias("click_count"))
            .select("window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {panes_per_window * pane_seconds} SECONDS")).alias("window_end"),
                    "minute", "ad_id", "click_count"))


def trend_minutes(trend: DataFrame) -> DataFrame:
    """The stored trend with the instant at which each minute starts, as :func:`last_hour` takes it."""
    start = F.to_timestamp(F.concat("date", "minute", F.lit(" +0000")), "yyyyMMddHHmm Z")
    return trend.select(start.alias("minute_start"), "ad_id", "click_count")


def last_hour(trend: DataFrame, minutes: int = 60) -> DataFrame:
    """The trend rows of the newest event minute and the ``minutes - 1`` before it."""
    newest = trend.agg(F.max(F.unix_micros("minute_start")).alias("m")).first()["m"]
    if newest is None:
        return trend.where(F.lit(False))
    lo = F.timestamp_micros(F.lit(newest - (minutes - 1) * 60_000_000))
    return trend.where(F.col("minute_start") >= lo)


def offense_history(clicks: DataFrame, threshold: int) -> DataFrame:
    """Per offending user, the arrival batch and the (day, ad) key of its first crossing.

    A key crosses at the batch of its ``threshold + 1``-th click in batch
    order; a user's first crossing is its earliest, ties going to the earlier
    day, then the smaller ad id. ``clicks_then`` is the key's count at the end
    of that batch.
    """
    limit = threshold + 1
    w = Window.partitionBy(*USER_AD_KEY).orderBy("batch")
    crossings = (clicks.select(*USER_AD_KEY, "batch").withColumn("_rn", F.row_number().over(w))
                 .where(F.col("_rn") <= limit).where(F.col("_rn") == limit)
                 .select("user_id", "date", "ad_id", F.col("batch").alias("first_batch")))
    at_end = (clicks.join(crossings.select("user_id", "date", "ad_id", "first_batch"), USER_AD_KEY)
              .where(F.col("batch") <= F.col("first_batch"))
              .groupBy("user_id", "date", "ad_id", "first_batch").agg(F.count(F.lit(1)).alias("clicks_then")))
    first = Window.partitionBy("user_id").orderBy("first_batch", "date", "ad_id")
    return (at_end.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1)
            .select("user_id", "first_batch", "date", "ad_id", "clicks_then"))


def ban_audit(clicks: DataFrame, listed: DataFrame, threshold: int, batch_seconds: int = 2) -> DataFrame:
    """Per UTC day: users banned on it, and their clicks screened out in the whole log.

    A listed user's day is that of its earliest listing, and all its clicks are screened out. Another
    user's day is that of the arrival batch in which it offends, and its clicks of later batches are.
    """
    static = (listed.groupBy("user_id").agg(F.min("listed_at").alias("banned_at"))
              .withColumn("first_batch", F.lit(None).cast("bigint")))
    found = (first_offense_batches(clicks, threshold).join(static.select("user_id"), "user_id", "left_anti")
             .withColumn("banned_at", F.timestamp_seconds(F.col("first_batch") * batch_seconds)))
    banned = static.unionByName(found)
    screened = (clicks.select("user_id", "batch").join(banned.select("user_id", "first_batch"), "user_id")
                .where(F.col("first_batch").isNull() | (F.col("batch") > F.col("first_batch")))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks")))
    return (banned.join(screened, "user_id", "left")
            .groupBy(event_date("banned_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("offenders"),
                 F.coalesce(F.sum("clicks"), F.lit(0)).alias("screened_clicks")))


def ad_conversions(clicks: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (click day, ad): clicks, clicks credited with a payment, and payments credited.

    A payment (``user_id``, ``action_time``) is credited to its user's latest click at or before it and
    at most 24 hours earlier, at equal times to the highest ``log_offset``. Clicks take part in their own
    and the next UTC day, which covers those 24 hours, so a busy user is split by day.
    """
    day = 86_400_000_000
    at = F.unix_micros("event_time")
    click = F.struct("date", "ad_id", "log_offset", at.alias("at"))
    shown = clicks.select("user_id", F.explode(F.array(F.floor(at / day), F.floor(at / day) + 1)).alias("day"),
                          at.alias("at"), "log_offset", click.alias("click"))
    paid_at = F.unix_micros("action_time")
    paid = (payments.where(F.col("user_id").isNotNull() & F.col("action_time").isNotNull())
            .select("user_id", F.floor(paid_at / day).alias("day"), paid_at.alias("at")))
    # At one instant, clicks (by offset) come before payments.
    order = Window.partitionBy("user_id", "day").orderBy("at", F.asc_nulls_last("log_offset"))
    credited = (shown.unionByName(paid, allowMissingColumns=True)
                .withColumn("last_click", F.last("click", ignorenulls=True).over(
                    order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .where(F.col("click").isNull() & (F.col("at") - F.col("last_click.at") <= day))
                .groupBy("last_click.date", "last_click.ad_id", "last_click.log_offset")
                .agg(F.count(F.lit(1)).alias("payments"))
                .groupBy("date", "ad_id").agg(F.count(F.lit(1)).alias("converted_clicks"),
                                              F.sum("payments").alias("payment_count")))
    return (clicks.groupBy("date", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
            .join(credited, ["date", "ad_id"], "left")
            .select("date", "ad_id", "click_count",
                    F.coalesce("converted_clicks", F.lit(0)).alias("converted_clicks"),
                    F.coalesce("payment_count", F.lit(0)).alias("payment_count")))


def reach(clicks: DataFrame) -> DataFrame:
    """Different users, users with several clicks, and clicks per day, province and ad, and over all of any of them.

    Null in a key column means all its values together. Clicks shrink to one row per key and user before
    the eight groupings copy them.
    """
    own = clicks.groupBy(*PROVINCE_KEY, "user_id").agg(F.count(F.lit(1)).alias("n"))
    groupings = [[*keys, "user_id"] for size in range(len(PROVINCE_KEY) + 1) for keys in combinations(PROVINCE_KEY, size)]
    users = own.groupingSets(groupings, *PROVINCE_KEY, "user_id").agg(F.sum("n").alias("n"))
    return users.groupBy(*PROVINCE_KEY).agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("n") > 1).alias("repeat_users"),
                                            F.sum("n").alias("click_count"))
