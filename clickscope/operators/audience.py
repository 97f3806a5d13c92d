"""Who visits the shop and what brings them further: activity by day, profiles, audiences and searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timekeys import utc_date

#: Full-width forms of the printable ASCII characters, and these characters themselves.
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F)))
#: Days, ending with the reported one, within which a user counts as active.
ACTIVITY_DAYS = (1, 7, 30)


def _paid() -> Column:
    return F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull()


def active_users(user_days: DataFrame) -> DataFrame:
    """Change in active users per ``date``, from distinct ``user_id`` and ``date``: ``users_1d``, ``users_7d``, ``users_30d``.

    A user joins on each active day and leaves when the period after it ends or the next active day comes,
    so each active day gives a few changes whatever the period's length, and no user is counted twice.
    """
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))

    def change(date: Column, leaving: int | None) -> Column:
        steps = [F.lit(1 if leaving is None else -int(days == leaving)).alias(f"users_{days}d") for days in ACTIVITY_DAYS]
        return F.struct(date.alias("date"), *steps)

    # least() skips the null that follows a user's last active day.
    leaves = [change(F.least(F.date_add("date", days), F.col("following")), days) for days in ACTIVITY_DAYS]
    changes = (user_days.withColumn("following", following)
               .select(F.inline(F.array(change(F.col("date"), None), *leaves))))
    return changes.groupBy("date").agg(*[F.sum(f"users_{days}d").alias(f"users_{days}d") for days in ACTIVITY_DAYS])


def daily_report(actions: DataFrame) -> DataFrame:
    """Per UTC day, gaps included: users active that day, week and month, and sessions that search, order and pay.

    Rows without a user or a time are left out. A session counts on each day on which it has a row.
    """
    rows = (actions.where(F.col("user_id").isNotNull() & F.col("action_time").isNotNull())
            .withColumn("date", utc_date("action_time")))
    user_days = rows.select("user_id", "date").distinct()
    ordered = F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull()
    sessions = (rows.where(F.col("session_id").isNotNull()).groupBy("session_id", "date")
                .agg(F.bool_or(F.col("search_keyword").isNotNull()).alias("searched"),
                     F.bool_or(ordered).alias("ordered"), F.bool_or(_paid()).alias("paid"))
                .groupBy("date")
                .agg(F.count(F.lit(1)).alias("session_count"), F.count_if("searched").alias("search_sessions"),
                     F.count_if("ordered").alias("order_sessions"), F.count_if("paid").alias("pay_sessions")))
    days = (user_days.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
            .select(F.explode(F.sequence("first", "last")).alias("date")))
    # One row a day is left here, so a single ordered window is small.
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    users = [F.sum(F.coalesce(f"users_{n}d", F.lit(0))).over(until).alias(f"users_{n}d") for n in ACTIVITY_DAYS]
    counts = [F.coalesce(c, F.lit(0)).alias(c)
              for c in ("session_count", "search_sessions", "order_sessions", "pay_sessions")]
    return (days.join(active_users(user_days), "date", "left").join(sessions, "date", "left")
            .select("date", *users, *counts))


def user_profiles(users: DataFrame, actions: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """One row per row of ``users``: activity, purchases, favourite category and ad clicks.

    A user's rows shrink to one per session and day before they meet in one task, so a crawler's do too.
    The favourite is the category clicked most often, the lowest id among equals.
    """
    own = actions.where(F.col("user_id").isNotNull())
    activity = (own.withColumn("day", utc_date("action_time")).groupBy("user_id", "session_id", "day")
                .agg(F.min("action_time").alias("first"), F.max("action_time").alias("last"),
                     F.bool_or(_paid()).alias("paid"))
                .groupBy("user_id")
                .agg(F.min("first").alias("first_active"), F.max("last").alias("last_active"),
                     F.count_distinct("day").alias("active_days"), F.count_distinct("session_id").alias("session_count"),
                     F.count_distinct(F.when(F.col("paid"), F.col("session_id"))).alias("paid_sessions")))
    favourites = (own.where(F.col("click_category_id").isNotNull()).groupBy("user_id", "click_category_id").count()
                  .groupBy("user_id")
                  .agg(F.min(F.struct(-F.col("count"), "click_category_id"))["click_category_id"]
                       .alias("favourite_category_id")))
    clicked_ads = ad_clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("ad_click_count"))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return (users.join(activity, "user_id", "left").join(favourites, "user_id", "left")
            .join(clicked_ads, "user_id", "left")
            .select("user_id", "age", "sex", "professional", "city", "first_active", "last_active", count("active_days"),
                    count("session_count"), count("paid_sessions"), "favourite_category_id", count("ad_click_count")))


def category_audience(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Per category, attribute and value: visitors, their share, and that share over the whole shop's (``affinity``).

    Attributes are sex, professional, city and age in tens. Users without a value are left out of that attribute.
    """
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    traits = (users.select("user_id", F.inline(F.array(
        *[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in ("sex", "professional", "city")],
        F.struct(F.lit("age").alias("attribute"), decade.alias("value")))))
        .where(F.col("value").isNotNull()).distinct())
    visits = (actions.where(F.col("click_category_id").isNotNull())
              .select(F.col("click_category_id").alias("category_id"), "user_id").distinct())

    def shares(visitors: DataFrame, *group: str) -> DataFrame:
        counts = visitors.join(traits, "user_id").groupBy(*group, "attribute", "value").agg(
            F.count(F.lit(1)).alias("visitors"))
        total = F.sum("visitors").over(Window.partitionBy(*group, "attribute"))
        return counts.withColumn("share", F.col("visitors") / total)

    shop = shares(visits.select("user_id").distinct()).select("attribute", "value", F.col("share").alias("shop_share"))
    return (shares(visits, "category_id").join(shop, ["attribute", "value"])
            .select("category_id", "attribute", "value", "visitors", "share",
                    (F.col("share") / F.col("shop_share")).alias("affinity")))


def plain_keyword(keyword: str) -> Column:
    """A search text without differences of width, case and white space; null if nothing is left."""
    text = F.lower(F.translate(F.col(keyword), FULL_WIDTH, HALF_WIDTH))
    return F.nullif(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit(""))


def search_keywords(actions: DataFrame) -> DataFrame:
    """Per keyword: sessions that search it, and those in which a click or a payment follows it.

    A click or payment belongs to its session's latest search at or before its time, and to each keyword
    searched at that time. The latest search is looked for within the hour, then among the hours before,
    so that an endless session of a crawler is never sorted in one task.
    """
    clicked = F.col("click_category_id").isNotNull() | F.col("click_product_id").isNotNull()
    rows = (actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull())
            .select("session_id", "action_time", plain_keyword("search_keyword").alias("keyword"),
                    clicked.alias("clicked"), _paid().alias("paid"))
            .where(F.col("keyword").isNotNull() | F.col("clicked") | F.col("paid")))
    moments = (rows.groupBy("session_id", "action_time")
               .agg(F.bool_or("clicked").alias("clicked"), F.bool_or("paid").alias("paid"),
                    F.max(F.when(F.col("keyword").isNotNull(), F.col("action_time"))).alias("search_time"))
               .withColumn("hour", F.floor(F.unix_micros("action_time") / F.lit(3_600_000_000))))
    before = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy("session_id", "hour").agg(F.max("search_time").alias("latest"))
             .select("session_id", "hour", F.max("latest").over(before).alias("earlier_search")))
    within = Window.partitionBy("session_id", "hour").orderBy("action_time")
    followed = (moments.withColumn("search_time", F.max("search_time").over(within))
                .where(F.col("clicked") | F.col("paid")).join(hours, ["session_id", "hour"])
                .groupBy("session_id", F.coalesce("search_time", "earlier_search").alias("action_time"))
                .agg(F.bool_or("clicked").alias("clicked"), F.bool_or("paid").alias("paid")))
    searches = rows.where(F.col("keyword").isNotNull()).select("session_id", "action_time", "keyword").distinct()
    return (searches.join(followed, ["session_id", "action_time"], "left").groupBy("keyword", "session_id")
            .agg(F.bool_or("clicked").alias("clicked"), F.bool_or("paid").alias("paid"))
            .groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("searched_sessions"), F.count_if("clicked").alias("clicked_sessions"),
                 F.count_if("paid").alias("paid_sessions")))
