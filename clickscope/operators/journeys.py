"""What visitors do over time: retention, page-to-page moves, and products clicked together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.timekeys import utc_date
from clickscope.session import checkpoint_root

#: Pairs of products that one task counts; a few hundred megabytes if all differ.
PAIRS_PER_TASK = 2_000_000
#: Products of one session that are paired with as many others at once.
SESSION_BLOCK = 2_000


def user_retention(actions: DataFrame) -> DataFrame:
    """Per day of first action and whole days after it: active users and their share of that day's newcomers.

    Rows without a user or a time are left out. A user's actions shrink to one row per active UTC day
    before any row of that user is compared with another.
    """
    days = (actions.where(F.col("user_id").isNotNull() & F.col("action_time").isNotNull())
            .select("user_id", utc_date("action_time").alias("day")).distinct())
    counts = (days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
              .groupBy("first_day", F.date_diff("day", "first_day").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("users")))
    newcomers = F.max(F.when(F.col("day_number") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("users") / newcomers)


def page_transitions(actions: DataFrame) -> DataFrame:
    """How often each page is directly followed by each other page, or by the session's end (null).

    Rows are ordered by time, then page; neighbouring rows on one page are one view. Rows without a
    session, a time or a page are left out. Moves are found within each hour of a session, and
    between its hours from their first and last pages, so that an endless session of a crawler is
    never sorted in one task.
    """
    rows = (actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull()
                          & F.col("page_id").isNotNull())
            .select("session_id", F.floor(F.unix_micros("action_time") / F.lit(3_600_000_000)).alias("hour"),
                    "action_time", "page_id"))
    within = Window.partitionBy("session_id", "hour").orderBy("action_time", "page_id")
    moves = rows.select(F.col("page_id").alias("from_page"), F.lead("page_id").over(within).alias("to_page"))

    place = F.struct("action_time", "page_id")
    hours = (rows.groupBy("session_id", "hour")
             .agg(F.min(place)["page_id"].alias("first_page"), F.max(place)["page_id"].alias("last_page")))
    between = Window.partitionBy("session_id").orderBy("hour")
    ends = hours.select(F.col("last_page").alias("from_page"), F.lead("first_page").over(between).alias("to_page"))

    # The last row of an hour has no successor within it; `ends` says what follows.
    counts = (moves.where(F.col("to_page").isNotNull()).unionByName(ends)
              .where(~F.col("from_page").eqNullSafe(F.col("to_page")))
              .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transition_count")))
    views = F.sum("transition_count").over(Window.partitionBy("from_page"))
    return counts.withColumn("share", F.col("transition_count") / views)


def products_clicked_together(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the ``n`` others clicked in most of the same sessions, ties by id, with ``rank``.

    Each session's distinct products are gathered into one sorted list, kept in the checkpoint folder, and
    paired once, smaller id first; only the counts are then turned round for the other product. The pairs are
    counted in as many tasks as their number asks for, and a session of very many products is paired block by
    block, so no task's memory grows with the log. The longest list has each product of the catalogue once.
    """
    checkpoint_root(actions.sparkSession)
    clicked = F.array_sort(F.collect_set("click_product_id")).alias("products")
    sessions = (actions.where(F.col("session_id").isNotNull() & F.col("click_product_id").isNotNull())
                .groupBy("session_id").agg(clicked).where(F.size("products") > 1)
                .select("products").checkpoint(eager=True))
    size = F.size("products").cast("double")
    total = sessions.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    tasks = 1 + int(total // PAIRS_PER_TASK)

    def block(start: str) -> Column:
        return F.slice("products", F.col(start), SESSION_BLOCK)

    # Each block of a session's list meets itself and every later one.
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(SESSION_BLOCK))
    later = F.sequence(F.col("start"), F.size("products"), F.lit(SESSION_BLOCK))
    blocks = (sessions.select("products", F.explode(starts).alias("start"))
              .select("products", "start", F.explode(later).alias("other_start"))
              .select((F.col("start") == F.col("other_start")).alias("same"), block("start").alias("products"),
                      block("other_start").alias("others"))
              .repartition(tasks))
    following = F.when(F.col("same"), F.slice("others", F.col("place") + 2, SESSION_BLOCK)).otherwise(F.col("others"))
    pairs = (blocks.select("same", "others", F.posexplode("products").alias("place", "product_id"))
             .select("product_id", F.explode(following).alias("other_product_id"))
             .repartition(tasks, "product_id", "other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("session_count")))
    both = pairs.select("session_count", F.inline(F.array(
        F.struct(F.col("product_id"), F.col("other_product_id")),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))))
    order = Window.partitionBy("product_id").orderBy(F.desc("session_count"), F.asc("other_product_id"))
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("product_id", "rank", "other_product_id", "session_count"))
