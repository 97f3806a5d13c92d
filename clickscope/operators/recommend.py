"""Products that users are likely to click next, from their own categories and what is popular there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How much a category gains for a user who clicks nothing else; 0 would rank by popularity alone.
OWN_CATEGORY_GAIN = 2.0


def _ranked_products(counts: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """The clicked products of the catalogue by clicks: one list over all (null ``category_id``), one per category."""
    known = counts.join(products.select("product_id").distinct(), "product_id").join(categories, "product_id", "left")
    lists = known.select("product_id", "clicks", F.lit(None).cast("long").alias("category_id")).unionByName(
        known.where(F.col("category_id").isNotNull()))
    order = Window.partitionBy("category_id").orderBy(F.desc("clicks"), "product_id")
    return lists.withColumn("place", F.row_number().over(order))


def recommend_products(clicks: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """For each user of ``clicks`` (``user_id``, ``product_id``, ``category_id``) the ``n`` best products not yet clicked.

    A product's score is its number of clicks, raised by the share of the user's own clicks that fall into
    its category. Candidates are read from the top of the list of all products and of the lists of the user's
    categories, each as deep as the user's own clicks there could reach plus ``n``. So the best ``n`` are always
    among them, and their number grows with the user's clicks, not with the catalogue.

    A product's category is the one it is clicked in most, the lowest id among equals. Users get fewer
    products only if fewer are left. The lists hold one row per product of the catalogue.
    """
    own = clicks.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("clicks"))
    counts = own.groupBy("product_id").agg(F.sum("clicks").alias("clicks"))
    categories = (clicks.where(F.col("category_id").isNotNull()).groupBy("product_id", "category_id").count()
                  .groupBy("product_id")
                  .agg(F.min(F.struct(-F.col("count"), "category_id"))["category_id"].alias("category_id")))
    ranked = _ranked_products(counts, categories, products)

    # One row per user and own category, and one (null) over all of them.
    interests = (own.join(categories, "product_id", "left").groupBy("user_id", "category_id")
                 .agg(F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("seen")))
    total = Window.partitionBy("user_id")
    wanted = (interests.withColumn("share", F.col("clicks") / F.sum("clicks").over(total))
              .where(F.col("category_id").isNotNull()).select("user_id", "category_id", "share", "seen")
              .unionByName(interests.groupBy("user_id").agg(F.sum("seen").alias("seen"))
                           .select("user_id", F.lit(None).cast("long").alias("category_id"), F.lit(0.0).alias("share"),
                                   "seen")))
    places = wanted.select("*", F.explode(F.sequence(F.lit(1), (F.col("seen") + n).cast("int"))).alias("place"))
    score = F.col("r.clicks") * (1 + OWN_CATEGORY_GAIN * F.col("w.share"))
    candidates = (places.alias("w").join(ranked.alias("r"), (F.col("w.place") == F.col("r.place"))
                                         & F.col("w.category_id").eqNullSafe(F.col("r.category_id")))
                  .groupBy("w.user_id", "r.product_id").agg(F.max(score).alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (candidates.join(own, ["user_id", "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("user_id", "rank", "product_id"))
