"""Connected components of a graph given as a table of links, by rounds of joins on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.shared_files import settled


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all, or only those on the given side) to the smallest of them and itself."""
    both = links if larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    smallest = smallest.select("a", F.least("a", "low").alias("low"))
    moved = both.join(smallest, "a")
    if larger_only:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b")))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``) that isn't the smallest of its component: ``node``, ``root``.

    Alternates two steps that hang neighbours onto ever smaller nodes, until
    every component is a star around its smallest node. The rounds grow with the
    logarithm of the longest chain, and no step gathers a component in one row.
    """
    stars = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct())
    state = None
    while True:
        summary = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = summary
        stars = settled(_star(_star(stars, larger_only=False), larger_only=True))
