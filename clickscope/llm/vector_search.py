"""Exact top-k search by inner product with a KD-tree in each shard of the vectors.

A tree halves its vectors at the median of the widest dimension and keeps the
tight bounding box of every node. A box bounds the product that any vector in it
can reach, so a query walks the boxes from the best bound down and stops once no
box can beat its k-th score. The k-th score found in a query's first shard is
passed on to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm import tables
from clickscope.llm.shared_files import settled

#: Expected vectors per shard and queries per block; one task holds one of each.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
LEAF_VECTORS = 64
SCALE = 1024

FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """Median splits down to small leaves, each node with the tight box around its vectors."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        waiting = [(0, len(vectors), None)]
        while waiting:
            start, stop, parent = waiting.pop()
            node = len(self.spans)
            if parent is not None:
                above, side = parent
                self.children[above][side] = node
            inside = vectors[self.order[start:stop]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            self.spans.append((start, stop))
            self.children.append(None)
            if stop - start > LEAF_VECTORS and (high[-1] > low[-1]).any():
                middle = (stop - start) // 2
                split = np.argpartition(inside[:, np.argmax(high[-1] - low[-1])], middle)
                self.order[start:stop] = self.order[start:stop][split]
                self.children[node] = [-1, -1]
                waiting += [(start, start + middle, (node, 0)), (start + middle, stop, (node, 1))]
        self.low, self.high = np.array(low), np.array(high)
        self.vectors = vectors[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest product with each query that each node's box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def exact_type(*arrays: np.ndarray) -> type:
    """A number type in which inner products of the integer ``arrays`` are exact: fast floats if they suffice."""
    largest = max([float(np.abs(a).max()) for a in arrays if a.size] + [1.0])
    return np.float64 if largest ** 2 * arrays[0].shape[1] < 2 ** 52 else np.int64


def search(tree: KDTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
           k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``k`` best in one shard; scores under its floor are left out."""
    ids = ids[tree.order]
    found = []
    for query, query_id, floor, bounds in zip(queries, query_ids, floors, tree.bounds(queries)):
        best: list[tuple[int, int]] = []               # (score, -id), the worst first
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < floor:
                break
            if tree.children[node]:
                for child in tree.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(waiting, (-bounds[child], child))
                continue
            start, stop = tree.spans[node]
            scores = tree.vectors[start:stop] @ query
            for i in np.flatnonzero(scores >= floor):
                if ids[start + i] != query_id:
                    entry = (int(scores[i]), -int(ids[start + i]))
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    else:
                        heapq.heappushpop(best, entry)
            if len(best) == k:
                floor = max(floor, best[0][0])
        found += [(int(query_id), -negative, score) for score, negative in best]
    return found


def _part(column: str, parts: int, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(parts)).cast("int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` vectors of highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of integers without
    nulls. A vector with the query's own id is left out; ties go to the smaller
    id. Where lengths differ, missing components count as zero. Exact copies of
    a row count once. Queries are searched in blocks against shards of all vectors.
    """
    vectors = settled(vectors.select("vec_id", "vector").distinct())
    queries = settled(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).distinct())
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    dealt = vectors.withColumn("shard", _part("vec_id", shards)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", _part("query_id", blocks)).withColumn("home", _part("query_id", shards, 1))

    def look(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if shard.empty or block.empty:
            return pd.DataFrame(columns=columns).astype("int64")
        width = max(map(len, [*shard["vector"], *block["query"]]))
        inside, outside = (np.array([np.pad(v, (0, width - len(v))) for v in part], np.int64).reshape(-1, width)
                           for part in (shard["vector"], block["query"]))
        kind = exact_type(inside, outside)
        floors = block["floor"].astype("float64").fillna(-np.inf).to_numpy()
        rows = search(KDTree(inside.astype(kind)), shard["vec_id"].to_numpy(), outside.astype(kind),
                      block["query_id"].to_numpy(), floors, k)
        return pd.DataFrame(rows, columns=columns).astype("int64")

    def searched(asked_of: DataFrame) -> DataFrame:
        return (dealt.groupBy("shard", "block").cogroup(asked_of.groupBy("shard", "block"))
                .applyInPandas(look, FOUND))

    first = settled(searched(asked.withColumn("floor", F.lit(None).cast("long")).withColumnRenamed("home", "shard")))
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    elsewhere = (asked.join(kth, "query_id", "left")
                 .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    both = first.unionByName(searched(elsewhere)).distinct()
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component scaled and rounded down; incomplete vectors drop out."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of the ``embeddings`` table."""
    vectors = integer_vectors(tables.read(spark, source_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
