"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints that differ in at most ``bits`` places, cut into
``bits // 2 + 1`` segments, have a segment that differs in at most one place.
Each segment is indexed once per place with that place blanked, so the two meet
under an equal key. The whole distance is then checked in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscope.llm import tables
from clickscope.llm.batches import text_blocks
from clickscope.llm.components import smallest_reachable
from clickscope.llm.shared_files import settled

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingles whose hash bits are counted at once.
HASH_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text``: a bit is 1 if over half of the shingles' hashes have it set.

    A-Z count as a-z; words lie between ASCII white space. A text of fewer
    words is one shingle; without words the fingerprint is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    joined = b" ".join(words)
    shingles = max(1, len(words) - shingle_words + 1)
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:shingles].tolist(), (ends[last:last + shingles] - 1).tolist())
    hash_bytes = xxhash.xxh64_digest
    set_bits = np.zeros(64, np.int64)
    for _ in range(0, shingles, HASH_BLOCK):
        packed = b"".join([hash_bytes(joined[a:b], SEED) for a, b in islice(spans, HASH_BLOCK)])
        bits = np.unpackbits(np.frombuffer(packed, np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > shingles).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns to ``keep`` and the signed 64-bit ``bits`` of its whole text's fingerprint."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(rows.column, keep), pa.array(found)], names=[*keep, "bits"])

    rows = documents.select(*keep, "text")
    return rows.mapInArrow(compute, StructType([*rows.drop("text").schema, *StructType.fromDDL("bits long")]))


def segment_masks(max_bits: int) -> list[int]:
    """Masks of the segments that 64 bits are cut into for ``max_bits``, as signed numbers."""
    cuts = [64 * i // (max_bits // 2 + 1) for i in range(max_bits // 2 + 2)]
    return [_signed((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of distinct fingerprints (``a``, ``b``) at most ``max_bits`` apart, each pair once.

    ``distinct`` has ``bits`` and ``node``, the number by which links name it.
    """
    masks = segment_masks(max_bits)
    blanks = [(i, _signed(1 << place), mask) for i, mask in enumerate(masks)
              for place in range(64) if mask >> place & 1]
    variants = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(blank).alias("blank"),
                                  F.col("bits").bitwiseAND(F.lit(_signed(mask & ~blank & (1 << 64) - 1))).alias("key"))
                         for i, blank, mask in blanks])
    index = distinct.select("node", "bits", F.explode(variants).alias("v")).select("node", "bits", "v.*")
    left = index.select("segment", "blank", "key", F.col("node").alias("a"), F.col("bits").alias("x"))
    right = index.select("segment", "blank", "key", F.col("node").alias("b"), F.col("bits").alias("y"))
    differ = F.col("x").bitwiseXOR(F.col("y"))
    apart = [F.bit_count(differ.bitwiseAND(F.lit(mask))) for mask in masks]
    # The pair counts where it first meets: in its first near segment, and if that
    # segment is the same in both, under its first blank.
    first = F.lit(False)
    for i, mask in enumerate(masks):
        lowest = _signed((mask & (1 << 64) - 1) & -(mask & (1 << 64) - 1))
        here = (F.col("segment") == i) & ((apart[i] == 1) | (F.col("blank") == F.lit(lowest)))
        for earlier in apart[:i]:
            here = here & (earlier > 1)
        first = first | here
    near = (F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits) & first
    # The index has 64 rows per fingerprint, of which Spark's size estimate knows nothing: left to choose, it would
    # take a few megabytes of fingerprints for a small table and gather the whole index on the driver.
    return left.join(right.hint("merge"), ["segment", "blank", "key"]).where(near).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns to ``keep``, hexadecimal ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints. Documents with equal fingerprints are always linked, so only
    distinct fingerprints are compared. Null and empty texts share fingerprint
    zero. Repeated rows give repeated results; other columns are ignored.
    """
    marked = settled(fingerprints(documents, shingle_words, keep))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    roots = smallest_reachable(linked_fingerprints(distinct, max_bits))
    classes = (distinct.join(roots, "node", "left")
               .select("bits", F.coalesce("root", "node").alias("component_id")))
    return marked.join(classes, "bits").select(
        *keep, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with only one text of each component, that of the smallest ``doc_id``.

    An id may stand for several texts, each with a component of its own. Rows that repeat an id with its text
    stay or go together.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    found = settled(near_duplicates(tables.with_digest(documents), shingle_words, max_bits, ("doc_id", "digest"))
                    .select("component_id", row.alias("row")))
    first = found.groupBy(F.col("component_id").alias("component")).agg(F.min("row").alias("first"))
    dropped = found.join(first, F.col("component_id").eqNullSafe(F.col("component"))).where("row <> first")
    return tables.without(documents, dropped.select("row.doc_id", "row.digest"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document in the ``documents`` table."""
    return near_duplicates(tables.read(spark, source_dir, "documents"))
