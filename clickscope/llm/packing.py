"""Pack token pieces of documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). A piece goes to an open sequence only if it fits
under all three, and among those to the one that the chosen rule prefers.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import tables
from clickscope.llm.batches import text_blocks
from clickscope.llm.bpe import default_vocabulary, worker_tokenizer
from clickscope.llm.shared_files import settled

#: Expected pieces packed together in one task. Each such group leaves about one sequence part-filled.
GROUP_PIECES = 8192
#: Id that ends every document.
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. The defaults for documents and attention never bind before tokens do."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens,
                         self.attention or self.tokens ** 2], dtype=np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm",
             weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    ``rule`` "norm" takes the sequence whose weighted residual is smallest once
    the piece is in it; "dot" takes the one whose residual has the largest
    weighted dot product with the piece. Ties go to the earliest sequence.
    """
    full = capacity.vector()
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1)
    if (needs > full).any():
        raise ValueError("a piece is larger than an empty sequence")
    scale = np.asarray(weights) / full ** 2
    residual = np.empty((max(1, len(lengths)), 3))
    opened = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    active = np.empty(0, np.int64)      # sequences that can still take the shortest piece left
    order = np.argsort(-lengths, kind="stable")
    shortest = needs[order[-1]] if len(order) else None
    for i in order:
        need, left = needs[i], residual[active]
        fits = np.flatnonzero((left >= need).all(axis=1))
        if len(fits):
            rest = left[fits]
            cost = ((rest - need) ** 2) @ scale if rule == "norm" else -(rest * need) @ scale
            chosen = active[fits[np.argmin(cost)]]
        else:
            chosen, opened = opened, opened + 1
            residual[chosen] = full
            active = np.append(active, chosen)
        sequence[i], offset[i] = chosen, full[0] - residual[chosen, 0]
        residual[chosen] -= need
        if (residual[chosen] < shortest).any():
            active = active[active != chosen]
    return sequence, offset


def token_pieces(documents: DataFrame, vocabulary_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Encode whole documents, end each with :data:`END_ID`, and cut only those longer than a sequence.

    A cut document has full pieces but for the first, which takes the remainder.
    """
    room = capacity.tokens
    if capacity.attention:
        room = min(room, int(capacity.attention ** 0.5))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(vocabulary_file)
        end = array("I", [END_ID]).tobytes()
        for rows, texts in text_blocks(batches):
            columns: list[list[int]] = [[], [], [], [], []]
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts):
                packed = tokenizer.encode(text).tobytes() + end
                total = len(packed) // 4
                starts = [0, *range(total % room or room, total, room)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    row = (doc_id, piece, start, stop - start, zlib.crc32(packed[4 * start:4 * stop]))
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), rule: str = "norm",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece; adds ``sequence_id`` and the gapless ``offset`` in its sequence.

    Pieces are dealt by a hash of their document and number into groups of
    about ``group_pieces``, whatever their lengths or sources, and each group
    is packed by itself. An empty input gives an empty result.
    """
    pieces = settled(pieces)
    groups = -(-pieces.count() // group_pieces) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "start", "length"]).reset_index(drop=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, rule)
        group["sequence_id"] = (group.pop("group").to_numpy(np.int64) << 32) + sequence
        group["offset"] = offset
        return group

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, PLACED)


def pack_documents(documents: DataFrame, vocabulary_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """One row per piece with its place in a sequence.

    A null or empty text is one piece that holds only the end id. Repeated
    rows are packed each; other columns are ignored.
    """
    return pack(token_pieces(documents, vocabulary_file, capacity), capacity)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all of the ``documents`` table into sequences of at most 2048 tokens."""
    return pack_documents(tables.read(spark, source_dir, "documents"), default_vocabulary())
