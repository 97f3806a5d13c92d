"""Stretches of text that repeat a group of words over and over, and the text without the repeats.

A run is a stretch of words in which words one period apart are identical, at
least four periods and six words long, and as long as it can be. Such a run
covers two places one period apart on a grid of every third multiple of the
period, so few places have to be tried for all periods together. How far the
words on both sides of such a pair agree is read off a grammar of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickscope.llm.batches import text_blocks
from clickscope.llm.recompression import Grammar

LEAST_PERIODS = 4
LEAST_WORDS = 6


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of word numbers as rows ``start, length, period``, by start and then period.

    ``longest`` bounds the length of a run, if it is known.
    """
    n = len(words)
    longest = n if longest is None else longest
    starts, periods = [], []
    for period in range(1, longest // LEAST_PERIODS + 1):
        grid = (LEAST_PERIODS - 1) * period
        near = words[:n - period:grid]
        found = np.flatnonzero(near == words[period::grid][:len(near)]) * grid
        starts.append(found)
        periods.append(np.full(len(found), period))
    if not starts or not sum(map(len, starts)):
        return np.empty((0, 3), np.int64)
    at, period = np.concatenate(starts), np.concatenate(periods)
    after = Grammar(words).common_extension(at, at + period)
    before = Grammar(words[::-1]).common_extension(n - at, n - at - period)
    length = before + period + after
    kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    # The same stretch is found at many places, and also under multiples of its smallest period.
    order = np.lexsort((period[kept], length[kept], (at - before)[kept]))
    runs = np.stack([(at - before)[kept], length[kept], period[kept]], axis=1)[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_numbers(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, each text ended by a number of its own, and where each text starts."""
    known: dict[bytes, int] = {}
    numbers, starts = [], [0]
    for words in texts:
        numbers.extend([known.setdefault(word, len(known)) for word in words])
        numbers.append(-len(starts))
        starts.append(len(numbers))
    joined = np.array(numbers, np.int64)
    return np.where(joined < 0, len(known) - 1 - joined, joined), np.array(starts)


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words no run repeats: all but those behind the first period of a run."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] == 0


def collapse_repeats(documents: DataFrame) -> DataFrame:
    """Per document its ``runs`` and its ``collapsed`` text, which keeps only the first period of each run.

    Words lie between ASCII white space and are numbered from 0; the collapsed text has one space between
    them. Null texts count as empty and give no runs. Repeated rows are treated one by one.
    """
    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for rows, texts in text_blocks(batches):
            split = [text.encode().split() for text in texts]
            numbers, starts = _word_numbers(split)
            runs = find_runs(numbers, max(map(len, split)))
            first = np.searchsorted(runs[:, 0], starts)
            collapsed = []
            for k, words in enumerate(split):
                own = runs[first[k]:first[k + 1]]
                own[:, 0] -= starts[k]
                if len(own):
                    words = [word for word, kept in zip(words, _kept(len(words), own)) if kept]
                collapsed.append(b" ".join(words).decode())
            values = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], fields=list(fields))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays(pa.array(first, pa.int32()), values), pa.array(collapsed)],
                ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(search, schema)


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest run and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, and of those the one with the smallest period. Without a run
    ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """
    found = collapse_repeats(documents)
    return found.selectExpr(
        "doc_id", "CAST(size(runs) AS bigint) AS n_runs",
        "array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period))) AS longest",
        "sha2(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), ''), 256)"
        " AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    ).selectExpr(
        "doc_id", "n_runs", "-longest.start AS start", "longest.length AS length", "-longest.period AS period",
        "1000 * longest.length DIV -longest.period AS exponent_milli", "runs_sha256", "collapsed_sha256")
