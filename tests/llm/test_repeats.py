"""Runs of repeated words against a plain search, and the texts without them."""

import random

import numpy as np

from clickscope.llm import repeats
from clickscope.llm.recompression import Grammar


def runs_by_plain_search(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(seed):
    generator = random.Random(seed)
    letters, words = generator.choice([1, 2, 3, 9]), []
    while len(words) < generator.randint(1, 120):
        unit = [generator.randrange(letters) for _ in range(generator.randint(1, 12))]
        words += unit * generator.choice([1, 1, 3, 4, 5, 9])
    return words


def test_runs_equal_a_plain_search():
    for seed in range(400):
        words = repetitive_words(seed)
        found = sorted(map(tuple, repeats.find_runs(np.array(words)).tolist()))
        assert found == runs_by_plain_search(words), seed
    assert len(repeats.find_runs(np.array([], np.int64))) == 0


def test_extensions_in_a_long_sequence():
    words = np.tile(np.random.default_rng(3).integers(0, 50, 700), 40)
    words[20_000] = 99
    at, other = np.array([0, 1400, 20_001, 5]), np.array([700, 2100, 20_701, 6])
    assert Grammar(words).common_extension(at, other)[:3].tolist() == [19_300, 17_900, len(words) - 20_701]


def test_only_the_first_period_stays(spark):
    schema = "doc_id long, text string, runs string, collapsed string"
    texts = ["a b c " * 5 + "end", "x " * 5, "no\t no\n no no no no", None, "", " \n ", "é é é é é é x", "a b c " * 5 + "end",
             "one " + "w v " * 30_000]
    documents = spark.createDataFrame([(i, text, "clash", None) for i, text in enumerate(texts)], schema)
    found = {r.doc_id: r for r in repeats.collapse_repeats(documents).collect()}
    assert [found[i].collapsed for i in range(9)] == [
        "a b c end", "x x x x x", "no", "", "", "", "é é é é é é x", "a b c end", "one w v"]
    assert [tuple(run) for run in found[8].runs] == [(1, 60_000, 2)]
    report = {r.doc_id: r for r in repeats.repeat_report(documents).collect()}
    assert (report[0].n_runs, report[0].start, report[0].length, report[0].period, report[0].exponent_milli) == (1, 0, 15, 3, 5000)
    assert report[3].n_runs == 0 and report[3].length is None and report[3].runs_sha256 == report[4].collapsed_sha256
    assert repeats.repeat_report(documents.limit(0)).count() == 0
