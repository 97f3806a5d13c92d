"""Stages of text preparation on rows that share an id or have none, and patterns on awkward texts; all made up."""

import random
import re
import time

import pytest

from clickscope.llm import language, personal_data, simhash

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_spans_equal_the_plain_patterns():
    pieces = ["@", ".", "a", "bc", "-", "_", "+", "1", "25", "256", "007", " ", "(", ")", "a@b.c", "10.0.0.1", "4111 1111 1111 1111",
              "+1 (555) 010-1234"]
    for seed in range(20_000):
        text = "".join(random.Random(seed).choices(pieces, k=14))
        plain = sorted((m.start(), place, m.end()) for place, (kind, pattern) in enumerate(PATTERNS.items())
                       for m in re.finditer(pattern, text) if is_valid(kind, m[0]))
        assert [(a, personal_data.KINDS.index(kind), b) for a, kind, b in personal_data.base_spans(text)] == plain, text


@pytest.mark.parametrize("run", ["a", "1", "a1", "1.", "a@", "@a", "+1", ". "])
def test_long_runs_take_little_time(run):
    start = time.perf_counter()
    spans = personal_data.base_spans(run * (1_000_000 // len(run)) + " x@y.example 0" + "0" * 5000 + "1.2.3.4")
    personal_data.identifier_spans(run * 100_000, [])
    assert time.perf_counter() - start < 10
    assert [kind for _, kind, _ in spans][-2:] == ["email", "ip"]


def test_each_text_is_judged_by_itself(spark):
    near = " ".join(f"word{i}" for i in range(300))
    other = " ".join(f"other{i}" for i in range(300))
    rows = spark.createDataFrame([(3, near), (5, near + " x"), (5, other), (None, other + " y"), (7, None), (7, "")],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in simhash.drop_near_duplicates(rows).collect()) in (
        [(0, other + " y"), (3, near), (7, ""), (7, "")], [(3, near), (5, other), (7, ""), (7, "")])
    texts = [(1, "call +1 (555) 010-1234 now"), (1, "the quick brown fox jumps over"), (None, "write to a@b.example")]
    masked = personal_data.mask(spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "0L AS n_chars"))
    assert {r.text for r in masked.collect()} == {"call [PHONE] now", texts[1][1], "write to [EMAIL]"}


def test_unknown_texts_go_without_others_of_their_id(spark):
    texts = {"en": "the cat and the dog walk over there", "de": "der Hund und die Katze gehen heute weg"}
    rows = [(i, f"{text} {lang}", lang) for i in range(40) for lang, text in texts.items()] + [(3, "12 %", None), (None, "!", None)]
    kept = language.keep_recognised(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert kept.count() == 80
    assert language.words_of("abcdefghijklmnop short") == ["abcdefghijkl", "klmnop", "short"]


def test_fingerprint_index_is_never_gathered_on_the_driver(spark):
    # Made-up fingerprints: few enough that Spark would take their index, 64 times as long, for a small table.
    distinct = spark.createDataFrame([(1, 0), (2, 15), (3, 31), (4, -1)], "node long, bits long")
    links = simhash.linked_fingerprints(distinct)
    assert {tuple(r) for r in links.collect()} == {(1, 2), (2, 3)}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_texts_are_not_shuffled_to_drop_unknown_languages(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "!", None), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_recognised(documents, min_score=0.0)
    assert kept.schema == documents.schema
    assert {tuple(r) for r in kept.collect()} == set(rows[:2])
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
