"""Feature rows of words, whose common parts are hashed only once."""

import pytest

from clickscope.llm import language
from clickscope.llm.samples import hashed


@pytest.mark.parametrize("word, names", [
    ("Abcd", ["wabcd", "pa", "pab", "pabc", "sd", "scd", "sbcd", "g^ab", "gabc", "gbcd", "gcd$"]),
    ("ab", ["wab", "pa", "pab", "", "sb", "sab", "", "g^ab", "gab$"]),
    ("字", ["w字", "p字", "", "", "s字", "", "", "g^字$"]),
    ("", ["w", "", "", "", "", "", ""]),
])
def test_rows_of_a_word(word, names):
    rows = [1 + hashed(name, language.BUCKETS - 1) if name else 0 for name in names]
    assert language.word_features(word) == rows + [0] * (7 + language.WORD_CHARS - len(rows))


def test_letters_that_grow_in_lower_case_keep_the_row_length():
    assert len(language.word_features("İ" * language.WORD_CHARS)) == 7 + language.WORD_CHARS


def test_known_parts_of_a_new_word_are_not_hashed_again(monkeypatch):
    language.word_features("abcabc")
    names = []
    monkeypatch.setattr(language, "hashed", lambda name, buckets: names.append(name) or hashed(name, buckets))
    language.word_features("abcabcabc")
    assert names == ["wabcabcabc"]
