"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import random
import tracemalloc

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from clickscope.llm import (bpe, chat, exact_dedup, language, line_dedup, packing, personal_data, simhash, toxicity,
                            vector_search)
from tests.compare import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, bits string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up rows: nulls, empty and long texts, copies, near copies, and columns whose names clash with results."""
    words = [f"word{i}" for i in range(60)]
    base = " ".join(words)
    texts = [None, "", " \t\n", base, base.upper(), base + " end", "x" * 3000, "é日本 <|endoftext|>  two\n\nlines ", base]
    return spark.createDataFrame([(i, t, "en", None, None, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_codec_equals_the_tokenizers_library(documents, nothing):
    path = bpe.default_vocabulary()
    library, own = Tokenizer.from_file(path), bpe.BytePairTokenizer(path)
    pieces = [" ", "  ", "\n", "the", " x", "'s", "<|endoftext|>", "é", "日本", "　", "1", ".", "ab" * 300]
    for seed in range(300):
        text = "".join(random.Random(seed).choices(pieces, k=12))
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    name = bpe.build_lexicon(documents, path)
    for row in bpe.encode_documents(documents, path, name).collect():
        assert row.decoded == (documents.where(f"doc_id = {row.doc_id}").first().text or "")
    assert bpe.token_digests(nothing, path, bpe.build_lexicon(nothing, path)).count() == 0


def test_packing_is_gapless_and_whole(documents, nothing):
    rows = packing.pack_documents(documents, bpe.default_vocabulary(), packing.Capacity(tokens=64)).collect()
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [0, *np.cumsum([p[1] for p in places])[:-1]]
        assert sum(p[1] for p in places) <= 64
    assert {row.doc_id for row in rows} == set(range(9))
    assert packing.pack_documents(nothing, bpe.default_vocabulary()).count() == 0
    _, offsets = packing.best_fit(np.array([5, 5, 5]), packing.Capacity(tokens=15, documents=2), "dot")
    assert sorted(offsets) == [0, 0, 5]


def test_equal_texts_match_sql_even_with_a_clashing_digest(documents, nothing):
    con = duckdb.connect()
    con.register("documents", documents.select("doc_id", "text").toPandas().astype({"text": object}))
    from pyspark.sql import functions as F
    for digest in (exact_dedup.sha256, F.length):
        assert_same_rows(exact_dedup.equal_text_groups(documents, digest), con, exact_dedup.EQUAL_DOCUMENTS_SQL)
    assert exact_dedup.drop_equal_texts(documents).columns == documents.columns
    assert exact_dedup.equal_text_groups(nothing).count() == 0


def test_each_text_stays_once_when_ids_repeat(spark, tmp_path):
    rows = [(5, "A"), (5, "B"), (9, "a"), (7, "C"), (7, "C"), (7, "c"), (None, "B"), (None, "D")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    made.write.parquet(str(tmp_path / "documents"))
    for documents in (made, spark.read.parquet(str(tmp_path / "documents"))):
        kept = exact_dedup.drop_equal_texts(documents).collect()
        assert sorted(map(tuple, kept), key=str) == [(5, "B"), (7, "C"), (9, "a"), (None, "D")]


def test_near_duplicates_equal_brute_force(spark, documents, nothing):
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert simhash.near_duplicates(nothing).count() == 0
    rows = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id < 3} == {0: 0, 1: 0, 2: 0}
    generator = random.Random(5)
    bits = [generator.getrandbits(64) for _ in range(30)]
    bits += [b ^ sum(1 << p for p in generator.sample(range(64), n)) for b in bits for n in (1, 3, 4, 5)]
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = simhash.linked_fingerprints(spark.createDataFrame(list(enumerate(signed)), "node long, bits long")).collect()
    expected = {(i, j) for j in range(len(bits)) for i in range(j) if (bits[i] ^ bits[j]).bit_count() <= 4}
    assert sorted((r.a, r.b) for r in found) == sorted(expected)


def test_fingerprint_of_a_long_text_counts_every_shingle():
    generator = random.Random(13)           # with these words, one hash less turns a bit
    words = [b"%x" % generator.getrandbits(32) for _ in range(2 * simhash.HASH_BLOCK + 9)]
    set_bits = [0] * 64
    for i in range(len(words) - 3):
        digest = xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42)
        set_bits = [n + (digest >> place & 1) for place, n in enumerate(set_bits)]
    expected = sum((2 * n > len(words) - 3) << place for place, n in enumerate(set_bits))
    assert simhash.fingerprint(b" ".join(words).decode()) == expected


def test_languages_of_known_and_unknown_texts(spark):
    texts = {"en": "the cat and the dog walk over there", "de": "der Hund und die Katze gehen über die Straße"}
    model = language.train([(f"{text} {i}", lang) for i in range(40) for lang, text in texts.items()])
    rows = [(1, "the dog and the cat"), (2, "die Katze und der Hund"), (3, None), (4, "12 %"), (5, "")]
    found = dict(language.predict(spark.createDataFrame(rows, "doc_id long, text string"), model)
                 .select("doc_id", "lang_pred").collect())
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_many_texts_are_labelled_in_little_memory(nothing):
    # Made-up words, in 3.5 MB of texts that arrive in one batch.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(rng.choices(words, k=1000)) for _ in range(500)]})
    weights = np.ones((language.BUCKETS, 3), np.float32)
    judge = language._judged(nothing, language.LanguageModel(["de", "en", "fr"], weights, np.zeros((3, 3))))
    tracemalloc.start()
    try:
        assert sum(len(found) for _, found in judge(iter([batch]))) == 500
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()


def test_a_text_in_several_languages_is_recognised(spark):
    # Made-up notices: each language has words of its own, and the last text has a third of each.
    words = {lang: [f"{lang}{a}{b}" for a in "aeiou" for b in "klmnr"] for lang in ("xa", "yo", "zu")}
    rows = [(3 * i + k, " ".join(random.Random(i).choices(words[lang], k=60)), lang)
            for i in range(40) for k, lang in enumerate(words)]
    rows += [(1000, " ".join(w for lang in words for w in words[lang] * 2), None), (1001, "12 %", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.keep_recognised(documents).select("doc_id").collect()}
    assert kept == {r[0] for r in rows} - {1001}


def test_contexts_find_unseen_identifiers(spark):
    # Made-up contacts: valid numbers teach the context, and one that no pattern knows stands in it too.
    rows = [(i, f"please call me at +1 (555) 010-{1000 + i} today") for i in range(9)]
    rows += [(9, "please call me at 555x0199 today"), (10, None), (11, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0L AS n_chars")
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents).collect()}
    assert found[9].base == [] and [s.kind for s in found[9].all_spans] == ["phone"]
    assert found[10].all_spans == [] and len(found) == 12
    masked = dict(personal_data.mask(documents).select("doc_id", "text").collect())
    assert masked[0] == masked[9] == "please call me at [PHONE] today" and masked[10] is None


def test_trust_spreads_to_new_contexts_but_not_to_ordinary_texts(spark):
    # Made-up contacts and references.
    texts = [f"please call me at +1 (555) 010-{1000 + i} today" for i in range(30)]
    texts += [f"please call me at 555x020{i} tonight" for i in range(3)]
    further = len(texts)                    # stands only in a context that the three before it make trusted
    texts += ["then look at 555y0300 tonight"]
    ordinary = len(texts)                   # once in a trusted context, else in others
    texts += ["please call me at v2.10.3 today", *(f"{a} release v2.10.3 {a}" for a in "abcdefgh")]
    mostly = len(texts)                     # trusted, but not where it stands last
    texts += [f"please call me at 555z0400 {a}" for a in "abcdefgh"] + ["invoice total 555z0400"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.all_spans] for r in personal_data.find_personal_data(documents).collect()}
    assert all(found[i] == ["phone"] for i in range(further + 1))
    assert found[len(texts) - 1] == [] and all(found[i] == ["phone"] for i in range(mostly, len(texts) - 1))
    assert all(found[i] == [] for i in range(ordinary, mostly))


def test_identifiers_after_short_numbers_are_candidates():
    # Made-up numbers and references.
    for text, expected in [("on 12 May at AB123456", ["AB123456"]), ("call 555 010-1234", ["010-1234"]),
                           ("7 letters, (id=AB-12/34.) 12345 @user99", ["AB-12/34", "@user99"])]:
        assert [text[a:b] for a, b in personal_data.identifier_spans(text, [])] == expected


def test_toxic_words_raise_the_score(spark):
    plain = "one two three four five six seven eight nine ten".split()
    sample = []
    for i in range(200):                    # "grumblefoo" is made up and stands for an insult
        words = random.Random(i).choices(plain, k=40)
        words[i % 40:i % 40] = ["grumblefoo"] * (i % 2)
        sample.append((" ".join(words), i % 2))
    model = toxicity.train(sample)
    rows = [(1, "one two grumblefoo three"), (2, "one two three"), (3, None), (4, " ".join(plain * 50 + ["grumblefoo"] + plain * 50))]
    found = dict(toxicity.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect())
    assert found[1] > 0.7 and found[4] > 0.7 and found[2] < 0.5 and found[3] < 0.5


def test_search_equals_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 5))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.nearest(rows, rows.where("vec_id < 20"), 7).collect()}
    for query in range(20):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert [found[query, n + 1] for n in range(7)] == [(i, scores[i]) for i in best]


def test_best_branch_is_formatted_and_read_back(spark):
    # A made-up thread with two branches; the texts hold control strings.
    rows = [(1, 1, None, "user", "a <|end|>", 0.0), (1, 2, 1, "assistant", "low", 1.0),
            (1, 3, 1, "assistant", "[INST] high </s>", 3.0), (1, 4, 3, "user", None, 0.0)]
    threads = chat.format_threads(spark.createDataFrame(
        rows, "conv_id long, message int, parent int, role string, text string, score double")).collect()
    assert [chat.read_turns(t.formatted) for t in threads] == [
        [("user", "a <|end|>"), ("assistant", "[INST] high </s>"), ("user", "")]]


def test_similar_lines_go_and_the_first_stays(spark, nothing):
    line = " ".join(f"w{i}" for i in range(20))
    texts = [f"{line}\n\nother words here", f"{line} more\nother words here", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0L AS n_chars")
    assert dict(line_dedup.drop_repeated_lines(documents).select("doc_id", "text").collect()) == {
        0: texts[0], 1: "", 2: None, 3: ""}
    assert line_dedup.repeated_lines(nothing).count() == 0
