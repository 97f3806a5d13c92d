"""Language identification by a linear-chain conditional random field over words.

Each word of a text gets a probability for every language from its own features
and, by forward-backward, from its neighbours; this also follows texts that
switch between languages. A document's language is the one with the most
probability over its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscope.llm import tables
from clickscope.llm.batches import ChunkMemo, text_blocks
from clickscope.llm.samples import hashed, id_remainder, labelled_sample

UNDETERMINED = "und"
#: Training documents taken of each language.
SAMPLE_PER_LANGUAGE = 250
#: Words that are labelled as one chain; every word of a text is in one.
CHAIN = 64
#: Letters of a word that are labelled at once.
WORD_CHARS = 12
BUCKETS = 1 << 16
EPOCHS = 4
#: Text bytes labelled at once in a Python worker, which needs about 30 times as much memory for them.
LABELLED_BYTES = 1 << 20
#: Words whose scores a worker remembers before it lets go of the older half.
KNOWN_WORDS = 200_000
#: Trigrams, starts and ends of words whose feature rows are remembered, of each so many; a few megabytes.
KNOWN_PARTS = 1 << 14


def words_of(text: str) -> list[str]:
    """The words of a text. Longer ones, as in text without spaces, come in pieces that overlap by two letters."""
    return [piece for word in text.split() for piece in
            ([word] if len(word) <= WORD_CHARS else
             [word[i:i + WORD_CHARS] for i in range(0, len(word) - 2, WORD_CHARS - 2)])]


def feature_row(name: str) -> int:
    return 1 + hashed(name, BUCKETS - 1)


@lru_cache(KNOWN_PARTS)
def trigram_row(letters: str) -> int:
    return feature_row(f"g{letters}")


@lru_cache(KNOWN_PARTS)
def prefix_rows(start: str) -> list[int]:
    """Rows for the three prefixes of a word that starts with these letters, at most three."""
    return [feature_row(f"p{start[:n]}") if len(start) >= n else 0 for n in (1, 2, 3)]


@lru_cache(KNOWN_PARTS)
def suffix_rows(end: str) -> list[int]:
    """Rows for the three suffixes of a word that ends with these letters, at most three."""
    return [feature_row(f"s{end[-n:]}") if len(end) >= n else 0 for n in (1, 2, 3)]


def word_features(word: str) -> list[int]:
    """Rows of the weight table for a word: itself, three prefixes, three suffixes and all its trigrams.

    A feature that a short word lacks points to row 0, whose weight stays zero. New words are mostly made
    of known parts, so the rows of these are remembered.
    """
    word = word.lower()
    marked = f"^{word}$"
    trigrams = [trigram_row(marked[i:i + 3]) for i in range(min(len(marked) - 2, WORD_CHARS))]
    return [feature_row(f"w{word}"), *prefix_rows(word[:3]), *suffix_rows(word[-3:]), *trigrams,
            *[0] * (WORD_CHARS - len(trigrams))]


@dataclass
class LanguageModel:
    """Languages, weights of the word features and log-weights of moving from one language to another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """A score per word and language."""
        return self.weights[np.array([word_features(w) for w in words], np.int64)].sum(axis=1)


def marginals(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is (chains, words, languages); ``real`` marks words that aren't
    padding at a chain's end. Returns each word's language probabilities and the
    expected number of moves between languages.
    """
    moves = np.exp(transitions)
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, own.shape[1]):
        step = (forward[:, t - 1] @ moves) * own[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(own.shape[1] - 2, -1, -1):
        step = (own[:, t + 1] * backward[:, t + 1]) @ moves.T
        backward[:, t] = np.where(real[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
    found = forward * backward
    found /= found.sum(axis=2, keepdims=True)
    ahead = own[:, 1:] * backward[:, 1:]
    weight = np.einsum("cti,ij,ctj->ct", forward[:, :-1], moves, ahead)
    share = real[:, 1:] / weight
    expected = np.einsum("cti,ct,ctj->ij", forward[:, :-1], share, ahead) * moves
    return found, expected


def train(sample: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit the field to documents of known language, half of the chains spliced from two documents."""
    languages = sorted({language for _, language in sample})
    count = len(languages)
    model = LanguageModel(languages, np.zeros((BUCKETS, count), np.float32), np.zeros((count, count)))
    known: dict[str, int] = {}
    chains, labels = [], []
    for text, language in sample:
        words = [known.setdefault(w, len(known)) for w in words_of(text)]
        for start in range(0, len(words) - CHAIN + 1, CHAIN):
            chains.append(words[start:start + CHAIN])
            labels.append(languages.index(language))
        if 0 < len(words) < CHAIN:                     # a short text is repeated to a whole chain
            chains.append((words * (CHAIN // len(words) + 1))[:CHAIN])
            labels.append(languages.index(language))
    if count < 2 or not chains:
        return model
    features = np.array([word_features(w) for w in known], np.int64)
    chains, labels = np.array(chains), np.array(labels)
    random = np.random.default_rng(seed)
    seen = np.full_like(model.weights, 1e-3)
    seen_moves = np.full_like(model.transitions, 1.0)
    real = np.ones((1, CHAIN), bool)
    for _ in range(EPOCHS):
        order, other = random.permutation(len(chains)), random.permutation(len(chains))
        for batch in np.array_split(order, -(-len(order) // 256)):
            cut = np.where(random.random(len(batch)) < 0.5, random.integers(1, CHAIN, len(batch)), CHAIN)
            first = np.arange(CHAIN) < cut[:, None]
            words = np.where(first, chains[batch], chains[other[batch]])
            truth = np.where(first, labels[batch][:, None], labels[other[batch]][:, None])
            rows = features[words]
            found, expected = marginals(model.weights[rows].sum(axis=2), np.broadcast_to(real, words.shape),
                                        model.transitions)
            error = (np.eye(count)[truth] - found).reshape(-1, count)
            for k in range(count):
                slope = np.bincount(rows.reshape(-1), np.repeat(error[:, k], rows.shape[2]), BUCKETS)
                slope[0] = 0
                seen[:, k] += slope ** 2
                model.weights[:, k] += 0.2 * slope / np.sqrt(seen[:, k])
            actual = np.zeros_like(expected)
            np.add.at(actual, (truth[:, :-1], truth[:, 1:]), 1)
            seen_moves += (actual - expected) ** 2
            model.transitions += 0.2 * (actual - expected) / np.sqrt(seen_moves)
    return model


def _judged(documents: DataFrame, model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """A function for tasks: slices of ``documents`` with the language, score and certainty of each row's text."""
    count = len(model.languages)
    shared = documents.sparkSession.sparkContext.broadcast(model)     # a few bytes per bucket and language

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[str, float, float]]]]:
        field = shared.value

        def compute(words: list[str]) -> list[bytes]:
            lettered = np.array([[w.isalpha() or any(map(str.isalpha, w))] for w in words], np.float32)
            table = np.concatenate([field.emissions(words), lettered], axis=1).astype(np.float32)
            return [row.tobytes() for row in table]

        memo = ChunkMemo(compute, KNOWN_WORDS)
        for rows, texts in text_blocks(batches, block_bytes=LABELLED_BYTES):
            split = [words_of(text) for text in texts]
            lengths = np.array([len(words) for words in split])
            found = [(UNDETERMINED, 0.0, 0.0)] * len(texts)
            if count and lengths.any():
                packed = b"".join([b"".join(memo.lookup(words)) for words in split])
                table = np.frombuffer(packed, np.float32).reshape(-1, count + 1)
                chains = -(-lengths // CHAIN)
                # Each document starts a new chain; what is left of its last one is padding.
                document = np.repeat(np.arange(len(texts)), lengths)
                place = np.arange(len(document)) + np.repeat(
                    np.concatenate([[0], np.cumsum(chains * CHAIN - lengths)[:-1]]), lengths)
                padded = np.zeros((chains.sum() * CHAIN, count + 1), np.float32)
                padded[place] = table
                real = np.zeros(len(padded), bool)
                real[place] = True
                shares, _ = marginals(padded[:, :count].reshape(-1, CHAIN, count), real.reshape(-1, CHAIN),
                                      field.transitions.astype(np.float32))
                votes = shares.reshape(-1, count)[place] * table[:, count:]
                totals = np.stack([np.bincount(document, votes[:, k], len(texts)) for k in range(count)], axis=1)
                best, sums = totals.argmax(axis=1), totals.sum(axis=1)
                highest = np.bincount(document, votes.max(axis=1), len(texts))
                found = [(field.languages[b], min(1.0, float(t[b] / s)), min(1.0, float(h / s))) if s > 0
                         else (UNDETERMINED, 0.0, 0.0) for b, t, s, h in zip(best, totals, sums, highest)]
            yield rows, found

    return judge


def predict(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns to ``keep``, ``lang_pred``, ``score``, the share of the text's words (0 to 1) in that language, and ``certainty``.

    ``certainty`` is the mean over the words of each one's highest probability,
    whichever language has it. A text that is null or has no letter is ``und``
    with score and certainty 0, as is every text if the model knows no language.
    Repeated rows give repeated results; other columns are ignored.
    """
    judge = _judged(documents, model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in judge(batches):
            yield pa.RecordBatch.from_pydict({
                **{name: rows.column(name) for name in keep}, "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()),
                "certainty": pa.array([f[2] for f in found], pa.float64())})

    rows = documents.select(*keep, "text")
    return rows.mapInArrow(label, StructType([
        *rows.drop("text").schema, *StructType.fromDDL("lang_pred string, score double, certainty double")]))


def train_on(documents: DataFrame, held_out_modulus: int = 5) -> LanguageModel:
    """Train on a bounded sample of ``documents`` whose id isn't held out."""
    labels = documents.where(id_remainder(held_out_modulus) != 0).select("doc_id", F.col("lang").alias("label"))
    return train(labelled_sample(documents, labels, SAMPLE_PER_LANGUAGE))


def keep_recognised(documents: DataFrame, min_score: float = 0.4, min_certainty: float = 0.65) -> DataFrame:
    """``documents`` without those in no known language.

    These are ``und``, or have no language with ``min_score`` of the words and
    words labelled with less than ``min_certainty``. A text whose words are
    surely in known languages stays, however they are shared among these.
    Rows may repeat a ``doc_id``, or have none: each text is judged by itself.
    """
    judge = _judged(documents, train_on(documents))

    def recognised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in judge(batches):
            yield rows.filter(pa.array([language != UNDETERMINED and (score >= min_score or certainty >= min_certainty)
                                        for language, score, certainty in found], pa.bool_()))

    # Rows are dropped where they are read, so the texts are neither shuffled nor sorted.
    return documents.mapInArrow(recognised, documents.schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document in the ``documents`` table."""
    documents = tables.read(spark, source_dir, "documents")
    return predict(documents, train_on(documents)).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score")
