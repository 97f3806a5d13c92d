"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, in numpy.

A word enters the network by itself and by its characters, so unseen and
disguised forms count too. The network scores overlapping windows that cover
the whole text; a document is as toxic as its worst window. It is trained on
labelled documents only, first on all their windows and then, for toxic ones, on
the windows that it already finds suspicious.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import tables
from clickscope.llm.batches import ChunkMemo, text_blocks
from clickscope.llm.samples import hashed, id_remainder, labelled_sample

#: Training documents taken of each label.
SAMPLE_PER_LABEL = 1200
#: Words per window; each window starts half a window after the one before.
WINDOW = 32
STRIDE = WINDOW // 2
BUCKETS = 1 << 16
INPUTS, HIDDEN = 16, 8
#: Passes over all windows, and then over the suspicious ones.
EPOCHS = (2, 3)
BATCH = 512
#: Windows taken of one training document.
WINDOWS_PER_DOCUMENT = 24
TOXIC_FROM = 0.7


def word_inputs(word: str) -> list[int]:
    """Rows of the embedding table: the word, its letters alone, and its first and last characters."""
    word = word.lower()
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    names = (f"w{word}", f"l{letters}", *(f"{n}{letters[:n]}" for n in range(4, 8)), f"z{letters[-4:]}")
    return [hashed(name, BUCKETS) for name in names]


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts of ``lengths`` words laid end to end: each window's text, first word and number of words."""
    counts = np.maximum(1, -(-(lengths - STRIDE) // STRIDE))
    text = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = place * STRIDE
    return text, first + (np.cumsum(lengths) - lengths)[text], np.minimum(WINDOW, lengths[text] - first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Forward and backward passes over a batch of windows, time first."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.table = random.normal(0, 0.1, (BUCKETS, INPUTS)).astype(np.float32)
        self.layers = {"attend": weights(2 * HIDDEN, HIDDEN), "query": weights(HIDDEN), "out": weights(2 * HIDDEN),
                       "bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            self.layers |= {f"{side}_in": weights(INPUTS, 3 * HIDDEN), f"{side}_bias": np.zeros(3 * HIDDEN, np.float32),
                            f"{side}_gates": weights(HIDDEN, 2 * HIDDEN), f"{side}_new": weights(HIDDEN, HIDDEN)}

    def _run(self, side: str, gates: np.ndarray, at: np.ndarray, real: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states along one direction. ``gates`` has the input part for each word that ``at`` points to."""
        recur, new = self.layers[f"{side}_gates"], self.layers[f"{side}_new"]
        steps = range(len(at)) if side == "ahead" else range(len(at) - 1, -1, -1)
        states = np.empty((*at.shape, HIDDEN), np.float32)
        state = np.zeros((at.shape[1], HIDDEN), np.float32)
        for t in steps:
            given = gates[at[t]]
            switch = _sigmoid(given[:, :2 * HIDDEN] + state @ recur)
            reset, hold = switch[:, :HIDDEN], switch[:, HIDDEN:]
            past = state @ new
            fresh = np.tanh(given[:, 2 * HIDDEN:] + reset * past)
            if keep is not None:
                keep.append((t, state, reset, hold, past, fresh))
            state = (fresh + hold * (state - fresh)) * real[t][:, None]
            states[t] = state
        return states

    def forward(self, words: np.ndarray, at: np.ndarray, real: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit per window. ``at`` and ``real`` are (words of a window, windows)."""
        layers, states = self.layers, []
        for side in ("ahead", "back"):
            gates = words @ layers[f"{side}_in"] + layers[f"{side}_bias"]
            steps = None if keep is None else keep.setdefault(side, [])
            states.append(self._run(side, gates, at, real, steps))
        states = np.concatenate(states, axis=2)
        mixed = np.tanh(states @ layers["attend"])
        weight = np.exp(mixed @ layers["query"]) * real
        weight /= weight.sum(axis=0) + 1e-9
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"states": states, "mixed": mixed, "weight": weight, "pooled": pooled}
        return pooled @ layers["out"] + layers["bias"]

    def slopes(self, words: np.ndarray, at: np.ndarray, real: np.ndarray,
               labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log-loss for the layers and for ``words``."""
        kept: dict = {}
        layers = self.layers
        error = (_sigmoid(self.forward(words, at, real, kept)) - labels).astype(np.float32) / len(labels)
        found = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        states, mixed, weight = kept["states"], kept["mixed"], kept["weight"]
        to_pooled = error[:, None] * layers["out"]
        to_weight = np.einsum("tbh,bh->tb", states, to_pooled)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        found["query"] = np.einsum("tbk,tb->k", mixed, to_score)
        to_mixed = to_score[:, :, None] * layers["query"] * (1 - mixed ** 2)
        found["attend"] = np.einsum("tbh,tbk->hk", states, to_mixed)
        to_states = weight[:, :, None] * to_pooled + to_mixed @ layers["attend"].T
        to_words = np.zeros_like(words)
        for side, part in (("ahead", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            recur, new = layers[f"{side}_gates"], layers[f"{side}_new"]
            to_gates = np.zeros((len(words), 3 * HIDDEN), np.float32)
            to_recur, to_new = np.zeros_like(recur), np.zeros_like(new)
            to_state = np.zeros((at.shape[1], HIDDEN), np.float32)
            for t, state, reset, hold, past, fresh in reversed(kept[side]):
                to_state = (to_state + to_states[t, :, part]) * real[t][:, None]
                to_fresh = to_state * (1 - hold) * (1 - fresh ** 2)
                to_past = to_fresh * reset
                to_switch = np.concatenate([to_fresh * past * reset * (1 - reset),
                                            to_state * (state - fresh) * hold * (1 - hold)], axis=1)
                to_recur += state.T @ to_switch
                to_new += state.T @ to_past
                np.add.at(to_gates, at[t], np.concatenate([to_switch, to_fresh], axis=1))
                to_state = to_state * hold + to_switch @ recur.T + to_past @ new.T
            found |= {f"{side}_gates": to_recur, f"{side}_new": to_new, f"{side}_in": words.T @ to_gates,
                      f"{side}_bias": to_gates.sum(axis=0)}
            to_words += to_gates @ layers[f"{side}_in"].T
        return found, to_words


def _batch(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(WINDOW)[:, None]
    return first + np.minimum(steps, np.maximum(sizes - 1, 0)), (steps < sizes).astype(np.float32)


@dataclass
class ToxicityModel:
    """A trained network, and the line that turns a document's highest logit into its score."""

    network: Network
    slope: float = 1.0
    offset: float = 0.0

    def highest(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The highest window's logit of each text, the texts' embedded words laid end to end."""
        highest = np.full(len(lengths), -30.0)
        if len(embedded):
            filled = np.flatnonzero(lengths)
            text, first, sizes = windows(lengths[filled])
            for start in range(0, len(text), 4 * BATCH):
                part = slice(start, start + 4 * BATCH)
                # The network reads just the words of these windows, which follow each other.
                words = slice(first[part][0], (first[part] + sizes[part]).max())
                logits = self.network.forward(embedded[words], *_batch(first[part] - words.start, sizes[part]))
                np.maximum.at(highest, filled[text[part]], logits)
        return highest

    def score(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.highest(embedded, lengths) + self.offset)


def _fit_line(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, slightly held towards a slope of one."""
    inputs = np.stack([logits, np.ones(len(logits))], axis=1)

    def loss(line: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (inputs @ line)).sum() + 0.25 * ((line - [1, 0]) ** 2).sum()

    line = np.array([1.0, 0.0])
    for _ in range(50):
        chance = _sigmoid(inputs @ line)
        slope = inputs.T @ (chance - labels) + 0.5 * (line - [1, 0])
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.5 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > 1e-6 and loss(line - step) > loss(line):
            step /= 2
        line -= step
    return max(0.05, float(line[0])), float(line[1])


def train(sample: list[tuple[str, int]], seed: int = 3) -> ToxicityModel:
    """Fit the network to four fifths of the labelled texts and the score's line to the rest."""
    model = ToxicityModel(Network())
    if len({label for _, label in sample}) < 2:
        model.slope, model.offset = 0.05, -3.0        # nothing to learn from: no text is toxic
        return model
    network, random = model.network, np.random.default_rng(seed)
    known: dict[str, int] = {}
    texts = [np.array([known.setdefault(w, len(known)) for w in text.split()], np.int64) for text, _ in sample]
    inputs = np.array([word_inputs(w) for w in known] or [word_inputs('')], np.int64)
    labels = np.array([float(label) for _, label in sample])
    lengths = np.array([len(t) for t in texts])
    words = np.concatenate([*texts, np.zeros(0, np.int64)])
    filled = np.flatnonzero(lengths)
    text, first, sizes = windows(lengths[filled])
    text = filled[text]
    # A long toxic text is mostly clean, so with all its windows it would teach that clean ones are toxic.
    order = random.permutation(len(text))
    order = order[np.argsort(text[order], kind="stable")]
    starts = np.searchsorted(text[order], text[order])
    order = order[(np.arange(len(order)) - starts) < WINDOWS_PER_DOCUMENT]
    chosen = order[text[order] % 5 != 0]              # every fifth document is left for the score's line
    truth = labels[text]

    table_seen = np.full(BUCKETS, 1e-4, np.float32)
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in network.layers.items()}
    step = 0
    for phase, epochs in enumerate(EPOCHS):
        for _ in range(epochs):
            used = chosen
            if phase:
                logits = np.concatenate([network.forward(_embed(network.table, inputs[words[at]]), *shape)
                                         for at, shape in _compact(words, first, sizes, chosen)])
                best = np.full(len(labels), -np.inf)
                np.maximum.at(best, text[chosen], logits)
                used = chosen[(truth[chosen] == 0) | (logits > 0) | (logits >= best[text[chosen]])]
            used = random.permutation(used)
            size = min(BATCH, max(16, len(used) // 50))        # few windows still make enough steps
            for at, shape in _compact(words, first, sizes, used, size):
                rows = inputs[words[at]]
                taken, used = used[:size], used[size:]
                found, to_words = network.slopes(_embed(network.table, rows), *shape, truth[taken])
                step += 1
                for name, slope in found.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    network.layers[name] -= 0.01 * (mean / (1 - 0.9 ** step)) / (
                        np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
                flat = rows.reshape(-1)
                by_row = np.argsort(flat, kind="stable")
                touched, begins = np.unique(flat[by_row], return_index=True)
                slope = np.add.reduceat(np.repeat(to_words, rows.shape[1], axis=0)[by_row], begins) * len(taken)
                table_seen[touched] += (slope ** 2).mean(axis=1)
                network.table[touched] -= 0.05 * slope / np.sqrt(table_seen[touched])[:, None]

    aside = np.flatnonzero((np.arange(len(labels)) % 5 == 0) & (lengths > 0))
    if len(set(labels[aside])) == 2:
        embedded = _embed(network.table, inputs[np.concatenate([texts[i] for i in aside])])
        model.slope, model.offset = _fit_line(model.highest(embedded, lengths[aside]), labels[aside])
    return model


def _embed(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return table[rows].sum(axis=1)


def _compact(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, chosen: np.ndarray, size: int = 4 * BATCH):
    """Batches of windows as the word places that they use and the windows' shape over these."""
    for start in range(0, len(chosen), size):
        part = chosen[start:start + size]
        at, real = _batch(first[part], sizes[part])
        places, inverse = np.unique(at, return_inverse=True)
        yield places, (inverse.reshape(at.shape), real)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the ``score`` of its whole text, from 0 to 1.

    A text without words, null included, scores near 0. Repeated rows give
    repeated results; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)     # about four megabytes, whatever the data

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = shared.value

        def compute(words: list[str]) -> list[bytes]:
            if not words:
                return []
            rows = np.array([word_inputs(w) for w in words], np.int64)
            return [row.tobytes() for row in _embed(trained.network.table, rows)]

        memo = ChunkMemo(compute, 300_000)
        for rows, texts in text_blocks(batches, block_bytes=1 << 20):
            split = [text.split() for text in texts]
            packed = b"".join([b"".join(memo.lookup(words)) for words in split])
            embedded = np.frombuffer(packed, np.float32).reshape(-1, INPUTS)
            scores = trained.score(embedded, np.array([len(words) for words in split]))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document of the ``documents`` table, learning from ``labels`` of documents not held out."""
    documents = tables.read(spark, source_dir, "documents")
    labels = tables.read(spark, source_dir, "labels").where(id_remainder(3) != 1)
    model = train(labelled_sample(documents, labels.select("doc_id", F.col("toxic").alias("label")), SAMPLE_PER_LABEL))
    return score_documents(documents, model).select(
        "doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
