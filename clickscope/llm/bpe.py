"""Byte-level BPE encoding and decoding of whole documents, equal to the ``tokenizers`` library.

The corpus's most frequent words are encoded once and compiled into a shared
lexicon (:mod:`clickscope.llm.lexicon`). A word outside it is merged pair by
pair. Both ways give the ids that the tokenizer's merge list defines.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from clickscope.llm.batches import ChunkMemo, text_blocks
from clickscope.llm.lexicon import Lexicon, compile_lexicon
from clickscope.llm.shared_files import publish_file, settled
from clickscope.llm import tables

#: Words compiled into the lexicon. It only saves time: other words are merged exactly.
LEXICON_WORDS = 50_000
#: Text bytes whose chunks are counted together before the counts leave a task.
COUNT_BYTES = 32 << 20
#: The splitting rule of the supported tokenizer files.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
#: Bits for the number of a word's part while it is merged.
PART_BITS = 20
#: Longer words, in bytes, are merged with a heap; the time of the plain way grows with the square of the length.
LONG_WORD = 400

#: How byte-level BPE splits text into words.
_WORD = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: From here on, Unicode versions differ on what a letter is, and the tokenizers library decides.
_SETTLED_BELOW = "\u0370"

_SPACE_RUN = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r"(?= \S)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    stand_ins = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(stand_ins)) for b in range(256)]


def split_chunks(text: str) -> list[str]:
    """Cut ``text`` into short chunks that often recur; no token crosses a cut.

    Where no two white-space characters meet, a space belongs to the word after
    it and a line break stands alone. Otherwise only the first cut is safe.
    """
    if _SPACE_RUN.search(text):
        return _BEFORE_WORD.split(text)
    chunks: list[str] = []
    for line in text.split("\n"):
        head, *rest = line.split(" ")
        chunks += [head, *[" " + word for word in rest], "\n"]
    chunks.pop()
    return chunks


class BytePairTokenizer:
    """Encode and decode with the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, vocabulary_file: str, lexicon: Lexicon | None = None):
        with open(vocabulary_file, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"] != BYTE_LEVEL:
            raise ValueError("a byte-level BPE tokenizer file without a prefix space is needed")
        to_byte = {ord(c): b for b, c in enumerate(byte_characters())}

        def raw(token: str) -> bytes:
            return token.translate(to_byte).encode("latin-1")

        self._raw = raw
        ids = {raw(token): number for token, number in spec["model"]["vocab"].items()}
        # Parts of a word are numbered by age: the 256 bytes, then each merge in its order. A pair's
        # entry is the part that it merges into, so the smallest entry is the pair to merge first.
        number = {bytes([b]): b for b in range(256)}
        self._merged: dict[int, int] = {}
        for merge in spec["model"]["merges"]:
            left, right = map(raw, merge.split(" ") if isinstance(merge, str) else merge)
            self._merged[number[left] << PART_BITS | number[right]] = number[left + right] = len(number)
        if len(number) >= 1 << PART_BITS:
            raise ValueError("the tokenizer has too many merges")
        self._part_ids = [ids[part] for part in number]
        merger = tiktoken.Encoding("parts", pat_str=_WORD.pattern, mergeable_ranks=number, special_tokens={})._core_bpe
        self._merge_short, self._merge_chunk = merger.encode_single_piece, merger.encode_ordinary
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._find_added = re.compile("|".join(map(re.escape, self._added)) or r"(?!)")
        self._library_words = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._bytes = [b""] * (1 + max([*ids.values(), *self._added.values()]))
        for token, token_id in [*ids.items(), *((t.encode(), n) for t, n in self._added.items())]:
            self._bytes[token_id] = token
        self.size = len(self._bytes)
        self._lexicon = lexicon
        self._memo = ChunkMemo(lambda chunks: map(self._encode_chunk, chunks))

    def words(self, chunk: str) -> list[bytes]:
        """The words of ``chunk`` as UTF-8; merges stay inside a word."""
        if chunk and max(chunk) >= _SETTLED_BELOW:
            return [self._raw(word) for word, _ in self._library_words(chunk)]
        return [word.encode() for word in _WORD.findall(chunk)]

    def merge(self, word: bytes) -> list[int]:
        """Apply the merge list to one word: always the earliest listed pair, leftmost first."""
        parts = self._merge_long([*word]) if len(word) > LONG_WORD else self._merge_short(word)
        return [self._part_ids[part] for part in parts]

    def _merge_long(self, parts: list[int]) -> list[int]:
        """Merge with a heap of waiting pairs, in near-linear time; a merged-away part becomes -1."""
        following = [*range(1, len(parts) + 1)]
        previous = [*range(-1, len(parts) - 1)]

        def pair(a: int, b: int) -> int | None:
            if a < 0 or b >= len(parts) or parts[a] < 0:
                return None
            return self._merged.get(parts[a] << PART_BITS | parts[b])

        waiting = [(new, i) for i in range(len(parts)) if (new := pair(i, i + 1)) is not None]
        heapq.heapify(waiting)
        while waiting:
            new, left = heapq.heappop(waiting)
            right = following[left]
            if pair(left, right) != new:
                continue                # one of the two was merged meanwhile
            parts[left], parts[right] = new, -1
            following[left] = after = following[right]
            if after < len(parts):
                previous[after] = left
            for a, b in ((previous[left], left), (left, after)):
                if (next_new := pair(a, b)) is not None:
                    heapq.heappush(waiting, (next_new, a))
        return [part for part in parts if part >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        if self._lexicon is None and 0 < len(chunk) < LONG_WORD // 2 and max(chunk) < _SETTLED_BELOW:
            return array("I", map(self._part_ids.__getitem__, self._merge_chunk(chunk))).tobytes()
        ids: list[int] = []
        for word in self.words(chunk):
            found = self._lexicon.get(word) if self._lexicon else None
            ids += self.merge(word) if found is None else found
        return array("I", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text`` as unsigned 32-bit numbers; strings of added tokens count as those tokens."""
        packed, start = [], 0
        for match in self._find_added.finditer(text):
            packed += self._memo.lookup(split_chunks(text[start:match.start()]))
            packed.append(array("I", [self._added[match.group()]]).tobytes())
            start = match.end()
        packed += self._memo.lookup(split_chunks(text[start:]))
        return np.frombuffer(b"".join(packed), np.uint32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def worker_tokenizer(vocabulary_file: str, lexicon_name: str | None = None) -> BytePairTokenizer:
    """One tokenizer for each Python worker process."""
    return BytePairTokenizer(vocabulary_file, lexicon_name and Lexicon(SparkFiles.get(lexicon_name)))


def count_chunks(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``chunk`` between spaces, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_blocks(batches, block_bytes=COUNT_BYTES, decode=False):
            counted = pc.split_pattern(rows.column("text"), " ").flatten().value_counts()
            yield pa.RecordBatch.from_arrays(counted.flatten(), names=["chunk", "n"])

    return documents.select("text").mapInArrow(count, "chunk string, n long").groupBy("chunk").agg(
        F.sum("n").alias("n"))


def build_lexicon(documents: DataFrame, vocabulary_file: str, size: int = LEXICON_WORDS) -> str:
    """Compile the words of the most frequent chunks, ``size`` at most; returns the name under which workers find it.

    How many chunks there are of each frequency, in steps of a tenth, tells which ones fit, so only these are collected.
    """
    counts = settled(count_chunks(documents).where("chunk <> ''")
                     .withColumn("step", F.floor(F.log("n") / math.log(1.1)).cast("int")))
    fits, step = 0, None
    for row in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        fits += row["count"]
        if fits > size:
            break
        step = row.step
    frequent = [] if step is None else counts.where(F.col("step") >= step).orderBy("chunk").collect()
    tokenizer = BytePairTokenizer(vocabulary_file)
    words = {word for row in frequent for word in tokenizer.words(" " + row.chunk)}
    compiled = compile_lexicon({word: tuple(tokenizer.merge(word)) for word in words})
    return publish_file(documents.sparkSession, compiled, "lexicon")


def encode_documents(documents: DataFrame, vocabulary_file: str, lexicon_name: str | None = None) -> DataFrame:
    """``doc_id``, its token ``ids`` and the text ``decoded`` from them. A null text counts as empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(vocabulary_file, lexicon_name)
        for rows, texts in text_blocks(batches):
            ids = [tokenizer.encode(text) for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())),
                "decoded": pa.array([tokenizer.decode(i.tolist()) for i in ids], pa.string())})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def token_digests(documents: DataFrame, vocabulary_file: str, lexicon_name: str | None = None) -> DataFrame:
    """Per document its token count and SHA-256 digests of its ids and of the text decoded from them.

    The digests are taken where the ids are made, so the ids themselves never
    travel. A null or empty text has no tokens. Repeated rows give repeated
    results; other columns are ignored.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(vocabulary_file, lexicon_name)
        decimals = [*map(str, range(tokenizer.size))]
        for rows, texts in text_blocks(batches):
            counts, id_digests, text_digests = [], [], []
            for text in texts:
                ids = tokenizer.encode(text).tolist()
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(id_digests, pa.string()),
                "decoded_sha256": pa.array(text_digests, pa.string())})

    return documents.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document of the ``documents`` table and return the digests of both."""
    documents = tables.read(spark, source_dir, "documents")
    vocabulary_file = default_vocabulary()
    return token_digests(documents, vocabulary_file, build_lexicon(documents, vocabulary_file))
