"""Walk the Arrow batches of a Spark partition in pieces of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once in a Python worker; a longer single text stands alone.
BLOCK_BYTES = 4 << 20
#: Chunks of text whose results a worker remembers before it lets go of the older half.
MEMO_SIZE = 500_000


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                block_bytes: int = BLOCK_BYTES, decode: bool = True) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield ``(rows, texts)`` slices, in order, that together hold every row; null texts become empty.

    Without ``decode`` the texts stay in ``rows`` only, and the list is empty.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            rows = batch.slice(start, stop - start)
            texts = column.slice(start, stop - start).to_pylist() if decode else []
            yield rows, [t or "" for t in texts]
            start = stop


class ChunkMemo:
    """Remember ``compute(chunks)`` for the chunks seen lately, at most twice ``size`` of them."""

    def __init__(self, compute: Callable[[list[str]], Iterable], size: int = MEMO_SIZE):
        self._compute, self._size = compute, size
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def lookup(self, chunks: list[str]) -> list[bytes]:
        """The value of each chunk, in order."""
        values = [*map(self._known.get, chunks)]
        if None not in values:
            return values
        missing = [i for i, value in enumerate(values) if value is None]
        if len(self._known) > self._size:
            self._known, self._older = {}, self._known
        wanted = {chunks[i] for i in missing}
        again = {chunk for chunk in wanted if chunk in self._older}
        self._known.update((chunk, self._older[chunk]) for chunk in again)
        if new := [*(wanted - again)]:
            self._known.update(zip(new, self._compute(new), strict=True))
        known = self._known
        for i in missing:
            values[i] = known[chunks[i]]
        return values
