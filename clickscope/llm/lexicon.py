"""A read-only lexicon of words and their token ids, as a minimal acyclic transducer in one flat file.

Words that end alike share their last states. Each arc carries a number, and
the numbers along a word's path add up to the word's place in the table of ids.
The file is mapped into memory, so all Python workers of a machine share it.
"""

from __future__ import annotations

import mmap
from array import array


_BYTES = [bytes([b]) for b in range(256)]


def compile_lexicon(entries: dict[bytes, tuple[int, ...]]) -> bytes:
    """Serialise ``entries`` (word to ids). Deterministic; an empty lexicon is valid."""
    words = sorted(entries)
    arcs_of: list[tuple] = []           # finished states: (final, ((byte, state), ...))
    known: dict[tuple, int] = {}
    below: list[int] = []               # words accepted from each finished state

    def finish(final: bool, arcs: list[tuple[int, int]]) -> int:
        state = (final, tuple(arcs))
        number = known.setdefault(state, len(arcs_of))
        if number == len(arcs_of):
            arcs_of.append(state)
            below.append(final + sum(below[target] for _, target in arcs))
        return number

    path: list[list] = [[False, []]]    # open states along the latest word
    last = b""

    def close_to(depth: int) -> None:
        while len(path) - 1 > depth:
            final, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], finish(final, arcs)))

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close_to(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close_to(0)
    root = finish(*path[0])

    first, labels, targets, skips, finals = array("I"), bytearray(), array("I"), array("I"), bytearray()
    for final, arcs in arcs_of:
        first.append(len(labels))
        finals.append(final)
        passed = int(final)
        for byte, target in arcs:
            labels.append(byte)
            targets.append(target)
            skips.append(passed)
            passed += below[target]
    first.append(len(labels))
    id_starts, ids = array("I", [0]), array("I")
    for word in words:
        ids.extend(entries[word])
        id_starts.append(len(ids))
    sections = [array("I", [root]), first, targets, skips, id_starts, ids]
    head = array("I", [len(s) for s in sections] + [len(labels), len(finals)])
    return b"".join([head.tobytes(), *(s.tobytes() for s in sections), bytes(labels), bytes(finals)])


class Lexicon:
    """Look words up in a compiled lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self._map)
        head = view[:32].cast("I").tolist()
        at, parts = 32, []
        for count in head[:6]:
            parts.append(view[at:at + 4 * count].cast("I"))
            at += 4 * count
        (root,), self._first, self._targets, self._skips, self._id_starts, self._ids = parts
        self._root = root
        self._labels = at
        self._finals = at + head[6]

    def get(self, word: bytes) -> list[int] | None:
        """The ids of ``word``, or None if the lexicon doesn't hold it."""
        state, number, find, base = self._root, 0, self._map.find, self._labels
        first, targets, skips = self._first, self._targets, self._skips
        for byte in word:
            arc = find(_BYTES[byte], base + first[state], base + first[state + 1]) - base
            if arc < 0:
                return None
            number += skips[arc]
            state = targets[arc]
        if not self._map[self._finals + state]:
            return None
        return self._ids[self._id_starts[number]:self._id_starts[number + 1]].tolist()
