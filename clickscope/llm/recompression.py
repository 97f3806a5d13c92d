"""Longest common extensions in a sequence, answered by a run-length grammar of it.

Recompression rewrites the sequence level by level. On even levels every block of
one repeated symbol becomes a symbol. On odd levels the symbols are split in two
halves, left and right, and every left symbol followed by a right one becomes a
symbol with it. Both rules look only at neighbours, so equal stretches are
rewritten alike but for their edges. Two positions can then be compared many
symbols at a time on the upper levels.
"""

from __future__ import annotations

import numpy as np

#: A level with so few symbols is not rewritten further.
SMALL_LEVEL = 16


def _named(*parts: np.ndarray) -> np.ndarray:
    """Numbers that are equal just where all ``parts`` are equal."""
    low, high = parts[-1].astype(np.int64), parts[0].astype(np.int64)
    return np.unique(high * (int(low.max()) + 1) + low, return_inverse=True)[1]


def _is_left(symbols: np.ndarray, level: int) -> np.ndarray:
    """A fixed half of the symbols, another one on every level."""
    mixed = (symbols.astype(np.uint64) + np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 0


class Grammar:
    """The levels of one sequence of non-negative integers.

    Level ``k`` has ``symbols[k]``. ``first[k]`` is the place of each symbol's first child on the level
    below, and ``parent[k]`` the symbol above that covers each symbol.
    """

    def __init__(self, sequence: np.ndarray):
        # A last symbol that occurs nowhere else ends every comparison.
        end = int(sequence.max()) + 1 if len(sequence) else 0
        symbols = np.append(sequence, end).astype(np.int64)
        self.symbols, self.parent, self.first = [symbols], [], [np.arange(len(symbols))]
        while len(symbols) > SMALL_LEVEL:
            level = len(self.parent)
            starts = np.ones(len(symbols), bool)
            if level % 2 == 0:
                starts[1:] = symbols[1:] != symbols[:-1]
            else:
                left = _is_left(symbols, level)
                starts[1:] = ~(left[:-1] & ~left[1:])
            first = np.flatnonzero(starts)
            sizes = np.diff(np.append(first, len(symbols)))
            if level % 2 == 0:
                symbols = _named(symbols[first], sizes)
            else:
                second = np.where(sizes == 2, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
                symbols = _named(symbols[first], second)
            self.parent.append(np.cumsum(starts) - 1)
            self.first.append(first)
            self.symbols.append(symbols)

    def _advance(self, level: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from ``x`` and ``y``, which start with equal ones, can be passed at once."""
        if level % 2 or level == len(self.parent):
            return np.ones(len(x), np.int64)
        first, parent = self.first[level + 1], self.parent[level]
        ends = np.append(first, len(parent))
        return np.minimum(ends[parent[x] + 1] - x, ends[parent[y] + 1] - y)

    def _at_parents(self, level: int, x: np.ndarray) -> np.ndarray:
        return self.first[level + 1][self.parent[level][x]] == x

    def common_extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The length of the longest common stretch from places ``i`` and ``j``, pair by pair (``i != j``)."""
        top = len(self.parent)
        x, y = i.astype(np.int64), j.astype(np.int64)
        differ_at = np.full(len(x), -1)
        open_ = np.arange(len(x))
        for level in range(top + 1):
            # Pass equal symbols until both places begin a symbol of the next level.
            moving = open_
            while len(moving):
                if level < top:
                    ready = self._at_parents(level, x[moving]) & self._at_parents(level, y[moving])
                    moving = moving[~ready]
                equal = self.symbols[level][x[moving]] == self.symbols[level][y[moving]]
                differ_at[moving[~equal]] = level
                moving = moving[equal]
                step = self._advance(level, x[moving], y[moving])
                x[moving] += step
                y[moving] += step
            open_ = open_[differ_at[open_] < 0]
            if level < top:
                x[open_], y[open_] = self.parent[level][x[open_]], self.parent[level][y[open_]]
        for level in range(top, 0, -1):
            # Unequal symbols can still begin alike on the level below.
            down = np.flatnonzero(differ_at >= level)
            x[down], y[down] = self.first[level][x[down]], self.first[level][y[down]]
            while len(down):
                down = down[self.symbols[level - 1][x[down]] == self.symbols[level - 1][y[down]]]
                step = self._advance(level - 1, x[down], y[down])
                x[down] += step
                y[down] += step
        return x - i
