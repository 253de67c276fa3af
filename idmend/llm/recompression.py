"""A run-length grammar of word sequences by recompression, and common extensions answered from it.

Two steps alternate until each sequence is a single symbol. The first replaces every block of one
repeated symbol by a symbol for that block; the second flips a coin for each symbol and replaces
every pair of a head followed by a tail. Equal parts of the input are replaced alike, whatever
stands around them, except for a symbol or so at their ends. Two positions are therefore compared
by climbing the levels while symbols agree, and descending again once they differ, at a few
comparisons a level however long the common part is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Level:
    """One sequence of symbols and how it is grouped into those of the next level."""

    symbols: np.ndarray
    #: First symbol of each group, plus the end.
    first: np.ndarray
    #: Group of each symbol, plus the end.
    group: np.ndarray
    #: Whether a group starts at each symbol, plus the end.
    starts: np.ndarray
    of_blocks: bool

    def rest(self, at: np.ndarray, backward: bool) -> np.ndarray:
        """Symbols from each boundary to the end, or back to the start, of the group next to it."""
        return at - self.first[self.group[at - 1]] if backward else self.first[self.group[at] + 1] - at


def _heads(symbols: np.ndarray, level: int) -> np.ndarray:
    """A coin for each symbol, another one on every level."""
    x = (symbols.astype(np.uint64) + np.uint64(level << 40)) * _MIX
    return ((x ^ (x >> np.uint64(29))) * _MIX) >> np.uint64(63) == 1


class Grammar:
    """The grammar of several word sequences, given as numbers in one array.

    A negative number marks a boundary: it stands before the first sequence, between any two and
    after the last, and occurs once only. Boundaries are never replaced, so no extension crosses one.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.levels: list[Level] = []
        symbols, named = words.astype(np.int64), int(words.max(initial=0)) + 1
        while ((symbols[1:] >= 0) & (symbols[:-1] >= 0)).any():
            of_blocks = len(self.levels) % 2 == 0
            starts = np.ones(len(symbols) + 1, bool)
            if of_blocks:
                starts[1:-1] = symbols[1:] != symbols[:-1]
            else:
                heads = _heads(symbols, len(self.levels))
                starts[1:-1] = ~(heads[:-1] & ~heads[1:] & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
            first = np.flatnonzero(starts)
            level = Level(symbols, first, np.cumsum(starts) - 1, starts, of_blocks)
            self.levels.append(level)
            sizes = np.diff(first)
            symbols = symbols[first[:-1]]
            joined = np.flatnonzero(sizes > 1)
            # A new symbol for each distinct block or pair; both parts are below 2^31.
            second = sizes[joined] if of_blocks else level.symbols[first[joined] + 1]
            distinct, number = np.unique(symbols[joined] << 32 | second, return_inverse=True)
            symbols[joined] = named + number
            named += len(distinct)
        self.top = symbols

    def extend(self, a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words agree from the positions ``a`` and ``b`` on, or before them."""
        sign, before = (-1, 1) if backward else (1, 0)
        x, y, reached = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for level in self.levels:
            going = going[level.symbols[x[going] - before] == level.symbols[y[going] - before]]
            inside = going[~(level.starts[x[going]] & level.starts[y[going]])]
            step = sign * np.minimum(level.rest(x[inside], backward), level.rest(y[inside], backward))
            x[inside] += step
            y[inside] += step
            # Where one block goes on longer than the other, the sequences differ here.
            going = going[level.starts[x[going]] & level.starts[y[going]]]
            x[going], y[going] = level.group[x[going]], level.group[y[going]]
            reached[going] += 1
        same = going[self.top[x[going] - before] == self.top[y[going] - before]]
        # Each sequence is one symbol here and a boundary follows it.
        x[same] += sign
        y[same] += sign
        for height in range(len(self.levels), 0, -1):
            level, down = self.levels[height - 1], np.flatnonzero(reached >= height)
            x[down], y[down] = level.first[x[down]], level.first[y[down]]
            same = down[level.symbols[x[down] - before] == level.symbols[y[down] - before]]
            step = sign
            if level.of_blocks:
                step = sign * np.minimum(level.rest(x[same], backward), level.rest(y[same], backward))
            x[same] += step
            y[same] += step
        return np.abs(x - a)
