"""Run-length compressed suffix index over many short strings, with streamed matching statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Symbols packed into the first sorting key: 9 bits each, for 256 bytes and the end mark.
_PACKED = 7


def _sorted(keys: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """``keys``, all smaller than ``below``, in order, and where each stood; equal ones as they come."""
    bits = len(keys).bit_length()
    if below << bits >= 1 << 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Numbers are sorted several times faster than positions are, so each key carries its own.
    packed = np.sort((keys << bits) | np.arange(len(keys)))
    return packed >> bits, packed & ((1 << bits) - 1)


def _suffix_array(text: np.ndarray, longest: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, each ending at its end mark (0); equal ones in text order.

    Ranks of prefixes are doubled in length until they cover the longest string. The second result
    says for each suffix in this order whether it starts with other ``window`` symbols than the one
    before: two ranks of shorter prefixes tell, one from its start and one up to the window's end.
    """
    n = len(text)
    ends = np.flatnonzero(text == 0)
    end = ends[np.searchsorted(ends, np.arange(n))]
    key, alive, padded = np.zeros(n, np.int64), np.ones(n, bool), np.concatenate([text, np.zeros(_PACKED, np.int64)])
    for i in range(_PACKED):
        symbol = padded[i : i + n]
        key = (key << 9) | np.where(alive, symbol, 0)
        alive &= symbol > 0
    length, below, rank = _PACKED, 1 << 63, np.empty(n, np.int64)
    while True:
        keys, order = _sorted(key, below)
        rank[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        if length <= window < 2 * length:
            start, rest = rank.copy(), rank[np.minimum(np.arange(n) + window - length, n - 1)]
        if length > longest:
            start, rest = start[order], rest[order]
            return order, np.append(True, (start[1:] != start[:-1]) | (rest[1:] != rest[:-1]))
        ahead = np.arange(n) + length
        later = np.where(ahead <= end, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key, length, below = (rank + 1) * np.int64(n + 2) + later, 2 * length, (n + 2) ** 2


class RunLengthIndex:
    """Burrows-Wheeler transform of ``strings``, kept as runs with the suffix positions at run ends.

    Beside the text it holds one entry per run, and one per distinct string of ``window`` bytes: the
    smallest of the ``owners`` of the strings that have it. No string may be shorter than ``window``.
    """

    def __init__(self, strings: Sequence[bytes], owners: np.ndarray, window: int) -> None:
        data = np.frombuffer(b"".join(s + b"\0" for s in strings), np.uint8).astype(np.int64) + 1
        lengths = np.array([len(s) + 1 for s in strings])
        data[np.cumsum(lengths) - 1] = 0
        self.text = data
        order, differs = _suffix_array(data, int(lengths.max()), window)
        self.window_rows = np.flatnonzero(differs)
        self.first_owner = np.minimum.reduceat(np.repeat(owners, lengths)[order], self.window_rows)
        before = data[order - 1]
        first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        last = np.append(first[1:], len(before)) - 1
        self.first, self.last, self.symbol = first, last, before[first]
        self.at_first, self.at_last = order[first], order[last]
        # Where a run's rows go when its symbol is put in front: after all smaller symbols, and
        # after the same symbol in earlier runs.
        by_symbol = np.argsort(self.symbol, kind="stable")
        sizes = (last - first + 1)[by_symbol]
        self.target = np.empty(len(first), np.int64)
        self.target[by_symbol] = np.cumsum(sizes) - sizes
        self.runs = len(first)
        self.by_symbol = by_symbol
        self.keys = self.symbol[by_symbol] * self.runs + by_symbol

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the texts from ``a`` and ``b`` on, up to ``most``."""
        length, open_at, end = np.zeros(len(a), np.int64), np.arange(len(a)), len(self.text) - 1
        while len(open_at):
            here = length[open_at]
            same = self.text[np.minimum(a[open_at] + here, end)] == self.text[np.minimum(b[open_at] + here, end)]
            open_at = open_at[same & (here < most[open_at])]
            length[open_at] += 1
        return length

    def matching_statistics(self, patterns: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each position of each pattern, the longest match that starts there, and its row in the index.

        Both results have a row per pattern. All patterns are read in step, from the last symbol
        to the first: a match grows while the row's run has the next symbol, and otherwise moves
        to the nearer end of the neighbouring run that does and keeps the longer common part.
        """
        longest = max(map(len, patterns))
        symbols = np.zeros((len(patterns), longest), np.int64)
        for i, p in enumerate(patterns):
            symbols[i, longest - len(p) :] = np.frombuffer(p, np.uint8).astype(np.int64) + 1
        lengths, rows = np.zeros(symbols.shape, np.int64), np.zeros(symbols.shape, np.int64)
        row = np.zeros(len(patterns), np.int64)
        place, length = np.full(len(patterns), self.at_first[0]), np.zeros(len(patterns), np.int64)
        for i in range(longest - 1, -1, -1):
            wanted = symbols[:, i]
            run = np.searchsorted(self.first, row, side="right") - 1
            off = np.flatnonzero((self.symbol[run] != wanted) & (wanted > 0))
            if len(off):
                c = wanted[off]
                after = np.searchsorted(self.keys, c * self.runs + run[off])
                below, above = np.maximum(after - 1, 0), np.minimum(after, self.runs - 1)
                below, above = self.by_symbol[below], self.by_symbol[above]
                most = length[off]
                low = np.where(self.symbol[below] == c, self._common(self.at_last[below], place[off], most), -1)
                high = np.where(self.symbol[above] == c, self._common(self.at_first[above], place[off], most), -1)
                up = high > low
                run[off] = np.where(up, above, below)
                row[off] = np.where(up, self.first[above], self.last[below])
                place[off] = np.where(up, self.at_first[above], self.at_last[below])
                length[off] = np.maximum(low, high)
            # A symbol that the index lacks leaves an empty match at any row.
            grown = (wanted > 0) & (length >= 0)
            row = np.where(grown, self.target[run] + row - self.first[run], 0)
            place = np.where(grown, place - 1, self.at_first[0])
            length = np.where(grown, length + 1, 0)
            lengths[:, i], rows[:, i] = length, row
        for i, p in enumerate(patterns):
            if len(p) < longest:
                lengths[i, : len(p)], rows[i, : len(p)] = lengths[i, longest - len(p) :], rows[i, longest - len(p) :]
                lengths[i, len(p) :] = 0
        return lengths, rows

    def earliest(self, rows: np.ndarray) -> np.ndarray:
        """The smallest owner of the window that starts at each of ``rows``."""
        return self.first_owner[np.searchsorted(self.window_rows, rows, side="right") - 1]
