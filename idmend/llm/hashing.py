"""Hashing the words and byte strings of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A random 64-bit value for each byte, from a fixed seed: every task must agree on them.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_LOWER]
#: The white space that separates words: U+0020 and U+0009 to U+000D.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts, plus the end; null is empty."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class RangeHashes:
    """Hashes of any ranges of a sequence of 64-bit values, from one running polynomial sum."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.cumprod(np.full(len(values), _BASE)), out=self.sums[1:])
        self.back = np.cumprod(np.full(len(values) + 1, _INVERSE))

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def byte_values(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The value that stands for each byte in hashes."""
    return (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]


class Words:
    """The white-space separated words of several texts: hash, text number, and byte range."""

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        data, bounds = text_bytes(texts)
        self.data, self.bounds = data, bounds
        inside = ~IS_SPACE[data]
        # A word also ends where its text does, although the next text follows without a gap.
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        self.starts = np.flatnonzero(inside & (~before | first[:-1]))
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        self.ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.hashes = RangeHashes(byte_values(data, fold_case))(self.starts, self.ends)
        #: Index of the first word of each text, plus the end.
        self.text_starts = np.searchsorted(self.starts, bounds)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.text_starts))

    def rolling(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, also where they run into the next text."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * _BASE + self.hashes[i : i + n]
        return mix(total)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words that start a window of ``size`` words in one text, and its hashes."""
        hashes = self.rolling(size)
        at = np.flatnonzero(self.text[: len(hashes)] == self.text[size - 1 :][: len(hashes)])
        return at, hashes[at]
