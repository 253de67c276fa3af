"""Sketches of sets, computed for many sets at once: ProbMinHash, and the minima of hash bins."""

from __future__ import annotations

import numpy as np

from idmend.llm.hashing import mix

_STEP = np.uint64(0xD1342543DE82EF95)


def sketch(sets: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int, size: int) -> np.ndarray:
    """Signatures of ``size`` registers for ``count`` sets; ``sets`` numbers the set of each element.

    Every element sends points of a Poisson process with its weight as rate to random registers,
    and a register keeps the element whose point came first. An element stops as soon as its next
    point would come later than the latest first point of its set, so large sets cost little more
    than one point per element. The share of equal registers estimates the probability Jaccard
    similarity. Sets without elements have registers of zeros.
    """
    first = np.full(count * size, np.inf)
    winner = np.zeros(count * size, np.uint64)
    sizes = np.bincount(sets, minlength=count)
    single = sizes[sets] == 1
    # All registers of a set of one element end up with it.
    winner.reshape(count, size)[sets[single]] = elements[single, None]
    sets, elements, weights = sets[~single], elements[~single], weights[~single]
    time, turn = np.zeros(len(sets)), np.zeros(1, np.uint64)
    while len(sets):
        turn += np.uint64(1)
        random = mix(elements + turn * _STEP)
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weights
        at = sets * size + ((random & np.uint64(0x7FF)) * np.uint64(size) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = elements[won]
        latest = first.reshape(count, size).max(axis=1)
        going = time < latest[sets]
        sets, elements, weights, time = sets[going], elements[going], weights[going], time[going]
    return winner.reshape(count, size)


def bin_minima(sets: np.ndarray, elements: np.ndarray, count: int, bins: int) -> np.ndarray:
    """One byte for each of ``bins`` (a power of two) bins of ``count`` sets: its least element's; 0 if empty.

    Of the bins that two sets do not both leave empty, the share of equal ones estimates their
    Jaccard similarity, almost exactly for sets with fewer elements than bins.
    """
    hashes = mix(elements + _STEP)
    least = np.full(count * bins, np.iinfo(np.uint64).max)
    np.minimum.at(least, sets * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    filled = least < np.iinfo(np.uint64).max
    return np.where(filled, 1 + (least >> np.uint64(20)) % np.uint64(255), 0).astype(np.uint8).reshape(count, bins)
