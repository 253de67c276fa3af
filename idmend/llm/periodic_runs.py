"""Stretches of text that repeat the same words over and over, and texts without these repeats.

A run is a stretch of words with period q: words q apart are equal. A run of k periods or more
agrees with itself shifted by q over at least (k-1) * q words, so it covers a multiple of (k-1) * q.
Only these positions are tried for each q, about n log n / (k-1) for n words, and the grammar of
``recompression`` tells how far the agreement reaches on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from idmend.llm.inputs import steps
from idmend.llm.recompression import Grammar

MIN_WORDS = 6
MIN_PERIODS = 4
#: Candidates that are extended at a time.
_HELD = 1 << 16

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"


def _candidates(words: np.ndarray, text: np.ndarray, longest: int, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods to try, in portions: equal words of one text, a period apart."""
    held, count = [], 0
    for period in range(1, longest // min_periods + 1):
        grid = (min_periods - 1) * period
        at = np.flatnonzero(words[:-period:grid] == words[period::grid]) * grid
        at = at[text[at] == text[at + period]]
        if len(at):
            held.append((at, np.full(len(at), period)))
            count += len(at)
        if count > _HELD:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def find_runs(sequences: list[list], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[np.ndarray]:
    """The runs of each sequence as rows (start, length, smallest period), by start, then period."""
    names: dict = {}
    sizes = np.array([len(s) for s in sequences], np.int64)
    # A boundary of its own stands before each sequence and after the last.
    offsets = np.append(0, np.cumsum(sizes + 1)) + 1
    words = np.empty(offsets[-1], np.int64)
    text = np.repeat(np.arange(len(sizes) + 1), np.append(sizes + 1, 1))
    for i, s in enumerate(sequences):
        words[offsets[i] - 1] = -1 - i
        words[offsets[i] : offsets[i] + len(s)] = [names.setdefault(w, len(names)) for w in s]
    words[-1] = -1 - len(sizes)
    grammar, found = None, [np.zeros((0, 3), np.int64)]
    for at, period in _candidates(words, text, int(sizes.max(initial=0)), min_periods):
        grammar = grammar or Grammar(words)
        start = at - grammar.extend(at, at + period, backward=True)
        length = at + grammar.extend(at, at + period) + period - start
        fit = length >= np.maximum(min_words, min_periods * period)
        found.append(np.unique(np.stack([start, length, period], axis=1)[fit], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch again; the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], offsets)
    return [runs[a:b] - [offset, 0, 0] for a, b, offset in zip(cuts, cuts[1:], offsets)]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _search(min_words: int, min_periods: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = [(t or b"").split() for t in batch.column("text").to_pylist()]
            runs = find_runs(texts, min_words, min_periods)
            listed = [[dict(zip(("start", "length", "period"), r)) for r in found.tolist()] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(listed, pa.list_(_RUN)),
                    pa.array([b" ".join(collapse(t, r)) for t, r in zip(texts, runs)], pa.binary()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return search


def find_periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """The periodic runs of each text: ``doc_id, n_words, runs, collapsed``.

    Words are what white space separates (U+0020, U+0009 to U+000D). A run is a longest possible
    stretch of at least ``min_words`` words that holds its smallest ``period`` at least
    ``min_periods`` times, two or more; ``runs`` lists them by ``start`` (a word number from 0) and
    period. ``collapsed`` is the text with only the first period of each run, words joined by one
    space. A null, empty or blank text has no words. Each row is judged on its own, so null and
    repeated doc_ids do not matter; other columns are ignored.
    """
    if min_periods < 2:
        raise ValueError("a run needs at least two periods")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_search(min_words, min_periods), _FOUND)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per text: its number of runs, the longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    return find_periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
