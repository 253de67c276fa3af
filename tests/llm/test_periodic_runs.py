"""Periodic runs against a search through all periods, and extensions against a word-by-word comparison."""

import random

import numpy as np
import pytest
from corpus import odd_rows, prose

from idmend.llm.periodic_runs import collapse, find_periodic_runs, find_runs, run_digests
from idmend.llm.recompression import Grammar


def plain_runs(words, min_words=6, min_periods=4):
    """All runs (start, length, smallest period) by comparing the words at every distance."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i > start and i + q - start >= max(min_words, min_periods * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def sequences(seed):
    """Sequences over few words, with nested and neighbouring repeats."""
    rng = random.Random(seed)
    out = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 7, ["a", "b"] * 3, ["a", "b"] * 4]
    for _ in range(60):
        words = []
        while len(words) < rng.choice([3, 30, 400]):
            part = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 9))
            part = part * rng.randint(1, 6) + rng.choices("abcd", k=rng.randint(0, 2))
            words += part * rng.choice([1, 1, 4, 5])
        out.append(words)
    return out


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_runs_match_plain_search(seed, limits):
    texts = sequences(seed)
    assert [[tuple(r) for r in found.tolist()] for found in find_runs(texts, *limits)] == [plain_runs(t, *limits) for t in texts]


def test_extensions_match_plain_comparison():
    texts = sequences(9)
    words = [-1]
    for i, t in enumerate(texts):
        words += [*map(ord, t), -2 - i]
    rng = np.random.default_rng(1)
    a, b = rng.integers(1, len(words), (2, 20_000))
    a, b = a[a != b], b[a != b]
    grammar = Grammar(np.array(words))
    ahead, back = grammar.extend(a, b), grammar.extend(a, b, backward=True)
    for i, j, f, k in zip(a, b, ahead, back):
        assert words[i : i + f] == words[j : j + f] and words[i - k : i] == words[j - k : j]
        assert max(i, j) + f == len(words) or words[i + f] != words[j + f]
        assert words[i - k - 1] != words[j - k - 1]


def test_odd_texts(spark):
    long_run = [(20, (prose(700, "period") + "\n") * 9), (21, "same " * 30_000), (None, "x " * 9), (None, "x " * 9)]
    rows = odd_rows() + long_run
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, runs int, collapsed string").repartition(3)
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(df).collect()), key=str)
    want = []
    for i, t in rows:
        words = (t or "").encode().split()
        if i == 21:
            runs = [(0, 30_000, 1)]
        elif i in (10, 11):
            runs = []
        else:
            runs = plain_runs(words)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        want.append((i, len(words), runs, b" ".join(kept).decode()))
    assert got == sorted(want, key=str)
    assert run_digests(df).filter("n_runs = 0 and (length is not null or runs_sha256 is null)").count() == 0


def test_empty_table_and_limits(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(df).count() == 0
    with pytest.raises(ValueError):
        find_periodic_runs(df, min_periods=1)
    assert collapse([b"a"], np.zeros((0, 3), np.int64)) == [b"a"]
