"""Repeated words and bytes against a brute-force search over all earlier documents."""

import hashlib
import random
import re

import numpy as np
import pytest
from corpus import odd_rows, prose, shared_passages

from idmend.llm import byte_repeats
from idmend.llm.byte_repeats import BYTE_WINDOWS, drop_repeated_bytes, remove_repeated_bytes
from idmend.llm.repeats import Repeats
from idmend.llm.substrings import EDGES, graph_edges, remove_repeated_words, repeated_paths

WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def expected(rows, size, split, join):
    """(doc_id, units, removed, runs, digest of the rest) by comparing every window with all others."""
    first = {}
    units = [(i, split((t or "").encode())) for i, t in rows]
    for i, u in units:
        if i is not None:
            for k in range(len(u) - size + 1):
                key = tuple(u[k : k + size])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, u in units:
        gone = [False] * len(u)
        if i is not None:
            for k in range(len(u) - size + 1):
                if first[tuple(u[k : k + size])] < i:
                    gone[k : k + size] = [True] * size
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = join([x for x, g in zip(u, gone) if not g])
        out.append((-1 if i is None else i, len(u), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def found(df):
    return sorted(
        (-1 if r.doc_id is None else r.doc_id, r.n_units, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.kept)).hexdigest())
        for r in df.collect()
    )


@pytest.mark.parametrize("rows", [odd_rows(), shared_passages(60), shared_passages(25, seed=3)], ids=["odd", "many", "few"])
def test_removal_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(remove_repeated_words(df)) == expected(rows, 13, WORD.findall, b" ".join)
    assert found(remove_repeated_bytes(df)) == expected(rows, 50, list, bytes)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, row int, runs string, rest int, anchor int, kept int, block int"
    assert remove_repeated_words(spark.createDataFrame([], schema)).count() == 0
    assert drop_repeated_bytes(spark.createDataFrame([], schema)).count() == 0
    passage = "a passage of more than fifty bytes, which two documents share"
    rows = [(1, f"{passage} ä", 1, "r", 2, 3, 4, 5), (2, f"ä{passage}.", 1, None, 2, 3, 4, 5)]
    kept = drop_repeated_bytes(spark.createDataFrame(rows, schema)).orderBy("doc_id").collect()
    assert kept[0] == rows[0]
    assert kept[1].text == "ä." and kept[1][2:] == rows[1][2:]


def test_index_finds_windows_of_earlier_documents(monkeypatch):
    rng = random.Random(5)
    pool = [bytes(rng.choices(b"ab", k=70)) for _ in range(12)] + [b"ab" * 35, b"a" * 70]
    contents, documents = [], []
    for i in range(120):
        text = rng.choice(pool) + rng.choice(pool)
        at = rng.randrange(60)
        contents.append(text[at : at + rng.randint(50, 80)])
        documents.append(rng.randrange(60))
    want = []
    for doc, text in zip(documents, contents):
        parts = [text[k : k + 50] for k in range(len(text) - 49)]
        want.append([k for k, w in enumerate(parts) if any(d < doc and w in c for d, c in zip(documents, contents))])
    for size in (1 << 20, 500):
        monkeypatch.setattr(byte_repeats, "INDEX_BYTES", size)
        assert [x.tolist() for x in byte_repeats.earlier_windows(np.array(documents), contents)] == want


def test_windows_of_texts_that_differ_around_them_need_the_index(spark, monkeypatch):
    rows = shared_passages(30, seed=8)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows, 50, list, bytes)
    assert found(remove_repeated_bytes(df)) == want
    monkeypatch.setattr(byte_repeats, "earlier_windows", lambda documents, contents: [np.zeros(0, np.int32)] * len(contents))
    assert found(remove_repeated_bytes(df)) != want


def test_texts_are_not_shuffled_after_they_are_written(spark):
    repeats = Repeats(spark.createDataFrame(odd_rows(), "doc_id long, text string"), BYTE_WINDOWS)
    plan = repeats.remove(repeats.settle()[0])._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.split("\n") if "Exchange" in line]
    assert len([x for x in shuffled if "hashpartitioning(bundle" in x]) == 1, plan


def test_copies_become_one_path_that_ends_where_texts_part(spark):
    shared, tail = prose(90, "copy").split(), prose(40, "tail").split()
    rows = [(i, " ".join(shared)) for i in range(4)] + [(9, " ".join(shared + tail)), (8, " ".join(["new"] * 3 + tail))]
    repeats = Repeats(spark.createDataFrame(rows, "doc_id long, text string"), EDGES)
    edges = repeats.scratch.write(graph_edges(repeats), "edges")
    paths = repeats.with_content(repeated_paths(edges, repeats.scratch)).collect()
    windows = [tuple(p.content.decode().split()[k : k + 13]) for p in paths for k in range(p.windows)]
    want = [tuple(words[k : k + 13]) for words in (shared, tail) for k in range(len(words) - 12)]
    assert sorted(windows) == sorted(want)
    assert len(paths) < len(want) / 5 and {p.first for p in paths} == {0, 8}


def test_words_stay_where_the_checksum_differs(spark):
    rows = [(1, prose(30, "a")), (2, prose(30, "a"))]
    repeats = Repeats(spark.createDataFrame(rows, "doc_id long, text string"), EDGES)
    row = repeats.texts.filter("doc_id = 2").first().row
    right = hashlib.md5(" ".join(rows[1][1].split()[:13]).encode()).hexdigest()
    for md5, removed in ((right, 13), ("0" * 32, 0)):
        spans = spark.createDataFrame([(row, 0, 1, md5)], "row long, at int, windows int, md5 string")
        assert {r.doc_id: r.n_removed for r in repeats.remove(spans).collect()} == {1: 0, 2: removed}
