"""Differences between sources against SQL over whole tables and a plain count of small ones."""

import os
import re
from collections import Counter

import duckdb
import pytest

from idmend.llm import source_divergence
from idmend.llm.source_divergence import SOURCE_DIVERGENCE_SQL, compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = source_divergence.source_divergence(spark, path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    assert Counter(map(tuple, found.collect())) == Counter(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def plain(rows, least):
    """The result for rows (lang, source, text), term by term."""
    docs = [(la or "", s or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(x or "")]) for la, s, x in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for la, _, ts in docs if la == lang for t in set(ts))
        kept = [t for t, n in held.items() if n >= least]
        count = {s: Counter() for la, s, _ in docs if la == lang}
        for la, s, ts in docs:
            if la == lang:
                count[s].update(t for t in ts if held[t] >= least)

        def p(c):
            return {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}

        whole = p(sum(count.values(), Counter()))
        of = {s: p(c) for s, c in count.items()}
        for s in count:
            pairs = [(b, sum(abs(of[s][t] - of[b][t]) for t in kept)) for b in count if b != s]
            terms = [(t, of[s][t] - whole[t]) for t in kept if count[s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, v, i + 1) for i, (item, v) in enumerate(found)]
    return Counter(out)


def test_odd_rows_and_many_cells(spark, monkeypatch):
    rows = [(["en", "de", None][i % 3], f"s{i * i % 13}" if i % 11 else None, f"Ab ç{i % 7} x{i % 5}y {'zz ' * (i % 4)}É") for i in range(90)]
    rows += [("en", "empty", None), ("fr", "only", ""), ("fr", "other", "1 2 3"), ("", "s1", "Ab Ab"), ("en", "s1", "ab"), ("en", "s1", "ab")]
    # Cells of a few terms and sources, so that sums are spread over many of them.
    monkeypatch.setattr(source_divergence, "_CELL_TERMS", 2)
    monkeypatch.setattr(source_divergence, "_SLOT_SOURCES", 3)
    monkeypatch.setattr(source_divergence, "_HELD_TERMS", 5)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, count int, term string")
    assert Counter(map(tuple, compare_sources(df, 3, 1000).collect())) == plain(rows, 3)


def test_shares_stay_exact_for_large_counts(spark):
    import numpy as np
    from pyspark.sql import functions as F

    cases = [(0, 10**15, 7), (123_456_789_012_345, 10**15, 10**6), (5, 5, 1), (0, 0, 0), (10**15, 10**15, 0)]
    df = spark.createDataFrame(cases, "c long, n long, v long")
    got = [r[0] for r in df.select(source_divergence.share(F.col("c"), F.col("n"), F.col("v"))).collect()]
    want = [1 + 10**9 * (c + 5) // max(n + 5 * v, 1) for c, n, v in cases]
    assert got == want
    exact = [int(source_divergence.shares(np.array([[c]]), np.array([n]), v)[0, 0]) for c, n, v in cases]
    assert exact == want


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
