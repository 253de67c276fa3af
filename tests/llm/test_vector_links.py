"""Links between vectors against a comparison of all pairs."""

import math
import os

import pytest

from idmend.llm import vector_links
from idmend.llm.inputs import read_table
from idmend.llm.vector_links import embedding_links, link_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, node string, copies int, home int"


def cosine(a, b):
    top_a, top_b = max(map(abs, a)), max(map(abs, b))
    a, b = [x / top_a for x in a], [x / top_b for x in b]
    dot = lambda x, y: math.fsum(p * q for p, q in zip(x, y))
    return dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))


def expected(rows, similarity=0.98):
    """(vec_id, n_links, component_id, kept) by comparing every row with all others."""
    fit = [i is not None and lab is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v) for i, v, lab in rows]
    links = [set() for _ in rows]
    for a, (_, va, la) in enumerate(rows):
        for b in range(a):
            _, vb, lb = rows[b]
            if fit[a] and fit[b] and la == lb and len(va) == len(vb) and cosine(va, vb) >= similarity:
                links[a].add(b)
                links[b].add(a)
    out = []
    for a, (i, _, _) in enumerate(rows):
        seen, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least = None if i is None else min(rows[k][0] for k in seen)
        out.append((i, len(links[a]), least, i == least))
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def ring(n, step, label, first):
    """``n`` vectors on a circle, each ``step`` radians from the next."""
    return [(first + (k * 7) % n, [math.cos(k * step), math.sin(k * step), 0.0], label) for k in range(n)]


def odd_vectors():
    exact = [0.98, math.sqrt(1 - 0.98**2), 0.0]
    return [
        *ring(40, 0.15, 1, 100),
        *ring(25, 0.199, 2, 200),
        *ring(25, 0.21, 3, 300),
        *((400 + k, [1.0, 2.0, 3.0], 1) for k in range(12)),
        (500, [1.0, 2.0, 3.0], 1),
        (500, [1.0, 2.0, 3.0], 1),
        (500, [-1.0, 2.0, 3.0], 1),
        (501, [1e200, 2e200, 3e200], 1),
        (502, [1e-200, 2e-200, 3e-200], 1),
        (503, [1.0, 2.0], 1),
        (504, [1.0, 2.0, 3.0], None),
        (None, [1.0, 2.0, 3.0], 1),
        (505, None, 1),
        (506, [], 1),
        (507, [0.0, 0.0, 0.0], 1),
        (508, [1.0, None, 3.0], 1),
        (509, [1.0, math.nan, 3.0], 1),
        (510, [1.0, math.inf, 3.0], 1),
        (511, [1.0, 0.0, 0.0], 9),
        (512, exact, 9),
    ]


@pytest.mark.parametrize("cell", [4096, 8], ids=["one cell", "many cells"])
def test_odd_vectors_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_links, "CELL_NODES", cell)
    monkeypatch.setattr(vector_links, "MAX_PIVOTS", 4)
    rows = odd_vectors()
    df = spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA).repartition(3)
    assert found(link_vectors(df)) == expected(rows)


def test_whole_table_matches_all_pairs(spark, data_root):
    path = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in read_table(spark, path, "embeddings").select("vec_id", "embedding", "label").collect()]
    assert found(embedding_links(spark, path)) == expected(rows)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
