"""Near-duplicate classes against all pairs, and what the filter keeps."""

import random

import pyarrow as pa
from corpus import odd_rows, prose

from idmend.llm.near_duplicates import BANDS, _likely, _sketches, drop_near_duplicates, near_duplicate_classes


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def all_pairs_classes(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in ids}


def test_classes_match_all_pairs(spark):
    rng, rows = random.Random(5), []
    for g in range(25):
        words = prose(rng.randint(40, 300), f"group-{g}").split(" ")
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    wanted = all_pairs_classes(rows)
    wrong = [i for i in wanted if found[i] != wanted[i]]
    # Sketches can miss a pair on the very edge of the similarity; nothing else may differ.
    assert set(found) == set(wanted) and len(wrong) <= 1


def test_repeated_passages_do_not_part_similar_texts():
    texts = []
    for i in range(100):
        words = prose(150, f"pair-{i}").split()
        texts += [" ".join(words), " ".join(words[:60] + words[30:60] * 9 + words[60:140] + ["changed"] * 5)]
    assert all(len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b)) for a, b in zip(texts[::2], texts[1::2]))
    made = next(_sketches([pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(texts)], ["doc_id", "text"])])).to_pylist()
    held = [{"node": r["doc_id"], "group": r["doc_id"], "sketch": r["sketch"], "minima": r["minima"]} for r in made]
    blocks = [{"band": band, "same": True, "x": held, "y": held} for band in range(BANDS)]
    found = {(r["a"], r["b"]) for batch in _likely([pa.RecordBatch.from_pylist(blocks)]) for r in batch.to_pylist()}
    met = {(i, i + 1) for i in range(0, 200, 2) if set(made[i]["bands"]) & set(made[i + 1]["bands"])}
    assert len(met) > 90 and met <= found


def test_odd_rows(spark):
    df = spark.createDataFrame(odd_rows(), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert classes[1] == classes[2] == classes[3] == 1
    assert classes[5] == classes[None] or classes[None] == 1
    assert classes[4] == 4 and classes[10] == 10
    kept = [r.doc_id for r in drop_near_duplicates(df).collect()]
    assert kept.count(5) == 1 and 4 in kept and 2 not in kept and len(kept) == len(set(kept))
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_other_columns_stay(spark):
    schema = "doc_id long, text string, leak int, node int, bands int, class_id string, first_id int"
    rows = [(1, prose(50, "a"), 0, 1, 2, "c", 3), (2, prose(50, "a").replace("k", "K"), 0, 1, 2, "c", 3), (3, prose(50, "b"), None, 4, None, None, 6)]
    assert sorted(drop_near_duplicates(spark.createDataFrame(rows, schema)).collect()) == [rows[0], rows[2]]
