"""Toxicity by held-out accuracy, decontamination by planted passages, mixing by its target shares."""

import math
import random

from corpus import WORDS, odd_rows, prose
from pyspark.sql import functions as F

from idmend.llm.decontamination import drop_leaks, find_leaks
from idmend.llm.mixing import mix_documents, rake
from idmend.llm.toxicity import drop_toxic, score_documents

# Made-up insults: the model learns its lexicon from the labels, not from a list.
INSULTS = ["zurblig", "nargface", "plonkwit"]


def labelled(n):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randint(20, 200)), i % 3 == 0
        for _ in range(max(2, len(words) // 15) if toxic else 0):
            words.insert(rng.randrange(len(words)), "you " + rng.choice(INSULTS))
        docs.append((i, " ".join(words), "s", i))
        labels.append((i, int(toxic)))
    return docs, labels


def test_toxicity_on_held_out_texts(spark):
    docs, labels = labelled(900)
    docs += [(-1, None, None, 0), (-2, "", None, 0), (None, "fine text", None, 0)]
    labels += [(None, 1), (-5, None), (3, 0)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, score string, toxic long")
    known = spark.createDataFrame(labels, "doc_id long, toxic long")
    rows = score_documents(documents, known).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert len(held) > 100 and sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.97 * len(held)
    kept = drop_toxic(documents, known)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.predicted}


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame(odd_rows(), "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic long")
    assert drop_toxic(documents, none).count() == len(odd_rows())
    assert score_documents(documents.limit(0), none).count() == 0


def test_planted_passages_are_found(spark):
    rng = random.Random(2)
    items = [(i, " ".join(f"q{rng.randrange(500)}" for _ in range(30))) for i in range(20)]
    docs, wanted = [], set()
    for i in range(60):
        text = prose(80, f"d{i}")
        if i % 3 == 0:
            passage = items[i % 20][1].split()
            if i % 2:
                passage[7] = passage[19] = "replaced"
            text += " " + " ".join(passage[: 30 if i % 4 else 20]).upper() + ", " + prose(9, i)
            wanted.add((i, i % 20))
        docs.append((i, text, 1))
    docs += [(None, items[0][1], 1), (70, None, 1), (71, "", 1), (71, "q1 q2", 1)]
    items += [(None, None), (30, ""), (31, "short item"), (3, items[3][1])]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert found == wanted | {(None, 0)}
    kept = drop_leaks(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i in range(60) if i % 3] + [70, 71, 71])
    assert find_leaks(documents, benchmark.limit(0)).count() == 0 == find_leaks(documents.limit(0), benchmark).count()


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    sources, langs = ["web"] * 8 + ["books", None], ["en"] * 5 + ["de", "fr"]
    rows = [(i, prose(rng.randint(20, 60), i), rng.choice(sources), rng.choice(langs), "t") for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    even = {"source": 0.0, "lang": 0.0, "topic": 1.0}
    mixed = mix_documents(documents, even, keep=("doc_id", "source", "lang")).cache()
    total = mixed.agg(F.sum(F.col("mix_tokens") * F.col("mix_copies"))).first()[0]
    for column in ("source", "lang"):
        sums = mixed.groupBy(column).agg(F.sum(F.col("mix_tokens") * F.col("mix_copies")).alias("n")).collect()
        assert len(sums) == 3 and all(abs(r.n / total - 1 / 3) < 0.02 for r in sums)
    assert abs(total / sum(len(r[1].split()) for r in rows) - 1) < 0.03


def test_mixture_of_odd_rows(spark):
    rows = [(*r, None, None) for r in odd_rows()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert mix_documents(documents).count() == len(rows)
    assert mix_documents(documents.limit(0)).count() == 0


def plain_raking(cells, targets, tolerance=1e-4):
    """Weights of ``cells`` {(a, b): tokens} from the sweep that comes closest to ``targets``."""
    total, weight, best, least, stalled = sum(cells.values()), dict.fromkeys(cells, 1.0), None, math.inf, 0

    def factors(i):
        held = {}
        for c, n in cells.items():
            held[c[i]] = held.get(c[i], 0) + weight[c] * n / total
        return {v: targets[i].get(v, 0) / h if h else 0 for v, h in held.items()}

    while True:
        for i in (0, 1):
            by = factors(i)
            weight = {c: w * by[c[i]] for c, w in weight.items()}
        gap = max(abs(math.log(f)) for i in (0, 1) for f in factors(i).values() if f)
        stalled = stalled + 1 if gap > 0.99 * least else 0
        if gap < least:
            best, least = weight, gap
        if least <= tolerance or stalled == 3:
            return best, least


def test_weights_match_plain_raking(spark):
    cells = {("web", "en"): 900, ("web", "de"): 50, ("books", "en"): 30, (None, "de"): 20, (None, None): 5}
    fair = ({"web": 0.6, "books": 0.2, None: 0.2}, {"en": 0.7, "de": 0.2, None: 0.1})
    # Books are English only, so they cannot hold more than English may.
    contradictory = ({"web": 0.1, "books": 0.8, None: 0.1}, {"en": 0.3, "de": 0.6, None: 0.1})
    df = spark.createDataFrame([(*c, n) for c, n in cells.items()], "source string, lang string, tokens long")
    for targets, reachable in ((fair, True), (contradictory, False)):
        frames = {d: spark.createDataFrame(list(t.items()), f"{d} string, share double") for d, t in zip(("source", "lang"), targets)}
        found = {(r.source, r.lang): r.weight for r in rake(df, frames).collect()}
        want, gap = plain_raking(cells, targets)
        assert (gap <= 1e-4) == reachable
        assert found.keys() == want.keys() and all(math.isclose(found[c], want[c], rel_tol=1e-9) for c in want)
