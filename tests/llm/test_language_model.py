"""Language-model scores: exact counts against plain Python, and how well unseen texts are predicted."""

import math
import os
import random
import re
from collections import Counter

from corpus import WORDS, odd_rows
from pyspark.sql import functions as F

from idmend.llm import language_model
from idmend.llm.language_model import score_texts


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [""]


def chain(n, seed):
    """Text in which most words are followed by one of two others."""
    rng, at, out = random.Random(seed), 0, []
    for _ in range(n):
        at = (at * 7 + rng.choice([1, 2])) % len(WORDS) if rng.random() < 0.9 else rng.randrange(len(WORDS))
        out.append(WORDS[at].upper() if rng.random() < 0.1 else WORDS[at])
    return " ".join(out)


def test_counts_and_base_score(spark):
    rows = odd_rows() + [(100 + i, chain(50, i) + f" new{i}") for i in range(30)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, block int").repartition(3)
    learns = F.col("doc_id") % 3 != 0
    got = {(r.doc_id, r.n_tokens): r for r in score_texts(df, learns).collect()}
    seen = Counter(t for i, text in rows if i is not None and i % 3 for t in tokens_of(text))
    total, distinct = sum(seen.values()), len(seen)
    for i, text in rows:
        tokens = tokens_of(text)
        r = got[i, len(tokens)]
        assert (r.n_known, r.train_tokens) == (sum(t in seen for t in tokens), total)
        base = sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_unseen_texts_are_predicted_from_context(spark):
    rows = [(i, chain(300, i)) for i in range(600)] + [(600 + i, " ".join(random.Random(i).sample(WORDS, 60))) for i in range(9)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 500)
    bits = {r.doc_id: -r.score / math.log10(2) / r.n_tokens for r in scored.collect()}
    held, shuffled = (sum(bits[i] for i in ids) / len(ids) for ids in (range(500, 600), range(600, 609)))
    # Words are drawn from eighty: 6.3 bits without context, about 2 with it.
    assert held < 3.2 and shuffled > 6


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame(odd_rows(), "doc_id long, text string")
    rows = score_texts(df, F.lit(False)).collect()
    assert len(rows) == len(odd_rows()) and all(r.n_known == 0 == r.train_tokens and math.isfinite(r.score) for r in rows)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_copies_score_high_and_single_training_texts_like_unseen_ones(spark):
    rng = random.Random(4)
    # With thousands of words, pairs are rare enough to tell a copy from chance.
    texts = [" ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(80)) for _ in range(400)]
    rows = list(enumerate(texts)) + [(1000 + i, texts[i]) for i in range(40)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), F.col("doc_id") % 10 != 9)
    bits = {r.doc_id: r.bits_per_byte for r in scored.collect()}
    copied, single, unseen = (
        sum(bits[i] for i in ids) / len(ids) for ids in (range(0, 8), range(40, 49), range(49, 400, 10))
    )
    assert copied < 0.6 * single and abs(single - unseen) < 0.15 * unseen


def test_weights_and_trust_are_fitted_on_all_training_texts(spark, monkeypatch):
    fitted = []

    def watched(fit):
        def run(*given):
            fitted.append(fit(*given))
            return fitted[-1]

        return run

    for name in ("fit_mixing", "fit_followers"):
        monkeypatch.setattr(language_model, name, watched(getattr(language_model, name)))
    rows = [(i, chain(20, i)) for i in range(900)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 != 0)
    # Twenty words and the end of each of 600 texts.
    assert scored.first().train_tokens == fitted[0][0] == 600 * 21
    assert fitted[1][1].sum(axis=1).tolist() == [600 * 21] * 2


def test_finished_tables_leave_the_disk(spark, monkeypatch):
    shared, removed = [], []

    class Watched(language_model.Scratch):
        def remove(self, *names):
            removed.extend(names)
            super().remove(*names)

    def broadcast(context, value, make=type(spark.sparkContext).broadcast):
        shared.append(make(context, value))
        return shared[-1]

    monkeypatch.setattr(language_model, "Scratch", Watched)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", broadcast)
    rows = [(i, chain(20, i)) for i in range(40)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 != 0)
    # The scores are still to be read, but need neither the texts nor what was learned from them.
    assert sorted(removed) == ["answers", "blocks", "half-1", "half-2", "sums"]
    assert len(shared) == 2 and not any(os.path.exists(b._path) for b in shared)
    assert scored.count() == 40
