"""Queries without an SQL statement, checked against brute force on the small samples."""

import collections
import itertools

from pyspark.sql import functions as F

from idmend.operators.classify import classify
from idmend.operators.ranking import global_row_number
from idmend.operators.sequence import prior_min
from idmend.plans import clusters, inputs, profiles, proposals, sketches


def test_clusters_match_union_find(spark, sf0001):
    snap = inputs.snapshot(spark, sf0001).collect()
    parent = {r.pk: r.pk for r in snap}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in snap:
        keys = []
        if r.national_id is not None and len(r.national_id) >= 10:
            keys.append(("nid", r.national_id))
        if r.personal_code is not None and len(r.personal_code) >= 10:
            keys.append(("code", r.personal_code))
        for a, b in (("reg_place", "reg_no"), ("cert_place", "cert_no"), ("legal_account", "legal_bank"), ("natural_account", "natural_bank")):
            if r[a] and r[b]:
                keys.append((a, r[a], r[b]))
        for k in keys:
            if k in owner:
                ra, rb = find(r.pk), find(owner[k])
                parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[k] = r.pk
    want = {pk: find(pk) for pk in parent}
    size = collections.Counter(want.values())
    got = {r.pk: (r.cluster_id, r.cluster_size) for r in clusters.customer_entity_clusters(spark, sf0001).collect()}
    assert got == {pk: (c, size[c]) for pk, c in want.items()}


def _grams(k):
    return {k} if len(k) < 3 else {k[i : i + 3] for i in range(len(k) - 2)}


def test_similar_pairs_are_complete(spark, sf0001):
    keys = sorted({r.name_key for r in classify(inputs.snapshot(spark, sf0001)).filter("domestic").select("name_key").collect()})
    grams = {k: _grams(k) for k in keys}
    want = set()
    for a, b in itertools.combinations(keys, 2):
        j = len(grams[a] & grams[b]) / len(grams[a] | grams[b])
        if j >= 0.8:
            want.add((a, b))
    got = {(r.key_a, r.key_b): r.similarity for r in profiles.similar_name_pairs(spark, sf0001).collect()}
    assert set(got) == want
    for (a, b), s in got.items():
        assert abs(s - len(grams[a] & grams[b]) / len(grams[a] | grams[b])) < 1e-9


def test_sketches_within_bounds(spark, sf001):
    dom = classify(inputs.snapshot(spark, sf001)).filter("domestic")
    exact = {r.customer_type: r.n for r in dom.groupBy("customer_type").agg(F.count_distinct("name_key").alias("n")).collect()}
    for r in sketches.approx_distinct_name_keys(spark, sf001).collect():
        assert abs(r.est_name_keys - exact[r.customer_type]) <= 0.05 * exact[r.customer_type]
    counts = {r.name_key: r.n for r in dom.groupBy("name_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    heavy = {r.name_key: r.est_records for r in sketches.approx_heavy_name_keys(spark, sf001).collect()}
    assert all(k in heavy for k, n in counts.items() if n >= 0.001 * total)
    assert all(counts[k] >= 0.0005 * total and abs(v - counts[k]) <= 0.05 * counts[k] for k, v in heavy.items())
    sizes = sorted(counts.values())
    q = sketches.approx_name_group_quantiles(spark, sf001).first()
    assert q.name_keys == len(sizes) and q.max_size == sizes[-1]
    for p, v in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i for i, s in enumerate(sizes) if s == v]
        assert ranks and min(abs(i - p * len(sizes)) for i in ranks) <= 0.01 * len(sizes) + 1


def test_audit_sample_is_exact_and_reproducible(spark, sf0001):
    a = proposals.audit_sample_by_rule(spark, sf0001)
    b = proposals.audit_sample_by_rule(spark, sf0001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per_group = collections.Counter((r.job, r.stage) for r in a.collect())
    from idmend.plans.backfill_queries import corrected_proposals

    sizes = collections.Counter((r.pipeline, r.stage) for r in corrected_proposals(spark, sf0001).collect())
    assert per_group == {k: min(50, n) for k, n in sizes.items()}


def test_global_row_number_and_prior_min(spark):
    # A made-up table where one key holds most rows.
    df = spark.range(3000).select(
        F.when(F.col("id") % 4 == 0, F.col("id") % 7).otherwise(F.lit(99)).alias("k"),
        F.col("id").alias("o"),
        ((F.col("id") * 7919) % 1000).alias("v"),
    )
    numbered = global_row_number(df, [F.col("k"), F.col("o")], "n").collect()
    ordered = sorted(numbered, key=lambda r: (r.k, r.o))
    assert [r.n for r in ordered] == list(range(1, 3001))
    scanned = {(r.k, r.o): r.m for r in prior_min(df, "k", F.col("o"), F.col("v"), "m", partitions=5).collect()}
    best = {}
    for r in sorted(df.collect(), key=lambda r: (r.k, r.o)):
        assert scanned[(r.k, r.o)] == best.get(r.k)
        best[r.k] = min(best.get(r.k, r.v), r.v)


def test_fixpoint_rounds_only_add(spark, sf0001):
    out = proposals.backfill_to_fixpoint(spark, sf0001)
    assert out.count() == out.select("pk").distinct().count()
    first = {r.pk for r in out.filter("round = 1").collect()}
    from idmend.plans.backfill_queries import corrected_proposals

    assert first == {r.pk for r in corrected_proposals(spark, sf0001).collect()}
    assert out.filter(F.length("national_id") < 10).count() == 0


def test_acceptance_model_ranks_held_out_verdicts(spark, sf001):
    from idmend.plans import learn

    scored = learn.review_acceptance_model(spark, sf001)
    assert scored.filter("pk % 5 <> 0").count() == 0
    assert scored.filter("score < 0 or score > 1").count() == 0
    assert learn.auc(scored) >= 0.70
