import collections
import random

import pytest
from pyspark.sql import functions as F

from idmend.operators.classify import classify, with_roles
from idmend.operators.rules import apply_rule
from idmend.plans.backfill import COMPAT, LEGAL, NATURAL, STRICT, run_backfill, strict_rules
from idmend.schema import CUSTOMER_SCHEMA
from idmend.sources.customers import key_check
from idmend.sources.tables import materialize
from tests.fixtures import TRACED_EXPECTED, traced_frame, traced_rows


def by_stage(run):
    got = collections.defaultdict(list)
    for r in run.filled().collect():
        got[r.stage].append((r.pk, r.national_id))
    return {s: sorted(v, key=str) for s, v in got.items()}


@pytest.mark.parametrize("pipeline", [LEGAL, NATURAL])
@pytest.mark.parametrize("mode", [COMPAT, STRICT])
def test_traced_cascade(spark, pipeline, mode):
    snap = key_check(traced_frame(spark, pipeline.name)).rows
    run = run_backfill(spark, snap, pipeline, mode)
    want = TRACED_EXPECTED[mode]
    got = by_stage(run)
    for stage in (1, 2, 3, 4):
        assert got.get(stage, []) == sorted(want[stage], key=str), stage
    assert sorted(r.pk for r in run.unresolved().collect()) == want["unresolved"]
    assert run.unresolved_count() == len(want["unresolved"])


def test_labels(spark):
    run = run_backfill(spark, key_check(traced_frame(spark, "natural")).rows, NATURAL, COMPAT)
    labels = {(r.stage, r.how) for r in run.filled().collect()}
    assert labels == {(1, "code/shenaseMelli"), (2, "code/shenaseMelli"), (3, "shomare shenasname & mahale sodoor"), (4, "shomare & nam bank")}


@pytest.mark.parametrize("partitions", [1, 7])
def test_input_order_and_partitioning_do_not_matter(spark, partitions):
    rows = traced_rows("legal")
    random.Random(partitions).shuffle(rows)
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA).repartition(partitions)
    for mode in (COMPAT, STRICT):
        got = by_stage(run_backfill(spark, key_check(df).rows, LEGAL, mode))
        assert got == {s: sorted(v, key=str) for s, v in TRACED_EXPECTED[mode].items() if s != "unresolved"}


def test_empty_and_donorless_inputs(spark):
    empty = spark.createDataFrame([], CUSTOMER_SCHEMA)
    run = run_backfill(spark, empty, LEGAL, COMPAT)
    assert run.filled().count() == 0 and run.unresolved_count() == 0
    assert run.filled().columns == ["pk", "national_id", "how", "stage"]
    recipients_only = spark.createDataFrame(
        [(1, None, "α", 1, None) + (None,) * 9, (2, None, "β", 1, "12") + (None,) * 9], CUSTOMER_SCHEMA
    )
    run = run_backfill(spark, recipients_only, LEGAL, STRICT)
    assert run.filled().count() == 0 and run.unresolved_count() == 2


def test_strict_invariants(spark, sf0001):
    from idmend.plans.inputs import snapshot

    snap = snapshot(spark, sf0001)
    for p in (LEGAL, NATURAL):
        run = run_backfill(spark, snap, p, STRICT)
        filled = run.filled()
        assert filled.count() == filled.select("pk").distinct().count()
        assert filled.filter(F.length("national_id") < 10).count() == 0
        recipients = run.recipients().count()
        assert filled.count() + run.unresolved_count() == recipients


def test_compat_counts_each_recipient_once(spark, sf0001):
    from idmend.plans.inputs import snapshot

    run = run_backfill(spark, snapshot(spark, sf0001), LEGAL, COMPAT)
    distinct_filled = run.filled().select("pk").distinct().count()
    assert distinct_filled + run.unresolved_count() == run.recipients().count()


def test_a_key_with_most_rows_spans_several_tasks(spark, tmp_path):
    # Made-up records: nine in ten recipients share one name, as a placeholder name does.
    rows = [(i, None, "نامشخص" if i % 10 else f"ن{i}", 1, None) + (None,) * 9 for i in range(20_000)]
    rows += [(-1 - i, None, "نامشخص" if i % 10 else f"ن{i}", 1, f"{i:011d}") + (None,) * 9 for i in range(20_000)]
    roles = with_roles(classify(spark.createDataFrame(rows, CUSTOMER_SCHEMA)), 1)
    recipients = materialize(roles.filter("role = 'recipient'").repartition(8), str(tmp_path / "r"))
    donors = materialize(roles.filter("role = 'donor'"), str(tmp_path / "d"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        stage = apply_rule(strict_rules(LEGAL)[0], recipients, donors).withColumn("task", F.spark_partition_id())
        stage = materialize(stage, str(tmp_path / "stage"))
    finally:
        for k in settings:
            spark.conf.unset(k)
    placed = stage.filter("name_key = 'نامشخص'").groupBy("task").agg(F.count("*"), F.min("fill"), F.max("fill")).collect()
    assert len(placed) > 1 and sum(r[1] for r in placed) == 18_000
    assert {r[2] for r in placed} == {r[3] for r in placed} == {"00000019999"}


def test_hot_name_does_not_build_pairs(spark):
    # 2,000 donors and 2,000 recipients share one made-up name; stage 1 gives one row each.
    rows = []
    for i in range(4000):
        nid = f"{i:011d}" if i % 2 == 0 else None
        rows.append((i, None, "نامشخص", 1, nid) + (None,) * 9)
    filled = run_backfill(spark, spark.createDataFrame(rows, CUSTOMER_SCHEMA), LEGAL, STRICT).filled()
    assert filled.count() == 2000
    assert {r.national_id for r in filled.select("national_id").distinct().collect()} == {"00000000000"}
