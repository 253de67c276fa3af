"""Corrected proposals kept current as the change feed arrives, without rerunning whole jobs.

In corrected mode a recipient's proposal depends only on its own key values and on the
donors that share them. A batch of changes can therefore only alter the proposals of the
changed records themselves and of recipients sharing a key value (name key, document or bank
pair) that a changed record held before or after the change. After each merge, exactly those
recipients are recomputed against the donors sharing their key values, and their rows in the
proposal table are replaced. Each batch writes only the parts of the proposal table that it
changes, and replaying a batch after a stop gives the same table.

A batch that changes a large share of all records can affect nearly every recipient. Then both jobs
are run over the whole table, which is cheaper than finding out whom the batch spares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.jobs import lasting_dir
from idmend.operators.cascade import run_cascade
from idmend.operators.classify import classify, with_roles
from idmend.plans.backfill import PIPELINES, STRICT, run_backfill, strict_rules
from idmend.sources.parts import PartTable
from idmend.sources.tables import materialize
from idmend.streaming.apply import apply_change_stream, current_view

PROPOSAL_COLUMNS = ["pk", "national_id", "how", "stage", "job"]
# Both jobs are run anew when a batch changes more than this share of the records.
WHOLE_RUN_SHARE = 0.02
_PROPOSALS = "pk bigint, national_id string, how string, stage int, job string"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def full_proposals(spark: SparkSession, table: DataFrame, run_dir: str) -> DataFrame:
    parts = [
        run_backfill(spark, table, p, STRICT, run_dir=f"{run_dir}/{p.name}", report=False).filled().withColumn("job", F.lit(p.name))
        for p in PIPELINES
    ]
    return _union(parts).select(*PROPOSAL_COLUMNS)


def affected_proposals(spark: SparkSession, touched: DataFrame, after: DataFrame, changed: DataFrame, run_dir: str):
    """Recomputed proposals for every recipient a batch can affect, and the pks to replace.

    ``touched`` holds the changed records as they were before and as they are after the batch.
    """
    touched = classify(touched)
    now = classify(after)
    replace = [changed.select("pk")]
    fresh = []
    for p in PIPELINES:
        rules = strict_rules(p)
        roles = with_roles(now, p.customer_type)
        recipients = roles.filter(F.col("role") == "recipient").drop("role")
        donors = roles.filter(F.col("role") == "donor").drop("role", "short")
        hit = [recipients.join(changed, "pk", "left_semi")]
        for keys in {r.keys for r in rules}:
            values = touched.select(*keys).dropna().distinct()
            hit.append(recipients.join(values, list(keys), "left_semi"))
        chosen = _union(hit).dropDuplicates(["pk"])
        pool = _union(
            [donors.join(chosen.select(*keys).dropna().distinct(), list(keys), "left_semi") for keys in {r.keys for r in rules}]
        ).dropDuplicates(["pk"])
        # Every rule reads both again.
        chosen, pool = materialize(chosen, f"{run_dir}/{p.name}/recipients"), materialize(pool, f"{run_dir}/{p.name}/donors")
        cascade = run_cascade(spark, chosen, pool, rules, f"{run_dir}/{p.name}")
        fresh.append(cascade.filled().drop("donor_pk").withColumn("job", F.lit(p.name)))
        replace.append(chosen.select("pk"))
    return _union(fresh).select(*PROPOSAL_COLUMNS), _union(replace).distinct()


def stream_proposals(
    spark: SparkSession,
    snapshot: DataFrame,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    whole_run_share: float = WHOLE_RUN_SHARE,
) -> DataFrame:
    """Follow the change stream, keeping the corrected proposals at ``root/proposals`` current."""
    proposals = PartTable(spark, f"{root}/proposals", _PROPOSALS)
    if proposals.latest() is None:
        proposals.create(materialize(full_proposals(spark, snapshot, f"{root}/initial"), f"{root}/initial/proposals"))

    def on_batch(customers: PartTable, base: int, version: int, parts: list[int], batch: DataFrame) -> None:
        changed = batch.select("pk").distinct()
        last = version - 1 if proposals.has(version - 1) else proposals.latest()
        after = current_view(customers.read(version))
        if changed.count() > whole_run_share * after.count():
            proposals.replace(last, version, proposals.written_by(last), full_proposals(spark, after, f"{root}/batches/{version}/whole"))
            return
        touched = _union([current_view(customers.read(v, parts)).join(changed, "pk", "left_semi") for v in (base, version)])
        run_dir = f"{root}/batches/{version}"
        fresh, replace = affected_proposals(spark, touched, after, changed, run_dir)
        replace = materialize(replace, f"{run_dir}/replace")
        stale = proposals.touched(last, replace)
        kept = proposals.read(last, stale).join(replace, "pk", "left_anti")
        proposals.replace(last, version, stale, kept.unionByName(fresh))

    apply_change_stream(
        spark, snapshot, source, f"{root}/customers", f"{root}/checkpoint", max_files_per_trigger, on_batch
    )
    return proposals.read()


def stream_backfill_on_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from idmend.plans import inputs

    return stream_proposals(
        spark,
        inputs.snapshot(spark, data_dir),
        f"{data_dir.rstrip('/')}/customer_changes*.parquet",
        lasting_dir(spark, "stream_backfill", inputs.table_path(data_dir, "customer_changes"), [inputs.table_path(data_dir, "customer_master")]),
    )
