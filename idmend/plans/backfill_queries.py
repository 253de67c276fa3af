"""Queries over the backfill jobs: proposals, stages, recipients, donors and their counts.

Each function takes the session and the folder holding the customer tables and returns a
DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.functions import qualifies
from idmend.jobs import finish, start_or_resume
from idmend.operators.classify import classify, with_roles
from idmend.operators.ranking import global_row_number
from idmend.plans import inputs
from idmend.plans.backfill import COMPAT, LEGAL, MODES, NATURAL, PIPELINES, STRICT, BackfillRun, Pipeline, run_backfill
from idmend.session import new_run_dir


def backfill(spark: SparkSession, data_dir: str, pipeline: Pipeline, mode: str) -> BackfillRun:
    return run_backfill(spark, inputs.snapshot(spark, data_dir), pipeline, mode)


def run_job(spark: SparkSession, data_dir: str, pipeline: Pipeline, mode: str) -> DataFrame:
    """The scheduled form of ``backfill``: it resumes a stopped run and replaces the last output."""
    run_dir = start_or_resume(spark, f"{pipeline.name}_{mode}", [inputs.table_path(data_dir, "customer_master")])
    filled = run_backfill(spark, inputs.snapshot(spark, data_dir), pipeline, mode, run_dir=run_dir).filled()
    finish(spark, run_dir)
    return filled


def legal_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company job, reference mode: ``pk, national_id, how, stage``."""
    return run_job(spark, data_dir, LEGAL, COMPAT)


def natural_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person job, reference mode."""
    return run_job(spark, data_dir, NATURAL, COMPAT)


def legal_backfill_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company job, corrected mode: one qualifying ID per filled recipient."""
    return run_job(spark, data_dir, LEGAL, STRICT)


def natural_backfill_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person job, corrected mode."""
    return run_job(spark, data_dir, NATURAL, STRICT)


def legal_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company recipients the reference-mode cascade left unresolved: ``pk, national_id, reason``."""
    return backfill(spark, data_dir, LEGAL, COMPAT).unresolved()


def natural_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person recipients the reference-mode cascade left unresolved."""
    return backfill(spark, data_dir, NATURAL, COMPAT).unresolved()


def _stage(pipeline: Pipeline, stage: int):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        run = backfill(spark, data_dir, pipeline, COMPAT)
        return run.filled().filter(F.col("stage") == stage).select("pk", "national_id", "how")

    query.__name__ = f"{pipeline.name}_stage_{stage}"
    query.__doc__ = f"Stage {stage} proposals of the {pipeline.name} job in reference mode: ``pk, national_id, how``."
    return query


legal_match_name_id = _stage(LEGAL, 1)
legal_match_name_code = _stage(LEGAL, 2)
legal_match_registration = _stage(LEGAL, 3)
legal_match_bank = _stage(LEGAL, 4)
natural_match_name_id = _stage(NATURAL, 1)
natural_match_name_code = _stage(NATURAL, 2)
natural_match_certificate = _stage(NATURAL, 3)
natural_match_bank = _stage(NATURAL, 4)


def all_runs(spark: SparkSession, data_dir: str, modes=MODES) -> dict[tuple[str, str], BackfillRun]:
    """Run both jobs in the given modes over one snapshot.

    The modes of a job share its classified input, which the first one writes. The jobs are
    independent, so each is submitted from a thread of its own and their Spark jobs share the
    cluster instead of queueing behind each other.
    """
    snap = inputs.snapshot(spark, data_dir)

    def run(pipeline: Pipeline) -> dict[tuple[str, str], BackfillRun]:
        input_path = f"{new_run_dir(spark, f'{pipeline.name}_input')}/input"
        return {(pipeline.name, m): run_backfill(spark, snap, pipeline, m, input_path=input_path) for m in modes}

    with ThreadPoolExecutor(max_workers=len(PIPELINES)) as pool:
        return {key: done for runs in pool.map(run, PIPELINES) for key, done in runs.items()}


def _combos(spark: SparkSession, with_stage: bool = False) -> DataFrame:
    rows = [(p.name, m) for p in PIPELINES for m in MODES]
    if with_stage:
        return spark.createDataFrame([(p, m, s) for p, m in rows for s in (1, 2, 3, 4)], "pipeline string, mode string, stage int")
    return spark.createDataFrame(rows, "pipeline string, mode string")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tagged_proposals(runs: dict[tuple[str, str], BackfillRun]) -> DataFrame:
    """All proposals of the given runs with ``pipeline`` and ``mode`` columns."""
    return _union(
        [run.filled().select(F.lit(p).alias("pipeline"), F.lit(m).alias("mode"), "*") for (p, m), run in runs.items()]
    )


def backfill_unresolved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved recipients per job and mode: ``pipeline, mode, unresolved``."""
    runs = all_runs(spark, data_dir)
    left = _union(
        [run.unresolved().select(F.lit(p).alias("pipeline"), F.lit(m).alias("mode"), "pk") for (p, m), run in runs.items()]
    )
    counts = left.groupBy("pipeline", "mode").agg(F.count_distinct("pk").alias("unresolved"))
    return (
        _combos(spark)
        .join(counts, ["pipeline", "mode"], "left")
        .select("pipeline", "mode", F.coalesce("unresolved", F.lit(0)).cast("bigint").alias("unresolved"))
    )


def backfill_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposal rows, distinct pks and null or empty fills per job, mode and stage."""
    proposals = tagged_proposals(all_runs(spark, data_dir))
    empty = F.col("national_id").isNull() | (F.col("national_id") == "")
    stats = proposals.groupBy("pipeline", "mode", "stage").agg(
        F.count(F.lit(1)).alias("filled_rows"),
        F.count_distinct("pk").alias("distinct_pks"),
        F.sum(F.when(empty, 1).otherwise(0)).alias("null_fills"),
    )
    return _combos(spark, with_stage=True).join(stats, ["pipeline", "mode", "stage"], "left").select(
        "pipeline",
        "mode",
        "stage",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("filled_rows", "distinct_pks", "null_fills")],
    )


def fill_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recipients each job and mode fills with a qualifying ID."""
    runs = all_runs(spark, data_dir)
    recipients = _union(
        [run.recipients().select(F.lit(p).alias("pipeline"), F.lit(m).alias("mode"), "pk") for (p, m), run in runs.items()]
    ).groupBy("pipeline", "mode").agg(F.count_distinct("pk").alias("recipients"))
    filled = (
        tagged_proposals(runs)
        .filter(qualifies("national_id"))
        .groupBy("pipeline", "mode")
        .agg(F.count_distinct("pk").alias("filled"))
    )
    out = _combos(spark).join(recipients, ["pipeline", "mode"], "left").join(filled, ["pipeline", "mode"], "left")
    rec = F.coalesce("recipients", F.lit(0)).cast("bigint")
    fil = F.coalesce("filled", F.lit(0)).cast("bigint")
    return out.select(
        "pipeline",
        "mode",
        rec.alias("recipients"),
        fil.alias("filled"),
        F.when(rec > 0, fil / rec).cast("double").alias("rate"),
    )


def _roles(spark: SparkSession, data_dir: str, pipeline: Pipeline) -> DataFrame:
    return with_roles(classify(inputs.snapshot(spark, data_dir)), pipeline.customer_type)


def recipients_ranked(spark: SparkSession, data_dir: str, pipeline: Pipeline) -> DataFrame:
    """Recipients in the order the cascade serves them: ``pk, national_id, reason, rank``."""
    rec = _roles(spark, data_dir, pipeline).filter(F.col("role") == "recipient").select(
        "pk",
        "national_id",
        F.when(F.col("short"), F.lit("short")).otherwise(F.lit("missing")).alias("reason"),
        "short",
    )
    return global_row_number(rec, [F.col("short"), F.col("pk")]).drop("short")


def legal_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipients_ranked(spark, data_dir, LEGAL)


def natural_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipients_ranked(spark, data_dir, NATURAL)


def legal_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that may lend values to company recipients: ``pk, name_key``."""
    return _roles(spark, data_dir, LEGAL).filter(F.col("role") == "donor").select("pk", "name_key")


def natural_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that may lend values to person recipients: ``pk, name_key``."""
    return _roles(spark, data_dir, NATURAL).filter(F.col("role") == "donor").select("pk", "name_key")


def corrected_proposals(spark: SparkSession, data_dir: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Proposals of both corrected jobs with a ``pipeline`` column (a pk is in at most one)."""
    snap = snapshot if snapshot is not None else inputs.snapshot(spark, data_dir)
    parts = [
        run_backfill(spark, snap, p, STRICT).filled().select(F.lit(p.name).alias("pipeline"), "*") for p in PIPELINES
    ]
    return parts[0].unionByName(parts[1])
