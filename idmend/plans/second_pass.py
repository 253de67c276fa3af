"""What else can be found for recipients once the corrected jobs have run, and how far it agrees with them."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idmend.functions import qualifies, usable
from idmend.functions.columns import WHITE_SPACE, fold_letters, fold_name_key
from idmend.jobs import replace_output
from idmend.operators.cascade import run_cascade
from idmend.operators.classify import classify, donors, recipients
from idmend.operators.lookups import per_key
from idmend.operators.rules import PARTS_NON_EMPTY
from idmend.plans import inputs
from idmend.plans.backfill import PIPELINES, STRICT, BackfillRun, Pipeline, run_backfill, strict_rules
from idmend.plans.clusters import cluster_backfill
from idmend.plans.profiles import fold_bank
from idmend.session import new_run_dir
from idmend.sources.tables import materialize, read_or_build

log = logging.getLogger(__name__)


def _corrected_runs(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[DataFrame, list[BackfillRun]]:
    """The classified snapshot and both corrected jobs over it, written to ``run_dir``."""
    rows = read_or_build(spark, f"{run_dir}/customers", lambda: classify(inputs.snapshot(spark, data_dir)))
    snapshot = rows.drop("name_key", "domestic", "id_status")
    return rows, [run_backfill(spark, snapshot, p, STRICT, run_dir=f"{run_dir}/{p.name}", report=False) for p in PIPELINES]


def _both(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def fold_keys(rows: DataFrame, pipeline: Pipeline) -> DataFrame:
    """``rows`` with the match keys of ``pipeline`` reduced to what spelling variants share."""
    place, number = pipeline.document_keys
    account, bank = pipeline.bank_keys

    def trimmed(value: Column) -> Column:
        return F.btrim(value, F.lit(WHITE_SPACE))

    return rows.withColumns(
        {
            "name_key": fold_name_key("name_key"),
            place: trimmed(fold_letters(place)),
            number: trimmed(fold_letters(number)),
            account: trimmed(F.replace(fold_letters(account), F.lit("-"), F.lit(""))),
            bank: fold_bank(F.col(bank)),
        }
    )


def folded_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs for recipients that both corrected jobs leave open, by the same rules on folded keys."""

    def build(run_dir: str) -> DataFrame:
        rows, runs = _corrected_runs(spark, data_dir, run_dir)
        found = []
        for run in runs:
            p = run.pipeline
            rules = [replace(rule, key_parts=PARTS_NON_EMPTY) for rule in strict_rules(p)]
            unfilled = fold_keys(run.cascade.unresolved(), p)
            cascade = run_cascade(spark, unfilled, fold_keys(donors(rows, p.customer_type), p), rules, f"{run_dir}/{p.name}_folded")
            log.warning("%s backfill with folded keys: %d recipients unresolved", p.name, cascade.unresolved().count())
            found.append(cascade.filled().drop("donor_pk").withColumn("job", F.lit(p.name)))
        return _both(found)

    return replace_output(spark, "folded_key_backfill", [inputs.table_path(data_dir, "customer_master")], build)


def remnants(national_id: str) -> Column:
    """All short forms of a valid ID: its first one to nine characters, and what is left without leading zeros."""
    zeros = F.length(national_id) - F.length(F.ltrim(F.col(national_id), F.lit("0")))
    starts = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda n: F.substring(F.col(national_id), F.lit(1), n))
    stripped = F.transform(F.sequence(F.lit(0), zeros), lambda n: F.substring(F.col(national_id), n + 1, F.length(national_id)))
    return F.array_union(starts, F.filter(stripped, lambda s: F.length(s).between(1, 9)))


def _links(pipeline: Pipeline, size: int) -> list[Column]:
    """Each choice of ``size`` of the three match keys as one value, null where a part is null or empty."""
    choices = combinations([("name_key",), pipeline.document_keys, pipeline.bank_keys], size)
    columns = [[c for key in choice for c in key] for choice in choices]
    return [
        F.when(reduce(Column.__and__, map(usable, cs)), F.struct(F.lit(f"{size}.{i}").alias("kind"), F.array(*cs).alias("parts")))
        for i, cs in enumerate(columns)
    ]


def short_forms(keyed: DataFrame, lenders: DataFrame, pipeline: Pipeline) -> DataFrame:
    """``national_id, link, short_id`` for every short form of the IDs whose ``link`` is one of ``keyed``."""
    asked = per_key(keyed, ["link"], F.count("*").alias("asked"))
    linked = lenders.select("national_id", F.explode(F.array_compact(F.array(*_links(pipeline, 1)))).alias("link"))
    return linked.join(asked, "link", "left_semi").distinct().withColumn("short_id", F.explode(remnants("national_id")))


def complete_short_ids(short: DataFrame, lenders: DataFrame, pipeline: Pipeline) -> DataFrame:
    """``pk, short_id, national_id, donors``: the one ID among linked donors that each short ID is left of.

    Donors that share a key with a short ID are first reduced to the smallest and largest ID per key and
    short form, which tells whether there is exactly one, so a name that most records share never pairs them. Donors linked by
    several keys are counted once: those that share two keys are taken off, those that share three added.
    """
    keyed = short.withColumn("link", F.explode(F.array_compact(F.array(*_links(pipeline, 1)))))
    ends = per_key(short_forms(keyed, lenders, pipeline), ["link", "short_id"], F.min("national_id").alias("least"), F.max("national_id").alias("most"))
    matched = keyed.select("pk", "short_id", "link").join(ends, ["link", "short_id"])
    single = matched.groupBy("pk").agg(F.min("least").alias("national_id"), F.max("most").alias("most")).filter("national_id = most").drop("most")
    single = materialize(single, f"{new_run_dir(short.sparkSession, 'short-ids')}/completed")
    lenders = lenders.join(single.select("national_id"), "national_id", "left_semi")

    signed = F.array_compact(
        F.array(*[F.when(link.isNotNull(), F.struct(link.alias("link"), F.lit(1 if size != 2 else -1).alias("sign"))) for size in (1, 2, 3) for link in _links(pipeline, size)])
    )
    carried = per_key(lenders.select("national_id", F.explode(signed).alias("s")).select("national_id", "s.link"), ["national_id", "link"], F.count("*").alias("n"))
    asked = short.join(single, "pk").select("pk", "short_id", "national_id", F.explode(signed).alias("s")).select("*", "s.link", "s.sign")
    counted = asked.join(carried, ["national_id", "link"])
    return counted.groupBy("pk", "short_id", "national_id").agg(F.sum(F.col("sign") * F.col("n")).alias("donors"))


def short_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut or zero-stripped IDs completed from linked donors, beside what the corrected job proposes."""

    def build(run_dir: str) -> DataFrame:
        rows, runs = _corrected_runs(spark, data_dir, run_dir)
        found = []
        for run in runs:
            p = run.pipeline
            short = recipients(rows, p.customer_type).filter(usable("national_id")).withColumnRenamed("national_id", "short_id")
            lenders = donors(rows, p.customer_type).filter(qualifies("national_id"))
            proposed = run.filled().select("pk", F.col("national_id").alias("cascade_national_id"))
            completed = complete_short_ids(short, lenders, p).join(proposed, "pk", "left")
            found.append(completed.select("pk", F.lit(p.name).alias("job"), "short_id", "national_id", "donors", "cascade_national_id"))
        return _both(found)

    return replace_output(spark, "short_id_backfill", [inputs.table_path(data_dir, "customer_master")], build)


def cluster_backfill_strict_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient, the ID its cluster proposes beside the one of the corrected job."""

    def build(run_dir: str) -> DataFrame:
        rows, runs = _corrected_runs(spark, data_dir, run_dir)
        asked = _both([recipients(rows, r.pipeline.customer_type).select("pk", F.lit(r.pipeline.name).alias("job")) for r in runs])
        by_cluster = cluster_backfill(spark, data_dir, rows.drop("name_key", "domestic", "id_status")).select("pk", F.col("national_id").alias("cluster_national_id"), "support")
        by_rule = _both([r.filled() for r in runs]).select("pk", F.col("national_id").alias("cascade_national_id"), "stage")
        outcome = (
            F.when(F.col("support").isNull() & F.col("stage").isNull(), "none")
            .when(F.col("support").isNull(), "cascade_only")
            .when(F.col("stage").isNull(), "cluster_only")
            .when(F.col("cluster_national_id") == F.col("cascade_national_id"), "same")
            .otherwise("different")
        )
        return asked.join(by_cluster, "pk", "left").join(by_rule, "pk", "left").select(
            "pk", "job", "cluster_national_id", "support", "cascade_national_id", "stage", outcome.alias("outcome")
        )

    return replace_output(spark, "cluster_backfill_strict_compare", [inputs.table_path(data_dir, "customer_master")], build)
