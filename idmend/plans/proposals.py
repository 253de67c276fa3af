"""Working with proposals: where they came from, how the modes and rules differ, and where
they go (export, upsert, audit sample, repeated rounds, custom rule sets)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from idmend.functions import MIN_ID_LENGTH
from idmend.jobs import finish, start_or_resume
from idmend.operators.classify import classify, with_roles
from idmend.operators.lookups import per_key, sharing_keys
from idmend.operators.rules import Rule, apply_rule
from idmend.plans import inputs
from idmend.plans.backfill import (
    COMPAT,
    LABEL_BANK,
    LABEL_CERTIFICATE,
    LABEL_NAME,
    NATURAL,
    PIPELINES,
    STRICT,
    Pipeline,
    run_backfill,
    strict_rules,
)
from idmend.plans.backfill_queries import corrected_proposals
from idmend.session import new_run_dir
from idmend.sources.tables import materialize


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def proposal_donor_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected proposal with the donor record its value was copied from."""
    snap = inputs.snapshot(spark, data_dir)
    donor_types = per_key(snap.withColumnRenamed("pk", "donor_pk"), ["donor_pk"], F.max("customer_type").alias("donor_type"))
    parts = []
    for p in PIPELINES:
        filled = run_backfill(spark, snap, p, STRICT).filled_with_donors()
        # One donor can lend to very many recipients (a common name), so hot donors are split.
        typed = filled.join(donor_types, ["donor_pk"], "left")
        cross = F.col("donor_type").isNull() | (F.col("donor_type") != F.lit(p.customer_type))
        parts.append(
            typed.select("pk", F.lit(p.name).alias("job"), "stage", "national_id", "donor_pk", "donor_type", cross.alias("cross_type"))
        )
    return _union(parts)


def backfill_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients whose (stage, value) differs between the reference and the corrected mode."""
    snap = inputs.snapshot(spark, data_dir)
    parts = []
    for p in PIPELINES:
        input_path = f"{new_run_dir(spark, f'{p.name}_input')}/input"
        # A recipient's reference-mode rows are identical (stage 2 repeats), so any one stands.
        compat = (
            run_backfill(spark, snap, p, COMPAT, input_path=input_path)
            .filled()
            .groupBy("pk")
            .agg(F.min(F.struct("stage", "national_id")).alias("c"))
            .select("pk", F.col("c.stage").alias("compat_stage"), F.col("c.national_id").alias("compat_id"))
        )
        strict = run_backfill(spark, snap, p, STRICT, input_path=input_path).filled().select(
            "pk", F.col("stage").alias("strict_stage"), F.col("national_id").alias("strict_id")
        )
        joined = compat.join(strict, "pk", "full_outer")
        same = F.col("compat_stage").eqNullSafe(F.col("strict_stage")) & F.col("compat_id").eqNullSafe(F.col("strict_id"))
        parts.append(
            joined.filter(~same).select(F.lit(p.name).alias("pipeline"), "pk", "compat_stage", "compat_id", "strict_stage", "strict_id")
        )
    return _union(parts)


def candidates(snapshot: DataFrame, pipeline: Pipeline) -> DataFrame:
    """What each corrected rule alone proposes for every recipient: ``stage, pk, national_id``."""
    roles = with_roles(classify(snapshot), pipeline.customer_type)
    recipients = roles.filter(F.col("role") == "recipient").drop("role")
    donors = roles.filter(F.col("role") == "donor").drop("role", "short")
    parts = [
        apply_rule(rule, recipients, donors).filter(F.col("hit")).select(
            F.lit(rule.stage).alias("stage"), "pk", F.col("fill").alias("national_id")
        )
        for rule in strict_rules(pipeline)
    ]
    return _union(parts)


def rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = inputs.snapshot(spark, data_dir)
    return _union([candidates(snap, p).select(F.lit(p.name).alias("pipeline"), "stage", "pk", "national_id") for p in PIPELINES])


def rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients for which corrected rules, each run alone, propose different IDs."""
    return (
        rule_candidates(spark, data_dir)
        .groupBy("pipeline", "pk")
        .agg(
            F.count_distinct("national_id").alias("distinct_ids"),
            F.array_sort(F.collect_list("stage")).alias("stages"),
            F.min_by("national_id", "stage").alias("cascade_id"),
        )
        .filter(F.col("distinct_ids") >= 2)
    )


# Delimited text that keeps every value: nulls as \N, empty strings as "", spaces and line
# breaks kept. A text value equal to the null marker itself cannot be told from a null; the
# export checks its files and fails on such a value rather than changing it.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}

EXPORT_SCHEMA = StructType(
    [
        StructField("pipeline", StringType()),
        StructField("pk", LongType()),
        StructField("national_id", StringType()),
        StructField("how", StringType()),
        StructField("stage", IntegerType()),
    ]
)


def export_csv(df: DataFrame, path: str, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Write ``df`` as CSV (replacing the previous export), read it back and check it.

    Raises when the files read back with ``schema`` differ from the rows written.
    """
    spark = df.sparkSession
    written = materialize(df.select(*schema.fieldNames()), f"{path}_rows")
    written.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    back = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    diff = written.exceptAll(back).limit(1).count() + back.exceptAll(written).limit(1).count()
    if diff:
        raise ValueError(f"CSV export at {path} does not read back as written")
    return back


def export_filled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected proposals of both jobs as delimited text, read back and verified."""
    run_dir = start_or_resume(spark, "filled_csv", [inputs.table_path(data_dir, "customer_master")])
    exported = export_csv(corrected_proposals(spark, data_dir), f"{run_dir}/filled_csv")
    finish(spark, run_dir)
    return exported


def apply_proposals(snapshot: DataFrame, proposals: DataFrame) -> DataFrame:
    """The snapshot with each proposal's national_id written into its pk."""
    fills = proposals.select("pk", F.col("national_id").alias("_fill"), F.lit(True).alias("backfilled"))
    joined = snapshot.join(fills, "pk", "left")
    filled = F.coalesce(F.col("backfilled"), F.lit(False))
    return (
        joined.withColumn("national_id", F.when(filled, F.col("_fill")).otherwise(F.col("national_id")))
        .withColumn("backfilled", filled)
        .drop("_fill")
    )


def apply_backfill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrected proposals into the snapshot as a new version; the old one stays."""
    root = f"{new_run_dir(spark, 'snapshot_versions')}"
    before = materialize(inputs.snapshot(spark, data_dir), f"{root}/v=1")
    after = materialize(apply_proposals(before, corrected_proposals(spark, data_dir, before)), f"{root}/v=2")
    return after.select("pk", "name", "customer_type", "national_id", "backfilled")


AUDIT_SAMPLE_SIZE = 50
AUDIT_SEED = 20240101


def audit_sample(proposals: DataFrame, size: int = AUDIT_SAMPLE_SIZE, seed: int = AUDIT_SEED) -> DataFrame:
    """Exactly min(size, n) proposals per (job, stage), each equally likely, fixed by ``seed``.

    Every proposal gets a pseudo-random rank from a hash of the seed and its pk; the lowest
    ranks win. Spark limits each group to ``size`` rows on the map side before the shuffle,
    so a large stage costs no more than a small one.
    """
    key = F.xxhash64(F.lit(seed), F.col("pk"))
    w = Window.partitionBy("job", "stage").orderBy(key, F.col("pk"))
    return proposals.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= size).drop("_n")


def audit_sample_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    proposals = corrected_proposals(spark, data_dir).withColumnRenamed("pipeline", "job")
    return audit_sample(proposals).select("pk", "job", "stage", "national_id", "how")


# A custom rule set, as a user would supply it: bank details first, then the name rules.
BANK_FIRST_RULES = json.dumps(
    [
        {"stage": 1, "label": LABEL_BANK, "keys": ["legal_account", "legal_bank"], "value": "national_id",
         "value_condition": "qualifies", "grain": "recipient", "key_parts": "non_empty"},
        {"stage": 2, "label": "shomare & mahale sabt", "keys": ["reg_place", "reg_no"], "value": "national_id",
         "value_condition": "qualifies", "grain": "recipient", "key_parts": "non_empty"},
        {"stage": 3, "label": LABEL_NAME, "keys": ["name_key"], "value": "national_id",
         "value_condition": "qualifies", "grain": "recipient"},
    ]
)


def run_custom_cascade(
    spark: SparkSession, snapshot: DataFrame, rules_json: str, customer_type: int, target: str = "national_id"
) -> DataFrame:
    """Run a cascade whose rules are given as JSON data over the recipients of one type."""
    rules = tuple(Rule.from_dict(d) for d in json.loads(rules_json))
    custom = Pipeline("custom", customer_type, ("reg_place", "reg_no"), "", ("legal_account", "legal_bank"))
    return run_backfill(spark, snapshot, custom, STRICT, target=target, rules=rules).filled()


def custom_rule_cascade(spark: SparkSession, data_dir: str, rules_json: str = BANK_FIRST_RULES, customer_type: int = 1) -> DataFrame:
    """A user-defined cascade (by default: company recipients, bank and registration first)."""
    return run_custom_cascade(spark, inputs.snapshot(spark, data_dir), rules_json, customer_type)


def personal_code_rules(min_length: int = MIN_ID_LENGTH) -> tuple[Rule, ...]:
    """Rules aimed at the personal code: the same name, certificate and bank evidence."""
    return (
        Rule(1, LABEL_NAME, ("name_key",), "personal_code", "qualifies", "recipient", min_length=min_length),
        Rule(2, LABEL_CERTIFICATE, NATURAL.document_keys, "personal_code", "qualifies", "recipient",
             key_parts="non_empty", min_length=min_length),
        Rule(3, LABEL_BANK, NATURAL.bank_keys, "personal_code", "qualifies", "recipient",
             key_parts="non_empty", min_length=min_length),
    )


def natural_personal_code_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records whose personal code is missing or short, filled from their matches."""
    return run_backfill(
        spark, inputs.snapshot(spark, data_dir), NATURAL, STRICT, target="personal_code", rules=personal_code_rules()
    ).filled()


def fill_to_fixpoint(snapshot: DataFrame) -> DataFrame:
    """Repeat both corrected jobs, filled records donating in the next round, until none fills.

    Every round but the last fills a recipient, so the rounds end. From the second on, only the
    recipients still open meet only the records just filled: all other donors have failed them.
    Each round's table is written before the next round reads it.
    """
    spark = snapshot.sparkSession
    root = new_run_dir(spark, "fixpoint")
    table, found = materialize(snapshot, f"{root}/round=0"), []
    while True:
        n = len(found) + 1
        runs = [run_backfill(spark, table, p, STRICT, run_dir=f"{root}/runs/{n}/{p.name}", report=False) for p in PIPELINES]
        filled = _union([r.filled().withColumn("job", F.lit(r.pipeline.name)) for r in runs]).withColumn("round", F.lit(n))
        found.append(materialize(filled, f"{root}/filled/round={n}"))
        if found[-1].isEmpty():
            return _union(found).select("pk", "national_id", "how", "stage", "job", "round")
        donors = apply_proposals(sharing_keys(table, ["pk"], found[-1]), found[-1]).filter("backfilled").drop("backfilled")
        unresolved = _union([r.unresolved().select("pk") for r in runs])
        still_open = sharing_keys(table, ["pk"], unresolved).join(unresolved, "pk", "left_semi")
        table = materialize(donors.unionByName(still_open), f"{root}/round={n}")


def backfill_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals of both corrected jobs, repeated until a round fills nothing."""
    return fill_to_fixpoint(inputs.snapshot(spark, data_dir))
