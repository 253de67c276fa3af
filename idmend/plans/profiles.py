"""Profiles of the customer snapshot: what the backfill sees, skips and trips over.

These queries size the backfill (how many records lack a usable ID), show what the name
and key rules miss or link wrongly (letter variants, empty key parts, shared IDs) and
check the shape of stored identifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.functions import qualifies, usable
from idmend.functions.columns import WHITE_SPACE, fold_letters, fold_name_key
from idmend.operators.classify import classify, with_roles
from idmend.operators.lookups import per_key
from idmend.plans import inputs
from idmend.plans.backfill import PIPELINES
from idmend.schema import CUSTOMER_COLUMNS
from idmend.jobs import finish, start_or_resume
from idmend.session import new_run_dir
from idmend.sources.customers import ingest_snapshot


def customer_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checked snapshot (and its quarantine) in place of the previous one and return it."""
    source = inputs.table_path(data_dir, "customer_master")
    return replace_snapshot(inputs.customers_raw(spark, data_dir), [source])


def replace_snapshot(customers: DataFrame, sources: list[str]) -> DataFrame:
    """Check ``customers``, which come from the files at ``sources``, and make them the current snapshot."""
    spark = customers.sparkSession
    run_dir = start_or_resume(spark, "snapshot", sources)
    rows = ingest_snapshot(customers, f"{run_dir}/snapshot", f"{run_dir}/quarantine").rows
    finish(spark, run_dir)
    return rows


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the key check rejects: ``pk, name, national_id, reason``, written to a quarantine folder."""
    run = new_run_dir(spark, "snapshot")
    return ingest_snapshot(inputs.customers_raw(spark, data_dir), f"{run}/snapshot", f"{run}/quarantine").quarantine


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(inputs.snapshot(spark, data_dir))


def customer_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: ``pk, name_key, domestic, id_status``."""
    return classified(spark, data_dir).select("pk", "name_key", "domestic", "id_status")


def id_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per customer type, domestic flag and ID status."""
    return (
        classified(spark, data_dir)
        .groupBy("customer_type", "domestic", "id_status")
        .agg(F.count_distinct("pk").alias("rows"))
    )


def non_domestic_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records every job skips because the name fails the domestic test, with the reason."""
    key = F.col("name_key")
    reason = (
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(key == "", F.lit("empty_key"))
        .when(key.startswith("?"), F.lit("question_mark"))
        .otherwise(F.lit("latin_letter"))
    )
    return classified(spark, data_dir).filter(~F.col("domestic")).select("pk", "name", "customer_type", reason.alias("reason"))


def name_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 name keys with the most domestic records (ties by key)."""
    return (
        classified(spark, data_dir)
        .filter(F.col("domestic"))
        .groupBy("name_key")
        .agg(
            F.count_distinct("pk").alias("rows"),
            F.sum(F.when(F.col("id_status") != "valid", 1).otherwise(0)).cast("bigint").alias("missing_or_short"),
            F.count_distinct("customer_type").alias("types"),
        )
        .orderBy(F.col("rows").desc(), F.col("name_key").asc())
        .limit(20)
    )


def donor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys whose records carry two or more different valid IDs."""
    return (
        classified(spark, data_dir)
        .filter(F.col("domestic") & qualifies("national_id"))
        .groupBy("name_key")
        .agg(
            F.count_distinct("national_id").alias("distinct_ids"),
            F.count(F.lit(1)).alias("donors"),
            F.min_by("national_id", "pk").alias("first_id"),
        )
        .filter(F.col("distinct_ids") >= 2)
    )


def _rule_keys():
    for p in PIPELINES:
        yield p, 3, p.document_keys
        yield p, 4, p.bank_keys


def shared_key_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and bank keys held by two or more recipients and at least one donor."""
    cls = classified(spark, data_dir)
    parts = []
    for p, stage, (a, b) in _rule_keys():
        roles = with_roles(cls, p.customer_type).filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        shared = roles.groupBy(F.col(a).alias("part_a"), F.col(b).alias("part_b")).agg(
            F.sum(F.when(F.col("role") == "recipient", 1).otherwise(0)).cast("bigint").alias("recipients"),
            F.sum(F.when(F.col("role") == "donor", 1).otherwise(0)).cast("bigint").alias("donors"),
        )
        parts.append(
            shared.filter((F.col("recipients") >= 2) & (F.col("donors") >= 1)).select(
                F.lit(p.name).alias("pipeline"), F.lit(stage).alias("stage"), "part_a", "part_b", "recipients", "donors"
            )
        )
    return _union(parts)


def empty_key_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients linked to donors only through a key with an empty part, with the donor count."""
    cls = classified(spark, data_dir)
    parts = []
    for p, stage, (a, b) in _rule_keys():
        roles = with_roles(cls, p.customer_type).filter(
            F.col(a).isNotNull() & F.col(b).isNotNull() & ((F.col(a) == "") | (F.col(b) == ""))
        )
        donor_counts = per_key(roles.filter(F.col("role") == "donor"), [a, b], F.count(F.lit(1)).alias("donors"))
        recipients = roles.filter(F.col("role") == "recipient").select("pk", a, b)
        # All recipients with an empty part share very few keys, so the join splits hot keys.
        linked = recipients.join(donor_counts, [a, b], "inner")
        parts.append(linked.select(F.lit(p.name).alias("pipeline"), F.lit(stage).alias("stage"), "pk", "donors"))
    return _union(parts)


def name_variant_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded name keys (letter variants, spacing) that gather two or more exact keys."""
    return (
        classified(spark, data_dir)
        .filter(F.col("domestic"))
        .withColumn("folded_key", fold_name_key("name_key"))
        .groupBy("folded_key")
        .agg(F.count_distinct("name_key").alias("name_keys"), F.count_distinct("pk").alias("rows"))
        .filter(F.col("name_keys") >= 2)
    )


def _white_space_class() -> str:
    return "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITE_SPACE) + "]"


def id_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored national IDs by type, shape and length."""
    nid = F.col("national_id")
    fmt = (
        F.when(nid == "", F.lit("empty"))
        .when(nid.rlike(r"^[0-9]+\z"), F.lit("ascii_digits"))
        .when(nid.rlike(r"^\p{Nd}+\z"), F.lit("other_digits"))
        .when(nid.rlike(_white_space_class()), F.lit("has_space"))
        .otherwise(F.lit("other"))
    )
    return (
        inputs.snapshot(spark, data_dir)
        .filter(nid.isNotNull())
        .groupBy("customer_type", fmt.alias("format"), F.length(nid).alias("length"))
        .agg(F.count_distinct("pk").alias("rows"))
    )


def repeated_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered on two or more extract rows: ``pk, copies, distinct_rows``."""
    raw = inputs.customers_raw(spark, data_dir)
    record = F.struct(*[F.col(c) for c in CUSTOMER_COLUMNS[1:]])
    return (
        raw.groupBy("pk")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(record).alias("distinct_rows"))
        .filter(F.col("copies") >= 2)
    )


def fold_bank(value) -> F.Column:
    """A bank name with letter variants folded, a leading 'بانک ' dropped and outer space trimmed."""
    ws = _white_space_class()
    folded = fold_letters(value)
    without_word = F.regexp_replace(folded, "^بانک ", "")
    return F.regexp_replace(without_word, f"^{ws}+|{ws}+$", "")


def bank_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank names that differ as stored but fold to the same bank."""
    snap = inputs.snapshot(spark, data_dir)
    values = snap.select(F.explode(F.array("legal_bank", "natural_bank")).alias("bank")).filter(usable("bank"))
    return (
        values.withColumn("folded", fold_bank(F.col("bank")))
        .groupBy("folded")
        .agg(F.count_distinct("bank").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("variants") >= 2)
    )


def national_id_shared_by_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid national IDs carried under two or more name keys."""
    return (
        classified(spark, data_dir)
        .filter(F.col("domestic") & qualifies("national_id"))
        .groupBy("national_id")
        .agg(
            F.count_distinct("name_key").alias("name_keys"),
            F.count_distinct("pk").alias("rows"),
            F.count_distinct("customer_type").alias("types"),
        )
        .filter(F.col("name_keys") >= 2)
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


__all__ = [
    "bank_name_variants",
    "customer_classify",
    "customer_quarantine",
    "customer_snapshot_ingest",
    "donor_conflicts",
    "empty_key_links",
    "id_format_audit",
    "id_status_profile",
    "name_key_skew",
    "name_variant_collisions",
    "national_id_shared_by_names",
    "non_domestic_customers",
    "repeated_customer_rows",
    "shared_key_recipients",
]


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different domestic name keys whose trigram sets are at least 80% alike."""
    from idmend.operators.similarity import similar_pairs

    keys = classified(spark, data_dir).filter("domestic").select(F.col("name_key").alias("key"))
    return similar_pairs(keys, 0.8)
