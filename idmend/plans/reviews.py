"""The review log: which verdict stands, how rules and reviewers fare, and what is left to review.

Reviews are grouped by proposal, that is by ``(pk, proposed_national_id)`` compared exactly
and null-safely; a proposal reviewed several times takes the verdict of its latest review
(by ``reviewed_at``, ties by the larger ``review_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.functions import qualifies
from idmend.jobs import lasting_dir
from idmend.operators.sequence import prior_min
from idmend.plans import inputs
from idmend.plans.backfill import LABEL_BANK, LABEL_CERTIFICATE, LABEL_NAME, LABEL_REGISTRATION
from idmend.plans.backfill_queries import corrected_proposals
from idmend.session import new_run_dir
from idmend.sources.tables import exists, write_parquet

VERDICTS = ("accepted", "rejected", "deferred")
# The labels a review of each stage may carry.
STAGE_LABELS = {1: (LABEL_NAME,), 2: (LABEL_NAME,), 3: (LABEL_REGISTRATION, LABEL_CERTIFICATE), 4: (LABEL_BANK,)}

PROPOSAL = ["pk", "proposed_national_id"]


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """One row per proposal with the fields of its latest review and the review count."""
    order = F.struct("reviewed_at", "review_id")
    latest = F.max_by(F.struct("verdict", "how", "stage", "reviewer", "reviewed_at", "review_id"), order)
    return (
        reviews.groupBy(*PROPOSAL)
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("reviews"))
        .select(*PROPOSAL, "_l.verdict", "_l.how", "_l.stage", "_l.reviewer", "_l.reviewed_at", "_l.review_id", "reviews")
    )


def _same_proposal(left: DataFrame, right: DataFrame, left_id: str, right_id: str = "proposed_national_id"):
    return (left["pk"] == right["pk"]) & left[left_id].eqNullSafe(right[right_id])


def latest_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing verdict of every reviewed proposal."""
    return latest_verdicts(inputs.reviews(spark, data_dir)).drop("review_id")


def review_acceptance_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, decided and deferred proposals per rule label and stage, with the acceptance rate."""
    v = F.col("verdict")
    stats = latest_verdicts(inputs.reviews(spark, data_dir)).groupBy("how", "stage").agg(
        F.sum(F.when(v.isin("accepted", "rejected"), 1).otherwise(0)).cast("bigint").alias("decided"),
        F.sum(F.when(v == "accepted", 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(v == "deferred", 1).otherwise(0)).cast("bigint").alias("deferred"),
    )
    return stats.withColumn("rate", F.when(F.col("decided") > 0, F.col("accepted") / F.col("decided")).cast("double"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, verdict counts, reviews later overturned, first and last review time."""
    reviews = inputs.reviews(spark, data_dir)
    latest = latest_verdicts(reviews).select(*PROPOSAL, F.col("verdict").alias("standing"))
    r = reviews.alias("r")
    l = latest.alias("l")
    joined = r.join(l, (F.col("r.pk") == F.col("l.pk")) & F.col("r.proposed_national_id").eqNullSafe(F.col("l.proposed_national_id")))
    v = F.col("r.verdict")
    return joined.groupBy(F.col("r.reviewer").alias("reviewer")).agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.sum(F.when(v == name, 1).otherwise(0)).cast("bigint").alias(name) for name in VERDICTS],
        F.sum(F.when(v != F.col("l.standing"), 1).otherwise(0)).cast("bigint").alias("overturned"),
        F.min("r.reviewed_at").alias("first_at"),
        F.max("r.reviewed_at").alias("last_at"),
    )


def review_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposals whose reviews carry two or more different verdicts."""
    order = F.struct("reviewed_at", "review_id")
    return (
        inputs.reviews(spark, data_dir)
        .groupBy(*PROPOSAL)
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("verdict").alias("_verdicts"),
            F.min_by("verdict", order).alias("first_verdict"),
            F.max_by("verdict", order).alias("last_verdict"),
            F.count_distinct("reviewer").alias("reviewers"),
        )
        .filter(F.col("_verdicts") >= 2)
        .drop("_verdicts")
    )


def unreviewed_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected proposals that no review has seen: ``pipeline, pk, national_id, how, stage``."""
    proposals = corrected_proposals(spark, data_dir)
    seen = inputs.reviews(spark, data_dir).select(*PROPOSAL).distinct()
    return proposals.join(seen, _same_proposal(proposals, seen, "national_id"), "left_anti").select(
        "pipeline", "pk", "national_id", "how", "stage"
    )


def backfill_minus_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected proposals without those reviewers rejected, with their review state."""
    proposals = corrected_proposals(spark, data_dir)
    latest = latest_verdicts(inputs.reviews(spark, data_dir)).select(*PROPOSAL, "verdict")
    joined = proposals.join(latest, _same_proposal(proposals, latest, "national_id"), "left")
    state = F.coalesce(F.col("verdict"), F.lit("unreviewed"))
    return joined.filter(state != "rejected").select(
        "pipeline", proposals["pk"], "national_id", "stage", state.alias("review_state")
    )


def accepted_values(reviews: DataFrame) -> DataFrame:
    """Per pk, the accepted non-null value reviewed last: ``pk, accepted_id``."""
    latest = latest_verdicts(reviews).filter((F.col("verdict") == "accepted") & F.col("proposed_national_id").isNotNull())
    return latest.groupBy("pk").agg(
        F.max_by("proposed_national_id", F.struct("reviewed_at", "review_id")).alias("accepted_id")
    )


def apply_accepted(snapshot: DataFrame, reviews: DataFrame) -> DataFrame:
    """The snapshot with accepted IDs written into records whose ID is missing or short."""
    accepted = accepted_values(reviews)
    joined = snapshot.join(accepted, "pk", "left")
    apply = F.col("accepted_id").isNotNull() & ~qualifies("national_id")
    return joined.withColumn("applied", apply).withColumn(
        "national_id", F.when(apply, F.col("accepted_id")).otherwise(F.col("national_id"))
    ).drop("accepted_id")


def apply_accepted_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot with accepted IDs applied as a new table version: ``pk, national_id, applied``."""
    updated = apply_accepted(inputs.snapshot(spark, data_dir), inputs.reviews(spark, data_dir))
    path = f"{new_run_dir(spark, 'accepted_fills')}/snapshot"
    write_parquet(updated, path)
    return spark.read.parquet(path).select("pk", "national_id", "applied")


def review_problems(reviews: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each review with the reason it is invalid, or a null reason when it is valid."""
    label_ok = F.lit(False)
    for stage, labels in STAGE_LABELS.items():
        label_ok = label_ok | ((F.col("stage") == stage) & F.col("how").isin(*labels))
    known = snapshot.select("pk", F.lit(True).alias("_known"))
    checked = reviews.join(known, "pk", "left")
    reason = (
        F.when(~F.coalesce(F.col("verdict").isin(*VERDICTS), F.lit(False)), F.lit("bad_verdict"))
        .when(~F.coalesce(F.col("stage").between(1, 4), F.lit(False)), F.lit("bad_stage"))
        .when(~F.coalesce(label_ok, F.lit(False)), F.lit("label_mismatch"))
        .when(F.col("_known").isNull(), F.lit("unknown_pk"))
    )
    return checked.withColumn("reason", reason).drop("_known")


REVIEW_TABLE_COLUMNS = ["review_id", "pk", "proposed_national_id", "how", "stage", "verdict", "reviewer", "reviewed_at"]


def ingest_reviews(reviews: DataFrame, snapshot: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append the valid reviews not yet in the review table; write the invalid ones with a reason."""
    spark = reviews.sparkSession
    checked = review_problems(reviews, snapshot)
    write_parquet(checked.filter(F.col("reason").isNotNull()), quarantine_path)
    valid = checked.filter(F.col("reason").isNull()).select(*REVIEW_TABLE_COLUMNS).dropDuplicates(["review_id"])
    if exists(spark, table_path):
        present = spark.read.parquet(table_path).select("review_id")
        valid = valid.join(present, "review_id", "left_anti")
    valid.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def review_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new reviews of the log to the checked review table (comment dropped) and return the table."""
    run = lasting_dir(spark, "reviews", inputs.table_path(data_dir, "match_reviews"))
    return ingest_reviews(
        inputs.reviews(spark, data_dir), inputs.snapshot(spark, data_dir), f"{run}/reviews", f"{run}/quarantine"
    )


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How today's corrected proposals compare with decided reviews, per stage, verdict and outcome."""
    latest = latest_verdicts(inputs.reviews(spark, data_dir)).filter(F.col("verdict").isin("accepted", "rejected"))
    proposals = corrected_proposals(spark, data_dir).select("pk", F.col("national_id").alias("today"))
    joined = latest.join(proposals, "pk", "left")
    outcome = (
        F.when(F.col("today").isNull(), F.lit("none"))
        .when(F.col("today").eqNullSafe(F.col("proposed_national_id")), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.groupBy("stage", "verdict", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("groups"))


def reviews_against_repairs(reviews: DataFrame, states: DataFrame) -> DataFrame:
    """Reviews of records without a valid ID that the source system gave one afterwards.

    ``states`` has every state of every record: ``pk``, ``valid_from`` (null for the first known
    one), ``change_id`` and ``national_id``. Reviews and states are put in one order per record, a
    state before a review of the same moment. Two scans in that order, which share out records with
    very many states, find the state in force at each review and the next one with a valid ID.
    """
    asked = reviews.filter(F.col("proposed_national_id").isNotNull())
    columns = ["pk", "stage", "verdict", "reviewer", "proposed_national_id"]
    # The state known from the start precedes all others.
    moment = F.coalesce(F.unix_micros("valid_from"), F.lit(-(1 << 62)))
    events = (
        states.join(asked.select("pk").distinct(), "pk", "left_semi")
        .select("pk", moment.alias("moment"), F.lit(0).alias("is_review"), F.coalesce("change_id", F.lit(-1)).alias("id"), "national_id", "valid_from")
        .unionByName(
            asked.select(*columns, F.unix_micros("reviewed_at").alias("moment"), F.lit(1).alias("is_review"), F.col("review_id").alias("id")),
            allowMissingColumns=True,
        )
    )
    is_state, valid = F.col("is_review") == 0, qualifies("national_id")
    backward = F.struct((-F.col("moment")).alias("m"), (-F.col("is_review")).alias("r"), (-F.col("id")).alias("i"))
    latest = F.when(is_state, F.struct((-F.col("moment")).alias("m"), (-F.col("id")).alias("i"), valid.alias("valid")))
    repair = F.when(is_state & valid, F.struct("moment", "id", "national_id", "valid_from"))
    scanned = prior_min(events, "pk", F.struct("moment", "is_review", "id"), latest, "in_force")
    scanned = prior_min(scanned, "pk", backward, repair, "repair")
    return scanned.filter((F.col("is_review") == 1) & ~F.coalesce("in_force.valid", F.lit(False)) & F.col("repair").isNotNull()).select(
        F.col("id").alias("review_id"),
        *columns,
        F.col("repair.national_id").alias("source_national_id"),
        F.col("repair.valid_from").alias("repaired_at"),
        (F.col("repair.national_id") == F.col("proposed_national_id")).alias("matches"),
    )


def reviews_vs_later_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reviewers decided, against the ID that the source system itself entered later."""
    from idmend.plans.feed import record_states

    states = record_states(inputs.snapshot(spark, data_dir), inputs.changes(spark, data_dir))
    states = states.withColumn("national_id", F.when(F.col("op") != "D", F.col("national_id")))
    return reviews_against_repairs(inputs.reviews(spark, data_dir), states)
