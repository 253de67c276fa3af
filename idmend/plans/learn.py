"""A learned acceptance score for proposals, trained on past reviewer verdicts.

Features describe the evidence for a proposal in today's customer table: how many records
with the recipient's name key carry the proposed ID, how many different valid IDs that name
key holds, how many records anywhere carry the ID and under how many names, how many records
sharing a document or bank key with the recipient carry it, and the rule stage. Each feature
is a join of the proposals with a table pre-aggregated per key, so no record pairs are built.
A gradient-boosted tree model (Spark ML) learns the verdict from them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.functions import qualifies, usable
from idmend.jobs import current_run, finish, start_or_resume
from idmend.operators.classify import classify
from idmend.operators.lookups import per_key, sharing_keys
from idmend.plans import inputs
from idmend.plans.reviews import latest_verdicts
from idmend.session import new_run_dir
from idmend.sources.tables import materialize

FEATURES = [
    "stage",
    "proposed_valid",
    "name_carriers",
    "name_ids",
    "id_carriers",
    "id_names",
    "key_carriers",
    "recipient_has_id",
]

_PAIRS = (
    ("reg_place", "reg_no"),
    ("cert_place", "cert_no"),
    ("legal_account", "legal_bank"),
    ("natural_account", "natural_bank"),
)


def labelled_groups(reviews: DataFrame) -> DataFrame:
    """Latest accepted or rejected verdicts with a proposed ID: label 1 or 0."""
    latest = latest_verdicts(reviews).filter(
        F.col("verdict").isin("accepted", "rejected") & F.col("proposed_national_id").isNotNull()
    )
    return latest.select("pk", "proposed_national_id", "stage", (F.col("verdict") == "accepted").cast("int").alias("label"))


def features(proposals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Evidence features for proposals ``pk, proposed_national_id, stage, ...``.

    They are written once, since training reads them many times. Only records that share a key
    with a proposal are counted.
    """
    run = new_run_dir(snapshot.sparkSession, "features")
    cls, proposals = classify(snapshot), materialize(proposals, f"{run}/proposals")
    recipient = cls.select("pk", "name_key", F.col("national_id").alias("own_id"), *[c for p in _PAIRS for c in p])
    base = materialize(proposals.join(sharing_keys(recipient, ["pk"], proposals), "pk", "left"), f"{run}/recipients")

    valid = cls.filter(qualifies("national_id")).withColumn("proposed_national_id", F.col("national_id"))
    named, carrying = (sharing_keys(valid, [key], base) for key in ("name_key", "proposed_national_id"))
    count = F.count(F.lit(1))
    per_name_id = per_key(named, ["name_key", "proposed_national_id"], count.alias("name_carriers"))
    per_name = per_key(named, ["name_key"], F.count_distinct("national_id").alias("name_ids"))
    per_id = per_key(carrying, ["proposed_national_id"], count.alias("id_carriers"), F.count_distinct("name_key").alias("id_names"))
    out = base.join(per_name_id, ["name_key", "proposed_national_id"], "left")
    out = out.join(per_name, ["name_key"], "left")
    out = out.join(per_id, ["proposed_national_id"], "left")
    key_counts = []
    for i, (a, b) in enumerate(_PAIRS):
        keys = [a, b, "proposed_national_id"]
        out = out.join(per_key(carrying.filter(usable(a) & usable(b)), keys, count.alias(f"_k{i}")), keys, "left")
        key_counts.append(F.coalesce(F.col(f"_k{i}"), F.lit(0)))
    key_total = key_counts[0]
    for k in key_counts[1:]:
        key_total = key_total + k
    found = out.select(
        *proposals.columns,
        F.col("stage").cast("double").alias("f_stage"),
        qualifies("proposed_national_id").cast("double").alias("proposed_valid"),
        F.coalesce("name_carriers", F.lit(0)).cast("double").alias("name_carriers"),
        F.coalesce("name_ids", F.lit(0)).cast("double").alias("name_ids"),
        F.coalesce("id_carriers", F.lit(0)).cast("double").alias("id_carriers"),
        F.coalesce("id_names", F.lit(0)).cast("double").alias("id_names"),
        key_total.cast("double").alias("key_carriers"),
        qualifies("own_id").cast("double").alias("recipient_has_id"),
    ).withColumnRenamed("f_stage", "stage_feature")
    return materialize(found, f"{run}/features")


_INPUTS = ["stage_feature" if f == "stage" else f for f in FEATURES]


def train(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=_INPUTS, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed)
    return MLPipeline(stages=[assembler, gbt]).fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("score", vector_to_array("probability")[1])


def auc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(scored)


def saved_model(spark: SparkSession) -> PipelineModel:
    """The acceptance model that the last finished training run saved."""
    run_dir = current_run(spark, "acceptance_model")
    if run_dir is None:
        raise FileNotFoundError("no acceptance model has been trained yet")
    return PipelineModel.load(f"{run_dir}/model")


def review_acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on groups whose pk is not divisible by 5, save the model, score the others."""
    snap = inputs.snapshot(spark, data_dir)
    rows = features(labelled_groups(inputs.reviews(spark, data_dir)), snap)
    model = train(rows.filter(F.col("pk") % 5 != 0))
    run_dir = start_or_resume(spark, "acceptance_model", [inputs.table_path(data_dir, t) for t in ("match_reviews", "customer_master")])
    model.write().overwrite().save(f"{run_dir}/model")
    finish(spark, run_dir)
    test = score(model, rows.filter(F.col("pk") % 5 == 0))
    return test.select("pk", "proposed_national_id", "stage", "label", F.col("score").cast("double").alias("score"))


def proposal_priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score today's unreviewed corrected proposals with a model trained on all verdicts."""
    from idmend.plans.backfill_queries import corrected_proposals

    snap = inputs.snapshot(spark, data_dir)
    reviews = inputs.reviews(spark, data_dir)
    path = f"{new_run_dir(spark, 'acceptance_model')}/model"
    train(features(labelled_groups(reviews), snap)).write().overwrite().save(path)
    model = PipelineModel.load(path)
    proposals = corrected_proposals(spark, data_dir, snap)
    seen = reviews.select("pk", F.col("proposed_national_id").alias("_seen")).distinct()
    todo = proposals.join(
        seen, (proposals["pk"] == seen["pk"]) & proposals["national_id"].eqNullSafe(seen["_seen"]), "left_anti"
    ).select("pk", "national_id", "stage", F.col("pipeline").alias("job"))
    rows = features(todo.withColumnRenamed("national_id", "proposed_national_id"), snap)
    scored = score(model, rows)
    out = scored.select(
        "pk", F.col("proposed_national_id").alias("national_id"), "stage", "job", F.col("score").cast("double").alias("score")
    )
    queue = f"{new_run_dir(spark, 'priority_queue')}/queue"
    out.write.mode("overwrite").parquet(queue)
    return spark.read.parquet(queue)
