"""Entity clusters: records linked transitively through shared identifiers and keys.

Two records link when they share a qualifying national ID, a qualifying personal code, or
one of the four document and bank key pairs with both parts non-null and non-empty. Names
never link. Clusters are the connected components of these links, named by their smallest pk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idmend.functions import qualifies, usable
from idmend.operators.classify import classify
from idmend.operators.components import connected_components
from idmend.operators.lookups import per_key, sharing_keys
from idmend.plans import inputs
from idmend.session import new_run_dir
from idmend.sources.tables import materialize

# The key pairs that link records, with a tag that keeps their values apart.
LINK_PAIRS = (
    ("reg", "reg_place", "reg_no"),
    ("cert", "cert_place", "cert_no"),
    ("lbank", "legal_account", "legal_bank"),
    ("nbank", "natural_account", "natural_bank"),
)


def link_edges(snapshot: DataFrame) -> DataFrame:
    """Record - key value edges; a key value is its kind and one or two column values."""

    def key(kind: str, first: str, second: Column):
        return F.struct(F.lit(kind).alias("kind"), F.col(first).alias("first"), second.alias("second"))

    keys = [
        F.when(qualifies("national_id"), key("nid", "national_id", F.lit(""))),
        F.when(qualifies("personal_code"), key("code", "personal_code", F.lit(""))),
    ]
    for tag, a, b in LINK_PAIRS:
        keys.append(F.when(usable(a) & usable(b), key(tag, a, F.col(b))))
    return snapshot.select("pk", F.explode(F.array(*keys)).alias("key")).filter(F.col("key").isNotNull())


def clusters(spark: SparkSession, snapshot: DataFrame) -> DataFrame:
    """``pk, cluster_id, cluster_size`` for every record of the snapshot."""
    labels = connected_components(link_edges(snapshot), snapshot.select("pk"))
    sizes = per_key(labels, ["component"], F.count(F.lit(1)).alias("cluster_size"))
    # A cluster can hold a large share of all records, which adaptive execution splits over tasks.
    sized = labels.join(sizes, ["component"], "inner")
    return sized.select("pk", F.col("component").alias("cluster_id"), "cluster_size")


def _cluster_table(spark: SparkSession, data_dir: str, snap: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    run = new_run_dir(spark, "clusters")
    # The snapshot feeds the links and every later join; writing it once spares the key
    # check from running again for each of them.
    snap = snap if snap is not None else materialize(inputs.snapshot(spark, data_dir), f"{run}/snapshot")
    table = materialize(clusters(spark, snap), f"{run}/clusters")
    return snap, table


def customer_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every record, written as a table."""
    return _cluster_table(spark, data_dir)[1]


def _id_support(snap: DataFrame, table: DataFrame) -> DataFrame:
    """Per cluster and qualifying national ID, the records carrying it."""
    carried = snap.filter(qualifies("national_id")).select("pk", "national_id").join(table, "pk")
    return carried.groupBy("cluster_id", "national_id").agg(F.count(F.lit(1)).alias("support"))


def cluster_backfill(spark: SparkSession, data_dir: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Each recipient gets the qualifying ID most records of its cluster carry; a written ``snapshot`` can be given."""
    snap, table = _cluster_table(spark, data_dir, snapshot)
    support = _id_support(snap, table)
    best = per_key(
        support,
        ["cluster_id"],
        F.min_by(F.struct("national_id", "support"), F.struct((-F.col("support")).alias("s"), F.col("national_id"))).alias("b"),
        F.count(F.lit(1)).alias("ids"),
    ).select("cluster_id", F.col("b.national_id").alias("national_id"), F.col("b.support").alias("support"),
             (F.col("ids") - 1).alias("alternatives"))
    cls = classify(snap)
    recipients = cls.filter(
        F.col("domestic") & F.col("customer_type").isin(1, 3) & ~qualifies("national_id")
    ).select("pk")
    recipients = recipients.join(sharing_keys(table, ["pk"], recipients), "pk")
    return recipients.join(best, ["cluster_id"], "inner").select("pk", "national_id", "cluster_id", "support", "alternatives")


def cluster_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters holding two or more different qualifying IDs."""
    snap, table = _cluster_table(spark, data_dir)
    support = _id_support(snap, table)
    sizes = table.select("cluster_id", "cluster_size").distinct()
    stats = support.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.max("support").alias("_top"),
        F.sum("support").alias("_all"),
    ).filter(F.col("distinct_ids") >= 2)
    return stats.join(sizes, "cluster_id").select(
        "cluster_id", "cluster_size", "distinct_ids", (F.col("_top") / F.col("_all")).cast("double").alias("top_share")
    )


def _most_common(values: DataFrame, column: str, alias: str) -> DataFrame:
    """Per cluster, the most frequent value of ``column`` (ties: the smallest)."""
    counted = values.groupBy("cluster_id", column).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("cluster_id").agg(F.min_by(column, F.struct((-F.col("_n")).alias("n"), F.col(column))).alias(alias))


def entity_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per cluster with the most common name, type, national ID and personal code."""
    snap, table = _cluster_table(spark, data_dir)
    rows = classify(snap).join(table, "pk")
    out = table.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("records"))
    picks = [
        _most_common(rows.filter(F.col("name").isNotNull() & (F.col("name_key") != "")), "name", "name"),
        _most_common(rows.filter(F.col("customer_type").isNotNull()), "customer_type", "customer_type"),
        _most_common(rows.filter(qualifies("national_id")), "national_id", "national_id"),
        _most_common(rows.filter(qualifies("personal_code")), "personal_code", "personal_code"),
    ]
    for p in picks:
        out = out.join(p, "cluster_id", "left")
    path = f"{new_run_dir(spark, 'golden')}/golden"
    return materialize(out.select("cluster_id", "records", "name", "customer_type", "national_id", "personal_code"), path)
