"""Sizing the joins: distinct name keys, heavy keys, group-size and lateness quantiles.

These use Spark's sketches where an estimate is enough (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles) and exact partial aggregation where the count itself is the
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.plans import inputs
from idmend.plans.profiles import classified

# Relative standard deviation of the distinct-count sketch (1%, so 5% is five deviations).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# A name key is heavy when it holds this share of the domestic rows.
HEAVY_SHARE = 0.001


def _domestic(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified(spark, data_dir).filter(F.col("domestic"))


def approx_distinct_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer type: domestic rows and an estimate of their distinct name keys."""
    return _domestic(spark, data_dir).groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("name_key", DISTINCT_RSD).cast("double").alias("est_name_keys"),
    )


def heavy_keys(rows: DataFrame, column: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Values of ``column`` held by at least ``share`` of the rows, with their row counts.

    One aggregation: partial counts are combined on the map side, so a value held by a
    third of the rows costs one row of shuffle per task. The total is summed from the
    aggregated counts, not by a second scan.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(share * total))


def approx_heavy_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys holding at least 0.1% of the domestic rows, with their row counts."""
    return heavy_keys(_domestic(spark, data_dir), "name_key").select("name_key", F.col("n").cast("double").alias("est_records"))


def approx_name_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per name key: number of keys, largest group and estimated p50, p90, p99."""
    sizes = _domestic(spark, data_dir).groupBy("name_key").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sizes.agg(
        F.count(F.lit(1)).alias("name_keys"), F.max("n").cast("bigint").alias("max_size"), q.alias("q")
    ).select(
        "name_keys",
        "max_size",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_change_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operation: changes, the largest delay and estimated p50, p95, p99 delays in seconds."""
    delay = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return inputs.changes(spark, data_dir).groupBy("op").agg(
        F.count(F.lit(1)).alias("changes"), F.max(delay).alias("max_delay"), q.alias("q")
    ).select(
        "op",
        "changes",
        F.col("max_delay").cast("double").alias("max_delay"),
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"),
        F.col("q")[2].cast("double").alias("p99"),
    )
