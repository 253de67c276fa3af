"""The version history of every customer record, extended as changes arrive.

A record's history starts with its snapshot row (op 'S') and has one version per change, in the order
in which the changes were committed. A late change takes its place among the versions that are there,
and the versions around it are numbered and closed anew. Updates and deletes of records that nobody
knows are kept, but stay hidden until an insert of the record arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.jobs import lasting_dir
from idmend.operators.lookups import per_key
from idmend.operators.sequence import neighbour, number_within
from idmend.plans import inputs
from idmend.sources.parts import PartTable
from idmend.streaming.source import change_stream, merge_stream

_CHANGE = ["pk", "op", "change_id", "valid_from", "name", "national_id"]
_SCHEMA = (
    "pk bigint, version int, op string, change_id bigint, valid_from timestamp, valid_to timestamp, "
    "name string, national_id string, is_current boolean, known boolean"
)


def _first_versions(snapshot: DataFrame) -> DataFrame:
    return snapshot.selectExpr(
        "pk", "1 AS version", "'S' AS op", "CAST(NULL AS bigint) AS change_id", "CAST(NULL AS timestamp) AS valid_from",
        "CAST(NULL AS timestamp) AS valid_to", "name", "national_id", "true AS is_current", "true AS known",
    )


def extend_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` with ``changes`` put in their places; a change that is already there counts once."""
    # A delete leaves no values, whatever the feed delivers with it.
    arrived = changes.select(
        "pk", "op", "change_id", F.col("changed_at").alias("valid_from"), *[F.when(F.col("op") != "D", F.col(c)).alias(c) for c in ("name", "national_id")]
    )
    changed = changes.select("pk").distinct()
    held = history.join(changed, "pk", "left_semi").select(*_CHANGE)
    rows = held.unionByName(arrived).dropDuplicates(["pk", "change_id"])
    numbered = number_within(rows, "pk", [F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first()])
    known = per_key(rows, ["pk"], F.bool_or(F.col("op").isin("S", "I")).alias("known"))
    closed = neighbour(numbered, "pk", ["valid_from"], 1, "next_").join(known, ["pk"])
    current = F.col("next_valid_from").isNull() & (F.col("op") != "D")
    extended = closed.withColumn("is_current", current).withColumnRenamed("next_valid_from", "valid_to").select(*history.columns)
    return history.join(changed, "pk", "left_anti").unionByName(extended)


def follow_history(
    spark: SparkSession, snapshot: DataFrame, source: str, table_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Extend the history at ``table_path`` by the changes that have arrived, and return it."""
    table = PartTable(spark, table_path, _SCHEMA)
    if table.latest() is None:
        table.create(_first_versions(snapshot))
    merge_stream(change_stream(spark, source, max_files_per_trigger), table, checkpoint_path, extend_history)
    return table.read().filter("known").drop("known")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of each record, extended by the change files that arrived since the last call."""
    run = lasting_dir(spark, "customer_history", inputs.table_path(data_dir, "customer_changes"), [inputs.table_path(data_dir, "customer_master")])
    source = f"{data_dir.rstrip('/')}/customer_changes*.parquet"
    return follow_history(spark, inputs.snapshot(spark, data_dir), source, f"{run}/history", f"{run}/checkpoint")
