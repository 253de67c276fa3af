"""Keeping the customer table current by merging the change stream into it.

The table keeps, per pk, the deciding change so far (its ``changed_at`` and ``change_id``)
and whether the record is known (in the snapshot or inserted by the feed). Merging a batch
keeps the newer of the stored and the arriving change, so a late change never overwrites a
newer one, and merging the same batch twice changes nothing. Deleted records stay as
tombstones, so an older change arriving after a delete cannot bring the record back.

The table is split by a hash of ``pk``, and a batch writes only the parts that hold its records
(``idmend.sources.parts``), so a small batch costs little however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.jobs import lasting_dir
from idmend.operators.lookups import sharing_keys
from idmend.schema import CUSTOMER_COLUMNS
from idmend.sources.parts import PartTable
from idmend.streaming.source import change_stream, merge_stream

_VALUES = list(CUSTOMER_COLUMNS[1:])


def initial_state(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "pk",
        *_VALUES,
        F.lit("S").alias("op"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(True).alias("in_snapshot"),
        F.lit(False).alias("inserted"),
    )


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The state with ``changes`` merged in: per pk the newer change wins; known flags accumulate."""
    order = F.struct("changed_at", "change_id")
    batch = changes.groupBy("pk").agg(
        F.max_by(F.struct("op", "changed_at", "change_id", *_VALUES), order).alias("c"),
        F.max(F.col("op") == "I").alias("c_inserted"),
    )
    # Records without a change pass as they are; only the others are dealt by pk for the join.
    unchanged = sharing_keys(state, ["pk"], changes, "left_anti")
    s = sharing_keys(state, ["pk"], changes).alias("s")
    b = batch.alias("b")
    joined = s.join(b, F.col("s.pk") == F.col("b.pk"), "full_outer")
    stored = F.struct(F.col("s.changed_at"), F.col("s.change_id"))
    arriving = F.struct(F.col("b.c.changed_at"), F.col("b.c.change_id"))
    take = F.col("b.pk").isNotNull() & (F.col("s.pk").isNull() | F.col("s.changed_at").isNull() | (arriving > stored))
    def pick(c: str):
        return F.when(take, F.col(f"b.c.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    merged = joined.select(
        F.coalesce(F.col("s.pk"), F.col("b.pk")).alias("pk"),
        *[pick(c) for c in (*_VALUES, "op", "changed_at", "change_id")],
        F.coalesce(F.col("s.in_snapshot"), F.lit(False)).alias("in_snapshot"),
        (F.coalesce(F.col("s.inserted"), F.lit(False)) | F.coalesce(F.col("b.c_inserted"), F.lit(False))).alias("inserted"),
    )
    return merged.unionByName(unchanged)


def current_view(state: DataFrame) -> DataFrame:
    """The customer rows of a state: known, not deleted."""
    live = (F.col("in_snapshot") | F.col("inserted")) & (F.col("op") != "D")
    return state.filter(live).select("pk", *_VALUES)


def apply_change_stream(
    spark: SparkSession,
    snapshot: DataFrame,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    on_batch=None,
) -> DataFrame:
    """Merge the change stream into the table at ``table_path``, which starts as the snapshot.

    ``on_batch(table, base, version, parts, changes)`` runs after each merge, for jobs that follow
    the table. Repeated changes need no filter: merging one again changes nothing.
    """
    start = initial_state(snapshot)
    table = PartTable(spark, table_path, start.schema)
    if table.latest() is None:
        table.create(start)
    follow = on_batch and (lambda *batch: on_batch(table, *batch))
    merge_stream(change_stream(spark, source, max_files_per_trigger), table, checkpoint_path, merge_changes, follow)
    return current_view(table.read())


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change files that have arrived since the last call into the customer table."""
    from idmend.plans import inputs

    run = lasting_dir(spark, "stream_apply", inputs.table_path(data_dir, "customer_changes"), [inputs.table_path(data_dir, "customer_master")])
    return apply_change_stream(
        spark,
        inputs.snapshot(spark, data_dir),
        f"{data_dir.rstrip('/')}/customer_changes*.parquet",
        f"{run}/customers",
        f"{run}/checkpoint",
    )
