"""A global row number without funnelling the table through one task.

``row_number()`` over a window with no partition moves every row into a single partition.
Here the rows are range-partitioned and sorted instead; each partition numbers its rows
locally, and a prefix sum over the per-partition counts (one small row per partition)
gives the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` from 1 in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint freezes the range partitioning so that counting and numbering see the
    # same partitions; it is written to the shared checkpoint folder.
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.withColumn(name, F.col("_offset") + local + F.lit(1)).drop("_part", "_id", "_offset")
