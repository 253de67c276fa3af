"""Ordering rows within a key without sending a key's rows to one task.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one task, which fails
when one record carries a large share of all changes. These operators range-partition on
``(key, order)`` instead, so that a hot key spans several tasks, and stitch the pieces back
together with small per-partition aggregates and joins on unique keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from idmend.operators.lookups import per_key
from idmend.operators.ranking import global_row_number


def number_within(df: DataFrame, key: str, order: Sequence[Column], name: str = "version") -> DataFrame:
    """Number the rows of each ``key`` from 1 in ``order`` (a total order within the key).

    Adds ``name`` and ``_seq``, a global sequence number: within a key, consecutive rows have
    consecutive ``_seq``, so the previous or next row is a join on ``_seq - 1`` or ``_seq + 1``.
    """
    ranked = global_row_number(df, [F.col(key), *order], "_seq")
    first = per_key(ranked, [key], F.min("_seq").alias("_first"))
    joined = ranked.join(first, [key], "inner")
    return joined.withColumn(name, (F.col("_seq") - F.col("_first") + F.lit(1)).cast("int")).drop("_first")


def neighbour(numbered: DataFrame, key: str, columns: Sequence[str], offset: int, prefix: str) -> DataFrame:
    """Attach ``columns`` of the row ``offset`` places away within the same key (or nulls).

    The join is on the globally unique ``_seq``, so it is balanced however large a key is.
    """
    other = numbered.select(
        (F.col("_seq") - F.lit(offset)).alias("_seq"),
        F.col(key).alias("_nkey"),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    joined = numbered.join(other, "_seq", "left")
    keep = F.col("_nkey") == F.col(key)
    return joined.select(
        *numbered.columns, *[F.when(keep, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in columns]
    )


def prior_min(df: DataFrame, key: str, order: Column, value: Column, name: str, partitions: int | None = None) -> DataFrame:
    """For each row, the minimum of ``value`` over the rows of its key that come before it.

    ``order`` must be unique within a key. Rows are range-partitioned on ``(key, order)``;
    each partition scans its own slice of a key, and the minimum of the key's slices in
    earlier partitions (a table of at most one row per partition and key) is carried in.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.withColumn("_v", value)
        .withColumn("_o", order)
        .repartitionByRange(n, F.col(key), F.col("_o"))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_window = Window.partitionBy("_part", key).orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.min("_v").over(local_window))
    slices = sliced.groupBy("_part", key).agg(F.min("_v").alias("_slice"))
    carry_window = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("_part", key, F.min("_slice").over(carry_window).alias("_carry"))
    joined = local.join(carry, ["_part", key], "left")
    best = F.least(F.col("_local"), F.col("_carry"))
    return joined.withColumn(name, best).drop("_v", "_o", "_part", "_local", "_carry")
