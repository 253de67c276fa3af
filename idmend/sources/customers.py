"""Reading the customer table and building the clean, typed snapshot every job reads.

The key check runs here: exact repeats of a row collapse to one; a null ``pk`` or a ``pk``
carried by two or more differing rows is set aside in a quarantine, so every later job can
rely on one row per ``pk``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, SchemaError, conform
from idmend.session import new_run_dir
from idmend.sources.tables import materialize, write_parquet

_VALUE_COLUMNS = CUSTOMER_COLUMNS[1:]


def map_columns(source: DataFrame, names: dict[str, str]) -> DataFrame:
    """The fourteen customer columns of a table that has its own names for them.

    ``names`` maps each of our column names to the source's. Every column must be named, also
    where both names agree, so that none is taken from an unrelated column by chance.
    """
    unnamed = [c for c in CUSTOMER_COLUMNS if c not in names]
    if unnamed:
        raise SchemaError(f"columns without a mapping: {', '.join(unnamed)}")
    absent = [names[c] for c in CUSTOMER_COLUMNS if names[c] not in source.columns]
    if absent:
        raise SchemaError(f"missing columns: {', '.join(absent)}")
    return conform(source.select(*(source[f"`{names[c]}`"].alias(c) for c in CUSTOMER_COLUMNS)), CUSTOMER_SCHEMA)


def read_customers(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Read a customer table stored as Parquet, projected and type-checked.

    ``columns`` maps our column names to the source's when it has its own. Only the fourteen
    columns are read (the projection reaches the scan).
    """
    source = spark.read.parquet(path)
    return conform(source, CUSTOMER_SCHEMA) if columns is None else map_columns(source, columns)


def read_customers_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    column_names: dict[str, str] | None = None,
) -> DataFrame:
    """Read a customer table from a relational database in ``pk`` ranges, in parallel.

    Spark issues ``num_partitions`` queries, each for one stride of ``pk`` between the bounds
    (rows outside them land in the first and last ranges, so none is lost). When the bounds
    are not given they are fetched with one small ``min``/``max`` query. ``column_names`` maps
    our column names to the table's where they differ, quoted as the database wants them.
    Connection details always come from the caller.
    """
    names = column_names or {}
    key = names.get("pk", "pk")
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=properties
        ).first()
        lower_bound = int(bounds[0] or 0) if lower_bound is None else lower_bound
        upper_bound = int(bounds[1] or 0) if upper_bound is None else upper_bound
    columns = ", ".join(f"{names[c]} AS {c}" if c in names else c for c in CUSTOMER_COLUMNS)
    source = spark.read.jdbc(
        url,
        f"(SELECT {columns} FROM {table}) customers",
        column="pk",
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=num_partitions,
        properties=properties,
    )
    lowered = source.toDF(*[c.lower() for c in source.columns])
    return conform(lowered, CUSTOMER_SCHEMA)


@dataclass(frozen=True)
class Snapshot:
    """A checked customer snapshot and the rows its key check rejected."""

    rows: DataFrame
    quarantine: DataFrame


def key_check(customers: DataFrame) -> Snapshot:
    """Split a customer table into one row per ``pk`` and a quarantine of rejected rows.

    One aggregation does the work: per ``pk`` the smallest and largest whole row are kept
    (partial aggregation runs before the shuffle, so a repeated ``pk`` costs two rows of
    shuffle per task, not its copies). Equal extremes mean every copy is identical.
    """
    rows = conform(customers, CUSTOMER_SCHEMA)
    record = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    per_pk = (
        rows.filter(F.col("pk").isNotNull())
        .groupBy("pk")
        .agg(F.min(record).alias("lo"), F.max(record).alias("hi"))
    )
    clean = per_pk.filter(F.col("lo") == F.col("hi")).select("pk", *[F.col(f"lo.{c}").alias(c) for c in _VALUE_COLUMNS])

    conflicting = per_pk.filter(F.col("lo") != F.col("hi")).select("pk")
    conflicting_rows = (
        rows.join(conflicting, "pk", "left_semi")
        .dropDuplicates()
        .select("pk", "name", "national_id", F.lit("conflicting_pk").alias("reason"))
    )
    null_rows = (
        rows.filter(F.col("pk").isNull())
        .dropDuplicates()
        .select("pk", "name", "national_id", F.lit("null_pk").alias("reason"))
    )
    return Snapshot(rows=clean, quarantine=null_rows.unionByName(conflicting_rows))


def ingest_snapshot(customers: DataFrame, snapshot_path: str, quarantine_path: str) -> Snapshot:
    """Run the key check, write the snapshot and the quarantine as Parquet, and read both back."""
    checked = key_check(customers)
    write_parquet(checked.rows, snapshot_path)
    write_parquet(checked.quarantine, quarantine_path)
    spark = customers.sparkSession
    return Snapshot(rows=spark.read.parquet(snapshot_path), quarantine=spark.read.parquet(quarantine_path))


def snapshot_from_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The checked snapshot of a Parquet customer table: the rows that ``key_check`` lets through.

    Few keys repeat, so only these are checked, and written, at once. All other rows are read from
    the table as they stand and never shuffled. The files must not change while the snapshot is in use.
    """
    customers = read_customers(spark, path)
    run = new_run_dir(spark, "key-check")
    repeated = materialize(customers.filter("pk IS NOT NULL").groupBy("pk").count().filter("count > 1").select("pk"), f"{run}/repeated")
    settled = materialize(key_check(customers.join(repeated, "pk", "left_semi")).rows, f"{run}/settled")
    return customers.filter("pk IS NOT NULL").join(repeated, "pk", "left_anti").unionByName(settled)
