"""Where the jobs find their tables: one folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idmend.schema import CHANGE_SCHEMA, REVIEW_SCHEMA, conform
from idmend.sources.customers import read_customers, snapshot_from_parquet


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def customers_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table as extracted, repeats and all."""
    return read_customers(spark, table_path(data_dir, "customer_master"))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked customer snapshot: one row per pk."""
    return snapshot_from_parquet(spark, table_path(data_dir, "customer_master"))


def changes_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as delivered, redeliveries included."""
    return conform(spark.read.parquet(table_path(data_dir, "customer_changes")), CHANGE_SCHEMA)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with each change_id once (redelivered rows are identical copies)."""
    return changes_raw(spark, data_dir).dropDuplicates(["change_id"])


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review log."""
    return conform(spark.read.parquet(table_path(data_dir, "match_reviews")), REVIEW_SCHEMA)
