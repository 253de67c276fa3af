"""Per-day change counts maintained from the stream, late changes included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.functions import utc_day
from idmend.jobs import lasting_dir
from idmend.sources.tables import exists
from idmend.streaming.source import change_stream, run_to_end


def maintain_daily_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep ``day, op, changes, records`` up to date as changes, late ones too, arrive.

    Each batch writes the keys of its changes by day under its batch id, then recounts only the
    days it touched and overwrites those day partitions of the result. A change counts once,
    however often it is delivered. A day stays open to late changes for as long as they come;
    replaying a batch gives the same table.
    """
    contributions = f"{table_path}/_contributions"
    result = f"{table_path}/daily"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select(utc_day("changed_at").alias("day"), "op", "pk", "change_id").distinct()
        keys.write.mode("overwrite").partitionBy("day").parquet(f"{contributions}/batch_id={batch_id}")
        # One value per calendar day that the batch touches; they prune the folders to recount.
        days = [r["day"] for r in batch.select(utc_day("changed_at").alias("day")).distinct().collect()]
        if not days:
            return
        schema = "op string, pk bigint, change_id bigint, batch_id bigint, day date"
        touched = spark.read.schema(schema).parquet(contributions).filter(F.col("day").isin(days))
        counts = touched.groupBy("day", "op").agg(
            F.count_distinct("change_id").alias("changes"), F.count_distinct("pk").alias("records")
        )
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(result)

    stream = change_stream(spark, source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not exists(spark, result):
        return spark.createDataFrame([], "day date, op string, changes bigint, records bigint")
    return spark.read.parquet(result).select(F.col("day").cast("date").alias("day"), "op", "changes", "records")


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = lasting_dir(spark, "daily_change_counts", f"{data_dir.rstrip('/')}/customer_changes.parquet")
    return maintain_daily_counts(
        spark, f"{data_dir.rstrip('/')}/customer_changes*.parquet", f"{run}/table", f"{run}/checkpoint"
    )
