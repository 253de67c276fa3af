"""Landing the change feed once in a changes table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyspark.sql.types import LongType, StructField, StructType

from idmend.jobs import lasting_dir
from idmend.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, conform
from idmend.sources.tables import exists
from idmend.streaming.source import change_stream, run_to_end


def ingest_changes(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every arriving change once to the table at ``table_path``; return the table.

    Progress lives in ``checkpoint_path``. Each micro-batch is schema-checked, loses the changes
    that earlier batches landed, however long ago, and is written to its own ``batch_id`` folder
    with overwrite. A batch replayed after a stop replaces its own output: nothing is lost or
    repeated.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = conform(batch, CHANGE_SCHEMA).dropDuplicates(["change_id"])
        if exists(spark, table_path):
            # Change numbers follow arrival, so their range prunes most of the table's files.
            low, high = batch.agg(F.min("change_id"), F.max("change_id")).first()
            landed = _landed(spark, table_path).filter((F.col("batch_id") != batch_id) & F.col("change_id").between(low, high))
            fresh = fresh.join(landed.select("change_id"), "change_id", "left_anti").select(*CHANGE_COLUMNS)
        fresh.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    stream = change_stream(spark, source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_changes_table(spark, table_path)


def _landed(spark: SparkSession, table_path: str) -> DataFrame:
    schema = StructType(list(CHANGE_SCHEMA.fields) + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(table_path)


def read_changes_table(spark: SparkSession, table_path: str) -> DataFrame:
    return _landed(spark, table_path).select(*CHANGE_COLUMNS)


def changes_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the change files that have arrived since the last call in the changes table."""
    run = lasting_dir(spark, "changes_ingest", f"{data_dir.rstrip('/')}/customer_changes.parquet")
    return ingest_changes(spark, f"{data_dir.rstrip('/')}/customer_changes*.parquet", f"{run}/changes", f"{run}/checkpoint")
