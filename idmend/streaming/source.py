"""The change feed as a stream, and tables that follow it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from idmend.schema import CHANGE_SCHEMA
from idmend.sources.parts import PartTable


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving change files (a landing folder or a glob of Parquet files) as a stream.

    The schema is fixed, so a file with other columns or types fails the batch instead of
    being read with a guessed schema.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_stream(
    changes: DataFrame,
    table: PartTable,
    checkpoint_path: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    on_batch: Callable[[int, int, list[int], DataFrame], None] | None = None,
) -> None:
    """Merge all changes that have arrived into ``table``, rewriting only the parts they touch.

    ``merge(rows, batch)`` gets the rows of those parts and returns their new rows. Batch ``n``
    turns version ``n`` into version ``n + 1``, so a batch replayed after a stop writes the same
    version again. ``on_batch(base, version, parts, batch)`` then runs for jobs that follow the table.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        base = batch_id if table.has(batch_id) else table.latest()
        parts = table.touched(base, batch)
        table.replace(base, batch_id + 1, parts, merge(table.read(base, parts), batch))
        if on_batch is not None:
            on_batch(base, batch_id + 1, parts, batch)

    query = (
        changes.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
