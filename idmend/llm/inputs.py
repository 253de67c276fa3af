"""Reading the corpus tables, and the small conversions that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text that one step of a worker holds at a time; a longer single text is a step of its own.
STEP_BYTES = 2 << 20
#: Rows of a step at most: what a worker derives from each text can be larger than a short text.
STEP_ROWS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def steps(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = STEP_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about ``most`` bytes of ``column`` and at most ``STEP_ROWS`` rows.

    Long texts then cost a worker the memory of one text, not of a whole batch of them.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(batch.schema.get_field_index(column))).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i - start == STEP_ROWS or (held and held + (size or 0) > most):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)
