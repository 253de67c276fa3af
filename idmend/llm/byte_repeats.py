"""Removing byte strings that earlier documents have, with a run-length suffix index.

``Repeats`` finds the runs of bytes that documents may share. Where the runs of one anchor differ,
each distinct run is indexed once, and all of them are streamed through the index: where a match is
fifty bytes or longer, the index knows the earliest document that has these fifty bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.llm.inputs import read_table
from idmend.llm.repeats import Repeats, Windows
from idmend.llm.suffixes import RunLengthIndex

WINDOW = 50
BYTE_WINDOWS = Windows(size=WINDOW, gram=20, words=False)
#: Bytes of differing runs that one index holds.
INDEX_BYTES = 1 << 20
#: Bytes of differing runs that are dealt to one group; small indexes stay in a core's cache.
GROUP_BYTES = 1 << 18


def _portions(contents: list[bytes], order: np.ndarray) -> list[np.ndarray]:
    """``order`` in parts of about ``INDEX_BYTES`` bytes."""
    ends = np.cumsum([len(contents[i]) for i in order])
    return np.split(order, np.flatnonzero(np.diff(ends // INDEX_BYTES)) + 1)


def earlier_windows(documents: np.ndarray, contents: list[bytes]) -> list[np.ndarray]:
    """For each run: offsets of its windows that a run of an earlier document has too.

    Runs are indexed in the order of their documents, one portion at a time, and each portion is
    met by the runs from there on. So memory stays bounded however many runs share an anchor.
    """
    marked = [np.zeros(len(c) - WINDOW + 1, bool) for c in contents]
    portions = _portions(contents, np.argsort(documents, kind="stable"))
    for n, indexed in enumerate(portions):
        index = RunLengthIndex([contents[i] for i in indexed], documents[indexed], WINDOW)
        for streamed in portions[n:]:
            lengths, rows = index.matching_statistics([contents[i] for i in streamed])
            found = (lengths >= WINDOW) & (index.earliest(rows) < documents[streamed, None])
            for i, marks in zip(streamed, found):
                marked[i] |= marks[: len(marked[i])]
    return [np.flatnonzero(m).astype(np.int32) for m in marked]


def _resolve(runs: pa.Table) -> pa.Table:
    found = earlier_windows(runs.column("first").to_numpy(), runs.column("content").to_pylist())
    earlier = pa.array([x.tolist() for x in found], pa.list_(pa.int32()))
    return runs.select(["anchor", "digest", "first"]).append_column("earlier", earlier)


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``documents`` with counts and ``kept``, the bytes outside of repeated windows.

    A byte goes if a string of fifty bytes over it also starts in a document with a smaller
    doc_id. See ``Repeats`` for null, empty and repeated rows.
    """
    repeats = Repeats(documents, BYTE_WINDOWS)
    settled, branching = repeats.settle()
    distinct = branching.groupBy("anchor", "digest").agg(F.min("doc_id").alias("first"), F.first("content").alias("content"))
    distinct = repeats.scratch.write(distinct, "distinct")
    size = distinct.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    resolved = (
        distinct.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(max(16, size // GROUP_BYTES))))
        .groupBy("part")
        .applyInArrow(_resolve, "anchor long, digest long, first long, earlier array<int>")
    )
    met = branching.select("row", "doc_id", "at", "windows", "anchor", "digest").join(resolved, ["anchor", "digest"])
    whole = F.array(F.struct("at", "windows"))
    single = F.transform("earlier", lambda i: F.struct((F.col("at") + i).alias("at"), F.lit(1).alias("windows")))
    spans = met.select("row", F.inline(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(single)))
    return repeats.remove(settled.unionByName(spans))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            text if not removed else kept.decode(errors="ignore")
            for text, removed, kept in zip(*(batch.column(c).to_pylist() for c in ("text", "n_removed", "kept")))
        ]
        columns = [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("rest")]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "rest"])


def drop_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``documents`` with their own columns, and texts without the bytes that earlier documents have.

    Characters that lose some of their bytes go too. A document of which nothing is left stays,
    with an empty text.
    """
    cleaned = remove_repeated_bytes(documents)
    cleaned = cleaned.mapInArrow(_texts, cleaned.select("doc_id", "text", "rest").schema)
    own = {c: F.col("rest").getField(c) for c in documents.columns} | {c: F.col(c) for c in ("doc_id", "text")}
    return cleaned.select(*(own[c].alias(c) for c in documents.columns))


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that earlier documents already have, and a digest of the rest."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
