"""Quality rules: per-document counts, and removal of lines that a host repeats over many documents.

A line counts as common on a host when it stands in more than ``max_documents`` of the host's
documents, whatever stands around it: menus and footers of several lines go as a whole. So do the
lines of a text that a host has more than ``max_documents`` copies of; de-duplicate first to keep one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.llm.inputs import read_table, steps
from idmend.session import new_run_dir
from idmend.sources.tables import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DOCUMENTS = 20
MAX_REMOVED_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
WORD_BREAKS = " \t\n\v\f\r"
_DIGITS = re.compile(r"\d+")

_MEASURED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<struct<line:long,words:int>>"
)
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32())]))


def line_key(host: str | None, line: str) -> int:
    """64-bit key of a host's line after lower-casing, folding white space and replacing digit runs."""
    norm = _DIGITS.sub("0", " ".join(line.lower().split()))
    mark = "-" if host is None else f"+{host}"
    return xxhash.xxh3_64_intdigest(f"{mark}\n{norm}".encode()) - (1 << 63)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_text(text: str | None, host: str | None) -> tuple:
    """The counts of one text and its distinct lines: (key, words in all copies)."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(WORD_BREAKS)]
    found: Counter[int] = Counter()
    for line in lines:
        found[line_key(host, line)] += len(line.encode().split())
    return (
        len(words),
        len(text) - sum(map(text.count, WORD_BREAKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        [{"line": k, "words": n} for k, n in found.items()],
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        ids, texts, hosts = batch.columns
        rows = [measure_text(t, h) for t, h in zip(texts.to_pylist(), hosts.to_pylist())]
        counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]
        names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]
        yield pa.RecordBatch.from_arrays([ids, *counts, pa.array([r[5] for r in rows], _LINES)], names)


def apply_quality_rules(
    documents: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_removed_share: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, source) with its counts and verdict.

    ``base_failed``: under 50 words, or more than half of them in repeated three-word windows.
    ``common_lines`` holds the keys of the lines to remove, ``n_common_words`` their words;
    ``kept`` is false for failed documents and for those that lose more than
    ``max_removed_share`` of their words. A null text has no words; a null source is a host of
    its own; repeated rows and null doc_ids are judged row by row, but rows with the same doc_id
    count as one document of their host. Other columns are ignored.
    """
    spark = documents.sparkSession
    measured = documents.select("doc_id", "text", "source").mapInArrow(_measure, _MEASURED)
    # The counts and line keys are a small fraction of the texts. Written once, they give each
    # row a key that a recomputed task cannot change.
    measured = materialize(
        measured.withColumn("row", F.monotonically_increasing_id()), new_run_dir(spark, "quality")
    )
    lines = measured.select("row", "doc_id", F.inline("lines"))
    # Repeated rows are one document; each row without a doc_id is one of its own.
    stands_in = F.count_distinct("doc_id") + F.count_if(F.col("doc_id").isNull())
    common = lines.groupBy("line").agg(stands_in.alias("documents")).filter(F.col("documents") > max_documents).select("line")
    losses = (
        lines.join(common, "line")
        .groupBy("row")
        .agg(F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common_lines"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = F.coalesce("n_common_words", F.lit(0))
    return (
        measured.drop("lines")
        .join(losses, "row", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (lost <= max_removed_share * F.col("n_words")))
        .withColumn("n_common_words", lost)
        .withColumn("common_lines", F.coalesce("common_lines", F.array().cast("array<long>")))
        .drop("row")
    )


def remove_common_lines(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The kept documents (unique doc_id) without their common lines, in the columns of ``documents``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            at = batch.schema.get_field_index("text")
            texts = [
                t if t is None or not drop else "\n".join(x for x in t.split("\n") if line_key(h, x) not in drop)
                for t, h, drop in zip(
                    batch.column(at).to_pylist(),
                    batch.column(batch.schema.get_field_index("source")).to_pylist(),
                    map(set, batch.column(batch.num_columns - 1).to_pylist()),
                )
            ]
            out = batch.set_column(at, "text", pa.array(texts, pa.string()))
            yield out.select(range(batch.num_columns - 1))

    drop = verdicts.filter("kept").select("doc_id", F.col("common_lines").alias("__drop"))
    joined = documents.join(drop, "doc_id").select(*[documents[c] for c in documents.columns], "__drop")
    return joined.mapInArrow(clean, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).drop("common_lines")
