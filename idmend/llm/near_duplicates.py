"""Near-duplicate documents by ProbMinHash sketches, banding and exact verification.

1. Every text gets a sketch of its five-word shingles, weighted by how often they occur. Texts
   with the same words are one node from here on.
2. Bands of the sketch put nodes into buckets. In each bucket all nodes are compared with one
   leader only, the node that meets most others, which settles groups of copies of one text at
   a cost in proportion to their size.
3. Buckets that still hold several groups are finished exactly: blocks of their nodes are
   compared across the groups by the minima of hashed shingles, and by their shingles unless
   these minima rule out that they are similar.

Documents are in one class when a chain of pairs with a Jaccard similarity of at least 0.8
connects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from idmend.llm.hashing import Words, mix
from idmend.llm.inputs import read_table, steps
from idmend.llm.scratch import Scratch
from idmend.llm.sketches import bin_minima, sketch
from idmend.operators.components import link_components
from idmend.session import new_run_dir
from idmend.sources.tables import materialize

SHINGLE = 5
SIMILARITY = 0.8
#: A pair whose sketches have similarity 0.8 agrees in at least one band with probability 0.99997.
BANDS, ROWS = 20, 4
#: Pairs are verified when this share of their bin minima agrees, or one less. That leaves out a
#: pair with similarity 0.8 with a probability of at most 0.00002, whatever the size of its texts.
BINS, CLOSE = 512, 0.725
#: Nodes of a bucket that are compared with each other at a time.
BLOCK = 256
_SEED = np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A key for each text's word sequence; then text number, shingle and count of all distinct shingles.

    Shingles are sorted within a text. A text of one to four words is a single shingle.
    """
    words = Words(texts, fold_case=True)
    sizes = np.diff(words.text_starts)
    place = np.arange(len(words.hashes)) - words.text_starts[words.text]
    sums = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(mix(words.hashes + mix(place.astype(np.uint64))), out=sums[1:])
    keys = mix(sums[words.text_starts[1:]] - sums[words.text_starts[:-1]] + sizes.astype(np.uint64))
    at, shingles = words.windows(SHINGLE)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    text = np.concatenate([words.text[at], short])
    shingles = np.concatenate([shingles, keys[short]])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    first = np.flatnonzero(new)
    return keys, text[first], shingles[first], np.diff(np.append(first, len(text)))


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``data`` cut into binary values of ``sizes`` items."""
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64) * data.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        keys, text, shingles, counts = shingle_sets(batch.column(1))
        made = sketch(text, shingles, 1 + np.log(counts), len(keys), BANDS * ROWS)
        bands = mix((made.reshape(-1, BANDS, ROWS) * _SEED).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        minima = bin_minima(text, shingles, len(keys), BINS)
        filled = np.bincount(text, minlength=len(keys)) > 0
        bounds = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(bands[filled].ravel().view(np.int64))),
                _binaries(made.astype(np.uint32).ravel(), np.full(len(keys), BANDS * ROWS)),
                _binaries(minima.ravel(), np.full(len(keys), BINS)),
            ],
            ["doc_id", "node", "bands", "sketch", "minima"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        keys, text, shingles, _ = shingle_sets(batch.column(0))
        sizes = np.bincount(text, minlength=len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), _binaries(shingles, sizes)], ["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets have a Jaccard similarity of at least ``SIMILARITY``."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            small, large = sorted((len(x), len(y)))
            shared = 0
            if small >= SIMILARITY * large:
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
            keep.append(shared > 0 and shared >= SIMILARITY * (small + large - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of two blocks, from different groups, whose bin minima agree well enough.

    The sketches only tell which buckets a pair shares: it is reported in the first of them. How far
    they agree also depends on how often shingles occur, which does not matter for the classes.
    """
    for batch in batches:
        for row in batch.to_pylist():
            sides = []
            for side in ("x", "y"):
                held = row[side]
                sides.append(
                    (
                        np.array([r["node"] for r in held]),
                        np.array([r["group"] for r in held]),
                        np.frombuffer(b"".join(r["sketch"] for r in held), np.uint32).reshape(len(held), BANDS, ROWS),
                        np.frombuffer(b"".join(r["minima"] for r in held), np.uint8).reshape(len(held), BINS),
                    )
                )
            (a, group_a, made_a, minima_a), (b, group_b, made_b, minima_b) = sides
            found_a, found_b = [], []
            for i in range(len(a)):
                equal = made_a[i] == made_b
                good = (group_b != group_a[i]) & (equal.all(axis=2).argmax(axis=1) == row["band"])
                if row["same"]:
                    good &= b > a[i]
                good = np.flatnonzero(good)
                x, y = minima_a[i], minima_b[good]
                good = good[((x == y) & (x > 0)).sum(axis=1) + 1 >= CLOSE * ((x > 0) | (y > 0)).sum(axis=1)]
                found_b.append(b[good])
                found_a.append(np.full(len(good), a[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found_a), pa.int64()), pa.array(np.concatenate(found_b), pa.int64())], ["a", "b"]
            )


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_similar, "a long, b long")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for each row of ``documents`` (doc_id, text); the class is its smallest doc_id.

    The case of A to Z and white space do not matter. Null and blank texts form one class. Rows with a null
    doc_id are classed by their text, and name a class only when it has no other id.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    schema = "doc_id long, node long, bands array<long>, sketch binary, minima binary"
    made = scratch.write(documents.select("doc_id", "text").mapInArrow(_sketches, schema), "sketches")

    placed = made.select("node", F.posexplode("bands").alias("band", "bucket")).distinct()
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    placed = scratch.write(placed.join(sizes, "bucket"), "buckets")
    met = placed.groupBy("node").agg(F.sum("size").alias("met"))
    ranked = placed.join(met, "node")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("first"))
    leaders = leaders.select("bucket", F.col("first.node").alias("b"))
    stars = placed.join(leaders, "bucket").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()

    # The shingles of the nodes that share a bucket, from one document each.
    wanted = made.join(met.select("node"), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("id"))
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = texts.select("text").mapInArrow(_sets, "node long, shingles binary").join(wanted.select("node"), "node", "left_semi")
    sets = scratch.write(sets.dropDuplicates(["node"]), "sets")
    links = scratch.write(_verify(stars, sets), "links")

    groups = link_components(links)
    grouped = placed.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    grouped = scratch.write(grouped, "groups")
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    one_each = made.select("node", "sketch", "minima").join(met.select("node"), "node", "left_semi").dropDuplicates(["node"])
    blocks = (
        grouped.join(mixed.select("bucket"), "bucket", "left_semi")
        .join(one_each, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)))
        .groupBy("bucket", "band", "block")
        .agg(F.collect_list(F.struct("node", "group", "sketch", "minima")).alias("held"))
    )
    blocks = scratch.write(blocks, "blocks")
    x = blocks.select("bucket", "band", F.col("block").alias("i"), F.col("held").alias("x"))
    y = blocks.select("bucket", F.col("block").alias("j"), F.col("held").alias("y"))
    across = x.join(y, "bucket").filter("i <= j").select("band", F.expr("i = j").alias("same"), "x", "y")
    rest = scratch.write(across.mapInArrow(_likely, "a long, b long"), "rest")

    # The groups are settled, so these links join groups, not nodes.
    group_of = groups.select("node", F.col("component").alias("group"))
    joined = _verify(rest, sets)
    for end in ("a", "b"):
        named = joined.join(group_of, F.col(end) == F.col("node"), "left").withColumn(end, F.coalesce("group", end))
        joined = named.select("a", "b")
    merged = link_components(joined).select(F.col("node").alias("group"), F.col("component").alias("whole"))
    members = made.select("doc_id", "node").join(group_of, "node", "left")
    members = members.select("doc_id", F.coalesce("group", "node").alias("group")).join(merged, "group", "left")
    members = members.select("doc_id", F.coalesce("whole", "group").alias("group"))
    names = members.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    # The sketches and shingles take much more room than the classes, which are written first.
    classes = members.join(names, "group").select("doc_id", "class_id")
    classes = materialize(classes, new_run_dir(documents.sparkSession, "near-duplicate-classes"))
    scratch.remove()
    return classes


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each class: the one with the smallest doc_id.

    Rows with the same doc_id and text count as one document.
    """
    first = near_duplicate_classes(documents).filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    first = first.select(F.col("doc_id").alias("first_id")).distinct()
    kept = documents.join(first, documents["doc_id"].eqNullSafe(first["first_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
