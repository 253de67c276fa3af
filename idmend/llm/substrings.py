"""Removing word sequences that earlier documents have, by a compacted de Bruijn graph.

Each window of thirteen words is an edge from its first twelve words to its last twelve.

1. ``Repeats`` finds the windows that documents may share, in runs. A run that reads the same
   wherever its anchor stands is one long edge already; all others are taken apart into windows.
2. Edges that several documents have are joined where they meet. If nothing else enters or leaves
   there in any text, they belong to one path. Every text that has the first edge of a path has
   all of it, so from here on one row stands for the whole path.
3. The words of each path are read once from its source. Where a later document has the path, its
   own words are compared with them by checksum before they go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from idmend.llm.inputs import read_table
from idmend.llm.repeats import Repeats, Windows
from idmend.llm.scratch import Scratch

WINDOW = 13
EDGES = Windows(size=WINDOW, gram=5, words=True)


def graph_edges(repeats: Repeats) -> DataFrame:
    """Where the edges stand: row, doc_id, at, windows, digest, and the digests before and after in the text."""
    anchors = repeats.runs.groupBy("anchor").agg(
        (F.min("digest") < F.max("digest")).alias("branches"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    anchors = repeats.scratch.write(anchors.filter("shared").drop("shared"), "anchors")
    met = repeats.scratch.write(repeats.runs.join(anchors, "anchor").drop("anchor"), "met")
    repeats.scratch.remove("runs", "anchors")
    return met.filter("not branches").drop("branches").unionByName(repeats.edges(met.filter("branches")))


def _only(neighbour: str) -> Column:
    """The one neighbour that an edge has in all texts, or null."""
    return F.when(F.min(neighbour) == F.max(neighbour), F.min(neighbour)).alias(neighbour)


def repeated_paths(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The longest nonbranching paths of edges that several documents have.

    ``edges`` is as ``graph_edges`` returns it; 0 stands for no neighbour. A path has the ``digest``
    of its first edge, its length in ``windows``, the smallest doc_id that has it as ``first``, and
    one place where it stands: ``row`` and ``at``.
    """
    graph = edges.groupBy("digest").agg(
        F.min(F.struct("row", "at")).alias("source"),
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.max("windows").alias("windows"),
        _only("before"),
        _only("after"),
    )
    graph = scratch.write(graph.filter("first < last").drop("last"), "graph")
    entered = graph.select(F.col("after").alias("digest"), F.col("digest").alias("before"), F.lit(0).alias("starts"))
    linked = graph.join(entered.filter("digest is not null"), ["digest", "before"], "left")
    # The edges of a path have their sources side by side in one text, so their order there numbers the paths.
    along = Window.partitionBy("row").orderBy("at")
    numbered = linked.select("digest", "source.*", "windows", "first", F.coalesce("starts", F.lit(1)).alias("starts"))
    return (
        numbered.withColumn("path", F.sum("starts").over(along))
        .groupBy("row", "path")
        .agg(
            F.min_by("digest", "at").alias("digest"),
            F.min("at").alias("at"),
            F.sum("windows").cast("int").alias("windows"),
            F.min("first").alias("first"),
        )
        .drop("path")
    )


def remove_repeated_words(documents: DataFrame) -> DataFrame:
    """``documents`` with counts and ``kept``, the words outside of repeated windows.

    A word goes if a window of thirteen words over it also starts in a document with a smaller
    doc_id. See ``Repeats`` for null, empty and repeated rows.
    """
    repeats = Repeats(documents, EDGES)
    edges = repeats.scratch.write(graph_edges(repeats), "edges")
    repeats.scratch.remove("met")
    paths = repeats.with_content(repeated_paths(edges, repeats.scratch))
    paths = repeats.scratch.write(paths.select("digest", "windows", "first", F.md5("content").alias("md5")), "paths")
    repeats.scratch.remove("graph")
    found = edges.drop("windows").join(paths, "digest").filter("doc_id > first")
    return repeats.remove(found.select("row", "at", "windows", "md5"))


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that earlier documents already have, and a digest of the rest."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
