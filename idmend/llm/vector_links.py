"""Near-duplicate embeddings by an exact range join in metric space.

Scaled to length one, two vectors have a cosine of at least s exactly when they lie within
r = sqrt(2 - 2s) of each other, so the triangle inequality can tell which vectors need comparing:

1. Equal vectors with equal labels become one node with a count of its copies.
2. Pivots drawn from the nodes cut space into cells; a node's home is the cell of its nearest pivot.
3. A node within r of a node at home in another cell is at most 2r further from that cell's pivot
   than from its own. It is copied to every cell for which this holds, so each node meets all its
   neighbours in its home cell, and cells are joined independently.
4. Cells with many nodes are split into blocks; each pair of blocks is a task of bounded size.

Each task counts links and returns its nodes' local groups as one link per node, never all pairs;
``link_components`` then joins these groups. Vectors without near neighbours in any direction,
such as random ones, are copied to most cells: there the join compares all vectors of a label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from idmend.llm.inputs import read_table
from idmend.llm.scratch import Scratch
from idmend.operators.components import link_components

SIMILARITY = 0.98
#: Nodes that a cell should hold, and that a block of a larger cell holds.
CELL_NODES = 4096
#: Most pivots; they are sent to every task. Beyond them cells grow and are split into more blocks.
MAX_PIVOTS = 1024
_STEP = 512
#: Margin for rounding: pairs this close to the limit are computed once more without rounding sums.
_MARGIN = 1e-12

_LINKS = "node long, tie long, n_links long, root_node long, root_tie long"


def unit_vectors(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors scaled to length one, as rows of at least ``width`` columns, padded with zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), max([width, *sizes])))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten(), np.float64)
    # The largest component becomes 1 first: squares of very large or small ones would not fit a double.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def exact_cosine(a: np.ndarray, b: np.ndarray) -> float:
    """The cosine with exactly rounded sums, so that it doesn't depend on the order of additions."""
    return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))


def _assign_cells(pivots: np.ndarray, radius: float):
    """Add each node's home cell and all cells that it has to be compared in."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _STEP):
                batch = whole.slice(start, _STEP)
                units = unit_vectors(batch.column("embedding"), pivots.shape[1])
                known = np.pad(pivots, ((0, 0), (0, units.shape[1] - pivots.shape[1])))
                away = np.sqrt(np.maximum(2 - 2 * units @ known.T, 0))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1, keepdims=True) + 2 * radius + 1e-6
                cells = pa.ListArray.from_arrays(np.append(0, near.sum(axis=1).cumsum()).astype(np.int32), np.nonzero(near)[1].astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), cells], [*batch.schema.names, "home", "cells"])

    return assign


def _compare_blocks(similarity: float):
    """Links between the nodes at home in one block and all nodes of another block of their cell."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids = np.stack([np.array(block.column("node")), np.array(block.column("tie"))])
        # Nodes are numbered in the order of their ids; a node at home can also be in the other block.
        names, number = np.unique(ids, axis=1, return_inverse=True)
        number = number.reshape(-1)
        vectors = block.column("embedding").chunk(0)
        units, copies = unit_vectors(vectors), np.array(block.column("copies"))
        at_home = np.array(block.column("at_home"))
        homes, others = np.flatnonzero(at_home), np.flatnonzero(~at_home)
        links, root = np.zeros(names.shape[1], np.int64), np.arange(names.shape[1])
        for start in range(0, len(homes), _STEP):
            rows = homes[start : start + _STEP]
            cosines = units[rows] @ units[others].T
            linked = cosines >= similarity
            for i, j in zip(*np.nonzero(np.abs(cosines - similarity) < _MARGIN)):
                a, b = (np.array(vectors[int(k)].values, np.float64) for k in (rows[i], others[j]))
                linked[i, j] = exact_cosine(a / np.abs(a).max(), b / np.abs(b).max()) >= similarity
            linked &= number[rows][:, None] != number[others]
            links[number[rows]] = linked @ copies[others]
            for i in np.flatnonzero(linked.any(axis=1)):
                joined = np.append(root[number[others[linked[i]]]], root[number[rows[i]]])
                if (joined != joined[0]).any():
                    renamed = np.arange(len(root))
                    renamed[joined] = joined.min()
                    root = renamed[root]
        kept = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
        columns = [*names[:, kept], links[kept], *names[:, root[kept]]]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["node", "tie", "n_links", "root_node", "root_tie"])

    return compare


def _is_comparable() -> Column:
    """True for rows with an id and a label whose vector has a direction."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )


def _nodes_to_links(nodes: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Links and local groups of ``nodes`` (label, embedding, node, tie, copies), task by task."""
    radius = math.sqrt(2 - 2 * similarity)
    largest = nodes.groupBy("label", F.size("embedding")).count().agg(F.max("count")).first()[0] or 0
    wanted = min(max(1, math.ceil(largest / CELL_NODES)), MAX_PIVOTS)
    drawn = nodes.orderBy(F.xxhash64("tie"), "node").limit(wanted).select("embedding").toArrow()
    pivots = unit_vectors(drawn.column(0).combine_chunks()) if drawn.num_rows else np.zeros((1, 1))
    schema = f"{nodes.select('label', 'embedding', 'node', 'tie', 'copies').schema.toDDL()}, home int, cells array<int>"
    placed = nodes.select("label", "embedding", "node", "tie", "copies").mapInArrow(_assign_cells(pivots, radius), schema)
    placed = scratch.write(placed.withColumn("width", F.size("embedding")), "placed")

    cell = ["label", "width", "cell"]
    members = placed.select("*", F.explode("cells").alias("cell")).drop("cells")
    blocks = lambda counted: F.greatest(F.ceil(counted / CELL_NODES), F.lit(1))
    sizes = members.groupBy(cell).agg(
        blocks(F.count_if(F.col("home") == F.col("cell"))).alias("home_blocks"), blocks(F.count("*")).alias("blocks")
    )
    members = members.join(sizes, cell)
    one_of = lambda count: F.pmod(F.xxhash64("tie", "node"), count)
    each_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    at_home = members.filter("home = cell").select("*", F.lit(True).alias("at_home"), one_of("home_blocks").alias("a"), each_of("blocks").alias("b"))
    others = members.select("*", F.lit(False).alias("at_home"), each_of("home_blocks").alias("a"), one_of("blocks").alias("b"))
    columns = [*cell, "a", "b", "node", "tie", "copies", "embedding", "at_home"]
    pairs = at_home.select(columns).unionByName(others.select(columns))
    return scratch.write(pairs.groupBy(*cell, "a", "b").applyInArrow(_compare_blocks(similarity), _LINKS), "links")


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors with equal labels and a cosine of at least ``similarity``, above 0.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``; other columns
    are ignored. Returns one row per row: ``vec_id``, ``n_links`` (rows linked with it directly),
    ``component_id`` (the smallest vec_id that links lead to) and ``kept`` (true for that row).

    A null label or id, and a vector that is null, empty, zero or holds a null or non-finite
    number, links with nothing; such a row is its own component and kept. Vectors of different
    lengths don't link. Repeated rows link with each other like any equal vectors.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    rows = vectors.select("vec_id", "label", "embedding")
    comparable = rows.filter(_is_comparable())
    nodes = comparable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = scratch.write(nodes.withColumn("tie", F.xxhash64("label", "embedding")), "nodes")
    links = _nodes_to_links(nodes, similarity, scratch)
    groups = link_components(
        links.select(F.struct("node", "tie").alias("a"), F.struct(F.col("root_node").alias("node"), F.col("root_tie").alias("tie")).alias("b"))
    ).select("node.node", "node.tie", F.col("component.node").alias("component"))
    counted = links.groupBy("node", "tie").agg(F.sum("n_links").alias("n_links"))
    found = (
        nodes.join(counted, ["node", "tie"], "left")
        .join(groups, ["node", "tie"], "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    result = comparable.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~_is_comparable()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = result.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    result = scratch.write(result, "result")
    scratch.remove("nodes", "placed", "links")
    return result


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, components and the vectors to keep for all embeddings of the corpus."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
