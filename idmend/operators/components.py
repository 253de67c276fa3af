"""Connected components by alternating stars, without building record pairs.

Links are kept as (node, smaller node). A large step points each larger neighbour of a node at
the node's smallest neighbour, and a small step does the same for the smaller neighbours, so
whole groups merge at once and a chain of n links takes about log n rounds. A node whose only link
is one to a smaller node belongs where that node does. It is set aside before each round, so that
only links of groups still to be merged are moved again, and the rounds end when none are left.
Each round is written once to the shared work folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from idmend.operators.lookups import sharing_keys
from idmend.session import new_run_dir
from idmend.sources.tables import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    joined = links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")
    ends = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return ends.filter("a > b").distinct()


def _degrees(links: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour: one such neighbour, and whether it is its only neighbour."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(None).cast(links.schema["a"].dataType).alias("component"))
    )
    counted = ends.groupBy("node").agg(F.max("component").alias("component"), (F.count(F.lit(1)) == 1).alias("single"))
    return counted.filter("component IS NOT NULL")


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b) that is not the smallest of its component.

    Nodes can be of any ordered type. Self-links, repeats, direction and nulls do not matter.
    """
    run = new_run_dir(links.sparkSession, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.distinct(), f"{run}/links-0")
    aside = []
    while True:
        step = len(aside) + 1
        degrees = materialize(_degrees(links), f"{run}/degrees-{step}")
        aside.append(degrees.filter("single").drop("single"))
        merging = degrees.filter("NOT single").select(F.col("node").alias("a"))
        if merging.isEmpty():
            break
        links = sharing_keys(links, ["a"], merging).join(merging, "a", "left_semi")
        links = materialize(_small_star(_large_star(links)), f"{run}/links-{step}")
    # Nodes set aside in the last round point at the smallest of their component, earlier ones at nodes of later rounds.
    found = aside.pop()
    while aside:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("_smallest"))
        moved = aside.pop().join(later, "component", "left").select("node", F.coalesce("_smallest", "component").alias("component"))
        found = materialize(found.unionByName(moved), f"{run}/found-{len(aside)}")
    return found


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` has columns ``pk`` (a node) and ``key`` (a key value of any type that it carries);
    nodes that share a key value belong together. ``nodes`` has ``pk``, one row per node, so
    nodes without edges are their own component. Returns ``pk, component``. A key value shared
    by n nodes costs n links to its smallest node, never n^2 pairs.
    """
    # A window moves the edges once; a join with the smallest node of each key would move them twice.
    least = F.min("pk").over(Window.partitionBy("key"))
    found = link_components(edges.select(F.col("pk").alias("a"), least.alias("b")))
    return nodes.join(found, nodes["pk"] == found["node"], "left").select(
        nodes["pk"], F.coalesce("component", nodes["pk"]).alias("component")
    )
