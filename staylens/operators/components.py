"""Connected components of a graph, found with joins and aggregations.

Every round links each node closer to the smallest node it is connected with: first
the larger neighbours of a node, then its smaller ones ("large star, small star").
The number of rounds grows with the logarithm of the longest chain, and no task ever
holds a node's neighbours or a component. Each round is stored, so a lost executor
costs no more than the round it was in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("node").alias("parent"), F.col("parent").alias("node")))
    smallest = both.groupBy(F.col("node").alias("parent")).agg(F.min("parent").alias("smallest"))
    linked = edges.join(smallest, "parent")
    return linked.select("node", F.least("parent", "smallest").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    others = edges.join(smallest, "node").where(F.col("parent") != F.col("smallest"))
    others = others.select(F.col("parent").alias("node"), F.col("smallest").alias("parent"))
    return others.unionByName(smallest.toDF("node", "parent")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one parent and no parent has another."""
    per_node = edges.groupBy("node").agg((F.count(F.lit(1)) > 1).alias("several"))
    parents = edges.select(F.col("parent").alias("node")).distinct()
    return (
        per_node.where("several").isEmpty() and per_node.join(parents, "node", "left_semi").isEmpty()
    )


def connected_components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(node, component)`` for every node that ``links`` (two columns) joins to a smaller one.

    ``component`` is the smallest node that the node is connected with, directly or over
    others. Nodes that are the smallest themselves, or without links, aren't listed.
    ``store`` writes a table and reads it back. Links with a null are left out.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    edges = store(edges.distinct(), "component-links")
    while not _settled(edges):
        edges = store(_small_star(_large_star(edges)), "component-links")
    return edges.withColumnRenamed("parent", "component")
