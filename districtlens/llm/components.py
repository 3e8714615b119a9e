"""Connected components of a near-duplicate graph, which may have high-degree nodes and long paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from districtlens.execution import checkpoint_iteration
from districtlens.operators.lookup import Lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent), mapping each non-root node to the smallest node in its component.

    `edges` has columns (node, parent) with parent < node. Each iteration relinks a node to the
    minimum parent of its minimum parent (pointer jumping) and links its other parents to that
    minimum. This keeps every component connected while halving its path lengths, until it converges
    to a star (based on Liu and Tarjan, 2019).
    """
    edges, n_changed = checkpoint_iteration(edges.select("node", "parent").distinct())
    node, parent = col("node"), col("parent")
    while n_changed:
        min_parents = Lookup(edges.groupBy("node").agg(F.min("parent").alias("lowest")))
        edges = min_parents.join(edges, "inner", spread_by=parent)
        edges = min_parents.join(
            edges, "left", spread_by=node, names=["parent", "above"]
        )
        src = when(parent == col("lowest"), node).otherwise(col("lowest"))
        dst = coalesce("above", parent)
        endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        changed = bool_or((src != node) | (dst != parent)).alias("moved")
        edges, n_changed = checkpoint_iteration(
            edges.groupBy(*endpoints).agg(changed), count_where="moved"
        )
        edges = edges.filter(node != parent).drop("moved")
    return edges
