"""Connected components and shortest-path distances in adjacency graphs.

A graph is an incidence table of `by`, node and link: nodes with a common link, such as a shared arc,
are neighbours. Unlike an edge list, its size stays linear when many duplicates share a link.

Map graphs have long paths, so one Spark job per hop would take hundreds of jobs. Instead, each pass
partitions the graph into blocks of bounded size and solves each block locally, leaving only
cross-block connections for the next pass.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from districtlens import limits
from districtlens.execution import (
    broadcast_if_small,
    checkpoint_iteration,
    materialize_with_count,
    materialize,
)
from districtlens.kernels.graphs import (
    dense_ranks,
    relax_hop_counts,
    connected_component_labels,
)
from districtlens.operators.ranking import number_rows

# A row's two possible boundary keys (its node and its link), and the hop cost of crossing each.
_BOUNDARY_HOP_COSTS = {
    "struct(node, nullif(link, link) AS link)": 0,
    "struct(nullif(node, node) AS node, link)": 1,
}


def connected_components(graph: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `by`, node and component, labelling each component with its smallest node.

    Each pass contracts the nodes that are connected within a block and drops links left with a
    single node. Few passes are needed if nearby links are also close in sort order.
    """
    node_key, link_key = ["node", *by], ["link", *by]
    graph, n_rows = materialize_with_count(graph.select(*by, "node", "link"))
    schema = graph.select(*node_key, col("node").alias("component")).schema
    label_history = []
    while True:
        blocks = with_blocks(graph, by, ["link", "node"], n_rows).groupBy(*by, "block")
        labels = blocks.applyInArrow(
            lambda block: _merge_block(block, node_key), schema
        )
        if n_rows <= limits.TASK_ROWS:
            break
        labels = materialize(
            labels.groupBy(*node_key).agg(F.min("component").alias("component"))
        )
        label_history.append(labels)
        contracted = graph.join(labels, node_key).select(
            *link_key, col("component").alias("node")
        )
        contracted = contracted.distinct()
        shared_links = contracted.groupBy(*link_key).count().filter("count > 1")
        graph, n_rows = checkpoint_iteration(
            contracted.join(shared_links, link_key, "left_semi")
        )

    for earlier_labels in reversed(label_history):
        later_labels = labels.toDF("component", *by, "merged")
        labels = earlier_labels.join(later_labels, ["component", *by], "left").select(
            *node_key, coalesce("merged", "component").alias("component")
        )
    return labels.select(*by, "node", "component")


def hop_counts(graph: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `by`, node and hops: the distance to the nearest is_source node, null if unreachable.

    Blocks exchange distances at their boundary keys, the nodes and links that they share. Each pass
    processes only the blocks updated by the previous pass, and stores only boundary distances.
    """
    initial_hops = expr("if(is_source, 0, NULL) AS hops")
    graph, n_rows = materialize_with_count(
        graph.select(*by, "node", "link", initial_hops)
    )
    blocks = with_blocks(graph, by, ["link", "node"], n_rows)
    if n_rows > limits.TASK_ROWS:
        blocks = _resolve_boundary_hops(materialize(blocks), by)
    return _relax_blocks(blocks, by).select(*by, "node", "hops").distinct()


def neighbour_pairs(graph: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the edge list as `by`, node and other, with each edge once in each direction."""
    graph = materialize(graph.select(*by, "link", "node"))
    pairs = graph.join(graph.toDF(*by, "link", "other"), ["link", *by]).filter(
        "node != other"
    )
    return pairs.select(*by, "node", "other").distinct()


def with_blocks(
    df: DataFrame, by: Sequence[str], order_by: list[str], max_rows: int
) -> DataFrame:
    """Add a block column that splits each sorted group into chunks that fit in one task."""
    if max_rows <= limits.TASK_ROWS:
        return df.withColumn("block", lit(0))
    numbered = number_rows(df, by, order_by, "block", max_rows=max_rows)
    return numbered.withColumn("block", expr(f"block div {limits.TASK_ROWS}"))


def _merge_block(block: pa.Table, node_key: list[str]) -> pa.Table:
    node_ids = dense_ranks(block["node"])
    nodes = block.select(node_key).take(np.unique(node_ids, return_index=True)[1])
    roots = connected_component_labels(node_ids, dense_ranks(block["link"]))
    return nodes.append_column("component", nodes["node"].take(roots))


def _relax_blocks(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    return blocks.groupBy(*by, "block").applyInArrow(_relax_block, blocks.schema)


def _relax_block(block: pa.Table) -> pa.Table:
    node_ids = dense_ranks(block["node"])
    hops = relax_hop_counts(
        node_ids, dense_ranks(block["link"]), block["hops"].to_numpy()
    )[node_ids]
    hops_array = pa.array(hops, mask=np.isinf(hops)).cast(pa.int32())
    return block.set_column(block.column_names.index("hops"), "hops", hops_array)


def _resolve_boundary_hops(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Iterate until the boundary distances converge, then apply them to the blocks' hops."""
    boundary_key = ["gate", *by]
    block_key = [*by, "block"]
    boundaries = materialize(
        _explode_boundary_keys(blocks).select(*boundary_key, "block").distinct()
    )
    shared_keys = boundaries.groupBy(*boundary_key).count().filter("count > 1")
    boundaries, n_boundaries = materialize_with_count(
        boundaries.join(shared_keys, boundary_key, "left_semi")
    )
    distances = boundaries.selectExpr(*boundary_key, "int(NULL) AS offer").distinct()

    active_blocks = blocks
    while True:
        distance_lookup = broadcast_if_small(
            distances.select(*boundary_key, "offer"), n_boundaries
        )
        relaxed = _explode_boundary_keys(
            _relax_blocks(
                _apply_hop_updates(active_blocks, distance_lookup, boundary_key), by
            )
        )
        min_distance = expr("min(hops + toll) AS bid")
        candidates = (
            relaxed.join(distance_lookup, boundary_key, "left_semi")
            .groupBy(*boundary_key)
            .agg(min_distance)
        )
        updated = distances.join(candidates, boundary_key, "left").selectExpr(
            *boundary_key,
            "least(offer, bid) IS DISTINCT FROM offer AS improved",
            "least(offer, bid) AS offer",
        )
        distances, n_improved = checkpoint_iteration(updated, count_where="improved")
        if not n_improved:
            return _apply_hop_updates(blocks, distance_lookup, boundary_key)
        active_ids = boundaries.join(
            distances.filter("improved"), boundary_key, "left_semi"
        ).select(*block_key)
        active_blocks = blocks.join(
            broadcast_if_small(active_ids.distinct(), n_boundaries),
            block_key,
            "left_semi",
        )


def _explode_boundary_keys(df: DataFrame) -> DataFrame:
    structs = ", ".join(
        f"struct({key_sql} AS gate, {cost} AS toll)"
        for key_sql, cost in _BOUNDARY_HOP_COSTS.items()
    )
    return df.selectExpr("*", f"inline(array({structs}))")


def _apply_hop_updates(
    df: DataFrame, distances: DataFrame, boundary_key: list[str]
) -> DataFrame:
    for key_sql in _BOUNDARY_HOP_COSTS:
        joined = df.withColumn("gate", expr(key_sql)).join(
            distances, boundary_key, "left"
        )
        df = joined.withColumn("hops", least("hops", "offer")).drop("gate", "offer")
    return df
