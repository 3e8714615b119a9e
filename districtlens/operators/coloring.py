"""Greedy colouring of adjacency graphs in the format defined by the `graph` module.

Nodes with identical link sets, such as duplicate geometries, are twins. Twins are mutually adjacent,
so they are collapsed into one node that needs several colours, and their pairs are never generated.
"""

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from districtlens import limits
from districtlens.execution import (
    checkpoint_iteration,
    materialize_with_count,
    materialize,
)
from districtlens.operators.graph import neighbour_pairs, with_blocks
from districtlens.operators.ranking import number_rows, with_group_totals

# Colour sets are stored as half-open ranges [start, end).
Ranges = list[tuple[int, int]]
_NO_COLORS = "cast(array() AS array<array<bigint>>)"


def greedy_colors(nodes: DataFrame, graph: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each node the smallest colour, starting at 1, not already used by a neighbour.

    `nodes` has `by` and an integer node column; the result adds n_neighbors and color. Nodes are
    coloured in descending order of degree to keep the number of colours low.
    """
    node_key = [*by, "node"]
    graph, n_rows = materialize_with_count(graph.select(*node_key, "link").distinct())
    links_hash = expr(
        "struct(bit_xor(xxhash64(1, link)), bit_xor(xxhash64(2, link))) AS links"
    )
    twin_groups = with_group_totals(
        graph.groupBy(*node_key).agg(links_hash),
        [*by, "links"],
        first=F.min("node"),
        twins=F.count("*"),
    )
    twin_groups = materialize(
        number_rows(twin_groups, [*by, "first"], ["node"], "place", 1, n_rows)
    )
    representatives = twin_groups.where("place = 1").select(*node_key, "twins")
    pairs = neighbour_pairs(graph.join(representatives, node_key, "left_semi"), by)
    pairs, n_pairs = materialize_with_count(
        pairs.join(representatives.toDF(*by, "other", "others"), [*by, "other"])
    )

    external_degrees = pairs.groupBy(*node_key).agg(F.sum("others").alias("beyond"))
    neighbor_colors = _collect_neighbor_colors(
        representatives.join(external_degrees, node_key), pairs, by, n_pairs
    )
    resolved = neighbor_colors.join(external_degrees, node_key).withColumnRenamed(
        "node", "first"
    )
    nth_free_color = f"""aggregate(coalesce(taken, {_NO_COLORS}), coalesce(place, 1L),
        (color, run) -> if(run[0] <= color, color + run[1] - run[0], color))"""
    colored = nodes.join(twin_groups, node_key, "left").join(
        resolved, [*by, "first"], "left"
    )
    return colored.selectExpr(
        *nodes.columns,
        "int(coalesce(twins - 1, 0) + coalesce(beyond, 0)) AS n_neighbors",
        f"int({nth_free_color}) AS color",
    )


def _collect_neighbor_colors(
    nodes: DataFrame, pairs: DataFrame, by: Sequence[str], n_pairs: int
) -> DataFrame:
    """Return, for each node, the colours used by neighbours earlier in the colouring order."""
    node_key = [*by, "node"]
    # Break ties by hash to keep dependency chains between nodes short.
    priority = expr("struct(-twins - beyond, xxhash64(node), node) AS turn")
    pending = (
        pairs.join(nodes.select(*node_key, "twins", priority), node_key)
        .join(
            nodes.select(*node_key, priority).toDF(*by, "other", "other_turn"),
            [*by, "other"],
        )
        .groupBy(*node_key, "twins", "turn")
        .agg(expr("collect_list(if(other_turn < turn, other, NULL)) AS awaited"))
        .withColumn("taken", expr(_NO_COLORS))
    )
    schema = pending.selectExpr(*node_key, "taken", "taken AS own").schema
    resolved, n_pending = None, n_pairs
    while True:
        blocks = with_blocks(pending, by, ["turn"], n_pending).groupBy(*by, "block")
        colored = blocks.applyInPandas(
            lambda block: _color_block(block, node_key), schema
        )
        is_last_pass = n_pending <= limits.TASK_ROWS
        colored = colored if is_last_pass else materialize(colored)
        resolved = colored if resolved is None else resolved.union(colored)
        if is_last_pass:
            return resolved.drop("own")
        pending, n_pending = checkpoint_iteration(
            _propagate_colors(pending, colored, by)
        )


def _color_block(block: pd.DataFrame, node_key: list[str]) -> pd.DataFrame:
    """Colour, in priority order, the nodes with no uncoloured dependency outside the block."""
    assigned, used = {}, {}
    for row in sorted(block.itertuples(), key=lambda row: tuple(row.turn.values())):
        if all(neighbor in assigned for neighbor in row.awaited):
            neighbor_ranges = (
                color_range
                for neighbor in row.awaited
                for color_range in assigned[neighbor]
            )
            used[row.node] = _merge_ranges([*map(tuple, row.taken), *neighbor_ranges])
            assigned[row.node] = _first_free_colors(used[row.node], row.twins)
    colored = block.loc[block.node.isin(assigned), node_key]
    color_maps = {"taken": used, "own": assigned}
    return colored.assign(
        **{
            name: colored.node.map(mapping).astype(object)
            for name, mapping in color_maps.items()
        }
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> Ranges:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _first_free_colors(used: Ranges, count: int) -> Ranges:
    free, color = [], 1
    for start, end in used:
        if size := min(count, start - color):
            free.append((color, color + size))
        color, count = end, count - size
    return [*free, (color, color + count)] if count else free


def _propagate_colors(
    pending: DataFrame, colored: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the remaining uncoloured nodes, updated with their neighbours' new colours."""
    node_key = [*by, "node"]
    return (
        pending.join(colored, node_key, "left_anti")
        .withColumn("other", explode("awaited"))
        .join(colored.drop("taken").toDF(*by, "other", "own"), [*by, "other"], "left")
        .groupBy(*node_key, "twins", "turn")
        .agg(
            expr("collect_list(if(own IS NULL, other, NULL)) AS awaited"),
            expr("array_union(any_value(taken), flatten(collect_set(own))) AS taken"),
        )
    )
