"""Shared-arc topology for polygon layers, so each shared border is stored and modified only once.

A junction is a point where three or more distinct segments meet. An arc is the part of a ring
between two consecutive junctions. A ring without junctions is a single arc starting at its minimum
point. Only maps measured to be small are processed as a single group. All other operations group
by point, ring, arc or feature, so there is no limit on map size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from districtlens import limits
from districtlens.execution import (
    broadcast_if_small,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    repartition_for_compute,
)
from districtlens.functions.crs import get_crs, with_shape
from districtlens.functions.geometry import (
    GEOM,
    line_length,
    remove_repeated_line_points,
    point_count,
    segment_id,
    remove_collapsed_rings,
    remove_repeated_points,
)
from districtlens.kernels.junctions import junction_positions, use_counts

RING_KEY = ("polygon_no", "ring_no")

# Optional column with the precomputed `point_count` of each geometry. If the layer comes from a
# join, this allows map sizes to be computed without passing the geometries through that join.
POINT_COUNT = "_point_count"

# An arc's points, ordered in the direction of the ring that references it.
POINTS_ALONG_RING = "if(reversed, reverse(points), points)"


@dataclass(frozen=True)
class Topology:
    """The topology of multiple maps, identified by the `by` columns, as three DataFrames.

    features: feature attributes, uniquely identified by the `key` columns, which include `by`.
    arcs: arc_id, `by`, points and n_uses. Each arc is stored in its lexicographically smaller
        direction. Its ID is the `segment_id` of its first segment, which is stable across runs.
    refs: `key`, polygon_no, ring_no, seq, arc_id and reversed, with one row per use of an arc.

    `max_arcs` is an upper bound on both the arc and reference counts, used for size checks. Keys
    start with their highest-cardinality column, as Spark sorts fastest when the first column has
    few ties. `max_map_points`, if known, is an upper bound on the number of points per map.
    """

    features: DataFrame
    arcs: DataFrame
    refs: DataFrame
    by: list[str]
    key: list[str]
    crs: str
    max_arcs: int
    max_map_points: int | None = None

    @property
    def arc_key(self) -> list[str]:
        """The columns that uniquely identify an arc."""
        return ["arc_id", *self.by]

    def most_per_map(self, max_total: int) -> int:
        """Return an upper bound on the arcs or points per map, given a bound across all maps."""
        return (
            max_total
            if self.max_map_points is None
            else min(max_total, self.max_map_points)
        )

    def uses(self) -> DataFrame:
        """Return the arc references joined with their arcs' points."""
        return self.refs.join(self.arcs.select(*self.arc_key, "points"), self.arc_key)

    def materialized(self) -> "Topology":
        """Return a copy with materialized arcs, to avoid recomputing them for multiple outputs."""
        return replace(self, arcs=materialize(self.arcs))


def build_topology(
    layer: DataFrame, by: Sequence[str], ids: Sequence[str] = ("fid",)
) -> Topology:
    """Build each map's topology. `ids` identify a feature within its map; keys must not be null."""
    key = _union_column_names(ids, by)
    uses, max_map_points = _cut_layer(layer, by, key)
    topology = _topology_from_uses(
        uses, layer.drop(GEOM, POINT_COUNT), list(by), key, get_crs(layer)
    )
    return replace(topology, max_map_points=max_map_points)


def arc_uses(
    layer: DataFrame, by: Sequence[str], ids: Sequence[str] = ("fid",)
) -> DataFrame:
    """Split all rings at their junctions and return the `Topology.refs` rows with their points."""
    return _cut_layer(layer, by, _union_column_names(ids, by))[0].drop("n_uses")


def distinct_arcs(uses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate the output of `arc_uses` to one row per arc, with its use count.

    Rows that already have their map's `use_counts` in the n_uses column need no shuffle.
    """
    if "n_uses" in uses.columns:
        first_uses = uses.filter("n_uses > 0").select("arc_id", *by, "points", "n_uses")
        return first_uses.union(
            distinct_arcs(uses.filter("n_uses IS NULL").drop("n_uses"), by)
        )
    return uses.groupBy("arc_id", *by).agg(
        expr("any_value(points) AS points"), expr("int(count(*)) AS n_uses")
    )


def subset_topology(
    topology: Topology, selection: Column | DataFrame, by: Sequence[str] = ()
) -> Topology:
    """Filter the features, drop unused arcs and merge arcs that no longer meet at a junction.

    `selection` is either a filter condition on the features or a DataFrame of new features that
    includes the original key. Additional `by` columns split the result into smaller maps, and a
    feature may belong to several of them. Only arc endpoints are regrouped, which is much cheaper
    than rebuilding the topology.
    """
    features = (
        topology.features.filter(selection)
        if isinstance(selection, Column)
        else selection
    )
    by = _union_column_names(topology.by, by)
    key = _union_column_names(topology.key, by)
    ring_key = [*key, *RING_KEY]
    uses = materialize(topology.uses().join(features.select(*key), topology.key))

    point_key = ["x", "y", *by]
    junctions = (
        uses.select(
            "arc_id", *by, expr("array(points[0], element_at(points, -1)) AS ends")
        )
        .distinct()
        .select(*by, inline("ends"))
        .groupBy(*point_key)
        .agg(expr("count(*) >= 3 AS at_junction"))
        .filter("at_junction")
    )
    oriented_uses = uses.withColumn("points", expr(POINTS_ALONG_RING))
    oriented_uses = oriented_uses.selectExpr(
        "*", "points[0].x AS x", "points[0].y AS y"
    )
    oriented_uses = oriented_uses.join(junctions, point_key, "left")
    step_expr = """struct(
        seq,
        slice(points, 1, size(points) - 1) AS points,
        concat(array(at_junction), array_repeat(false, size(points) - 2)) AS marks)"""
    rings = oriented_uses.groupBy(*ring_key).agg(
        expr(f"sort_array(collect_list({step_expr})) AS steps")
    )
    rings = rings.select(
        *ring_key,
        expr("concat(flatten(steps.points), array(steps[0].points[0])) AS ring"),
        expr(
            "array_compact(transform(flatten(steps.marks), (m, i) -> if(m, i, NULL))) AS cuts"
        ),
    )
    return _topology_from_uses(
        _cut_rings(rings, ring_key), features, by, key, topology.crs
    )


def assemble_polygons(topology: Topology, keep_collapsed: bool = False) -> DataFrame:
    """Convert a topology back to a polygon layer with one row per feature.

    Unless `keep_collapsed` is set, rings simplified to fewer than three distinct points are
    dropped. Dropping a shell also drops its holes.
    """
    nested_arcs = nest_uses(
        topology.uses(), topology.key, expr(POINTS_ALONG_RING), GEOM
    )
    geometry_expr = (
        f"transform({GEOM}, rings -> transform(rings, arcs -> flatten(arcs)))"
    )
    layer = topology.features.join(nested_arcs, topology.key, "left")
    layer = with_shape(layer, remove_repeated_points(geometry_expr), topology.crs)
    if not keep_collapsed:
        layer = with_shape(layer, remove_collapsed_rings())
    return layer.select(*(f"`{name}`" for name in topology.features.columns), GEOM)


def nest_uses(
    uses: DataFrame, key: Sequence[str], item: Column, output_col: str
) -> DataFrame:
    """Collect one `item` per arc reference into arrays nested by polygon and ring, per feature."""
    # Repartition by feature first so that all three aggregations share a single shuffle.
    levels = [*RING_KEY, "seq"]
    nested = uses.select(*key, *levels, item.alias(output_col)).repartition(*key)
    while levels:
        collect_expr = f"sort_array(collect_list(struct({levels.pop()}, {output_col}))).{output_col} AS {output_col}"
        nested = nested.groupBy(*key, *levels).agg(expr(collect_expr))
    return nested


def map_sizes(topology: Topology, *constant_cols: str) -> DataFrame:
    """Return n_arcs, n_points (distinct) and length per map with arcs, counting each arc once.

    `constant_cols` are additional arc columns to pass through. They must be constant within a map.
    """
    endpoints = topology.arcs.select(
        *topology.by,
        *constant_cols,
        expr("size(points) - 2 AS n_inner"),
        line_length("points").alias("length"),
        expr("array(points[0], element_at(points, -1)) AS ends"),
    ).selectExpr("*", "posexplode(ends) AS (end_no, point)")
    return endpoints.groupBy(*topology.by, *constant_cols).agg(
        expr("count_if(end_no = 0) AS n_arcs"),
        expr("sum(if(end_no = 0, n_inner, 0)) + count(DISTINCT point) AS n_points"),
        expr("sum(if(end_no = 0, length, 0)) AS length"),
    )


def _cut_layer(
    layer: DataFrame, by: Sequence[str], key: list[str]
) -> tuple[DataFrame, int | None]:
    """Return a layer's `arc_uses` and, if computed, the point count of its largest map."""
    ring_key = [*key, *RING_KEY]
    layer = layer.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    if not by:
        return (
            _cut_rings(
                _with_cuts_by_point(_explode_rings(layer, key), by, ring_key), ring_key
            ),
            None,
        )

    is_large = col("_points") > limits.MAP_POINTS
    n_points = col(POINT_COUNT) if POINT_COUNT in layer.columns else point_count()
    maps, metrics = materialize_with_metrics(
        layer.groupBy(*by).agg(F.sum(n_points).alias("_points")),
        largest=F.max("_points"),
        n_maps=count("*"),
        n_large=count_if(is_large),
        small_points=coalesce(F.sum(when(~is_large, col("_points"))), lit(0)),
    )
    if not metrics["n_large"]:
        ring_dfs = [
            _with_cuts_by_map(_explode_rings(layer, key), by, metrics["small_points"])
        ]
    elif not metrics["small_points"]:
        ring_dfs = [_with_cuts_by_point(_explode_rings(layer, key), by, ring_key)]
    else:
        large_maps = broadcast_if_small(maps.filter(is_large).select(*by))
        small_map_rings = _explode_rings(
            layer.join(large_maps, list(by), "left_anti"), key
        )
        large_map_rings = _explode_rings(
            layer.join(large_maps, list(by), "left_semi"), key
        )
        ring_dfs = _with_cuts_by_map(
            small_map_rings, by, metrics["small_points"]
        ), _with_cuts_by_point(large_map_rings, by, ring_key)
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    uses = reduce(union, (_cut_rings(rings, ring_key) for rings in ring_dfs))
    if (
        metrics["n_maps"]
        < limits.MAPS_PER_CORE * layer.sparkSession.sparkContext.defaultParallelism
    ):
        uses = uses.drop("n_uses")
    return uses, metrics["largest"]


def _explode_rings(layer: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        layer.select(*key, posexplode(GEOM).alias("polygon_no", "rings"))
        .select(*key, "polygon_no", posexplode("rings").alias("ring_no", "ring"))
        .withColumn("ring", remove_repeated_line_points("ring"))
    )


def _with_cuts_by_map(rings: DataFrame, by: Sequence[str], n_points: int) -> DataFrame:
    """Add the cuts (junction positions per ring) and `use_counts` columns in a single shuffle."""

    def add_cuts(map_rings: pa.Table) -> pa.Table:
        lines = map_rings["ring"].combine_chunks()
        cuts = junction_positions(lines)
        return map_rings.append_column("cuts", cuts).append_column(
            "use_counts", use_counts(lines, cuts)
        )

    added_fields = StructType.fromDDL("cuts array<int>, use_counts array<int>")
    schema = StructType([*rings.schema, *added_fields])
    repartitioned = repartition_for_compute(
        rings, *by, tasks=ceil(n_points / limits.POINTS_PER_TASK)
    )
    return repartitioned.groupBy(*by).applyInArrow(add_cuts, schema)


def _with_cuts_by_point(
    rings: DataFrame, by: Sequence[str], ring_key: list[str]
) -> DataFrame:
    """Add the cuts column for maps of any size, at the cost of two more shuffles of every point."""
    # All three uses of `rings` below reuse this shuffle, so the layer is scanned only once.
    rings = rings.repartition(*ring_key)
    vertices = rings.selectExpr(
        "*", "posexplode(slice(ring, 1, size(ring) - 1)) AS (at, point)"
    )
    prev_point = "ring[if(at = 0, size(ring) - 2, at - 1)]"
    next_point = "ring[at + 1]"
    neighbour_hash = expr(
        f"xxhash64({prev_point}) ^ xxhash64({next_point}) AS neighbours"
    )
    vertices = vertices.select(*ring_key, "at", "point.x", "point.y", neighbour_hash)

    # A point is a junction unless it has the same two neighbours in every ring that contains it.
    point_key = ["x", "y", *by]
    neighbours_differ = expr("min(neighbours) != max(neighbours) AS differ")
    junctions = vertices.groupBy(*point_key).agg(neighbours_differ).filter("differ")
    cuts = (
        vertices.join(junctions, point_key, "left_semi")
        .groupBy(*ring_key)
        .agg(expr("sort_array(collect_list(at)) AS cuts"))
    )
    return rings.join(cuts, ring_key, "left")


def _cut_rings(rings: DataFrame, ring_key: Sequence[str]) -> DataFrame:
    """Split each ring at the positions in the cuts column, or at its minimum point if it has none."""
    default_cuts_expr = "array(int(array_position(ring, array_min(ring))) - 1)"
    cuts_expr = f"CASE WHEN array_size(cuts) > 0 THEN cuts WHEN size(ring) > 1 THEN {default_cuts_expr} END"
    first_cut_expr = "array_min(transform(cuts, (at, n) -> struct(ring[at], ring[at + 1], n AS n))).n"
    arc_points_expr = """
        if(cut_no + 1 < size(cuts),
           slice(ring, at + 1, cuts[cut_no + 1] - at + 1),
           concat(slice(ring, at + 1, size(ring) - at), slice(ring, 2, cuts[0])))"""
    quoted_key = [f"`{name}`" for name in ring_key]
    # If n_uses is non-nullable, Spark can prune the branch of `distinct_arcs` for uncounted uses.
    count_exprs = (
        ["coalesce(use_counts[cut_no], 0) AS n_uses"]
        if "use_counts" in rings.columns
        else []
    )
    seq_expr = "pmod(cut_no - lead, size(cuts))"
    return (
        rings.withColumn("cuts", expr(cuts_expr))
        .selectExpr("*", f"{first_cut_expr} AS lead")
        .selectExpr("*", "posexplode(coalesce(cuts, array())) AS (cut_no, at)")
        .selectExpr(
            *quoted_key,
            *count_exprs,
            f"{seq_expr} AS seq",
            f"{arc_points_expr} AS points",
        )
        .selectExpr(
            "* EXCEPT (points)", "reverse(points) < points AS reversed", "points"
        )
        .withColumn("points", expr(POINTS_ALONG_RING))
        .withColumn("arc_id", segment_id("points[0]", "points[1]"))
    )


def _topology_from_uses(
    uses: DataFrame, features: DataFrame, by: list[str], key: list[str], crs: str
) -> Topology:
    uses, n_uses = materialize_with_count(uses)
    refs = uses.drop("points", "n_uses")
    return Topology(features, distinct_arcs(uses, by), refs, by, key, crs, n_uses)


def _union_column_names(first: Sequence[str], second: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*first, *second]))
