"""Feature adjacency and dissolve operations based on shared arcs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from districtlens.execution import materialize, repartition_for_compute
from districtlens.functions.crs import with_crs, with_shape
from districtlens.functions.geometry import (
    GEOM,
    SHAPE_TYPE,
    line_length,
    orient_rings,
    segment_id,
)
from districtlens.kernels.arrays import iter_lines, to_shape_array
from districtlens.kernels.rings import nest_rings, stitch_rings
from districtlens.operators.graph import connected_components
from districtlens.operators.ranking import with_group_totals
from districtlens.operators.topology import POINTS_ALONG_RING, arc_uses, build_topology

_COPIES_PER_TASK = 100


def border_graph(layer: DataFrame, by: Sequence[str], node_col: str) -> DataFrame:
    """Build an adjacency graph in which `node_col` values are neighbours if they share a segment."""
    arc_refs = arc_uses(layer, by, ids=["fid", node_col])
    return arc_refs.selectExpr(*by, f"`{node_col}` AS node", "arc_id AS link")


def feature_contacts(layer: DataFrame) -> DataFrame:
    """Return each pair of touching features (fid_a < fid_b) and their border length, shared.

    Features can only touch along whole arcs or at arc endpoints, so only those are used as join
    keys. Geometries are deduplicated before the join, and contacts are then expanded to duplicates.
    """
    start_point = "element_at(points, if(reversed, -1, 1))"
    arc_refs = arc_uses(layer, by=()).withColumns(
        {
            "length": line_length("points"),
            "corner": segment_id(start_point, start_point),
        }
    )
    contact_keys = arc_refs.selectExpr(
        "fid", "stack(2, arc_id, length, corner, 0D) AS (place, length)"
    )
    contact_keys = materialize(contact_keys.distinct())

    shape_hash = (
        "struct(bit_xor(xxhash64(1, place)), bit_xor(xxhash64(2, place))) AS shape"
    )
    hashed_features = contact_keys.groupBy("fid").agg(expr(shape_hash))
    features = with_group_totals(
        hashed_features, ["shape"], original=F.min("fid"), copies=count("*")
    )
    deduplicated = contact_keys.join(features.filter("fid = original"), "fid")
    contacts = (
        deduplicated.selectExpr("place", "fid AS a")
        .join(deduplicated.selectExpr("place", "fid AS b", "copies", "length"), "place")
        .filter("a < b OR a = b AND copies > 1")
        .groupBy("a", "b", "copies")
        .agg(F.sum("length").alias("shared"))
    )
    return _expand_to_duplicates(contacts, features)


def dissolve(
    layer: DataFrame, members: DataFrame, within: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Union the geometries of each group, returning a layer with `by` and the geometry.

    `members` has the columns `by` and fid, and may assign a feature to several groups. `within` is
    the subset of `by` that also exists in the layer. Duplicate geometries have no effect, and parts
    that touch only at points remain separate polygons. Only outline arcs are ever collected.
    """
    topology = build_topology(with_shape(layer, orient_rings()), within)
    arc_refs = materialize(
        topology.refs.join(members, topology.key).selectExpr(
            *by, "concat(fid, '/', polygon_no) AS node", "arc_id", "reversed"
        )
    )
    components = connected_components(arc_refs.withColumnRenamed("arc_id", "link"), by)

    # Every ring has its interior on the right, so an arc traversed in both directions is internal.
    outline = (
        arc_refs.groupBy("arc_id", *by)
        .agg(
            expr("min(node) AS node"),
            expr("min(reversed) AS reversed"),
            expr("min(reversed) = max(reversed) AS one_way"),
        )
        .filter("one_way")
        .join(components, ["node", *by])
        .join(topology.arcs, topology.arc_key)
        .groupBy("component", *by)
        .agg(expr(f"sort_array(collect_list({POINTS_ALONG_RING})) AS arcs"))
    )

    @arrow_udf(SHAPE_TYPE)
    def build_polygons(outlines: pa.Array) -> pa.Array:
        return to_shape_array(
            [nest_rings(stitch_rings(iter_lines(arcs.values))) for arcs in outlines]
        )

    polygons = outline.select(
        *by, "component", build_polygons("arcs").alias("polygons")
    )
    shape = expr(
        "flatten(sort_array(collect_list(struct(component, polygons))).polygons)"
    )
    return with_crs(polygons.groupBy(*by).agg(shape.alias(GEOM)), topology.crs)


def _expand_to_duplicates(contacts: DataFrame, features: DataFrame) -> DataFrame:
    """Expand each contact (a, b) to all duplicates of a and b, salting the join if b is skewed."""
    n_salts = f"ceil(copies / {_COPIES_PER_TASK})"
    left = contacts.join(features.selectExpr("original AS a", "fid AS one"), "a")
    left = left.selectExpr("*", f"pmod(xxhash64(one), {n_salts}) AS salt")
    right = features.selectExpr(
        "original AS b", "fid AS other", f"explode(sequence(0, {n_salts} - 1)) AS salt"
    )
    return (
        repartition_for_compute(left, "b", "salt")
        .join(right, ["b", "salt"], "left")
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS fid_a", "greatest(one, other) AS fid_b", "shared"
        )
    )
