"""Douglas-Peucker simplification that retains a given fraction of each map's points.

A weight is computed once for every interior point of every arc. Each map then retains its arc
endpoints and those of its n interior points whose weight is at least the
ceil(keep_fraction * n)-th largest. Adjacent features share arcs, so their boundaries stay aligned.
"""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    try_element_at,
)

from districtlens.execution import (
    broadcast_if_small,
    materialize_with_metrics,
    variable_width_bytes,
)
from districtlens.functions.crs import GEOGRAPHIC_CRS
from districtlens.kernels.douglas_peucker import interior_point_weights
from districtlens.operators.ranking import share_cutoffs
from districtlens.operators.topology import Topology

# Whether the point at index i of an arc is retained. A null cutoff drops all interior points.
KEEP_POINT_SQL = "i = 0 OR i > size(weights) OR weights[i - 1] >= cutoff"


def point_weights(points_col: str = "points", on_sphere: bool = False) -> Column:
    """Compute an arc's interior point weights as planar distances, or in metres if `on_sphere`."""

    @arrow_udf("array<double>")
    def douglas_peucker(arcs: pa.Array) -> pa.Array:
        return interior_point_weights(arcs, on_sphere)

    # Mark the UDF nondeterministic so that a filter on the weights does not evaluate it twice.
    return douglas_peucker.asNondeterministic()(points_col)


def with_cutoffs(topology: Topology, shares: Sequence[float]) -> Topology:
    """Add weights and cutoffs (the minimum weight its map retains, per share) to each arc.

    Geographic layers use spherical distances. All others use planar distances in their own units.
    """
    weights = point_weights(on_sphere=topology.crs in GEOGRAPHIC_CRS)
    arcs_df, metrics = materialize_with_metrics(
        topology.arcs.withColumn("weights", weights),
        n_arcs=count("*"),
        key_bytes=variable_width_bytes(topology.arcs, *topology.by),
        n_weights=expr("coalesce(sum(size(weights)), 0)"),
    )
    max_weights = topology.most_per_map(metrics["n_weights"])
    cutoffs_df = (
        share_cutoffs(arcs_df, topology.by, "weights", shares, max_weights)
        .groupBy(*topology.by)
        .agg(expr("map_from_entries(collect_list(struct(share, cutoff))) AS cutoffs"))
    )
    cutoffs_df = broadcast_if_small(cutoffs_df, metrics["n_arcs"], metrics["key_bytes"])
    return replace(topology, arcs=arcs_df.join(cutoffs_df, topology.by, "left"))


def simplify(topology: Topology, keep_fraction: float) -> Topology:
    """Simplify each map, retaining `keep_fraction` of its interior points.

    Adds two columns to the arcs: n_inner (the original interior point count) and the map's cutoff.
    """
    return _drop_points_below_cutoff(
        with_cutoffs(topology, [keep_fraction]), lit(float(keep_fraction))
    )


def simplify_to_levels(topology: Topology, shares: Sequence[float]) -> Topology:
    """Simplify each map to several shares at once. The `keep` column identifies each level."""
    weighted = with_cutoffs(topology, shares)
    keep_fraction = explode(lit([float(share) for share in shares]))
    replicated = replace(
        weighted,
        features=weighted.features.withColumn("keep", keep_fraction),
        arcs=weighted.arcs.withColumn("keep", keep_fraction),
        refs=weighted.refs.withColumn("keep", keep_fraction),
        by=[*weighted.by, "keep"],
        key=[*weighted.key, "keep"],
        max_arcs=weighted.max_arcs * len(shares),
    )
    return _drop_points_below_cutoff(replicated, col("keep"))


def _drop_points_below_cutoff(weighted: Topology, keep_fraction: Column) -> Topology:
    arcs_df = weighted.arcs.withColumn(
        "cutoff", try_element_at("cutoffs", keep_fraction)
    ).withColumns(
        {
            "points": expr(f"filter(points, (p, i) -> {KEEP_POINT_SQL})"),
            "n_inner": size("weights"),
        }
    )
    return replace(weighted, arcs=arcs_df.drop("weights", "cutoffs"))
