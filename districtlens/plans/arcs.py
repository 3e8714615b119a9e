"""Jobs that decompose polygon layers into shared arcs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, size

from districtlens.functions.geometry import line_length
from districtlens.operators.quantize import GRID, quantize
from districtlens.operators.topology import (
    RING_KEY,
    arc_uses,
    build_topology,
    map_sizes,
    subset_topology,
)
from districtlens.plans.inputs import COUNTY_KEY, PLAN_KEY
from districtlens.sources.catalog import load_repartitioned
from districtlens.sources.stored import JobOutput
from districtlens.sources.topology_tables import save_topology

# The first two points of an arc, which uniquely identify it within its map.
FIRST_SEGMENT = [f"points[{n}].{axis} AS {axis}{n}" for n in (0, 1) for axis in "xy"]


def build_arcs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each state's VTDs as features, arcs and ring references, and summarize each arc."""
    topology = build_topology(
        load_repartitioned(spark, data_dir, "vtd_shapes"), ["statefp"]
    )
    return save_topology(topology, JobOutput(spark, out_dir)).arcs.select(
        "statefp",
        *map(expr, FIRST_SEGMENT),
        expr("element_at(points, -1).x AS end_x"),
        expr("element_at(points, -1).y AS end_y"),
        size("points").alias("n_points"),
        line_length("points").alias("length_m"),
        "n_uses",
    )


def ring_arc_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district ring as a sequence of references to its plan's arcs."""
    uses = arc_uses(load_repartitioned(spark, data_dir, "district_plans"), PLAN_KEY)
    return uses.selectExpr("fid", *RING_KEY, "seq", *FIRST_SEGMENT, "reversed")


def county_topologies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, where: str = "true"
) -> DataFrame:
    """Split each state's VTD topology by county, write it, and report arc counts before and after.

    `where` is a SQL predicate that selects the features to keep.
    """
    state_topology = build_topology(
        load_repartitioned(spark, data_dir, "vtd_shapes"), ["statefp"]
    )
    county_topology = save_topology(
        subset_topology(state_topology, expr(where), COUNTY_KEY),
        JobOutput(spark, out_dir),
    )
    original_counts = (
        county_topology.features.join(state_topology.refs, state_topology.key, "left")
        .groupBy(*COUNTY_KEY)
        .agg(
            count_distinct("fid").alias("n_features"),
            count_distinct("arc_id").alias("arcs_before"),
        )
    )
    sizes = map_sizes(county_topology).withColumnsRenamed(
        {"n_arcs": "arcs_after", "length": "length_m"}
    )
    return original_counts.join(sizes, COUNTY_KEY, "left").fillna(0)


def quantize_arcs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each state's quantized, delta-encoded county arcs and grid, and return the deltas."""
    topology = build_topology(
        load_repartitioned(spark, data_dir, "county_shapes"), ["statefp"]
    )
    arcs = quantize(topology).arcs.selectExpr("statefp", *FIRST_SEGMENT, *GRID, "steps")
    saved_arcs = JobOutput(spark, out_dir).save("arcs", arcs).drop(*GRID)
    deltas = saved_arcs.selectExpr(
        "* EXCEPT (steps)", "posexplode(steps) AS (point_no, step)"
    )
    return deltas.selectExpr("* EXCEPT (step)", "step[0] AS dx", "step[1] AS dy")
