"""Jobs that simplify layers and measure the resulting loss of quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    try_divide,
)

from districtlens.execution import run_concurrently
from districtlens.functions.geometry import (
    GEOM,
    area,
    collapsed_ring_count,
    hole_count,
    point_count,
    polygon_count,
)
from districtlens.operators.repair import simplify_and_repair
from districtlens.operators.simplify import point_weights, simplify, simplify_to_levels
from districtlens.operators.topology import (
    arc_uses,
    assemble_polygons,
    build_topology,
    distinct_arcs,
    map_sizes,
)
from districtlens.plans.defaults import KEEP_MOSAICS, KEEP_OUTLINES, KEEP_PERCENTS
from districtlens.plans.inputs import PLAN_KEY
from districtlens.sources.catalog import load_repartitioned, load_tracts
from districtlens.sources.stored import JobOutput
from districtlens.sources.topology_tables import save_topology

# Weights below this threshold are floating-point noise on straight borders.
MIN_WEIGHT_M = 0.001

# Accuracy for percentile_approx: an estimated cutoff's relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 4000


def vertex_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Douglas-Peucker weight of every interior vertex of the county border arcs.

    Keeping only the vertices above a threshold simplifies the map to that tolerance.
    """
    arc_refs = arc_uses(
        load_repartitioned(spark, data_dir, "county_shapes"), ["statefp"]
    )
    arcs = distinct_arcs(arc_refs, ["statefp"]).withColumn("weights", point_weights())
    return arcs.selectExpr(
        "statefp", "points", "posexplode(weights) AS (i, weight)"
    ).selectExpr(
        "statefp",
        "points[i + 1].x AS x",
        "points[i + 1].y AS y",
        f"if(weight < {MIN_WEIGHT_M}D, 0D, weight) AS weight_m",
    )


def simplify_tracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: float = KEEP_MOSAICS,
) -> DataFrame:
    """Write tracts simplified by ground distance, and return statistics per state and vintage."""
    group_cols = ["vintage", "statefp"]
    topology = build_topology(load_tracts(spark, data_dir), group_cols, ["geoid"])
    simplified = simplify(topology, keep).materialized()
    JobOutput(spark, out_dir).table("tracts", by="vintage").write(
        assemble_polygons(simplified)
    )
    return simplified.arcs.groupBy(*group_cols).agg(
        count("*").alias("n_arcs"),
        F.sum("n_inner").alias("n_inner"),
        expr("sum(size(points) - 2) AS n_kept"),
        F.max("cutoff").alias("cutoff_m"),
    )


def simplify_vtds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: float = KEEP_OUTLINES,
) -> DataFrame:
    """Write VTDs rebuilt from simplified shared arcs, and return geometry statistics for each."""
    topology = build_topology(
        load_repartitioned(spark, data_dir, "vtd_shapes"), ["statefp"]
    )
    rebuilt = JobOutput(spark, out_dir).save(
        "vtds", assemble_polygons(simplify(topology, keep))
    )
    return rebuilt.select(
        "fid",
        polygon_count().alias("n_polygons"),
        hole_count().alias("n_holes"),
        point_count().alias("n_points"),
        coalesce(area(), lit(0.0)).alias("area_m2"),
    )


def simplification_report(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = KEEP_PERCENTS
) -> DataFrame:
    """Report retained points, collapsed rings and maximum area change per plan and level."""
    plans = load_repartitioned(spark, data_dir, "district_plans").dropna(subset=GEOM)
    topology = build_topology(plans.withColumn("full_area", area()), PLAN_KEY)
    levels = simplify_to_levels(
        topology, [percent / 100 for percent in percents]
    ).materialized()

    area_change = try_divide(F.abs(area() - col("full_area")), "full_area")
    distortion = (
        assemble_polygons(levels, keep_collapsed=True)
        .groupBy(*levels.by)
        .agg(
            F.sum(collapsed_ring_count()).alias("n_collapsed"),
            F.max(area_change).alias("change"),
        )
    )
    return (
        map_sizes(levels, "cutoff")
        .join(distortion, levels.by)
        .selectExpr(
            *PLAN_KEY,
            "int(round(100 * keep)) AS keep_percent",
            "cutoff AS cutoff_m",
            "n_points",
            "n_collapsed",
            "change AS max_area_change",
        )
    )


def repair_simplified_borders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: float = KEEP_OUTLINES,
) -> DataFrame:
    """Simplify each plan, restoring vertices wherever the simplified borders would cross.

    Writes the repaired topology and the crossing locations, and returns repair statistics per plan.
    """
    output = JobOutput(spark, out_dir)
    plans = load_repartitioned(spark, data_dir, "district_plans")
    repair = simplify_and_repair(build_topology(plans, PLAN_KEY), keep)
    run_concurrently(
        spark,
        lambda: output.table("crossings").write(repair.crossings),
        lambda: save_topology(repair.topology, output),
    )
    return repair.summary.withColumnRenamed("n_passes", "n_rounds")


def approx_simplify_cutoff(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = KEEP_PERCENTS
) -> DataFrame:
    """Estimate the tolerances that retain the given percentages of interior VTD border vertices.

    All tolerances come from a single quantile sketch.
    """
    arcs = distinct_arcs(
        arc_uses(load_repartitioned(spark, data_dir, "vtd_shapes"), by=()), by=()
    )
    weights = arcs.select(point_weights().alias("weights")).selectExpr(
        "explode(weights) AS weight"
    )
    # percentile_approx ranks in ascending order, so negate the weights to rank the largest first.
    quantiles = lit([percent / 100 for percent in percents])
    sketch = weights.agg(
        count("*").alias("n_inner"),
        percentile_approx(-col("weight"), quantiles, SKETCH_ACCURACY).alias("negated"),
    )
    return sketch.selectExpr(
        "n_inner", "posexplode(negated) AS (level, cutoff)"
    ).select(
        get(lit(list(percents)), "level").alias("keep_percent"),
        "n_inner",
        F.abs("cutoff").alias("cutoff_m"),
    )
