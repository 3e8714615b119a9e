"""District-level jobs: size, compactness, version history, label placement and colouring."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    hypot,
    lag,
    lit,
    try_divide,
    when,
)

from districtlens.functions.geometry import (
    GEOM,
    area,
    first_moment,
    perimeter,
    polygon_count,
)
from districtlens.kernels.arrays import iter_shapes
from districtlens.kernels.shape_metrics import pole_of_inaccessibility, hull_area
from districtlens.operators.borders import border_graph
from districtlens.operators.coloring import greedy_colors
from districtlens.operators.history import merge_plans
from districtlens.operators.ranking import number_rows
from districtlens.operators.selection import select_district
from districtlens.plans.defaults import DISTRICT
from districtlens.plans.inputs import PLAN_DISTRICT_KEY, PLAN_KEY, load_districts
from districtlens.sources.catalog import load_repartitioned, load_table
from districtlens.sources.stored import JobOutput

# Centroid shifts below this threshold are treated as numerical noise.
MIN_SHIFT_M = 1.0


def extract_district(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    district: int | str = DISTRICT,
    column: str = "district",
) -> DataFrame:
    """Write one district as a layer per plan, and report its area and centroid across plans."""
    selected = select_district(
        load_table(spark, data_dir, "district_plans"), column, district
    )
    district_number = col(column).cast("int").alias("district")
    layer = selected.dropna(subset=GEOM).select(*PLAN_KEY, district_number, GEOM)
    saved_layer = JobOutput(spark, out_dir).save("district", layer, by="plan_year")
    centroid_cols = {
        f"centre_{axis}": try_divide(first_moment(axis), area()) for axis in "xy"
    }
    metrics = saved_layer.withColumns(
        {"n_polygons": polygon_count(), "area_m2": area(), **centroid_cols}
    )
    plan_window = Window.partitionBy("statefp").orderBy("plan_year")
    shift = hypot(*(col(name) - lag(name).over(plan_window) for name in centroid_cols))
    return metrics.drop(GEOM).withColumn(
        "moved_m", when(shift < MIN_SHIFT_M, 0.0).otherwise(shift)
    )


def district_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's Polsby-Popper score and convex hull ratio.

    plan_rank ranks the districts within each plan, starting with the least compact.
    """

    @arrow_udf("double")
    def hull_area_udf(shapes: pa.Array) -> pa.Array:
        return pa.array(map(hull_area, iter_shapes(shapes)), pa.float64())

    districts = load_districts(spark, data_dir).dropna(subset=GEOM)
    metric_cols = {
        "area_m2": area(),
        "perimeter_m": perimeter(),
        "hull": hull_area_udf(GEOM),
    }
    scores = districts.withColumns(metric_cols).selectExpr(
        f"* EXCEPT (hull, {GEOM})",
        "try_divide(4 * pi() * area_m2, perimeter_m * perimeter_m) AS polsby_popper",
        "least(try_divide(area_m2, hull), 1) AS hull_ratio",
    )
    ranked = number_rows(
        scores, PLAN_KEY, ["polsby_popper", "district"], "plan_rank", first=1
    )
    return ranked.withColumn("plan_rank", expr("int(plan_rank)"))


def district_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history table with one row per version of a district's boundary.

    The first run backfills all plans before the latest one. Every run then merges in new plans.
    """
    plans = load_districts(spark, data_dir)
    history = JobOutput(spark, out_dir).table("history")
    if not history.exists():
        (latest_year,) = (
            load_table(spark, data_dir, "district_plans")
            .select(F.max("plan_year"))
            .first()
        )
        history.write(
            merge_plans(None, plans.filter(col("plan_year") < lit(latest_year)))
        )
    history.write(merge_plans(history.read(), plans))
    return history.read().drop("last_plan", "fingerprint", GEOM)


def label_points(
    spark: SparkSession, data_dir: str, quality: float = 0.91
) -> DataFrame:
    """Compute a label point for each district by approximating its pole of inaccessibility.

    The point's distance to the nearest ring is at least `quality` times the maximum possible.
    """
    label_type = pa.struct({name: pa.float64() for name in ("x", "y", "clearance_m")})

    @arrow_udf("x double, y double, clearance_m double")
    def label_point_udf(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [pole_of_inaccessibility(shape, quality) for shape in iter_shapes(shapes)],
            label_type,
        )

    districts = load_repartitioned(spark, data_dir, "district_plans").dropna(
        subset=GEOM
    )
    return districts.withColumn("label", label_point_udf(GEOM)).select(
        "fid", *PLAN_DISTRICT_KEY, "label.*"
    )


def color_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily colour each plan with few colours so that adjacent districts always differ."""
    plans = load_repartitioned(spark, data_dir, "district_plans")
    borders = border_graph(plans, PLAN_KEY, "district")
    colored = greedy_colors(
        plans.selectExpr(*PLAN_KEY, "district AS node"), borders, PLAN_KEY
    )
    return colored.withColumnRenamed("node", "district")
