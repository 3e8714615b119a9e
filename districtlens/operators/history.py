"""District boundary history (SCD Type 2): one row per run of plans with an unchanged geometry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lag, when

from districtlens.execution import broadcast_if_small
from districtlens.functions.crs import get_crs, with_crs
from districtlens.functions.geometry import GEOM, fingerprint

DISTRICT = ("statefp", "district")


def merge_plans(history: DataFrame | None, plans: DataFrame) -> DataFrame:
    """Create a history, or incrementally merge in plans newer than its latest for each state.

    A history has `DISTRICT`, version_no, valid_from, valid_to (the state's next plan, or null),
    last_plan, n_plans, fingerprint and the geometry. A null geometry means the district is absent.
    """
    if history is not None:
        watermarks = history.groupBy("statefp").agg(
            expr("max(coalesce(valid_to, last_plan)) AS seen")
        )
        plans = plans.join(broadcast_if_small(watermarks), "statefp", "left")
        plans = plans.filter("seen IS NULL OR plan_year > seen")
    periods = plans.filter(f"{GEOM} IS NOT NULL").select(
        *DISTRICT,
        expr("plan_year AS valid_from"),
        expr("int(NULL) AS valid_to"),
        expr("plan_year AS last_plan"),
        expr("1 AS n_plans"),
        fingerprint().alias("fingerprint"),
        GEOM,
    )
    if history is not None:
        periods = periods.unionByName(history.drop("version_no"))

    plan_years = plans.groupBy("statefp").agg(collect_set("plan_year").alias("years"))
    next_plan = expr(
        "coalesce(valid_to, array_min(filter(years, year -> year > last_plan)))"
    )
    joined = periods.join(broadcast_if_small(plan_years), "statefp", "left")
    return with_crs(
        _merge_unchanged_periods(joined.withColumn("valid_to", next_plan)),
        get_crs(plans),
    )


def _merge_unchanged_periods(periods: DataFrame) -> DataFrame:
    """Merge contiguous periods with the same geometry into a single version."""
    window = Window.partitionBy(*DISTRICT).orderBy("valid_from")
    is_continuation = (lag("valid_to").over(window) == col("valid_from")) & (
        lag("fingerprint").over(window) == col("fingerprint")
    )
    return (
        periods.withColumn("is_new", when(is_continuation, 0).otherwise(1))
        .withColumn("version_no", F.sum("is_new").over(window).cast("int"))
        .groupBy(*DISTRICT, "version_no")
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max_by(valid_to, valid_from) AS valid_to"),
            expr("max(last_plan) AS last_plan"),
            expr("int(sum(n_plans)) AS n_plans"),
            expr("any_value(fingerprint) AS fingerprint"),
            expr(f"min_by({GEOM}, valid_from) AS {GEOM}"),
        )
    )
