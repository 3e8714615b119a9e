"""Spatial overlays between layers: intersecting features and their intersection areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from districtlens.functions.geometry import GEOM
from districtlens.operators.reproject import to_wgs84
from districtlens.operators.spatial_join import spatial_join
from districtlens.plans.defaults import TOUCH_TOLERANCE_M2
from districtlens.plans.inputs import (
    PLAN_DISTRICT_KEY,
    PLAN_KEY,
    load_districts,
    load_plan_terms,
    load_projected_tracts,
)
from districtlens.sources.catalog import TRACT_SUFFIXES, load_table, load_tracts
from districtlens.sources.stored import JobOutput

# Boundaries from different agencies misalign, leaving slivers below this share of the smaller
# feature's area.
SLIVER_SHARE = 0.01


def all_district_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracts that intersect each district of each plan, using full-resolution geometry.

    Each plan uses the latest tract vintage at or before its year, falling back to the oldest.
    """
    vintages_sql = f"array{tuple(TRACT_SUFFIXES)}"
    plan_vintage_sql = f"coalesce(array_max(filter({vintages_sql}, v -> v <= plan_year)), array_min({vintages_sql}))"
    districts = to_wgs84(load_districts(spark, data_dir)).withColumn(
        "vintage", expr(plan_vintage_sql)
    )
    tracts = load_tracts(spark, data_dir).select("vintage", "statefp", "geoid", GEOM)
    pairs = spatial_join(tracts, districts, on=["vintage", "statefp"])
    return pairs.select(*PLAN_DISTRICT_KEY, "geoid")


def vtd_district_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify intersecting VTD-district pairs, across states, as touches, within or overlaps."""
    vtds = load_table(spark, data_dir, "vtd_shapes").selectExpr("fid AS vtd_fid", GEOM)
    return spatial_join(vtds, load_districts(spark, data_dir), areas=True).selectExpr(
        "vtd_fid",
        *PLAN_DISTRICT_KEY,
        f"""CASE WHEN common_area <= {TOUCH_TOLERANCE_M2} THEN 'touches'
                 WHEN left_area - common_area <= {TOUCH_TOLERANCE_M2} THEN 'within'
                 ELSE 'overlaps' END AS relation""",
    )


def tract_vtd_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tract-VTD crosswalk used to reallocate values between the two layers by area."""
    pairs = crosswalk(
        load_projected_tracts(spark, data_dir),
        load_table(spark, data_dir, "vtd_shapes"),
    )
    return JobOutput(spark, out_dir).save("crosswalk", pairs)


def crosswalk(tracts: DataFrame, vtds: DataFrame) -> DataFrame:
    """Return the area of each tract-VTD intersection and its share of each, excluding slivers."""
    pairs = spatial_join(
        tracts, vtds.select("statefp", "fid", GEOM), on=["statefp"], areas=True
    )
    min_area_sql = f"{SLIVER_SHARE} * least(left_area, right_area)"
    return pairs.filter(
        f"common_area > 0 AND common_area >= {min_area_sql}"
    ).selectExpr(
        "geoid",
        "fid AS vtd_fid",
        "common_area AS area_m2",
        "common_area / left_area AS tract_share",
        "common_area / right_area AS vtd_share",
    )


def plan_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's intersection area with each district in its state's next plan."""
    districts = load_districts(spark, data_dir)
    old_districts = districts.join(
        load_plan_terms(spark, data_dir), PLAN_KEY
    ).withColumnsRenamed(
        {"plan_year": "old_plan", "district": "old_district", "next_plan": "new_plan"}
    )
    new_districts = districts.withColumnsRenamed(
        {"plan_year": "new_plan", "district": "new_district"}
    )
    pairs = spatial_join(
        old_districts, new_districts, on=["statefp", "new_plan"], areas=True
    )
    return pairs.filter(f"common_area > {TOUCH_TOLERANCE_M2}").selectExpr(
        *("statefp", "old_plan", "old_district", "new_district", "new_plan"),
        "common_area AS area_m2",
        "common_area / left_area AS old_share",
        "common_area / right_area AS new_share",
    )


def county_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the districts that overlap each county in each plan, with the largest area share."""
    counties = load_table(spark, data_dir, "county_shapes").dropna(subset=GEOM)
    counties = counties.select("statefp", "fid", "fips", GEOM)
    splits = (
        spatial_join(
            counties, load_districts(spark, data_dir), on=["statefp"], areas=True
        )
        .filter(f"common_area > {TOUCH_TOLERANCE_M2}")
        .groupBy(*PLAN_KEY, "fid")
        .agg(
            expr("int(count(*)) AS n_districts"),
            expr(
                "array_join(sort_array(collect_list(district)), ',') AS district_list"
            ),
            expr("max(common_area / left_area) AS largest_share"),
        )
    )
    return (
        counties.join(load_plan_terms(spark, data_dir), "statefp")
        .join(splits, [*PLAN_KEY, "fid"], "left")
        .fillna({"n_districts": 0})
        .select(
            "statefp",
            "fips",
            "plan_year",
            "n_districts",
            "district_list",
            "largest_share",
        )
    )
