"""Demographic and electoral impact of district plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide

from districtlens.functions.geometry import GEOM
from districtlens.functions.shares import two_party_leader
from districtlens.operators.census import known_persons
from districtlens.operators.ranking import with_group_totals
from districtlens.operators.returns import VTD_KEY, top_race_votes
from districtlens.operators.spatial_join import spatial_join
from districtlens.plans.defaults import CENSUS_YEAR, TOUCH_TOLERANCE_M2
from districtlens.plans.inputs import (
    PLAN_DISTRICT_KEY,
    PLAN_KEY,
    load_districts,
    load_drawable_vtds,
    load_projected_tracts,
    load_tract_points,
)
from districtlens.sources.catalog import load_census, load_table, load_tracts

# Areas in square metres are rounded to this many decimal places when checking for ties.
AREA_DIGITS = 3


def district_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's population, deviation from ideal size and Hispanic adult share.

    Each tract is assigned entirely to the district that contains its internal point.
    """
    totals = (
        _assign_tracts_to_districts(
            load_tract_points(spark, data_dir), load_districts(spark, data_dir)
        )
        .join(known_persons(*load_census(spark, data_dir)), "geoid", "left")
        .groupBy(*PLAN_DISTRICT_KEY)
        .agg(
            count("*").alias("n_tracts"),
            *_sum_columns("population", "adults", "hispanic_adults"),
        )
    )
    districts = load_table(spark, data_dir, "district_plans").select(*PLAN_DISTRICT_KEY)
    filled = districts.join(totals, PLAN_DISTRICT_KEY, "left").fillna(0)
    return with_group_totals(filled, PLAN_KEY, ideal=avg("population")).selectExpr(
        "* EXCEPT (ideal)",
        "try_divide(hispanic_adults, adults) AS hispanic_share",
        "try_divide(population, ideal) - 1 AS deviation",
    )


def area_weighted_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adults and Hispanic adults per district, apportioning split tracts by area."""
    tracts = load_projected_tracts(spark, data_dir)
    weighted_sum = "sum({0} * try_divide(common_area, left_area)) AS {0}".format
    totals = (
        spatial_join(
            tracts, load_districts(spark, data_dir), on=["statefp"], areas=True
        )
        .join(known_persons(*load_census(spark, data_dir)), "geoid", "left")
        .groupBy(*PLAN_DISTRICT_KEY)
        .agg(expr(weighted_sum("adults")), expr(weighted_sum("hispanic_adults")))
    )
    districts = load_table(spark, data_dir, "district_plans").dropna(subset=GEOM)
    filled = (
        districts.select(*PLAN_DISTRICT_KEY)
        .join(totals, PLAN_DISTRICT_KEY, "left")
        .fillna(0)
    )
    return filled.withColumn("hispanic_share", try_divide("hispanic_adults", "adults"))


def population_moves(
    spark: SparkSession, data_dir: str, old_plan: int = 2006, new_plan: int = 2012
) -> DataFrame:
    """Count the adults and Hispanic adults that a new plan retains in or moves from each district.

    Tracts are assigned by internal point. The district is null if no district contains the point.
    """
    districts = load_districts(spark, data_dir).filter(
        col("plan_year").isin(old_plan, new_plan)
    )
    assignments = (
        _assign_tracts_to_districts(load_tract_points(spark, data_dir), districts)
        .groupBy("geoid")
        .agg(
            expr(f"max(if(plan_year = {old_plan}, district, NULL)) AS old_district"),
            expr(f"max(if(plan_year = {new_plan}, district, NULL)) AS new_district"),
        )
    )
    moves = (
        load_tracts(spark, data_dir, CENSUS_YEAR)
        .join(assignments, "geoid", "left")
        .join(known_persons(*load_census(spark, data_dir)), "geoid", "left")
        .groupBy("statefp", "old_district", "new_district")
        .agg(count("*").alias("n_tracts"), *_sum_columns("adults", "hispanic_adults"))
    )
    return with_group_totals(
        moves, ["statefp", "old_district"], old=F.sum("adults")
    ).selectExpr("* EXCEPT (old)", "try_divide(adults, old) AS share_of_old")


def county_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's adults by plan and district, with their share of the district's adults.

    A drop in `share_of_district` between plans means the county lost influence over that seat.
    Each tract is assigned entirely to the district that contains its internal point.
    """
    points = load_tract_points(spark, data_dir)
    districts = load_districts(spark, data_dir)
    county_totals = (
        _assign_tracts_to_districts(points, districts)
        .join(
            load_tracts(spark, data_dir, CENSUS_YEAR).select("geoid", "countyfp"),
            "geoid",
        )
        .join(known_persons(*load_census(spark, data_dir)), "geoid", "left")
        .groupBy(*PLAN_DISTRICT_KEY, "countyfp")
        .agg(*_sum_columns("adults", "hispanic_adults"))
    )
    return with_group_totals(
        county_totals, PLAN_DISTRICT_KEY, in_district=F.sum("adults")
    ).selectExpr(
        "* EXCEPT (in_district)", "try_divide(adults, in_district) AS share_of_district"
    )


def votes_under_each_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaggregate each election's top race votes to the districts of every plan.

    Each VTD is assigned entirely to the district with the largest area of overlap.
    """
    features = load_drawable_vtds(spark, data_dir)
    min_fids = features.groupBy(*VTD_KEY).agg(F.min("fid").alias("fid"))
    vtds = features.join(min_fids, "fid", "left_semi").select(*VTD_KEY, GEOM)
    max_overlap_district = f"min_by(district, struct(-round(common_area, {AREA_DIGITS}), district)) AS district"
    assignments = (
        spatial_join(vtds, load_districts(spark, data_dir), on=["statefp"], areas=True)
        .filter(f"common_area > {TOUCH_TOLERANCE_M2}")
        .groupBy(*VTD_KEY, "plan_year")
        .agg(expr(max_overlap_district))
    )
    return (
        assignments.join(
            top_race_votes(load_table(spark, data_dir, "election_returns")), VTD_KEY
        )
        .groupBy(*PLAN_DISTRICT_KEY, "election_year")
        .agg(
            count("*").alias("n_vtds"),
            *_sum_columns("total_votes", "dem_votes", "rep_votes"),
        )
        .withColumn("leader", two_party_leader())
    )


def _assign_tracts_to_districts(points: DataFrame, districts: DataFrame) -> DataFrame:
    """Assign each tract to the lowest-numbered district containing its point in each plan."""
    matches = spatial_join(points, districts, on=["statefp"])
    return matches.groupBy("geoid", *PLAN_KEY).agg(F.min("district").alias("district"))


def _sum_columns(*columns: str) -> list[Column]:
    return [expr(f"sum(coalesce({name}, 0)) AS {name}") for name in columns]
