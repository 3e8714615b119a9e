"""Estimate Hispanic and non-Hispanic voting behavior from VTD demographics and results."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, min_by

from districtlens.execution import materialize
from districtlens.functions.geometry import GEOM, area, fingerprint
from districtlens.functions.shares import two_party_share
from districtlens.operators.census import complete_adults, known_persons
from districtlens.operators.ecological import estimate_group_rates
from districtlens.operators.ranking import with_group_totals
from districtlens.operators.regression import fit_lines
from districtlens.operators.returns import (
    ELECTION_KEY,
    VTD_KEY,
    top_race_votes,
    filter_has_vtd,
)
from districtlens.operators.spatial_join import spatial_join
from districtlens.plans.inputs import load_projected_tracts, load_tract_points
from districtlens.sources.catalog import load_census, load_repartitioned, load_table

TURNOUT_COLUMNS = ("hispanic_turnout", "other_turnout")
SUPPORT_COLUMNS = ("hispanic_support", "other_support")

# Minimum share of a VTD's area that needs complete census counts for reliable demographics.
MIN_COVERAGE = 0.9


def polarized_voting_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's Democratic share per state and election by ecological regression.

    VTD results are regressed on Hispanic share, and the fit is evaluated at 0% and 100% Hispanic.
    Each tract is assigned entirely to the VTD that contains its internal point.
    """
    features = load_table(spark, data_dir, "vtd_shapes").select("fid", *VTD_KEY, GEOM)
    demographics = (
        spatial_join(load_tract_points(spark, data_dir), features, on=["statefp"])
        .groupBy(col("geoid").alias("geoid2"), "statefp")
        .agg(min_by("cntyvtd", "fid").alias("cntyvtd"))
        .join(complete_adults(*load_census(spark, data_dir)), "geoid2")
        .groupBy(*VTD_KEY)
        .agg(expr("try_divide(sum(hispanic_adults), sum(adults)) AS x"))
    )
    results = top_race_votes(load_table(spark, data_dir, "election_returns"))
    vtds = results.withColumn("y", two_party_share()).join(demographics, VTD_KEY)
    fits = fit_lines(
        vtds.dropna(subset=["x", "y"]), ELECTION_KEY, "x", "y", "dem_votes + rep_votes"
    )
    return fits.selectExpr(
        *ELECTION_KEY,
        "n_rows AS n_vtds",
        "at_zero AS other_support",
        "at_one AS hispanic_support",
    )


def vtd_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total and Hispanic adults per VTD by area-weighted interpolation of tract counts.

    Only VTDs with a key and a geometry are included. State totals are preserved: adults outside
    those VTDs go in a row with a null cntyvtd. Missing counts are treated as 0, and coverage is the
    share of a VTD's area in tracts with complete counts. Features are deduplicated by key and
    geometry.
    """
    total, hispanic = load_census(spark, data_dir)
    features = filter_has_vtd(load_repartitioned(spark, data_dir, "vtd_shapes")).dropna(
        subset=GEOM
    )
    deduped = features.groupBy(*VTD_KEY, fingerprint().alias("shape"))
    deduped = materialize(
        deduped.agg(F.min("fid").alias("fid"), F.max(area()).alias("land"))
    )
    tracts = load_projected_tracts(spark, data_dir)
    shapes = features.select("statefp", "fid", GEOM)
    overlaps = spatial_join(tracts, shapes, on=["statefp"], areas=True).filter(
        "common_area > 0"
    )
    overlaps = overlaps.join(deduped.select("fid", "cntyvtd"), "fid")
    # Normalize the weights so that overlapping VTDs do not double-count adults.
    weights = with_group_totals(
        overlaps, ["geoid"], claimed=F.sum("common_area")
    ).selectExpr(
        "geoid",
        *VTD_KEY,
        "common_area",
        "common_area / greatest(left_area, claimed) AS share",
    )

    complete_tracts = complete_adults(total, hispanic).selectExpr(
        "geoid2 AS geoid", "true AS complete"
    )
    population = known_persons(total, hispanic).join(complete_tracts, "geoid", "left")
    population = materialize(
        population.withColumn("hispanic_adults", least("hispanic_adults", "adults"))
    )
    allocated = weights.groupBy("geoid").agg(F.sum("share").alias("placed"))
    unallocated = population.join(allocated, "geoid", "left").selectExpr(
        "*",
        "left(geoid, 4) AS statefp",
        "greatest(1 - coalesce(placed, 0), 0) AS share",
    )
    dfs = [
        weights.join(population, "geoid"),
        unallocated,
        deduped.select(*VTD_KEY, "land"),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    coverage_sql = "try_divide(sum(if(complete, common_area, 0)), sum(land))"
    return combined.groupBy(*VTD_KEY).agg(
        expr("coalesce(sum(share * adults), 0) AS adults"),
        expr("coalesce(sum(share * hispanic_adults), 0) AS hispanic_adults"),
        expr(
            "try_divide(sum(share * hispanic_adults), sum(share * adults)) AS hispanic_share"
        ),
        expr(f"{coverage_sql} AS coverage"),
    )


def precinct_group_vote_inference(
    spark: SparkSession, data_dir: str, level: float = 0.9
) -> DataFrame:
    """Estimate each group's turnout and Democratic share in each VTD's top race, with intervals.

    Every reporting VTD has a row. If its estimates are null, the basis column gives the reason.
    """
    results = top_race_votes(load_table(spark, data_dir, "election_returns"))
    return infer_group_votes(
        results.join(vtd_demographics(spark, data_dir), VTD_KEY, "left"), level
    )


def infer_group_votes(vtds: DataFrame, level: float = 0.9) -> DataFrame:
    """Run two-stage ecological inference: turnout by group, then vote choice by group.

    `vtds` has one row per election and VTD, with vote totals and the `vtd_demographics` columns.
    Unless its basis is 'sound', a VTD gets null estimates and does not affect those of other VTDs.
    The other values are no_shape, no_adults, partly_counted and more_votes_than_adults. In those
    cases the voter demographics are unknown, so any interval would overstate the certainty.
    """
    basis_sql = f"""
        CASE WHEN adults IS NULL THEN 'no_shape'
             WHEN adults = 0 THEN 'no_adults'
             WHEN coverage < {MIN_COVERAGE} THEN 'partly_counted'
             WHEN total_votes > adults THEN 'more_votes_than_adults'
             ELSE 'sound' END"""
    observed = vtds.withColumn("basis", expr(basis_sql)).select(
        *ELECTION_KEY,
        *("cntyvtd", "basis", "adults", "hispanic_share", "total_votes"),
        expr("if(basis = 'sound', total_votes / adults, NULL) AS turnout"),
        two_party_share().alias("dem_share"),
    )
    with_turnout = estimate_group_rates(
        observed,
        ELECTION_KEY,
        "hispanic_share",
        "turnout",
        "adults",
        TURNOUT_COLUMNS,
        level,
    )
    to_voter_share = "if(turnout > 0, least(hispanic_share * coalesce({}, 0) / turnout, 1), NULL)".format
    share_sql = to_voter_share("hispanic_turnout")
    margin_sql = to_voter_share("(hispanic_turnout_high - hispanic_turnout_low) / 2")
    return estimate_group_rates(
        with_turnout,
        ELECTION_KEY,
        share_sql,
        "dem_share",
        "total_votes",
        SUPPORT_COLUMNS,
        level,
        margin_sql,
    )
