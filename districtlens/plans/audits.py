"""Data quality checks to run on the inputs before joining or mapping them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    create_map,
    explode,
    expr,
    lit,
    struct,
)

from districtlens.execution import materialize, run_concurrently
from districtlens.functions.crs import with_shape
from districtlens.functions.geometry import (
    GEOM,
    fingerprint,
    has_repeated_point,
    has_wrong_winding,
    orient_rings,
    remove_repeated_points,
)
from districtlens.operators.census import (
    ALL_CELLS,
    BANDS_BY_SEX,
    EVERYONE,
    FEMALES,
    MALES,
    band_sum,
)
from districtlens.operators.lookup import Lookup
from districtlens.operators.returns import (
    ELECTION_KEY,
    RACE_KEY,
    VTD_KEY,
    house_district,
    house_race_votes,
    house_races,
    total_votes,
    filter_has_vtd,
)
from districtlens.operators.spatial_join import spatial_join
from districtlens.plans.defaults import CENSUS_YEAR, TOUCH_TOLERANCE_M2
from districtlens.plans.inputs import (
    PLAN_DISTRICT_KEY,
    PLAN_KEY,
    load_districts,
    load_drawable_vtds,
    load_plan_terms,
)
from districtlens.sources.catalog import (
    load_census,
    load_repartitioned,
    load_table,
    load_tracts,
    repartition_if_compact,
)
from districtlens.sources.stored import JobOutput


def geometry_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the VTD layer's faults and a copy with correct winding order and no repeated points."""
    output = JobOutput(spark, out_dir)
    vtds = load_repartitioned(spark, data_dir, "vtd_shapes")
    cleaned = with_shape(with_shape(vtds, remove_repeated_points()), orient_rings())
    faults, _ = run_concurrently(
        spark,
        lambda: output.save("faults", layer_faults(vtds)),
        lambda: output.table("cleaned").write(cleaned),
    )
    return faults


def layer_faults(vtds: DataFrame) -> DataFrame:
    """Return one row (fid, fault, statefp) per feature and failed check."""
    features = materialize(
        vtds.select(
            "fid",
            *VTD_KEY,
            fingerprint().alias("shape"),
            has_repeated_point().alias("repeated_point"),
            has_wrong_winding().alias("wrong_winding"),
        )
    )
    flagged = features = features.withColumn("key", struct(*VTD_KEY))
    duplicate_checks = [
        ("shared_key", "key", filter_has_vtd(features)),
        ("same_shape", "shape", features),
    ]
    for fault, key, df in duplicate_checks:
        duplicates = df.groupBy(key).agg((count("*") > 1).alias(fault)).filter(fault)
        flagged = Lookup(duplicates).join(flagged, "left", spread_by=col("fid"))
    fault_conditions = {
        "no_shape": "shape IS NULL",
        "no_key": "coalesce(cntyvtd, '') = ''",
        **{
            name: name
            for name in ("shared_key", "same_shape", "repeated_point", "wrong_winding")
        },
    }
    return flagged.select(
        "fid", explode(_found(fault_conditions)).alias("fault"), "statefp"
    )


def census_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a report of missing data, duplicates and inconsistent counts in both census tables."""
    total, hispanic = map(_find_census_faults, load_census(spark, data_dir))
    tracts = (
        load_tracts(spark, data_dir, CENSUS_YEAR)
        .selectExpr("geoid AS geoid2")
        .join(total.toDF("geoid2", "total_cells", "total_faults"), "geoid2", "full")
        .join(hispanic, "geoid2", "full")
    )
    exceeds_total = "array_contains(zip_with(cells, total_cells, (part, whole) -> part > whole), true)"
    faults_by_table = create_map(
        lit("census_total"),
        expr("coalesce(total_faults, array('missing'))"),
        lit("census_hispanic"),
        concat(
            expr("coalesce(faults, array('missing'))"),
            _found({"above_total": exceeds_total}),
        ),
    )
    exploded = tracts.select(
        "geoid2", explode(faults_by_table).alias("table_name", "found")
    )
    faults = exploded.selectExpr("table_name", "geoid2", "explode(found) AS fault")
    return JobOutput(spark, out_dir).save("faults", faults)


def returns_shape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many House votes and VTDs match a geometry or not, per state and election."""
    returns = house_races(load_table(spark, data_dir, "election_returns"))
    drawable_vtds = load_drawable_vtds(spark, data_dir).select(*VTD_KEY).distinct()
    coverage = (
        total_votes(returns, [*ELECTION_KEY, "cntyvtd"])
        .join(drawable_vtds.withColumn("drawn", lit(True)), VTD_KEY, "left")
        .groupBy(*ELECTION_KEY)
        .agg(
            expr("count(drawn) AS n_matched"),
            expr("count_if(drawn IS NULL AND cntyvtd != '') AS n_without_shape"),
            expr("sum(if(drawn, total_votes, 0)) AS mapped_votes"),
            expr("sum(if(drawn, 0, total_votes)) AS lost_votes"),
        )
    )
    return coverage.join(
        drawable_vtds.groupBy("statefp").count(), "statefp", "left"
    ).selectExpr(
        *ELECTION_KEY,
        "n_matched",
        "n_without_shape",
        "coalesce(count, 0) - n_matched AS n_without_returns",
        "mapped_votes",
        "lost_votes",
    )


def misfiled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each House race's reporting VTDs that do not overlap its district, and their votes.

    Districts come from the plan in effect at the election. Only VTDs and districts with a geometry
    can be checked, and n_vtds is the number of VTDs checked.
    """
    districts = load_districts(spark, data_dir)
    vtds = load_drawable_vtds(spark, data_dir)
    plan_in_effect = "election_year >= plan_year AND (next_plan IS NULL OR election_year < next_plan)"
    vtd_votes = materialize(
        house_race_votes(load_table(spark, data_dir, "election_returns"))
        .withColumn("district", house_district())
        .join(load_plan_terms(spark, data_dir), "statefp")
        .filter(plan_in_effect)
        .join(vtds, VTD_KEY, "left_semi")
        .join(districts.dropna(subset=GEOM), PLAN_DISTRICT_KEY, "left_semi")
    )
    active_districts = districts.join(
        vtd_votes.select(*PLAN_KEY).distinct(), PLAN_KEY, "left_semi"
    )
    overlaps = (
        spatial_join(
            vtds.select(*VTD_KEY, GEOM), active_districts, on=["statefp"], areas=True
        )
        .groupBy("cntyvtd", *PLAN_DISTRICT_KEY)
        .agg(expr(f"max(common_area) > {TOUCH_TOLERANCE_M2} AS has_land"))
    )
    return (
        vtd_votes.join(overlaps, ["cntyvtd", *PLAN_DISTRICT_KEY], "left")
        .groupBy(*RACE_KEY, "plan_year")
        .agg(
            count("*").alias("n_vtds"),
            expr("count_if(has_land IS NOT TRUE) AS n_misfiled"),
            expr("sum(if(has_land, 0, total_votes)) AS misfiled_votes"),
        )
    )


def tract_vintage_changes(
    spark: SparkSession, data_dir: str, old: int = 2010, new: int = 2012
) -> DataFrame:
    """Classify each tract as added, removed, reshaped or unchanged between two vintages.

    If an added or removed tract's geometry appears under a different GEOID in the other vintage,
    the tract was only renumbered, and twin_geoid holds that GEOID.
    """
    tracts = repartition_if_compact(load_tracts(spark, data_dir, old, new))
    fingerprints = materialize(
        tracts.select("geoid", "vintage", fingerprint().alias("shape"))
    )
    status_expr = f"""
        CASE WHEN count(*) = 1 THEN if(min(vintage) = {old}, 'removed', 'added')
             WHEN count(shape) < 2 THEN 'unknown'
             WHEN min(shape) = max(shape) THEN 'same'
             ELSE 'reshaped' END AS status"""
    statuses = fingerprints.groupBy("geoid").agg(
        expr(status_expr), F.min("shape").alias("shape")
    )
    geoids_by_shape = fingerprints.groupBy("shape").agg(
        expr(f"min(if(vintage = {old}, geoid, NULL)) AS was"),
        expr(f"min(if(vintage = {new}, geoid, NULL)) AS became"),
    )
    matching_geoid_expr = (
        "CASE status WHEN 'added' THEN was WHEN 'removed' THEN became END AS twin_geoid"
    )
    return statuses.join(geoids_by_shape, "shape", "left").selectExpr(
        "geoid", "status", matching_geoid_expr
    )


def _found(fault_conditions: Mapping[str, str]) -> Column:
    """Return an array column with the names of the faults whose SQL condition is true."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in fault_conditions.items()
    )
    return expr(f"array_compact(array({name_exprs}))")


def _find_census_faults(table: DataFrame) -> DataFrame:
    """Return geoid2, cells and the faults that can be detected from this table alone."""
    sum_checks = {
        "male_sum": col(MALES) != band_sum(BANDS_BY_SEX["male"]),
        "female_sum": col(FEMALES) != band_sum(BANDS_BY_SEX["female"]),
        "total_sum": col(EVERYONE) != band_sum([MALES, FEMALES]),
    }
    flagged = table.withColumns(
        sum_checks | {"cells": expr(f"array({', '.join(ALL_CELLS)})")}
    )
    fault_conditions = {
        "repeated": "count > 1",
        "null_cell": "exists(cells, cell -> cell IS NULL)",
        **{name: name for name in sum_checks},
    }
    tracts = flagged.groupBy("geoid2", "cells", *sum_checks).count()
    return tracts.select("geoid2", "cells", _found(fault_conditions).alias("faults"))
