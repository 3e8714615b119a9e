"""Maps of the Hispanic share of adults in the tracts that intersect a district."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from districtlens.functions.crs import with_shape
from districtlens.functions.geometry import GEOM, remove_collapsed_rings
from districtlens.operators.census import adult_counts, with_adult_share
from districtlens.operators.selection import select_district
from districtlens.operators.spatial_join import spatial_join
from districtlens.operators.topology import assemble_polygons
from districtlens.plans.defaults import (
    DISTRICT,
    KEEP_MOSAICS,
    KEEP_OUTLINES,
    PLAN_OF_VINTAGE,
)
from districtlens.plans.inputs import PLAN_KEY
from districtlens.plans.web_maps import web_topology
from districtlens.sources.catalog import load_census, load_table, load_tracts
from districtlens.sources.files import WrittenFiles, copy_files
from districtlens.sources.stored import JobOutput
from districtlens.sources.topojson_writer import write_topojson

PROPERTIES = ["geo_label", "hisp_perc"]


def district_tracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    district: int = DISTRICT,
) -> DataFrame:
    """Write one simplified district per plan, and its intersecting tracts (unclipped) per vintage."""
    output = JobOutput(spark, out_dir)
    outlines = _simplified_districts(spark, data_dir, district)
    outlines = output.save("district", outlines, by="plan_year")
    tracts = join_intersecting_tracts(load_tracts(spark, data_dir), outlines)
    saved_tracts = output.save("tracts", tracts, by="vintage")
    return saved_tracts.select("vintage", "geoid", "statefp", "district")


def demographic_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    district: int = DISTRICT,
    keep: float = KEEP_MOSAICS,
) -> DataFrame:
    """Publish a web map of Hispanic adult share by tract for one district, per state and vintage."""
    output = JobOutput(spark, out_dir)
    outlines = _simplified_districts(spark, data_dir, district)
    layer = save_demographic_layer(data_dir, outlines, output)
    maps = write_tract_maps(layer, ["statefp", "vintage"], keep, output.folder("maps"))
    copy_files(maps, output.folder("published"))
    return layer.select("vintage", "geoid", "statefp", *PROPERTIES)


def all_district_demographic_maps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep: float = KEEP_MOSAICS,
) -> DataFrame:
    """Write a tract map for every district, and count its majority-Hispanic tracts."""
    output = JobOutput(spark, out_dir)
    layer = save_demographic_layer(
        data_dir, _simplified_districts(spark, data_dir), output
    )
    write_tract_maps(
        layer, ["statefp", "vintage", "district"], keep, output.folder("maps")
    )
    return layer.groupBy("vintage", "statefp", "district").agg(
        count("*").alias("n_tracts"),
        expr("count_if(geo_label IS NULL) AS n_unmatched"),
        expr("count_if(adults > 0 AND 2 * hispanic_adults > adults) AS n_majority"),
    )


def district_outlines(simplified_plans: DataFrame, district: int | None) -> DataFrame:
    """Return one district per simplified plan (all if None), with collapsed rings removed."""
    outlines = with_shape(simplified_plans, remove_collapsed_rings(keep_orphans=True))
    return (
        outlines
        if district is None
        else select_district(outlines, "district", district)
    )


def join_intersecting_tracts(tracts: DataFrame, outlines: DataFrame) -> DataFrame:
    """Join each tract, unclipped, to every district it intersects in the plan for its vintage."""
    when_clauses = " ".join(
        f"WHEN {plan} THEN {vintage}" for vintage, plan in PLAN_OF_VINTAGE.items()
    )
    districts = outlines.selectExpr(
        f"CASE plan_year {when_clauses} END AS vintage", "statefp", "district", GEOM
    )
    return spatial_join(tracts, districts, on=["vintage", "statefp"], keep_shape=True)


def save_demographic_layer(
    data_dir: str, outlines: DataFrame, output: JobOutput
) -> DataFrame:
    """Save the districts' tracts with their label, adult counts and Hispanic share.

    All vintages are joined to the same census data.
    """
    tracts = load_tracts(output.spark, data_dir).select(
        "vintage", "statefp", "geoid", GEOM
    )
    shares = with_adult_share(
        adult_counts(*load_census(output.spark, data_dir))
    ).selectExpr(
        "geoid2 AS geoid",
        "geodisplaylabel AS geo_label",
        "hispanic_pop_perc AS hisp_perc",
        "total_over_18_pop AS adults",
        "hispanic_over_18_pop AS hispanic_adults",
    )
    layer = join_intersecting_tracts(tracts, outlines).join(shares, "geoid", "left")
    return output.save("tracts", layer, by="vintage")


def write_tract_maps(
    layer: DataFrame, by: Sequence[str], keep: float, folder: str
) -> WrittenFiles:
    """Write a demographic layer as one independently simplified web map per `by` group."""
    return write_topojson(
        web_topology(layer, by, keep, ["geoid"]), folder, "tracts", PROPERTIES
    )


def _simplified_districts(
    spark: SparkSession, data_dir: str, district: int | None = None
) -> DataFrame:
    """Return one district (all if None) with the same simplified geometry as the plan maps."""
    plans = load_table(spark, data_dir, "district_plans")
    plans = plans.filter(col("plan_year").isin(*PLAN_OF_VINTAGE.values()))
    if district is not None:
        plan_keys = select_district(plans, "district", district).select(*PLAN_KEY)
        plans = plans.join(plan_keys, PLAN_KEY, "left_semi")
    # With district in the key, its filter is pushed down to the arc references before assembly.
    topology = web_topology(plans, PLAN_KEY, KEEP_OUTLINES, ids=["fid", "district"])
    return district_outlines(assemble_polygons(topology, keep_collapsed=True), district)
