"""Export jobs for external tools. Each job reads its output files back to build its report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from districtlens.functions.geometry import area, hole_count, polygon_count
from districtlens.operators.reproject import topology_to_wgs84
from districtlens.operators.returns import ELECTION_KEY, party_votes, filter_has_vtd
from districtlens.operators.topology import build_topology
from districtlens.plans.inputs import COUNTY_KEY
from districtlens.sources.catalog import load_repartitioned, load_table
from districtlens.sources.ordered_csv import export_csv
from districtlens.sources.shapefile_reader import read_layer
from districtlens.sources.shapefile_writer import write_layer
from districtlens.sources.stored import JobOutput
from districtlens.sources.topojson_reader import check_topojson
from districtlens.sources.topojson_writer import write_topojson


def export_results_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all races by VTD as one CSV file per state and election, sorted by office and VTD."""
    sort_key = ["office", "cntyvtd"]
    returns = filter_has_vtd(load_table(spark, data_dir, "election_returns"))
    results = party_votes(returns, [*ELECTION_KEY, *sort_key], {"dem": "D", "rep": "R"})
    export = export_csv(
        results,
        JobOutput(spark, out_dir).folder("results"),
        "results",
        ELECTION_KEY,
        sort_key,
    )
    return export.read().select(
        *ELECTION_KEY, "line_no", *sort_key, "total_votes", "dem_votes", "rep_votes"
    )


def export_shapefiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the unsimplified VTD layer as one shapefile set per state."""
    folder = JobOutput(spark, out_dir).folder("shapefiles")
    written_files = write_layer(
        load_repartitioned(spark, data_dir, "vtd_shapes"), folder, "vtds", ["statefp"]
    )
    relative_path = expr("concat(substring_index(stem, '/', -2), '.shp')")
    records = read_layer(spark, folder).withColumn("file", relative_path)
    return records.join(written_files.names, "file", "left_semi").select(
        expr("bigint(attributes.fid) AS fid"),
        expr("attributes.statefp AS statefp"),
        "record_no",
        expr("attributes.cntyvtd AS cntyvtd"),
        "content_bytes",
        polygon_count().alias("n_shells"),
        hole_count().alias("n_holes"),
        coalesce(area(), lit(0.0)).alias("area_m2"),
    )


def export_topojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the unsimplified VTDs as one TopoJSON file per county, and verify the files decode."""
    vtds = build_topology(load_repartitioned(spark, data_dir, "vtd_shapes"), COUNTY_KEY)
    topology = topology_to_wgs84(vtds).materialized()
    files = write_topojson(topology, JobOutput(spark, out_dir).folder("maps"), "vtds")
    return check_topojson(files, topology).selectExpr(
        "* EXCEPT (file, scale, translate)",
        "translate[0] AS translate_x",
        "translate[1] AS translate_y",
        "scale[0] AS scale_x",
        "scale[1] AS scale_y",
    )
