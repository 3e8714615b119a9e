"""Common feature layer operations: union, join, rename, query and reproject."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from districtlens.execution import alias_columns
from districtlens.functions.geometry import GEOM, area, bounds, perimeter, point_count
from districtlens.operators import joins
from districtlens.operators.fields import qualify_fields, quoted, shorten_fields
from districtlens.operators.reproject import to_lcc, to_wgs84
from districtlens.sources.catalog import (
    load_repartitioned,
    load_table,
    load_tracts,
    repartition_if_compact,
)
from districtlens.sources.census_files import extract_survey_rows
from districtlens.sources.stored import JobOutput

# Maps the table names available in SQL queries to their input tables.
LAYER_CATALOG = {
    "counties": "county_shapes",
    "vtds": "vtd_shapes",
    "tracts": "tracts_2010",
    "census": "census_total",
}

COUNTY_INVENTORY_SQL = """
    WITH county_vtds AS (
        SELECT statefp, countyfp AS fips, count(DISTINCT nullif(cntyvtd, '')) AS n_vtds
        FROM vtds GROUP BY ALL
    ), county_tracts AS (
        SELECT statefp10 AS statefp, countyfp10 AS fips, count(*) AS n_tracts, sum(d001) AS persons
        FROM tracts LEFT JOIN (SELECT DISTINCT geoid2, d001 FROM census) ON geoid2 = geoid10
        GROUP BY ALL
    )
    SELECT statefp, fips, fename, coalesce(n_vtds, 0) AS n_vtds, coalesce(n_tracts, 0) AS n_tracts,
           coalesce(persons, 0) AS population
    FROM counties
    LEFT JOIN county_vtds USING (statefp, fips)
    LEFT JOIN county_tracts USING (statefp, fips)
"""


def stack_tract_vintages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the tract layers, whose schemas vary by year, into a table partitioned by vintage."""
    tracts = load_tracts(spark, data_dir, as_stored=True)
    saved = JobOutput(spark, out_dir).save("tracts", tracts, by="vintage")
    return saved.select(
        *(
            "vintage",
            "geoid",
            "statefp",
            "countyfp",
            "tractce",
            "namelsad",
            "aland",
            "awater",
        ),
        expr("try_cast(intptlat AS double) AS lat"),
        expr("try_cast(intptlon AS double) AS lon"),
        point_count().alias("n_points"),
    )


def survey_tract_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join survey estimates to the same year's tracts and write the layer partitioned by vintage.

    If a tract matches several survey lines, the first is used; n_matches holds the match count.
    """
    survey_columns = ["line_id", "total_est", "hispanic_est"]
    survey_rows = extract_survey_rows(load_table(spark, data_dir, "survey_lines"))
    joined = joins.join_attributes(
        load_tracts(spark, data_dir),
        survey_rows.select("survey_year", "geoid2", *survey_columns),
        left_on=["vintage", "geoid"],
        right_on=["survey_year", "geoid2"],
        order_by=["line_id"],
        count_as="n_matches",
    )
    layer = joined.drop("survey_year", "geoid2")
    saved = JobOutput(spark, out_dir).save("tracts", layer, by="vintage")
    return saved.selectExpr(
        "vintage", "geoid", "int(n_matches) AS n_matches", *survey_columns
    )


def shorten_field_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write tracts joined to census counts, with field names shortened to fit a shapefile.

    Returns the name mapping. n_filled counts each field's non-null values, as a check that no
    fields were mixed up.
    """
    output = JobOutput(spark, out_dir)
    tracts, census = (
        qualify_fields(load_table(spark, data_dir, name, as_stored=True), name)
        for name in ("tracts_2012", "census_hispanic")
    )
    join_condition = expr("`tracts_2012.geoid` = `census_hispanic.geoid2`")
    layer = output.save(
        "layer", shorten_fields(tracts.join(census.distinct(), join_condition, "left"))
    )

    short_names = [name for name in layer.columns if name != GEOM]
    long_names = [layer.schema[name].metadata["long_name"] for name in short_names]
    counts_sql = ", ".join(f"count({quoted(name)})" for name in short_names)
    name_mapping = layer.selectExpr(
        f"posexplode(array({counts_sql})) AS (place, n_filled)"
    ).select(
        expr("place + 1 AS field_no"),
        get(lit(long_names), "place").alias("long_name"),
        get(lit(short_names), "place").alias("short_name"),
        "n_filled",
    )
    return output.save("field_names", name_mapping)


def query_layers(
    spark: SparkSession,
    data_dir: str,
    sql: str = COUNTY_INVENTORY_SQL,
    catalog: Mapping[str, str] = LAYER_CATALOG,
) -> DataFrame:
    """Run a SQL query over named layers and tables. Defaults to the county inventory query."""
    layers = {
        name: load_table(spark, data_dir, table) for name, table in catalog.items()
    }
    return joins.query_layers(spark, sql, layers)


def reproject_to_wgs84(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the VTD layer in WGS84 longitude and latitude, and return one row per vertex."""
    reprojected = to_wgs84(load_repartitioned(spark, data_dir, "vtd_shapes"))
    return (
        JobOutput(spark, out_dir)
        .save("vtds", reprojected)
        .selectExpr("fid", f"posexplode({GEOM}) AS (polygon_no, rings)")
        .selectExpr("fid", "polygon_no", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(
            "fid", "polygon_no", "ring_no", "posexplode(ring) AS (point_no, point)"
        )
        .selectExpr("* EXCEPT (point)", "point.x AS lon", "point.y AS lat")
    )


def project_tracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tracts in the other layers' metric CRS and return area, perimeter and bounds."""
    projected = to_lcc(repartition_if_compact(load_tracts(spark, data_dir)))
    saved = JobOutput(spark, out_dir).save("tracts", projected, by="vintage")
    measures = {"area_m2": area(), "perimeter_m": perimeter(), **bounds()}
    return saved.select("vintage", "geoid", *alias_columns(measures))
