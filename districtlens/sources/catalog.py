"""Input table catalog: declared schemas, coordinate reference systems and loaders."""

from math import ceil
from posixpath import join

import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from districtlens.functions.crs import LCC, NAD83, with_crs
from districtlens.functions.geometry import GEOM, SHAPE_TYPE
from districtlens.operators.fields import stack_vintages
from districtlens.operators.reproject import to_lcc, to_wgs84
from districtlens.sources.raw_folder import RawFolder
from districtlens.sources.storage import file_size, list_input_files, open_input

_SHAPE_FIELD = f"{GEOM} {SHAPE_TYPE}"
_CENSUS_SCHEMA = "geoid2 string, geoid string, geodisplaylabel string, " + ", ".join(
    f"d{cell:03} bigint" for cell in range(1, 50)
)
_TRACT_SCHEMA_TEMPLATE = (
    "geoid{0} string, statefp{0} string, countyfp{0} string, tractce{0} string, "
    "tractname{0} string, namelsad{0} string, mtfcc{0} string, funcstat{0} string, "
    "aland{0} bigint, awater{0} bigint, intptlat{0} string, intptlon{0} string, "
    + _SHAPE_FIELD
)

# Column name suffix for each tract vintage.
TRACT_SUFFIXES = {2010: "10", 2012: ""}

SCHEMAS = {
    "election_returns": (
        "cntyvtd string, statefp string, countyfp string, election_year int, office string, "
        "candidate string, party string, votes bigint, reported_at timestamp"
    ),
    "return_amendments": (
        "amendment_id bigint, statefp string, election_year int, cntyvtd string, office string, "
        "candidate string, party string, kind string, votes bigint, issued_at timestamp"
    ),
    "vtd_shapes": f"fid bigint, statefp string, countyfp string, cntyvtd string, {_SHAPE_FIELD}",
    "county_shapes": (
        "fid bigint, statefp string, fips string, cntykey bigint, fename string, color bigint, "
        f"shape_area double, shape_len double, {_SHAPE_FIELD}"
    ),
    "district_plans": (
        f"fid bigint, statefp string, plan_year int, district int, planmoddat string, {_SHAPE_FIELD}"
    ),
    "draft_plans": f"fid bigint, statefp string, draft_no int, district int, {_SHAPE_FIELD}",
    "plan_files": (
        "file_id bigint, statefp string, plan_year int, layer_name string, "
        "shp binary, shx binary, dbf binary, prj string, cpg string"
    ),
    **{
        f"tracts_{vintage}": _TRACT_SCHEMA_TEMPLATE.format(suffix)
        for vintage, suffix in TRACT_SUFFIXES.items()
    },
    "census_total": _CENSUS_SCHEMA,
    "census_hispanic": _CENSUS_SCHEMA,
    "census_blocks": (
        "block_id bigint, statefp string, geoid2 string, intptlat string, intptlon string, "
        "persons bigint, hispanic_persons bigint, adults bigint, hispanic_adults bigint"
    ),
    "survey_lines": "line_id bigint, file_name string, survey_year int, line_text string",
    "estimate_lines": "line_id bigint, file_name string, line_text string",
}

COORDINATE_SYSTEMS = {
    "vtd_shapes": LCC,
    "county_shapes": LCC,
    "district_plans": LCC,
    "draft_plans": LCC,
    **{f"tracts_{vintage}": NAD83 for vintage in TRACT_SUFFIXES},
}

# Spark's minimum file split size, and the minimum compressed input size that justifies a task.
_SPLIT_BYTES = 4 * 1024 * 1024
_TASK_BYTES = 100 * 1024


def load_table(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Load an input table with its declared schema, or its Parquet schema if `as_stored` is set.

    If `<name>.parquet` does not exist, fall back to the CSV files or shapefiles whose path
    contains the table name.
    """
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[name])
    try:
        df = reader.parquet(join(data_dir, f"{name}.parquet"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = _load_raw_files(RawFolder(spark, data_dir, required=True), name)
    return with_crs(df, COORDINATE_SYSTEMS[name]) if name in COORDINATE_SYSTEMS else df


def _load_raw_files(folder: RawFolder, name: str) -> DataFrame:
    if name not in COORDINATE_SYSTEMS:
        return folder.table(name, SCHEMAS[name])
    layer = folder.layer(name, SCHEMAS[name].removesuffix(f", {_SHAPE_FIELD}"))
    return to_lcc(layer) if COORDINATE_SYSTEMS[name] == LCC else to_wgs84(layer)


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table, repartitioned if needed for expensive work such as per-vertex math."""
    return repartition_if_compact(load_table(spark, data_dir, name))


def load_census(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the sex-by-age tables for the total and Hispanic populations."""
    total_df = load_table(spark, data_dir, "census_total")
    return total_df, load_table(spark, data_dir, "census_hispanic")


def load_tracts(
    spark: SparkSession, data_dir: str, *vintages: int, as_stored: bool = False
) -> DataFrame:
    """Union the given tract vintages (all by default) into one layer with a vintage column."""
    layers = {
        vintage: load_table(spark, data_dir, f"tracts_{vintage}", as_stored)
        for vintage in vintages or TRACT_SUFFIXES
    }
    return stack_vintages(
        layers, lambda vintage, name: name.removesuffix(TRACT_SUFFIXES[vintage])
    )


def repartition_if_compact(df: DataFrame) -> DataFrame:
    """Repartition by the first column if the table's file layout would leave most cores idle.

    A task scans at least one whole row group, and geometries compress so well that one row group
    can take minutes to process. Tables with enough files or row groups are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    files = list_input_files(df)
    if 2 * len(files) > num_cores or not all(
        file.endswith(".parquet") for file in files
    ):
        return df
    sizes = list(map(file_size, files))
    num_splits = sum(
        min(_count_row_groups(f), ceil(size / _SPLIT_BYTES))
        for f, size in zip(files, sizes)
    )
    num_partitions = min(num_cores, sum(sizes) // _TASK_BYTES)
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions >= 2 * num_splits > 0
        else df
    )


def _count_row_groups(path: str) -> int:
    with open_input(path) as source:
        return pq.read_metadata(source).num_row_groups
