"""Join keys and input layer loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lead

from districtlens.execution import broadcast_if_small
from districtlens.functions.crs import NAD83, with_shape
from districtlens.functions.geometry import GEOM, point_shape
from districtlens.operators.reproject import to_lcc
from districtlens.operators.returns import filter_has_vtd
from districtlens.plans.defaults import CENSUS_YEAR
from districtlens.sources.catalog import (
    load_repartitioned,
    load_table,
    load_tracts,
    repartition_if_compact,
)

COUNTY_KEY = ["statefp", "countyfp"]
PLAN_KEY = ["statefp", "plan_year"]
PLAN_DISTRICT_KEY = [*PLAN_KEY, "district"]


def load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key and geometry of every district in every plan."""
    return load_repartitioned(spark, data_dir, "district_plans").select(
        *PLAN_DISTRICT_KEY, GEOM
    )


def load_plan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each state's plans, with next_plan set to the year of the succeeding plan, if any."""
    plans = load_table(spark, data_dir, "district_plans").select(*PLAN_KEY).distinct()
    next_plan = lead("plan_year").over(
        Window.partitionBy("statefp").orderBy("plan_year")
    )
    return broadcast_if_small(plans.withColumn("next_plan", next_plan))


def load_drawable_vtds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the voting district features that have both a key and a geometry."""
    return filter_has_vtd(load_table(spark, data_dir, "vtd_shapes")).dropna(subset=GEOM)


def load_projected_tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, state and geometry of the census-year tracts, projected to metres."""
    tracts = load_tracts(spark, data_dir, CENSUS_YEAR).select("geoid", "statefp", GEOM)
    return to_lcc(repartition_if_compact(tracts))


def load_tract_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, state and internal point of the census-year tracts, projected to metres."""
    points = to_internal_points(load_tracts(spark, data_dir, CENSUS_YEAR))
    return points.select("geoid", "statefp", GEOM)


def to_internal_points(features: DataFrame) -> DataFrame:
    """Convert tracts or blocks to their internal points in metres, dropping those without one."""
    lon, lat = (f"try_cast(intpt{axis} AS double)" for axis in ("lon", "lat"))
    valid_features = features.filter(f"abs({lon}) <= 180 AND abs({lat}) < 90")
    return to_lcc(with_shape(valid_features, point_shape(lon, lat), NAD83))
