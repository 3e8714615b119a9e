"""Check that enacted and draft plans assign all land to exactly one contiguous district."""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    xxhash64,
)

from districtlens.execution import materialize, run_concurrently
from districtlens.functions.geometry import GEOM, area, fingerprint, polygon_areas
from districtlens.kernels.coverage import uncovered_area
from districtlens.kernels.overlay import ShapeEdges
from districtlens.operators.lookup import with_possible_match
from districtlens.operators.spatial_join import spatial_join
from districtlens.plans.defaults import TOUCH_TOLERANCE_M2
from districtlens.sources.catalog import load_repartitioned, load_table
from districtlens.sources.stored import JobOutput

AUDIT_KEY = ["source", "statefp", "plan_no"]
FINDING_COLUMNS = [
    "fault",
    "fid",
    "other_fid",
    "district",
    "other_district",
    "n_pieces",
    "area_m2",
]

# Maps each plan source to its table and the column that identifies a plan within a state.
SOURCES = {
    "enacted": ("district_plans", "plan_year"),
    "draft": ("draft_plans", "draft_no"),
}


def plan_coverage_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the gaps, overlaps and non-contiguous districts in every enacted and draft plan.

    A gap is the area of a county (fid) that no district covers. An overlap is the intersection area
    of two features. not_contiguous reports a feature's area outside its largest polygon. Gaps and
    overlaps of up to one square metre are ignored. Borders do not need matching vertices.
    """
    plans = reduce(
        DataFrame.union,
        (
            load_repartitioned(spark, data_dir, table).selectExpr(
                f"'{source}' AS source",
                "statefp",
                f"{plan_column} AS plan_no",
                "fid",
                "district",
                GEOM,
            )
            for source, (table, plan_column) in SOURCES.items()
        ),
    )
    counties = load_table(spark, data_dir, "county_shapes").dropna(subset=GEOM)
    counties = counties.selectExpr("statefp", "fid AS county", GEOM)
    overlaps, intersections = run_concurrently(
        spark,
        lambda: _find_overlaps(plans),
        lambda: _intersect_counties(counties, plans),
    )
    area_findings = [
        _find_gaps(counties, plans, intersections, overlaps).withColumn(
            "fault", lit("gap")
        ),
        overlaps.filter("fid < other_fid").withColumn("fault", lit("overlap")),
    ]
    findings = [
        *(df.filter(f"area_m2 > {TOUCH_TOLERANCE_M2}") for df in area_findings),
        _find_noncontiguous_districts(plans),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), findings
    )
    return JobOutput(spark, out_dir).save(
        "faults", combined.select(*AUDIT_KEY, *FINDING_COLUMNS)
    )


def _find_overlaps(plans: DataFrame) -> DataFrame:
    """Return the pairs of overlapping features within each plan, in both orders."""
    right_aliases = {"fid": "other_fid", "district": "other_district"}
    pairs = spatial_join(plans, right_aliases, AUDIT_KEY, areas=True).drop(
        "left_area", "right_area"
    )
    pairs = pairs.filter("fid != other_fid AND common_area > 0")
    return materialize(pairs.withColumnRenamed("common_area", "area_m2"))


def _intersect_counties(counties: DataFrame, plans: DataFrame) -> DataFrame:
    intersections = spatial_join(counties, plans, ["statefp"], areas=True).filter(
        "common_area > 0"
    )
    return materialize(intersections.select(*AUDIT_KEY, "county", "fid", "common_area"))


def _find_gaps(
    counties: DataFrame, plans: DataFrame, intersections: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Compute the area of each county that none of a plan's features cover.

    This is usually the county's area minus its intersection areas. Geometries are only collected
    when two intersections may overlap and none of them covers the whole county.
    """
    feature_key = [*AUDIT_KEY, "fid"]
    county_key = [*AUDIT_KEY, "county"]
    overlapping = (
        overlaps.select(*feature_key).distinct().withColumn("overlaps", lit(True))
    )
    coverage = intersections.join(overlapping, feature_key, "left").groupBy(*county_key)
    coverage = coverage.agg(
        F.sum("common_area").alias("all_parts"),
        F.max("common_area").alias("largest_part"),
        (count("overlaps") > 1).alias("tangled"),
    )
    county_areas = counties.select("statefp", "county", area().alias("land"))
    candidates = county_areas.join(plans.select(*AUDIT_KEY).distinct(), "statefp").join(
        coverage, county_key, "left"
    )
    candidates = materialize(
        candidates.filter(f"land - coalesce(largest_part, 0) > {TOUCH_TOLERANCE_M2}")
    )
    simple_gaps = candidates.filter("tangled IS NOT TRUE").selectExpr(
        *county_key, "land - coalesce(all_parts, 0)"
    )

    @arrow_udf("double")
    def uncovered_area_udf(
        county_geoms: pa.Array, covering_geoms: pa.Array
    ) -> pa.Array:
        pairs = (
            (county_geoms[i : i + 1], covering_geoms[i].values)
            for i in range(len(county_geoms))
        )
        return pa.array(
            [uncovered_area(*map(ShapeEdges, pair)) for pair in pairs], pa.float64()
        )

    county_features = intersections.join(
        candidates.filter("tangled"), county_key, "left_semi"
    ).select(*county_key, "fid")
    overlay_gaps = _with_covering_shapes(counties, plans, materialize(county_features))
    overlay_gaps = overlay_gaps.select(*county_key, uncovered_area_udf(GEOM, "covers"))
    return simple_gaps.union(overlay_gaps).toDF(*AUDIT_KEY, "fid", "area_m2")


def _with_covering_shapes(
    counties: DataFrame, plans: DataFrame, county_features: DataFrame
) -> DataFrame:
    """Collect distinct feature geometries into covers, per plan and county in `county_features`.

    Filtering and deduplication use keys and hashes, so only the required geometries are shuffled.
    """
    feature_key = [*AUDIT_KEY, "fid"]
    county_key = [*AUDIT_KEY, "county"]
    key_hash = xxhash64(*feature_key)
    shapes = with_possible_match(
        plans, "wanted", key_hash, county_features.select(key_hash)
    ).filter("wanted")
    fingerprints = shapes.select(*feature_key, fingerprint().alias("outline"))
    fingerprints = fingerprints.join(county_features, feature_key, "left_semi")
    deduped = fingerprints.groupBy(*AUDIT_KEY, "outline").agg(F.min("fid").alias("fid"))
    covering_shapes = shapes.join(
        county_features.join(deduped, feature_key, "left_semi"), feature_key
    )
    county_shapes = counties.join(
        county_features.select(*county_key).distinct(), ["statefp", "county"]
    )
    return (
        covering_shapes.selectExpr(*county_key, f"{GEOM} AS cover")
        .unionByName(county_shapes.select(*county_key, GEOM), allowMissingColumns=True)
        .groupBy(*county_key)
        .agg(collect_list(GEOM).alias("lands"), collect_list("cover").alias("covers"))
        .filter("size(covers) > 0")
        .select(*county_key, explode("lands").alias(GEOM), "covers")
    )


def _find_noncontiguous_districts(plans: DataFrame) -> DataFrame:
    multipart_features = plans.filter(f"size({GEOM}) > 1").withColumn(
        "areas", sort_array(polygon_areas())
    )
    return multipart_features.selectExpr(
        *AUDIT_KEY,
        *("'not_contiguous' AS fault", "fid", "district", "size(areas) AS n_pieces"),
        "aggregate(slice(areas, 1, size(areas) - 1), 0D, (total, a) -> total + a) AS area_m2",
    )
