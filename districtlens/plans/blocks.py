"""Jobs that use census blocks as a crosswalk to reallocate population and votes across boundaries.

Blocks are located by their internal point. A point on a ring counts as inside the geometry, and a
point in a hole does not. Blocks with no point, or whose point is outside every geometry in their
state, are reported and never assigned to the nearest geometry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr, lit, min_by, struct

from districtlens.execution import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from districtlens.functions.geometry import GEOM
from districtlens.operators.apportion import apportion
from districtlens.operators.returns import (
    ELECTION_KEY,
    VTD_KEY,
    party_votes,
    top_races,
    filter_has_vtd,
)
from districtlens.operators.spatial_join import spatial_join
from districtlens.plans.inputs import (
    PLAN_DISTRICT_KEY,
    PLAN_KEY,
    to_internal_points,
    load_plan_terms,
)
from districtlens.sources.catalog import load_repartitioned, load_table
from districtlens.sources.census_files import extract_survey_rows
from districtlens.sources.ordered_csv import export_csv
from districtlens.sources.stored import JobOutput

VOTE_COLUMNS = ("dem_votes", "rep_votes", "other_votes")
SURVEY_COLUMNS = ("total_est", "total_moe", "hispanic_est", "hispanic_moe")


def block_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a block assignment CSV per plan, listing every block in the state and its district.

    Where districts overlap, the lowest district number is used. Unassigned blocks have a null
    district and are also written to a separate table.
    """
    output = JobOutput(spark, out_dir)
    matches = _join_blocks_to_layer(
        spark, data_dir, "district_plans", ["plan_year", "district"]
    )
    all_blocks = load_table(spark, data_dir, "census_blocks").select(
        "block_id", "statefp"
    )
    matches = matches.selectExpr(
        "block_id", "statefp", "struct(plan_year, district) AS holder"
    )
    district_expr = (
        "array_min(filter(holders, holder -> holder.plan_year <=> plan_year).district)"
    )
    # Shuffle each block with its districts from all plans before expanding to one row per plan.
    assignments = materialize(
        all_blocks.unionByName(matches, allowMissingColumns=True)
        .groupBy("block_id", "statefp")
        .agg(collect_set("holder").alias("holders"))
        .join(load_plan_terms(spark, data_dir), "statefp")
        .selectExpr("block_id", "plan_year", "statefp", f"{district_expr} AS district")
    )
    unassigned = assignments.filter("district IS NULL").drop("district")
    run_concurrently(
        spark,
        lambda: export_csv(
            assignments, output.folder("assignments"), "blocks", PLAN_KEY, ["block_id"]
        ),
        lambda: output.table("unassigned").write(unassigned),
    )
    return assignments


def block_votes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apportion each VTD's top-race votes to its blocks as integers, weighted by adult population.

    Block votes sum exactly to the VTD's Democratic, Republican and other totals, so they can be
    aggregated to any boundary. Where features overlap, a block goes to the one with the lowest fid.
    Votes that cannot be allocated to a block are written separately, per state and election.
    """
    output = JobOutput(spark, out_dir)
    matches = _join_blocks_to_layer(
        spark, data_dir, "vtd_shapes", ["fid", "cntyvtd"], "adults"
    )
    blocks = matches.groupBy("block_id", "statefp", "adults")
    blocks = materialize(
        filter_has_vtd(blocks.agg(min_by("cntyvtd", "fid").alias("cntyvtd")))
    )
    vtds, block_metrics = materialize_with_metrics(
        blocks.groupBy(*VTD_KEY).count(), largest=F.max("count"), all=F.sum("count")
    )

    group_key = [*ELECTION_KEY, "cntyvtd"]
    votes = party_votes(
        top_races(load_table(spark, data_dir, "election_returns")), group_key
    )
    votes, vote_metrics = materialize_with_metrics(
        votes.selectExpr("*", "total_votes - dem_votes - rep_votes AS other_votes"),
        years=collect_set("election_year"),
    )
    blocks_with_votes = blocks.join(votes, VTD_KEY)
    max_group_size = block_metrics["largest"] or 0
    max_rows = (block_metrics["all"] or 0) * len(vote_metrics["years"])
    allocated = apportion(
        blocks_with_votes,
        group_key,
        VOTE_COLUMNS,
        "adults",
        "block_id",
        max_group_size,
        max_rows,
    )
    allocated = allocated.select("block_id", "election_year", *VTD_KEY, *VOTE_COLUMNS)

    unallocated = votes.join(vtds, VTD_KEY, "left_anti").groupBy(*ELECTION_KEY)
    unallocated = unallocated.agg(*(F.sum(name).alias(name) for name in VOTE_COLUMNS))
    saved_votes, _ = run_concurrently(
        spark,
        lambda: output.save("block_votes", allocated, by="election_year"),
        lambda: output.table("unplaced").write(unallocated),
    )
    return saved_votes


def district_survey_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each survey's tract estimates and margins of error to the districts of every plan.

    Split tracts are weighted by block population, or by block count if the tract is unpopulated.
    Margins of error are combined as the root sum of squares. Only a tract's first line is used, and
    only if all four values are numeric. Excluded tracts are written separately with the reason.
    """
    blocks = load_table(spark, data_dir, "census_blocks")
    block_totals = expr(
        "struct(coalesce(sum(persons), 0) AS persons, count(*) AS blocks)"
    )
    tracts = materialize(blocks.groupBy("geoid2").agg(block_totals.alias("whole")))
    survey_rows = extract_survey_rows(
        load_table(spark, data_dir, "survey_lines"), controlled_as_zero=True
    )
    first_row = min_by(struct(*SURVEY_COLUMNS), "line_id").alias("first")
    estimates = survey_rows.groupBy("survey_year", "geoid2").agg(first_row)
    estimates = materialize(estimates.select("survey_year", "geoid2", "first.*"))
    JobOutput(spark, out_dir).table("left_out").write(
        _find_excluded_tracts(tracts, estimates)
    )

    district_cols = ["plan_year", "district", "fid"]
    matches = _join_blocks_to_layer(
        spark, data_dir, "district_plans", district_cols, "geoid2", "persons"
    )
    weight_expr = "if(whole.persons > 0, part.persons / whole.persons, part.blocks / whole.blocks)"
    weights = (
        matches.groupBy("block_id", "geoid2", "persons", *PLAN_KEY)
        .agg(F.min(struct("district", "fid")).alias("holder"))
        .groupBy("geoid2", *PLAN_KEY, "holder.district", "holder.fid")
        .agg(block_totals.alias("part"))
        .join(tracts, "geoid2")
        .withColumn("weight", expr(weight_expr))
    )
    agg_templates = {
        "est": "sum(weight * {0}) AS {0}",
        "moe": "sqrt(sum(pow(weight * {0}, 2))) AS {0}",
    }
    return (
        weights.filter("weight > 0")
        .join(estimates.dropna(subset=SURVEY_COLUMNS), "geoid2")
        .groupBy("fid", "survey_year", *PLAN_DISTRICT_KEY)
        .agg(
            count("*").alias("n_tracts"),
            *(expr(agg_templates[name[-3:]].format(name)) for name in SURVEY_COLUMNS),
        )
    )


def _join_blocks_to_layer(
    spark: SparkSession, data_dir: str, table: str, attributes: list[str], *columns: str
) -> DataFrame:
    """Spatially join blocks and their `columns` to the `attributes` of each containing feature."""
    points = to_internal_points(load_repartitioned(spark, data_dir, "census_blocks"))
    features = load_table(spark, data_dir, table).select("statefp", *attributes, GEOM)
    return spatial_join(
        points.select("block_id", "statefp", *columns, GEOM), features, ["statefp"]
    )


def _find_excluded_tracts(tracts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return survey_year, geoid2 and the exclusion reason: no_line, unusable_line or no_blocks."""
    (years,) = estimates.agg(collect_set("survey_year")).first()
    expected = tracts.withColumn("survey_year", explode(lit(years).cast("array<int>")))
    reason_expr = f"""
        CASE WHEN listed IS NULL THEN 'no_line'
             WHEN {" OR ".join(f"{name} IS NULL" for name in SURVEY_COLUMNS)} THEN 'unusable_line'
             WHEN whole IS NULL THEN 'no_blocks' END"""
    actual = estimates.withColumn("listed", lit(True))
    joined = expected.join(actual, ["survey_year", "geoid2"], "full")
    return joined.selectExpr(
        "survey_year", "geoid2", f"{reason_expr} AS reason"
    ).dropna(subset="reason")
