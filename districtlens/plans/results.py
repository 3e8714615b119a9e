"""Election results per voting district (VTD), with rollups to larger areas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from districtlens.functions.shares import percentage, whole_percent, winning_party
from districtlens.operators.fields import qualify_fields
from districtlens.operators.joins import join_attributes
from districtlens.operators.returns import (
    ELECTION_KEY,
    MAJOR_PARTIES,
    RACE_KEY,
    filter_contest,
    replicate_per_election,
    house_race_votes,
    party_standings,
    party_votes,
    top_races,
    vote_sums,
    vtd_votes,
    with_percentages,
    filter_has_vtd,
)
from districtlens.plans.defaults import OFFICE
from districtlens.plans.inputs import COUNTY_KEY
from districtlens.sources.catalog import load_repartitioned, load_table
from districtlens.sources.csv_tables import read_lookup, write_table
from districtlens.sources.stored import JobOutput


def precinct_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    office: str = OFFICE,
    parties: Mapping[str, str] = MAJOR_PARTIES,
) -> DataFrame:
    """Compute vote totals and integer party percentages per election and VTD for one race.

    Each step is staged as CSV with a header, partitioned by election year: the returns, the race's
    rows, the party totals and the percentages. Votes without a VTD are kept under a null key.
    """
    output = JobOutput(spark, out_dir)

    def save_csv(name: str, df: DataFrame) -> DataFrame:
        return output.save(name, df, by="election_year", csv=True)

    returns = save_csv(
        "returns", load_repartitioned(spark, data_dir, "election_returns")
    )
    race = save_csv("race", filter_contest(returns, office))
    votes = save_csv("party_totals", vtd_votes(race, parties))
    return save_csv("percentages", with_percentages(votes, parties))


def join_results_as_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, office: str = OFFICE
) -> DataFrame:
    """Left join a race's results CSV onto all VTD features as string columns.

    Matches the attribute join in desktop GIS tools. Writes the CSV and the joined layer, with the
    layer partitioned by election year.
    """
    output = JobOutput(spark, out_dir)
    returns = filter_has_vtd(
        filter_contest(load_table(spark, data_dir, "election_returns"), office)
    )
    write_table(
        party_votes(returns, [*ELECTION_KEY, "cntyvtd"]), output.folder("results")
    )
    results = read_lookup(spark, output.folder("results"))

    features = qualify_fields(load_table(spark, data_dir, "vtd_shapes"), "layer", "_")
    joined = join_attributes(
        replicate_per_election(features, results),
        qualify_fields(results, "results", "_"),
        left_on=["election_year", "layer_statefp", "layer_cntyvtd"],
        right_on=["results_election_year", "results_statefp", "results_cntyvtd"],
    )
    return output.save("layer", joined, by="election_year").selectExpr(
        "layer_fid AS fid",
        "election_year",
        "layer_cntyvtd",
        *(
            f"results_{name}"
            for name in ("cntyvtd", "total_votes", "rep_votes", "dem_votes")
        ),
    )


def precinct_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning party per race and VTD, with its votes and margin over the runner-up."""
    key = [*RACE_KEY, "cntyvtd"]
    contests = party_standings(
        filter_has_vtd(load_table(spark, data_dir, "election_returns")), key
    )
    winner_votes, runner_up_votes = (
        expr(f"coalesce(get(standings, {i}).votes, 0)") for i in (0, 1)
    )
    return contests.select(
        *key,
        "total_votes",
        winning_party(col("standings")).alias("winner"),
        winner_votes.alias("winner_votes"),
        (winner_votes - runner_up_votes).alias("margin"),
    )


def legacy_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact, rounded and legacy House vote percentages per VTD and major party.

    The legacy files rounded some exact halves down. This shows where the two roundings differ by 1.
    """
    votes = house_race_votes(load_table(spark, data_dir, "election_returns"))
    unpivot_expr = "stack(2, 'D', dem_votes, 'R', rep_votes) AS (party, votes)"
    return votes.selectExpr("*", unpivot_expr).select(
        *RACE_KEY,
        "cntyvtd",
        "party",
        percentage("votes", "total_votes").alias("exact_perc"),
        whole_percent("votes", "total_votes").alias("whole_perc"),
        whole_percent("votes", "total_votes", ties="legacy").alias("legacy_perc"),
    )


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each election's top race to the county, state and national levels."""
    race_key = ["election_year", "office"]
    returns = top_races(load_table(spark, data_dir, "election_returns"))
    rollup = returns.groupingSets(
        [race_key + COUNTY_KEY, [*race_key, "statefp"], race_key],
        *race_key,
        *COUNTY_KEY,
    ).agg(
        expr("array('county', 'state', 'all')[bit_count(grouping_id())] AS area_level"),
        expr("count(DISTINCT statefp, nullif(cntyvtd, '')) AS n_vtds"),
        *vote_sums(),
    )
    metric_cols = [
        "n_vtds",
        "total_votes",
        "dem_votes",
        "rep_votes",
        "dem_perc",
        "rep_perc",
    ]
    return with_percentages(rollup).select(
        *race_key, *COUNTY_KEY, "area_level", *metric_cols
    )
