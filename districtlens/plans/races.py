"""Election race analyses: outcomes, swing and the relationship between votes and seats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, struct

from districtlens.execution import materialize_with_count
from districtlens.functions.shares import two_party_leader, two_party_share
from districtlens.operators.lookup import Lookup
from districtlens.operators.ranking import number_rows, with_preceding
from districtlens.operators.returns import (
    ELECTION_KEY,
    RACE_KEY,
    VTD_KEY,
    value_at_election_offset,
    house_races,
    party_votes,
    top_race_votes,
    top_races,
    total_votes,
    vote_sums,
    filter_has_vtd,
)
from districtlens.sources.catalog import load_table


def race_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each House race's winner, runner-up and margin, and whether the seat changed party.

    Ties are broken by candidate name, ascending. A candidate's party is the most frequent non-null
    value across their rows, since it is wrong or missing on some rows.
    """
    returns = house_races(load_table(spark, data_dir, "election_returns"))
    candidates = (
        returns.groupBy(*RACE_KEY, "candidate", "party")
        .agg(expr("sum(coalesce(votes, 0)) AS votes"), count("*").alias("n_rows"))
        .groupBy(*RACE_KEY, "candidate")
        .agg(
            F.sum("votes").alias("votes"),
            expr("min(if(party IS NULL, NULL, struct(-n_rows, party))).party AS party"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a full candidate list.
    rank = row_number().over(
        Window.partitionBy(*RACE_KEY).orderBy(desc("votes"), "candidate")
    )
    outcomes = (
        candidates.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy(*RACE_KEY)
        .agg(
            expr("min_by(candidate, place) AS winner"),
            expr("min_by(party, place) AS winner_party"),
            expr("max(if(place = 2, candidate, NULL)) AS runner_up"),
            expr("sum(if(place = 1, votes, -votes)) AS margin"),
        )
        .join(total_votes(returns, RACE_KEY), RACE_KEY)
    )
    prior_party = value_at_election_offset("winner_party", ["statefp", "office"], -1)
    return outcomes.withColumn("flipped", col("winner_party") != prior_party)


def precinct_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each VTD's two-party House swing since the previous election, and flag lead changes."""
    key = [*VTD_KEY, "election_year"]
    votes = party_votes(
        filter_has_vtd(house_races(load_table(spark, data_dir, "election_returns"))),
        key,
    )
    shares = votes.select(
        *key, two_party_share().alias("dem_share"), two_party_leader().alias("leader")
    )
    with_prior = shares.withColumn(
        "prior", value_at_election_offset(struct("dem_share", "leader"), VTD_KEY, -1)
    )
    swings = with_prior.selectExpr(
        *key,
        "dem_share",
        "prior.dem_share AS prior_share",
        "dem_share - prior.dem_share AS swing",
        "leader",
        "prior.leader AS prior_leader",
        "leader != prior.leader AND 'tie' NOT IN (leader, prior.leader) AS flipped",
    )
    return swings.dropna(subset="swing")


def ticket_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each House race with the top race in the same VTDs for roll-off and split results.

    VTDs that span multiple House districts are excluded, as their top race votes cannot be
    allocated between districts.
    """
    key = [*ELECTION_KEY, "cntyvtd"]
    returns = load_table(spark, data_dir, "election_returns")
    unique_office = expr("if(min(office) = max(office), min(office), NULL) AS office")
    house = (
        filter_has_vtd(house_races(returns))
        .groupBy(*key)
        .agg(unique_office, *vote_sums())
    )
    top = top_race_votes(returns).alias("top")
    is_split = "sign(house.dem_votes - house.rep_votes) * sign(top.dem_votes - top.rep_votes) < 0"
    rolloff_votes = "sum(top.total_votes - house.total_votes)"
    return (
        house.dropna(subset="office")
        .alias("house")
        .join(top, key)
        .groupBy(*RACE_KEY)
        .agg(
            count("*").alias("n_vtds"),
            expr("sum(house.total_votes) AS house_votes"),
            expr("sum(top.total_votes) AS top_votes"),
            expr(f"try_divide({rolloff_votes}, sum(top.total_votes)) AS rolloff"),
            expr(f"count_if({is_split}) AS n_split"),
        )
    )


def partisan_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank VTDs nationwide by top race share, from most Republican to most Democratic.

    `share_rank` is the VTD's rank, with ties ranked equally. `vote_percentile` is the percentage of
    two-party votes cast in VTDs with the same or a lower share.
    """
    race_key = ["election_year", "office"]
    returns = filter_has_vtd(top_races(load_table(spark, data_dir, "election_returns")))
    vtds = party_votes(returns, [*race_key, *VTD_KEY]).withColumns(
        {"dem_share": two_party_share(), "votes": expr("dem_votes + rep_votes")}
    )
    vtds, n_vtds = materialize_with_count(
        vtds.filter("votes > 0").select(*race_key, *VTD_KEY, "dem_share", "votes")
    )

    share_counts = vtds.groupBy(*race_key, "dem_share").agg(
        count("*").alias("n_tied"), F.sum("votes").alias("tied_votes")
    )
    prefix_sums = {"n_below": col("n_tied"), "votes_below": col("tied_votes")}
    cumulative = with_preceding(
        share_counts, race_key, ["dem_share"], prefix_sums, max_rows=n_vtds
    )
    totals = vtds.groupBy(*race_key).agg(F.sum("votes").alias("all_votes"))
    join_key = struct(*race_key, "dem_share").alias("step")
    rank_lookup = Lookup(
        cumulative.join(totals, race_key).select(
            join_key, *prefix_sums, "tied_votes", "all_votes"
        )
    )
    return rank_lookup.join(
        vtds.select("*", join_key), "inner", spread_by=struct(*VTD_KEY)
    ).selectExpr(
        *race_key,
        *VTD_KEY,
        "dem_share",
        "n_below + 1 AS share_rank",
        "100 * (votes_below + tied_votes) / all_votes AS vote_percentile",
    )


def efficiency_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the House efficiency gap and the mean and median share per state and election.

    `gap` is Democratic minus Republican wasted votes, as a fraction of the two-party vote. A mean
    share above the median also suggests that Democratic voters are packed into a few districts.
    """
    votes = party_votes(
        house_races(load_table(spark, data_dir, "election_returns")), RACE_KEY
    )
    races, n_races = materialize_with_count(
        votes.withColumn("share", two_party_share()).dropna(subset="share")
    )
    race_counts = races.groupBy(*ELECTION_KEY).agg(count("*").alias("n"))
    ranked = number_rows(
        races, ELECTION_KEY, ["share", "office"], "place", max_rows=n_races
    )
    # Wasted votes are the winner's votes above 50% and all of the loser's votes.
    dem_margin = "(dem_votes - rep_votes)"
    net_wasted_votes = (
        f"{dem_margin} - sign({dem_margin}) * (dem_votes + rep_votes) / 2"
    )
    return (
        ranked.join(race_counts, ELECTION_KEY)
        .groupBy(*ELECTION_KEY)
        .agg(
            expr("int(count(*)) AS n_races"),
            expr(f"int(count_if({dem_margin} > 0)) AS dem_seats"),
            expr(f"int(count_if({dem_margin} < 0)) AS rep_seats"),
            expr(f"sum({net_wasted_votes}) / sum(dem_votes + rep_votes) AS gap"),
            expr("avg(share) AS mean_share"),
            expr("avg(if(abs(2 * place + 1 - n) <= 1, share, NULL)) AS median_share"),
        )
    )


def seats_votes_curve(
    spark: SparkSession, data_dir: str, max_swing: int = 10
) -> DataFrame:
    """Compute the House seats each party would win under a range of uniform swings.

    Swings are whole percentage points of two-party share, positive toward the Democrats.
    `dem_share` is the resulting statewide two-party share. An unbiased plan splits the seats evenly
    when the vote is split evenly.
    """
    votes = party_votes(
        house_races(load_table(spark, data_dir, "election_returns")), RACE_KEY
    )
    # Scale votes by 100 so that comparisons stay in integer arithmetic after applying the swing.
    scenarios = (
        votes.selectExpr("*", "dem_votes + rep_votes AS major")
        .filter("major > 0")
        .selectExpr("*", f"explode(sequence({-max_swing}, {max_swing})) AS swing")
        .selectExpr(
            "*",
            "least(greatest(100 * dem_votes + swing * major, 0), 100 * major) AS dem",
        )
    )
    return scenarios.groupBy(*ELECTION_KEY, "swing").agg(
        expr("sum(dem) / sum(100 * major) AS dem_share"),
        expr("count_if(dem > 50 * major) AS dem_seats"),
        expr("count_if(dem < 50 * major) AS rep_seats"),
    )
