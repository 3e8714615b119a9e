"""Filter election returns by race and aggregate votes.

String comparisons are case- and whitespace-sensitive, and rows are not deduplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first, lit, when

from districtlens.functions.shares import whole_percent

ELECTION_KEY = ["statefp", "election_year"]
RACE_KEY = [*ELECTION_KEY, "office"]
VTD_KEY = ["statefp", "cntyvtd"]

YEARS_BETWEEN_ELECTIONS = 2

# Republican, Democratic, Libertarian, Green, independent and write-in.
PARTY_CODES = ("R", "D", "L", "G", "I", "W")

# Maps column prefix to party code for the parties that get dedicated columns.
MAJOR_PARTIES = {"rep": "R", "dem": "D"}

# Top-of-ballot offices. Every election includes one of them.
TOP_OFFICES = ("President", "Governor")


def filter_contest(returns: DataFrame, office: str | Sequence[str]) -> DataFrame:
    """Filter returns to one or more offices."""
    return returns.filter(
        col("office").isin([office] if isinstance(office, str) else [*office])
    )


def house_races(returns: DataFrame) -> DataFrame:
    """Filter returns to House races."""
    return returns.filter(is_house_race())


def top_races(returns: DataFrame) -> DataFrame:
    """Filter returns to top-of-ballot races."""
    return filter_contest(returns, TOP_OFFICES)


def is_house_race() -> Column:
    """Return whether the office is 'U.S. Rep ' followed by a district number."""
    # The regex implies the prefix check, but only the prefix is pushed down to the Parquet scan.
    return expr(
        r"startswith(office, 'U.S. Rep ') AND office RLIKE r'^U\.S\. Rep [0-9]+\z'"
    )


def house_district() -> Column:
    """Extract the district number from the end of a House race's office name."""
    return expr("try_cast(substring_index(office, ' ', -1) AS int)")


def filter_has_vtd(df: DataFrame) -> DataFrame:
    """Keep rows that have a voting district, meaning cntyvtd is neither null nor empty."""
    return df.filter("cntyvtd != ''")


def vote_sums(
    parties: Mapping[str, str] = MAJOR_PARTIES, keep_unknown: bool = False
) -> list[Column]:
    """Build aggregates for total_votes (all parties) and `<prefix>_votes` (each given party).

    Null votes count as 0. With `keep_unknown`, a sum over only nulls stays null.
    """
    votes = expr("votes" if keep_unknown else "coalesce(votes, 0)")
    aggregates = [F.sum(votes).alias("total_votes")]
    for prefix, party in parties.items():
        votes_for_party = when(col("party") == party, votes).otherwise(0)
        aggregates.append(F.sum(votes_for_party).alias(f"{prefix}_votes"))
    return aggregates


def total_votes(returns: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the votes of all parties in each group as total_votes."""
    return party_votes(returns, by, parties={})


def party_votes(
    returns: DataFrame,
    by: Sequence[str | Column],
    parties: Mapping[str, str] = MAJOR_PARTIES,
    keep_unknown: bool = False,
) -> DataFrame:
    """Compute `vote_sums` for each group. A party that is absent from a group gets 0."""
    return returns.groupBy(*by).agg(*vote_sums(parties, keep_unknown))


def vtd_votes(race: DataFrame, parties: Mapping[str, str] = MAJOR_PARTIES) -> DataFrame:
    """Sum one office's votes per election and voting district, preserving missing values.

    Rows without a voting district form one group with a null key, and unreported votes stay null.
    """
    vtd = expr("nullif(cntyvtd, '') AS cntyvtd")
    return party_votes(race, [*ELECTION_KEY, vtd], parties, keep_unknown=True)


def party_standings(returns: DataFrame, by: list[str]) -> DataFrame:
    """Return each group's total_votes and standings, an array of (votes, party) sorted descending.

    Known party codes are summed as columns, which is several times cheaper than collecting rows.
    Only unrecognized codes are collected, and each one is treated as a separate party.
    """
    other_party = expr(f"if(party IN {PARTY_CODES}, NULL, party) AS other")
    totals_df = party_votes(
        returns, [*by, other_party], {party: party for party in PARTY_CODES}
    )
    known_parties_sql = ", ".join(
        f"struct(sum({code}_votes) AS votes, '{code}' AS party)" for code in PARTY_CODES
    )
    other_parties_sql = "collect_list(if(other IS NULL, NULL, struct(total_votes AS votes, other AS party)))"
    return totals_df.groupBy(*by).agg(
        F.sum("total_votes").alias("total_votes"),
        expr(
            f"sort_array(concat(array({known_parties_sql}), {other_parties_sql}), false) AS standings"
        ),
    )


def with_percentages(
    votes_df: DataFrame,
    parties: Mapping[str, str] = MAJOR_PARTIES,
    rounding_mode: str = "half_up",
) -> DataFrame:
    """Add `<prefix>_perc`, each party's share of total_votes rounded to a whole percent."""
    return votes_df.withColumns(
        {
            f"{prefix}_perc": whole_percent(
                f"{prefix}_votes", "total_votes", rounding_mode
            )
            for prefix in parties
        }
    )


def top_race_votes(returns: DataFrame) -> DataFrame:
    """Compute `vote_sums` for the top-of-ballot race per election and voting district."""
    return party_votes(filter_has_vtd(top_races(returns)), [*ELECTION_KEY, "cntyvtd"])


def house_race_votes(returns: DataFrame) -> DataFrame:
    """Compute `vote_sums` per House race and voting district."""
    return party_votes(filter_has_vtd(house_races(returns)), [*RACE_KEY, "cntyvtd"])


def election_years(df: DataFrame) -> list[int]:
    """Collect the sorted distinct election years. Elections are biennial, so the list is small."""
    years_df = df.select(col("election_year").cast("int")).distinct()
    return sorted(year for (year,) in years_df.collect())


def replicate_per_election(layer: DataFrame, results: DataFrame) -> DataFrame:
    """Replicate each feature once per election in `results`, adding an election_year column."""
    years = lit(election_years(results)).cast("array<int>")
    return layer.withColumn("election_year", explode(years))


def value_at_election_offset(
    value: Column | str, partition_cols: Sequence[str], offset: int
) -> Column:
    """Return `value` from exactly `offset` elections later.

    Rows must be unique by `partition_cols` and election_year.
    """
    year_offset = offset * YEARS_BETWEEN_ELECTIONS
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("election_year")
        .rangeBetween(year_offset, year_offset)
    )
    return first(value).over(window)
