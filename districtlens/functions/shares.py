"""Column expressions for percentages, vote shares and election winners."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

# Integer percentages k for which the legacy published files round exactly k + 0.5 down to k.
LEGACY_HALVES_DOWN = (
    12,
    13,
    17,
    20,
    22,
    25,
    27,
    30,
    32,
    35,
    37,
    40,
    41,
    45,
    46,
    50,
    51,
    55,
    56,
    60,
    61,
    65,
    66,
    70,
    71,
    75,
    76,
    81,
    83,
    86,
    88,
    91,
    93,
    96,
    98,
)


def percentage(part_col: str, total_col: str) -> Column:
    """Return `part_col` as an unrounded percentage of `total_col`, or null if the total is 0."""
    return expr(f"try_divide(100 * double(`{part_col}`), `{total_col}`)")


def whole_percent(
    part_col: str, total_col: str, ties: str = "half_up", missing: int | None = 0
) -> Column:
    """Return `part_col` as an integer percentage of `total_col`, or `missing` if undefined.

    Uses integer arithmetic: as a double, 23 of 40 is slightly below 57.5 and would round down.
    With `ties="legacy"`, exact halves are rounded to match the legacy published files.
    """
    if ties not in ("half_up", "legacy"):
        raise ValueError(f"ties must be 'half_up' or 'legacy', not {ties!r}")
    numerator = f"(200L * `{part_col}` + `{total_col}`)"
    denominator = f"nullif(2L * `{total_col}`, 0)"
    percent = expr(f"{numerator} div {denominator}")
    if ties == "legacy":
        is_exact_half = expr(f"{numerator} % {denominator} = 0")
        percent -= (is_exact_half & (percent - 1).isin(*LEGACY_HALVES_DOWN)).cast("int")
    return coalesce(percent, lit(missing)).cast("int")


def two_party_share(dem_col: str = "dem_votes", rep_col: str = "rep_votes") -> Column:
    """Return the Democratic share of the two-party vote, or null if neither party has votes."""
    return expr(f"try_divide(`{dem_col}`, `{dem_col}` + `{rep_col}`)")


def two_party_leader(dem_col: str = "dem_votes", rep_col: str = "rep_votes") -> Column:
    """Return 'D' or 'R' for the party with more votes, otherwise 'tie'."""
    return expr(
        f"CASE sign(`{dem_col}` - `{rep_col}`) WHEN 1 THEN 'D' WHEN -1 THEN 'R' ELSE 'tie' END"
    )


def winner(votes_by_party: Mapping[str, str]) -> Column:
    """Return the party with the most votes, given a mapping from party to vote column name."""
    tallies = [
        struct(col(column).alias("votes"), lit(party).alias("party"))
        for party, column in votes_by_party.items()
    ]
    return winning_party(sort_array(array(*tallies), asc=False))


def winning_party(sorted_tallies: Column) -> Column:
    """Return the top party from an array of (votes, party) structs sorted in descending order.

    Returns 'tie' if the top two parties have equal votes, and null if no party has any.
    """
    first = get(sorted_tallies, 0)
    second = get(sorted_tallies, 1)
    leader_or_tie = when(first["votes"] == second["votes"], "tie").otherwise(
        first["party"]
    )
    return when(first["votes"] > 0, leader_or_tie)


def clamp(
    value: Column, low: Column | float = 0.0, high: Column | float = 1.0
) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))
