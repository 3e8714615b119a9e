"""Transformations for the wide-format census tables of population by sex and age."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from districtlens.functions.shares import whole_percent
from districtlens.operators.joins import join_tables


def cells(first: int, last: int) -> tuple[str, ...]:
    """Return the column names of census cells `first` to `last`, inclusive."""
    return tuple(f"d{number:03}" for number in range(first, last + 1))


ALL_CELLS = cells(1, 49)
EVERYONE, MALES, FEMALES = "d001", "d002", "d026"
BANDS_BY_SEX = {"male": cells(3, 25), "female": cells(27, 49)}

# Lower bound of each of the 23 age bands, which are the same for both sexes.
BAND_AGES = (
    0,
    5,
    10,
    15,
    18,
    20,
    21,
    22,
    25,
    30,
    35,
    40,
    45,
    50,
    55,
    60,
    62,
    65,
    67,
    70,
    75,
    80,
    85,
)


def age_bands(low: int = 0, high: int | None = None) -> tuple[str, ...]:
    """Return the band columns for both sexes from age `low` (inclusive) to `high` (exclusive)."""
    return tuple(
        band
        for bands in BANDS_BY_SEX.values()
        for band, age in zip(bands, BAND_AGES)
        if age >= low and (high is None or age < high)
    )


ADULT_BANDS = age_bands(18)


def band_sum(columns: Sequence[str], skip_nulls: bool = False) -> Column:
    """Return the row-wise sum of `columns`. Nulls propagate unless `skip_nulls` is set."""
    template = "coalesce(`{}`, 0)" if skip_nulls else "`{}`"
    return expr(" + ".join(map(template.format, columns)))


def sum_bands(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Add the `band_sum` of `columns` as `output_col`."""
    return df.withColumn(output_col, band_sum(columns))


def with_county(tracts: DataFrame) -> DataFrame:
    """Add statefp and countyfp, parsed from the prefix of the tract key geoid2."""
    return tracts.selectExpr(
        "substring(geoid2, 1, 4) AS statefp", "substring(geoid2, 5, 3) AS countyfp", "*"
    )


def adult_counts(
    total_df: DataFrame, hispanic_df: DataFrame, bands: Sequence[str] = ADULT_BANDS
) -> DataFrame:
    """Return the label, total_over_18_pop and hispanic_over_18_pop of each tract in `total_df`.

    A count is null if a band or the row is missing. Rows are deduplicated. Both sides are summed
    before the join, so that two columns are shuffled instead of 76.
    """
    total_adults = sum_bands(total_df, bands, "total_over_18_pop")
    hispanic_adults = sum_bands(hispanic_df, bands, "hispanic_over_18_pop")
    return join_tables(
        total_adults.select(
            "geoid2", "geodisplaylabel", "total_over_18_pop"
        ).distinct(),
        hispanic_adults.select("geoid2", "hispanic_over_18_pop").distinct(),
        "geoid2",
    )


def with_adult_share(counts: DataFrame) -> DataFrame:
    """Add hispanic_pop_perc, an integer percentage, to the output of `adult_counts`."""
    share = whole_percent("hispanic_over_18_pop", "total_over_18_pop")
    return counts.withColumn("hispanic_pop_perc", share)


def complete_adults(total_df: DataFrame, hispanic_df: DataFrame) -> DataFrame:
    """Return geoid2, adults and hispanic_adults for tracts where both counts are non-null."""
    counts = adult_counts(total_df, hispanic_df).selectExpr(
        "geoid2",
        "total_over_18_pop AS adults",
        "hispanic_over_18_pop AS hispanic_adults",
    )
    return counts.dropna()


def known_persons(total_df: DataFrame, hispanic_df: DataFrame) -> DataFrame:
    """Return geoid, population, adults and hispanic_adults per tract, with missing values as 0."""
    adults = band_sum(ADULT_BANDS, skip_nulls=True)
    total_counts = total_df.select(
        "geoid2", col(EVERYONE).alias("population"), adults.alias("adults")
    )
    hispanic_counts = hispanic_df.select("geoid2", adults.alias("hispanic_adults"))
    count_cols = ("population", "adults", "hispanic_adults")
    return (
        total_counts.unionByName(hispanic_counts, allowMissingColumns=True)
        .groupBy(col("geoid2").alias("geoid"))
        .agg(*(expr(f"coalesce(max({name}), 0) AS {name}") for name in count_cols))
    )
