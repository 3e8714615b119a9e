"""Jobs that process census counts, surveys and population estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    first,
    lag,
    struct,
    try_divide,
    when,
)

from districtlens.execution import materialize, run_concurrently
from districtlens.operators.census import (
    ADULT_BANDS,
    BAND_AGES,
    BANDS_BY_SEX,
    EVERYONE,
    adult_counts,
    age_bands,
    complete_adults,
    with_adult_share,
    with_county,
)
from districtlens.operators.joins import first_per_key
from districtlens.operators.returns import top_races, total_votes
from districtlens.plans.defaults import CENSUS_YEAR
from districtlens.plans.inputs import COUNTY_KEY
from districtlens.sources.catalog import load_census, load_repartitioned, load_table
from districtlens.sources.census_files import (
    CELLS_PER_ESTIMATE_FILE,
    ESTIMATE_CELL_KEY,
    HISPANIC_CODE,
    SURVEY_FIGURES,
    extract_estimate_cells,
    parse_estimate_lines,
    parse_survey_lines,
    extract_survey_rows,
)
from districtlens.sources.stored import JobOutput

RAW_LINE_COLUMNS = ["file_name", "line_id", "line_text"]


def voting_age_share(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bands: Sequence[str] = ADULT_BANDS,
) -> DataFrame:
    """Compute the Hispanic share of each tract's adults as a whole percentage, staged through CSV.

    Writes both census tables, the adult counts and the shares as CSV files with headers.
    """
    output = JobOutput(spark, out_dir)
    total, hispanic = load_census(spark, data_dir)
    staged = run_concurrently(
        spark,
        lambda: output.save("census_total", total, csv=True),
        lambda: output.save("census_hispanic", hispanic, csv=True),
    )
    counts = output.save("adult_counts", adult_counts(*staged, bands), csv=True)
    return output.save("adult_shares", with_adult_share(counts), csv=True)


def read_survey_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw survey files into a typed table partitioned by year; quarantine malformed lines."""
    output = JobOutput(spark, out_dir)
    lines = load_table(spark, data_dir, "survey_lines")
    columns = ["line_id", "survey_year", "geoid2", "geo_label", *SURVEY_FIGURES]
    rejected = (
        parse_survey_lines(lines).filter("kind = 'malformed'").select(*RAW_LINE_COLUMNS)
    )
    saved, _ = run_concurrently(
        spark,
        lambda: output.save(
            "figures", extract_survey_rows(lines).select(*columns), by="survey_year"
        ),
        lambda: output.table("quarantine").write(rejected),
    )
    return saved


def read_population_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse fixed-width county estimates into a typed table partitioned by year.

    Also quarantines malformed lines and writes a list of the files with missing cells.
    """
    output = JobOutput(spark, out_dir)
    lines = load_repartitioned(spark, data_dir, "estimate_lines")
    parsed = materialize(parse_estimate_lines(lines))
    cells = extract_estimate_cells(parsed).hint("rebalance", "estimate_year")
    n_cells = count_distinct(when(col("well_formed"), struct(*ESTIMATE_CELL_KEY)))
    cell_counts = parsed.groupBy("file_name").agg(n_cells.alias("n_cells"))
    incomplete_files = cell_counts.filter(f"n_cells < {CELLS_PER_ESTIMATE_FILE}")
    saved, *_ = run_concurrently(
        spark,
        lambda: output.save("estimates", cells, by="estimate_year"),
        lambda: output.table("quarantine").write(
            parsed.filter("NOT well_formed").select(*RAW_LINE_COLUMNS)
        ),
        lambda: output.table("incomplete_files").write(incomplete_files),
    )
    return saved


def county_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each county's population by sex and age band, with the Hispanic share.

    To avoid biased shares, a tract is included in a band only if both tables have a value for it.
    """
    bands = expr(f"array({', '.join(age_bands())})")
    total, hispanic = (
        table.select("geoid2", bands.alias(name)).distinct()
        for table, name in zip(load_census(spark, data_dir), ("everyone", "hispanic"))
    )
    cells = (
        with_county(total.join(hispanic, "geoid2", "left"))
        .selectExpr(*COUNTY_KEY, "hispanic", "posexplode(everyone) AS (band, persons)")
        .selectExpr("*", "persons + hispanic[band] IS NOT NULL AS counts")
    )
    profile = cells.groupBy(*COUNTY_KEY, "band").agg(
        expr("count_if(counts) AS n_tracts"),
        expr("sum(if(counts, persons, 0)) AS persons"),
        expr("sum(if(counts, hispanic[band], 0)) AS hispanic_persons"),
    )
    return profile.selectExpr(
        *COUNTY_KEY,
        f"array{tuple(BANDS_BY_SEX)}[int(band div {len(BAND_AGES)})] AS sex",
        f"array{BAND_AGES}[band % {len(BAND_AGES)}] AS age_from",
        "n_tracts",
        "persons",
        "hispanic_persons",
        "try_divide(hispanic_persons, persons) AS hispanic_share",
    )


def county_hispanic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's Hispanic share over time, from the yearly estimates to the census."""
    cells = extract_estimate_cells(
        parse_estimate_lines(load_repartitioned(spark, data_dir, "estimate_lines"))
    )
    total, hispanic = (
        with_county(
            table.selectExpr("geoid2", f"coalesce({EVERYONE}, 0) AS n").distinct()
        )
        for table in load_census(spark, data_dir)
    )
    population = (
        cells.selectExpr(
            *COUNTY_KEY,
            "estimate_year AS data_year",
            "population",
            f"if(ethnicity = {HISPANIC_CODE}, population, 0) AS hispanic",
        )
        .union(total.selectExpr(*COUNTY_KEY, str(CENSUS_YEAR), "n", "0"))
        .union(hispanic.selectExpr(*COUNTY_KEY, str(CENSUS_YEAR), "NULL", "n"))
    )
    yearly_shares = (
        population.groupBy(*COUNTY_KEY, "data_year")
        .agg(
            F.sum("population").alias("population"), F.sum("hispanic").alias("hispanic")
        )
        .dropna(subset="population")
        .withColumn("hispanic_share", try_divide("hispanic", "population"))
    )
    county_window = Window.partitionBy(*COUNTY_KEY).orderBy("data_year")
    trend = yearly_shares.withColumns(
        {
            "share_change": col("hispanic_share")
            - lag("hispanic_share").over(county_window),
            "first_year": first("data_year").over(county_window),
        }
    )
    return trend.filter(f"first_year < {CENSUS_YEAR}").drop("first_year")


def survey_share_change(
    spark: SparkSession, data_dir: str, start_year: int = 2010, end_year: int = 2012
) -> DataFrame:
    """Compare each tract's Hispanic share in two surveys and flag significant changes.

    A share's margin of error follows the Census Bureau's formula for derived proportions.
    """
    survey_rows = extract_survey_rows(
        load_table(spark, data_dir, "survey_lines"), controlled_as_zero=True
    )
    value_columns = ["total_est", "total_moe", "hispanic_est", "hispanic_moe"]
    key = ["geoid2", "survey_year"]
    deduped = first_per_key(
        survey_rows.select(*key, "line_id", *value_columns), key, ["line_id"]
    )
    hispanic_term = "pow(hispanic_moe, 2)"
    total_term = "pow(share, 2) * pow(total_moe, 2)"
    shares = (
        deduped.dropna(subset=value_columns)
        .filter("total_est > 0")
        .withColumn("share", expr("hispanic_est / total_est"))
        .withColumn(
            "moe",
            expr(
                f"sqrt({hispanic_term} + if({hispanic_term} < {total_term}, 1, -1) * {total_term}) / total_est"
            ),
        )
    )
    pivoted = shares.groupBy("geoid2").agg(
        *(
            expr(f"max(if(survey_year = {year}, {name}, NULL)) AS {name}_{year}")
            for year in (start_year, end_year)
            for name in ("share", "moe")
        )
    )
    significant_sql = f"abs(share_{end_year} - share_{start_year}) > hypot(moe_{start_year}, moe_{end_year})"
    return pivoted.dropna().withColumn("significant", expr(significant_sql))


def county_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's top-race turnout among adults, with the Hispanic share of adults."""
    returns = top_races(load_table(spark, data_dir, "election_returns"))
    adults = (
        with_county(complete_adults(*load_census(spark, data_dir)))
        .groupBy(*COUNTY_KEY)
        .agg(
            F.sum("adults").alias("adults"),
            F.sum("hispanic_adults").alias("hispanic_adults"),
        )
    )
    counties = total_votes(returns, [*COUNTY_KEY, "election_year"]).join(
        adults, COUNTY_KEY, "left"
    )
    return counties.fillna(0, ["adults", "hispanic_adults"]).selectExpr(
        *COUNTY_KEY,
        "election_year",
        "total_votes AS votes",
        "adults",
        "hispanic_adults",
        "try_divide(total_votes, adults) AS turnout",
        "try_divide(hispanic_adults, adults) AS hispanic_share",
    )
