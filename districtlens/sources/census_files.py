"""Parsers for raw census downloads: survey CSV files and fixed-width population estimates.

The parsers accept any DataFrame with a line_text column, so input can come from files or a table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, when

SURVEY_FIGURES = (
    "total_est",
    "total_moe",
    "other_est",
    "other_moe",
    "hispanic_est",
    "hispanic_moe",
)
SURVEY_FIELDS = ("geoid", "geoid2", "geo_label", *SURVEY_FIGURES)

# The first field of each of the two header lines.
SURVEY_HEADERS = ("GEO.id", "Id")

# Margin-of-error placeholders for estimates fixed by a population control (no sampling error).
CONTROLLED_MARGINS = ("*****", "$*****")

# Fixed-width layout of an estimate line as (1-based start, width), and the valid code ranges.
ESTIMATE_LAYOUT = {
    "year": (1, 2),
    "statefp": (3, 4),
    "countyfp": (7, 3),
    "age_group": (11, 2),
    "race_sex": (14, 1),
    "ethnicity": (16, 1),
    "population": (17, 7),
}
ESTIMATE_CODES = {"age_group": (0, 18), "race_sex": (1, 8), "ethnicity": (1, 2)}
ESTIMATE_CELL_KEY = ("estimate_year", "statefp", "countyfp", *ESTIMATE_CODES)
CELLS_PER_ESTIMATE_FILE = 19 * 8 * 2
HISPANIC_CODE = 2


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as file_name, line_id and line_text. line_id increases within each file."""
    return spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS n) AS line_id",
        "value AS line_text",
    )


def read_census_table(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read downloaded survey files and return their data rows (see `extract_survey_rows`)."""
    return extract_survey_rows(read_lines(spark, paths))


def read_population_estimates(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read downloaded estimate files and return their cells (see `extract_estimate_cells`)."""
    return extract_estimate_cells(parse_estimate_lines(read_lines(spark, paths)))


def parse_survey_lines(lines_df: DataFrame) -> DataFrame:
    """Add `SURVEY_FIELDS` as strings and a kind column: 'blank', 'header', 'data' or 'malformed'."""
    cleaned_line_expr = r"regexp_replace(line_text, r'^\ufeff|\r\z', '')"
    cells_expr = f"""regexp_extract_all(concat({cleaned_line_expr}, ','), '("(?:[^"]++|"")*+"|[^,]*),')"""
    unquote_expr = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    split_df = lines_df.selectExpr(
        "*",
        f"""transform({cells_expr}, cell -> if(cell LIKE '"%"', {unquote_expr}, cell)) AS cells""",
    )
    kind_expr = f"""
        CASE WHEN size(cells) = 1 AND trim(cells[0]) = '' THEN 'blank'
             WHEN cells[0] IN {SURVEY_HEADERS} THEN 'header'
             WHEN size(cells) = {len(SURVEY_FIELDS)} THEN 'data'
             ELSE 'malformed' END AS kind"""
    field_exprs = [
        f"get(cells, {position}) AS {name}"
        for position, name in enumerate(SURVEY_FIELDS)
    ]
    # The generator blocks predicate pushdown. Without it, every filter would split the line again.
    parsed_df = split_df.selectExpr(
        "* EXCEPT (cells)", "explode(array(cells)) AS cells"
    )
    return parsed_df.selectExpr("* EXCEPT (cells)", kind_expr, *field_exprs)


def extract_survey_rows(
    lines_df: DataFrame, controlled_as_zero: bool = False
) -> DataFrame:
    """Return the data rows with `SURVEY_FIGURES` cast to bigint. Non-digit values become null.

    With `controlled_as_zero`, the margin of error of a controlled estimate is 0 instead of null.
    """
    numeric_cols = {name: _parse_digits(name) for name in SURVEY_FIGURES}
    for margin_col in SURVEY_FIGURES[1::2] if controlled_as_zero else ():
        is_controlled = col(margin_col).isin(*CONTROLLED_MARGINS)
        numeric_cols[margin_col] = when(is_controlled, 0).otherwise(
            numeric_cols[margin_col]
        )
    data_df = parse_survey_lines(lines_df).filter("kind = 'data'")
    return data_df.withColumns(numeric_cols).drop("kind", "line_text")


def parse_estimate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a well_formed flag and, for well-formed lines, `ESTIMATE_CELL_KEY` and population."""
    field_exprs = {
        name: f"try_cast(substring(line_text, {position}, {width}) AS int)"
        for name, (position, width) in ESTIMATE_LAYOUT.items()
    }
    checks = [f"line_text RLIKE r'{_estimate_line_pattern()}'"]
    for name, (low, high) in ESTIMATE_CODES.items():
        checks.append(f"{field_exprs[name]} BETWEEN {low} AND {high}")
    return lines_df.selectExpr(
        "*",
        f"{' AND '.join(checks)} AS well_formed",
        f"1900 + {field_exprs['year']} AS estimate_year",
        f"lpad(string({field_exprs['statefp']}), 4, '0') AS statefp",
        f"lpad(string({field_exprs['countyfp']}), 3, '0') AS countyfp",
        *(f"{field_exprs[name]} AS {name}" for name in ESTIMATE_CODES),
        f"bigint({field_exprs['population']}) AS population",
    )


def extract_estimate_cells(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by `ESTIMATE_CELL_KEY`, keeping the population of the first well-formed line."""
    first_population = min_by("population", "line_id").alias("population")
    return (
        parsed_df.filter("well_formed")
        .groupBy(*ESTIMATE_CELL_KEY)
        .agg(first_population)
    )


def _parse_digits(col_name: str) -> Column:
    return expr(
        rf"if({col_name} RLIKE r'^[0-9]+\z', try_cast({col_name} AS bigint), NULL)"
    )


def _estimate_line_pattern() -> str:
    """Build a regex that matches lines with right-aligned digits in every field."""
    pattern, end = "", 0
    for position, width in ESTIMATE_LAYOUT.values():
        right_aligned = "|".join(
            " " * pad + f"[0-9]{{{width - pad}}}" for pad in range(width)
        )
        pattern += "." * (position - 1 - end) + f"(?:{right_aligned})"
        end = position - 1 + width
    return rf"(?s)^{pattern}\r?\z"
