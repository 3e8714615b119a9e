"""Attribute joins for tables and layers."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from districtlens.operators.fields import quoted


class UnknownLayerError(LookupError):
    """Raised when a SQL statement references a layer that was not bound."""


def join_tables(
    left: DataFrame, right: DataFrame, join_key: str | Sequence[str]
) -> DataFrame:
    """Left join on `join_key`, returning one row per match and keeping unmatched left rows."""
    return left.join(
        right, [join_key] if isinstance(join_key, str) else list(join_key), "left"
    )


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate to the first row per key, optionally adding the key's row count as `count_as`.

    Rows are ordered by `order_by` and then by the remaining columns, so the result is deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    first_row = F.min(struct(*map(quoted, (*order_by, *other_cols)))).alias("_first")
    grouped = df.groupBy(*map(quoted, key_cols)).agg(
        first_row, count("*").alias("_rows")
    )
    columns = [
        quoted(name) if name in key_cols else f"_first.{quoted(name)}"
        for name in df.columns
    ]
    return grouped.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )


def join_attributes(
    layer: DataFrame,
    table: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Left join each feature to its first matching row, so no feature is dropped or duplicated.

    A join key with the same name on both sides, ignoring case, appears once. Null keys never match.
    """
    deduplicated = first_per_key(table, right_on, order_by, count_as)
    key_pairs = list(zip(left_on, right_on, strict=True))
    aliases = {
        right: f"_right_{right}"
        for left, right in key_pairs
        if left.lower() == right.lower()
    }
    conditions = [
        col(quoted(a)) == col(quoted(aliases.get(b, b))) for a, b in key_pairs
    ]
    joined = layer.join(
        deduplicated.withColumnsRenamed(aliases), conditions, "left"
    ).drop(*aliases.values())
    return joined.fillna({count_as: 0}) if count_as else joined


def query_layers(
    spark: SparkSession, sql: str, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query with each DataFrame in `layers` bound to its name, case-insensitively.

    The names are bound as common table expressions, so they are scoped to this statement and do
    not overwrite views with the same names.
    """
    dfs = {f"layer{index}": df for index, df in enumerate(layers.values())}
    ctes = ", ".join(
        f"{_escape_braces(quoted(name))} AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(layers, dfs)
    )
    statement = _escape_braces(sql.strip().removesuffix(";"))
    try:
        return spark.sql(f"WITH {ctes} (\n{statement}\n)", **dfs)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        name = error.getMessageParameters()["relationName"]
        raise UnknownLayerError(
            f"unknown layer {name}; bound are {', '.join(layers)}"
        ) from error


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
