"""Filter features by attribute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, contains, lit

from districtlens.operators.fields import quoted


def select_district(plan: DataFrame, column: str, district: int | str) -> DataFrame:
    """Filter a plan to one district. The district number column may be a string or numeric."""
    district_number = col(quoted(column))
    if plan.select(district_number).dtypes[0][1] == "string":
        district_number = district_number.try_cast("int")
    return plan.filter(district_number == int(district))


def name_within(column: str, text: str) -> Column:
    """Return whether the name in `column` is a substring of `text`. Empty names always match."""
    return contains(lit(text), col(quoted(column)))


def filter_name_within(layer: DataFrame, column: str, text: str) -> DataFrame:
    """Keep features whose name is a substring of `text`."""
    return layer.filter(name_within(column, text))


def drop_unmatched(layer: DataFrame, join_key: str) -> DataFrame:
    """Drop features that a join left unmatched, meaning `join_key` is null or empty."""
    return layer.filter(col(quoted(join_key)).cast("string") != "")
