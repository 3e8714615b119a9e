"""Helpers for selecting, renaming and aligning layer columns."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from districtlens.functions.geometry import GEOM

# Maximum length of a shapefile field name.
FIELD_NAME_LENGTH = 10


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    used_names = {name.lower() for name in df.columns}
    while base_name in used_names:
        base_name += "_"
    return base_name


def select_fields(layer: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the fields in `mapping`, keeping the geometry column."""
    return layer.select(
        *(col(quoted(old)).alias(new) for old, new in mapping.items()), GEOM
    )


def qualify_fields(df: DataFrame, table_name: str, separator: str = ".") -> DataFrame:
    """Prefix each non-geometry column with the table name to avoid ambiguity in a join."""
    return df.toDF(
        *(
            name if name == GEOM else table_name + separator + name
            for name in df.columns
        )
    )


def short_names(names: Iterable[str]) -> dict[str, str]:
    """Map each name to a case-insensitively unique name of at most ten characters.

    Names are truncated to ten characters. On a collision with an earlier name, the first available
    suffix (_1 to _9, then 10, 11 and so on) is added, replacing trailing characters as needed.
    """
    mapping, used_names = {}, set()
    for name in names:
        suffixes = (f"{number:_>2}" for number in count(1))
        candidates = (
            name[: FIELD_NAME_LENGTH - len(suffix)] + suffix
            for suffix in chain([""], suffixes)
        )
        mapping[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(mapping[name].lower())
    return mapping


def shorten_fields(layer: DataFrame) -> DataFrame:
    """Rename fields to their `short_names`, storing each original name in long_name metadata."""
    mapping = short_names(name for name in layer.columns if name != GEOM)
    fields = [
        col(quoted(long_name)).alias(short_name, metadata={"long_name": long_name})
        for long_name, short_name in mapping.items()
    ]
    return layer.select(*fields, *([GEOM] if GEOM in layer.columns else []))


def stack_vintages(
    dfs_by_vintage: Mapping[int, DataFrame],
    rename: Callable[[int, str], str] = lambda _, name: name,
) -> DataFrame:
    """Union one DataFrame per vintage by column name, appending a vintage column.

    `rename(vintage, name)` returns a column's canonical name. Missing columns are filled with null.
    """
    aligned = [
        df.toDF(*(rename(vintage, name) for name in df.columns)).select(
            lit(vintage).alias("vintage"), "*"
        )
        for vintage, df in dfs_by_vintage.items()
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aligned)
    return unioned.selectExpr("* EXCEPT (vintage)", "vintage")
