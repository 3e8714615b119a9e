"""A hierarchical grid index that turns a bounding-box overlap join into an equi-join.

A cell at level L has sides of 4**L units. Each box has a native level, at which it covers at most
four cells. Two boxes are joined at the coarser of their levels: the box native to that level is the
host, and the other is the guest. The grid therefore adapts to both dense and sparse regions, needs
no cell size tuning, and never has many hosts in one cell unless they overlap each other.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, expr, greatest, lit, log

BASE = 4
BBOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
CELL_COLUMNS = ("cell_level", "cell_x", "cell_y", "left_hosts")

# The level for zero-extent boxes. Its cells are a few millionths of a unit wide.
POINT_LEVEL = -9


def box_level(scale_factor: Column | float = 1.0) -> Column:
    """Return the lowest level whose cells are at least `scale_factor` times as wide as the box."""
    extent = expr("greatest(max_x - min_x, max_y - min_y)") * scale_factor
    return greatest(ceil(log(float(BASE), extent)).cast("int"), lit(POINT_LEVEL))


def place(
    boxes: DataFrame, left_levels: Collection[int], right_levels: Collection[int]
) -> DataFrame:
    """Explode each row into the cells where it may match the other side, adding `CELL_COLUMNS`.

    `boxes` has `BBOX_COLUMNS`, level and is_left. `left_levels` and `right_levels` are the levels
    present on each side of the join. When levels are equal, the right side is the host.
    """
    left_sql, right_sql = (
        _int_array_sql(levels) for levels in (left_levels, right_levels)
    )
    guest_levels = f"if(is_left, filter({right_sql}, n -> n >= level), filter({left_sql}, n -> n > level))"
    guest_entries = f"transform({guest_levels}, n -> struct(n AS cell_level, NOT is_left AS left_hosts))"
    is_host = (
        f"if(is_left, level > array_min({right_sql}), level >= array_min({left_sql}))"
    )
    host_entry = "array(struct(level AS cell_level, is_left AS left_hosts))"
    level_entries = f"concat({guest_entries}, if({is_host}, {host_entry}, array()))"
    exploded = boxes.selectExpr("*", f"inline({level_entries})")
    for axis in "xy":
        cell_range = (
            f"sequence({cell_index(f'min_{axis}')}, {cell_index(f'max_{axis}')})"
        )
        exploded = exploded.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    return exploded


def cell_index(coordinate: str) -> str:
    """Return SQL for a coordinate's cell index at the row's cell_level. The division is exact."""
    return f"floor({coordinate} / pow({BASE}, cell_level))"


def _int_array_sql(values: Collection[int]) -> str:
    return f"cast(array({', '.join(map(str, sorted(values)))}) AS array<int>)"
