"""Spatial join of two layers on intersecting geometries.

Implements a partition-based spatial merge join (Patel and DeWitt, 1996) on a multi-level grid. Each
geometry is shuffled once per cell rather than once per match. Duplicates are avoided with the
reference point method (Dittrich and Seeger, 2000): a pair is emitted only by the cell containing
the lower-left corner of the overlap of its bounding boxes.

A geometry is a "host" in cells at its own grid level and a "guest" in cells at other levels.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from districtlens import limits
from districtlens.execution import (
    broadcast_if_small,
    materialize_with_metrics,
    alias_columns,
    variable_width_bytes,
)
from districtlens.functions.crs import (
    GEOGRAPHIC_CRS,
    LCC,
    CoordinateSystemError,
    get_crs,
    with_crs,
)
from districtlens.functions.geometry import GEOM, bounds, point_count
from districtlens.kernels.overlay import ShapeEdges, intersect_shapes, overlapping_boxes
from districtlens.operators.grid import (
    BASE,
    BBOX_COLUMNS,
    CELL_COLUMNS,
    box_level,
    cell_index,
    place,
)

AREA_COLUMNS = ("common_area", "left_area", "right_area")

# Geometries with few points get larger cells, so that a full cell has at least this many points.
_POINTS_PER_CELL = 2000

# Pairs per overlay call in `filter_intersecting`. Larger batches waste work comparing across rows.
_ROWS_PER_BATCH = 32


def spatial_join(
    left: DataFrame,
    right: DataFrame | Mapping[str, str],
    on: Sequence[str] = (),
    areas: bool = False,
    keep_shape: bool = False,
) -> DataFrame:
    """Return one row per pair of features that match on the `on` columns and intersect.

    Touching and containment count as intersecting, but lying inside a hole does not. Null
    geometries never match. The result has the attributes of both sides. `areas` adds the planar
    common_area, left_area and right_area, and `keep_shape` adds the full left geometry.

    For a self-join, pass `right` as a mapping from attribute names to their right-side aliases.
    Each geometry is then shuffled once for both sides.
    """
    on = list(on)
    if isinstance(right, Mapping):
        return _self_join(left, right, on, areas, keep_shape)
    _require_compatible_crs(left, right)
    left_bbox_df = _with_bounding_box(left, on, "left")
    right_bbox_df = _with_bounding_box(right, on, "right")
    shapes_df = left_bbox_df.unionByName(right_bbox_df, allowMissingColumns=True)
    shapes_df, metrics = materialize_with_metrics(
        shapes_df,
        rows=count("*"),
        key_bytes=variable_width_bytes(shapes_df, "level", *on),
        left_levels=expr("collect_set(if(is_left, level, NULL))"),
        right_levels=expr("collect_set(if(is_left, NULL, level))"),
    )
    gridded_df = place(shapes_df, metrics["left_levels"], metrics["right_levels"])
    # Upper bound: every cell with candidate pairs has a host, and a host spans at most four cells.
    blocks_df = _assign_blocks(
        gridded_df, [*on, *CELL_COLUMNS], 4 * metrics["rows"], 4 * metrics["key_bytes"]
    )

    left_cols = [*on, "left", *([GEOM] if keep_shape else [])]
    fields = [shapes_df.schema[name] for name in (*left_cols, "right")]
    fields += [StructField(name, DoubleType()) for name in AREA_COLUMNS if areas]
    block_key = [*on, *CELL_COLUMNS, "left_block", "right_block"]
    pairs_df = (
        blocks_df.select(*block_key, "is_left", "left", "right", GEOM, *BBOX_COLUMNS)
        .groupBy(*block_key)
        .applyInArrow(
            lambda block: _join_block(block, left_cols, areas), StructType(fields)
        )
    )
    optional_cols = [name for name in pairs_df.columns if name in (GEOM, *AREA_COLUMNS)]
    joined_df = pairs_df.select(*on, "left.*", "right.*", *optional_cols)
    return with_crs(joined_df, get_crs(left)) if keep_shape else joined_df


def filter_intersecting(
    pairs_df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Keep rows where geometries `left_col` and `right_col` intersect. Both must use one CRS."""

    @arrow_udf("boolean")
    def intersects(left: pa.Array, right: pa.Array) -> pa.Array:
        is_match = np.zeros(len(left), bool)
        valid_idx = np.flatnonzero(pc.and_(left.is_valid(), right.is_valid()))
        for batch in np.split(
            valid_idx, range(_ROWS_PER_BATCH, len(valid_idx), _ROWS_PER_BATCH)
        ):
            if len(batch):
                i, j, _ = intersect_shapes(
                    ShapeEdges(left.take(batch)), ShapeEdges(right.take(batch)), False
                )
                is_match[batch[i[i == j]]] = True
        return pa.array(is_match)

    left_bbox = bounds(left_col)
    right_bbox = bounds(right_col)
    for axis in "xy":
        min_key, max_key = f"min_{axis}", f"max_{axis}"
        pairs_df = pairs_df.filter(
            (left_bbox[min_key] <= right_bbox[max_key])
            & (right_bbox[min_key] <= left_bbox[max_key])
        )
    return pairs_df.filter(intersects(left_col, right_col))


def _require_compatible_crs(left: DataFrame, right: DataFrame) -> None:
    crs_set = {get_crs(left), get_crs(right)}
    if crs_set != {LCC} and not crs_set <= set(GEOGRAPHIC_CRS):
        raise CoordinateSystemError(
            f"cannot compare shapes in {get_crs(left)} with shapes in {get_crs(right)}; "
            "convert one layer first"
        )


def _with_bounding_box(layer: DataFrame, on: list[str], side: str) -> DataFrame:
    attribute_cols = [f"`{name}`" for name in layer.columns if name not in (*on, GEOM)]
    bbox_df = layer.select(
        *on,
        struct(*attribute_cols).alias(side),
        GEOM,
        lit(side == "left").alias("is_left"),
        point_count().alias("n_points"),
        *alias_columns(bounds()),
    )
    cell_scale = expr(f"greatest(1, sqrt({_POINTS_PER_CELL} / n_points))")
    # Null geometries get a null level and therefore no cells. Filtering them out instead would
    # evaluate any upstream reprojection twice.
    bbox_df = bbox_df.withColumn(
        "level", when(expr("n_points > 0"), box_level(cell_scale))
    )
    return bbox_df.dropna(subset=on) if on else bbox_df


def _assign_blocks(
    gridded_df: DataFrame, cell_key: list[str], max_cells: int, max_bytes: int
) -> DataFrame:
    """Drop cells that are missing either join side, and split skewed cells into bounded blocks.

    Each geometry is hashed to one block on its own side and replicated for each block on the other.
    """
    block_counts_df = gridded_df.groupBy(*cell_key).agg(
        expr(
            f"ceil(sum(if(is_left, n_points, 0)) / {limits.JOIN_POINTS}) AS left_blocks"
        ),
        expr(
            f"ceil(sum(if(is_left, 0, n_points)) / {limits.JOIN_POINTS}) AS right_blocks"
        ),
    )
    block_counts_df = block_counts_df.filter("left_blocks > 0 AND right_blocks > 0")
    block_counts_df = broadcast_if_small(block_counts_df, max_cells, max_bytes)
    own_block_sql = "pmod(xxhash64(to_json(struct(`left`, `right`))), if(is_left, left_blocks, right_blocks))"
    other_blocks_sql = (
        "explode(sequence(0, if(is_left, right_blocks, left_blocks) - 1))"
    )
    return (
        gridded_df.join(block_counts_df, cell_key)
        .selectExpr(
            "*", f"{own_block_sql} AS own_block", f"{other_blocks_sql} AS other_block"
        )
        .selectExpr(
            "*",
            "if(is_left, own_block, other_block) AS left_block",
            "if(is_left, other_block, own_block) AS right_block",
        )
    )


def _self_join(
    layer: DataFrame,
    right_aliases: Mapping[str, str],
    on: list[str],
    areas: bool,
    keep_shape: bool,
) -> DataFrame:
    _require_compatible_crs(layer, layer)
    shapes_df = _with_bounding_box(layer, on, "left")
    shapes_df, metrics = materialize_with_metrics(
        shapes_df,
        rows=count("*"),
        key_bytes=variable_width_bytes(shapes_df, "level", *on),
        levels=collect_set("level"),
    )
    max_cells = 4 * metrics["rows"]
    max_bytes = 4 * metrics["key_bytes"]
    blocks_df = _assign_self_join_blocks(
        shapes_df, on, metrics["levels"], max_cells, max_bytes
    )

    left_cols = [*on, "left", *([GEOM] if keep_shape else [])]
    attributes_field = shapes_df.schema["left"]
    fields = [shapes_df.schema[name] for name in left_cols]
    fields += [StructField("right", attributes_field.dataType)]
    fields += [StructField(name, DoubleType()) for name in AREA_COLUMNS if areas]
    block_key = [*on, *CELL_COLUMNS, "left_block", "right_block"]
    pairs_df = (
        blocks_df.select(
            *block_key, "hosts", "as_left", "as_right", "left", GEOM, *BBOX_COLUMNS
        )
        .groupBy(*block_key)
        .applyInArrow(
            lambda block: _self_join_block(block, left_cols, areas), StructType(fields)
        )
    )
    right_cols = [
        col("right")[name].alias(right_aliases[name])
        for name in attributes_field.dataType.names
    ]
    optional_cols = [name for name in pairs_df.columns if name in (GEOM, *AREA_COLUMNS)]
    joined_df = pairs_df.select(*on, "left.*", *right_cols, *optional_cols)
    return with_crs(joined_df, get_crs(layer)) if keep_shape else joined_df


def _assign_self_join_blocks(
    shapes_df: DataFrame,
    on: list[str],
    levels: list[int],
    max_cells: int,
    max_bytes: int,
) -> DataFrame:
    """Partition one layer into cells and blocks. A row may be flagged both as_left and as_right.

    A group that fits in one block skips the grid: all its geometries are hosts in a single cell
    with null coordinates.
    """
    cell_key = [*on, *CELL_COLUMNS]
    # Left geometries are also placed at their own level, so they are already in their host cells.
    gridded_df = place(shapes_df, levels, levels).filter("NOT left_hosts")
    gridded_df = gridded_df.withColumn("hosts", expr("level = cell_level"))
    block_counts_df = gridded_df.groupBy(*cell_key).agg(
        expr(f"ceil(sum(n_points) / {limits.JOIN_POINTS}) AS left_blocks"),
        expr(
            f"ceil(sum(if(hosts, n_points, 0)) / {limits.JOIN_POINTS}) AS right_blocks"
        ),
    )
    needs_grid = expr(f"sum(n_points) > {limits.JOIN_POINTS} AS needs_grid")
    block_counts_df = block_counts_df.filter("right_blocks > 0").join(
        shapes_df.groupBy(*on).agg(needs_grid), on or None
    )

    is_corner_cell = " AND ".join(
        f"cell_{axis} = {cell_index(f'min_{axis}')}" for axis in "xy"
    )
    own_block_sql = "pmod(xxhash64(to_json(`left`)), {0}_blocks) AS own_{0}".format
    left_blocks_sql = (
        "explode(if(hosts, sequence(0, left_blocks - 1), array(own_left)))"
    )
    right_blocks_sql = (
        "explode(if(as_left, sequence(0, right_blocks - 1), array(own_right)))"
    )
    return (
        gridded_df.join(
            broadcast_if_small(block_counts_df, max_cells, max_bytes), cell_key
        )
        .filter(f"needs_grid OR (hosts AND {is_corner_cell})")
        .withColumns(
            {name: expr(f"if(needs_grid, {name}, NULL)") for name in CELL_COLUMNS}
        )
        .selectExpr("*", own_block_sql("left"), own_block_sql("right"))
        .selectExpr("*", f"{left_blocks_sql} AS left_block")
        .selectExpr("*", "left_block = own_left AS as_left")
        .selectExpr("*", f"{right_blocks_sql} AS right_block")
        .selectExpr("*", "hosts AND right_block = own_right AS as_right")
    )


def _self_join_block(block: pa.Table, left_cols: list[str], areas: bool) -> pa.Table:
    """Join a block's left-side rows to its hosts, then its hosts to its guests."""
    block = block.append_column("right", block["left"])

    def join_sides(left: pa.Table, right: pa.Table) -> pa.Table:
        combined = pa.concat_tables([left, right])
        is_left = pa.array(np.arange(len(combined)) < len(left))
        return _join_block(combined.append_column("is_left", is_left), left_cols, areas)

    hosts = block.filter(block["as_right"])
    guests = block.filter(pc.invert(block["hosts"]))
    matches = join_sides(block.filter(block["as_left"]), hosts)
    return (
        pa.concat_tables([matches, join_sides(hosts, guests)])
        if len(guests)
        else matches
    )


def _join_block(block: pa.Table, left_cols: list[str], areas: bool) -> pa.Table:
    level, *cell = (
        block[name][0].as_py() for name in ("cell_level", "cell_x", "cell_y")
    )

    def is_reference_point_in_cell(
        left_boxes: np.ndarray, right_boxes: np.ndarray
    ) -> np.ndarray:
        if level is None:
            return np.ones(left_boxes.shape[1], bool)
        reference_point = np.maximum(left_boxes[:2], right_boxes[:2])
        return (np.floor(reference_point.T / float(BASE) ** level) == cell).all(axis=1)

    # Prefilter by bounding box: only overlay geometries with a candidate pair owned by this cell.
    boxes = np.array([block[name] for name in BBOX_COLUMNS])
    is_candidate = np.zeros(len(block), bool)
    is_left = block["is_left"].to_numpy()
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(~is_left)
    for i, j in overlapping_boxes(boxes[:, left_idx], boxes[:, right_idx]):
        in_cell = is_reference_point_in_cell(
            boxes[:, left_idx[i]], boxes[:, right_idx[j]]
        )
        is_candidate[left_idx[i[in_cell]]] = is_candidate[right_idx[j[in_cell]]] = True
    left = block.filter(is_candidate & is_left)
    right = block.filter(is_candidate & ~is_left)

    i, j, area_values = (
        np.empty(0, int),
        np.empty(0, int),
        [np.empty(0)] * len(AREA_COLUMNS),
    )
    if is_candidate.any():
        left_edges, right_edges = (
            ShapeEdges(side[GEOM].combine_chunks()) for side in (left, right)
        )
        i, j, common_areas = intersect_shapes(left_edges, right_edges, measure=areas)
        in_cell = is_reference_point_in_cell(
            left_edges.boxes[:, i], right_edges.boxes[:, j]
        )
        i, j = i[in_cell], j[in_cell]
        area_values = common_areas[in_cell], left_edges.areas[i], right_edges.areas[j]
    columns = {name: left[name].take(i) for name in left_cols} | {
        "right": right["right"].take(j)
    }
    return pa.table(columns | (dict(zip(AREA_COLUMNS, area_values)) if areas else {}))
