"""Planar geometry measurements and repairs.

A shape is an array of polygons, a polygon is an array of rings (shell first), and a ring is a
closed array of points. A line is any array of points. Geometry arguments are column names or SQL
expressions. A null shape returns null unless documented otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

GEOM = "geom"
LINE_TYPE = "array<struct<x:double,y:double>>"
SHAPE_TYPE = f"array<array<{LINE_TYPE}>>"


def line_length(line: str) -> Column:
    """Return the length of a line."""
    return F.expr(_length(line))


def line_axis_distance(line: str, axis: str) -> Column:
    """Return the total absolute distance a line covers along one axis."""
    return F.expr(_sum(_map_segments(line, f"abs(q.{axis} - p.{axis})")))


def line_signed_area(line: str) -> Column:
    """Return the signed area under a line. The lines of a clockwise ring sum to its area."""
    return F.expr(_clockwise_area(line))


def segment_id(start: str, end: str) -> Column:
    """Return a 16-byte ID for a directed segment that preserves spatial locality when sorted.

    The ID is the Z-order (Morton) code of the start point, followed by a hash of both endpoints.
    """
    # Parsing binary digits as base 4 interleaves them with zero bits.
    spread_bits = "bigint(conv(bin(floor({} * 64) & 1073741823), 4, 10))".format
    id_parts = (
        f"2 * {spread_bits(f'{start}.x')} + {spread_bits(f'{start}.y')}",
        f"xxhash64({start}, {end})",
    )
    return concat(*(F.expr(f"unhex(lpad(hex({part}), 16, '0'))") for part in id_parts))


def area(shape: str = GEOM) -> Column:
    """Return the area of the shells minus the holes, regardless of winding order."""
    return F.expr(_sum_over_rings(shape, f"abs({_clockwise_area('ring')})"))


def polygon_areas(shape: str = GEOM) -> Column:
    """Return the `area` of each polygon."""
    polygon_area = _sum_over_rings("array(polygon)", f"abs({_clockwise_area('ring')})")
    return F.expr(f"transform({shape}, polygon -> {polygon_area})")


def perimeter(shape: str = GEOM) -> Column:
    """Return the total length of all rings, including holes."""
    return F.expr(_sum(f"transform(flatten({shape}), ring -> {_length('ring')})"))


def first_moment(axis: str, shape: str = GEOM) -> Column:
    """Return the integral of one coordinate over the shape. Divide by area to get the centroid."""
    term = f"(q.x - p.x) * (p.{axis} * (2 * p.y + q.y) + q.{axis} * (p.y + 2 * q.y))"
    moment = f"sign({_clockwise_area('ring')}) * {_sum(_map_segments('ring', term))}"
    return F.expr(_sum_over_rings(shape, moment)) / {"x": 6, "y": 12}[axis]


def bounds(shape: str = GEOM) -> dict[str, Column]:
    """Return the bounding box as min_x, min_y, max_x and max_y columns."""
    return {
        f"{agg}_{axis}": F.expr(f"array_{agg}(flatten(flatten({shape})).{axis})")
        for agg in ("min", "max")
        for axis in "xy"
    }


def polygon_count(shape: str = GEOM) -> Column:
    """Return the number of polygons, or 0 for a null shape."""
    return F.expr(f"coalesce(array_size({shape}), 0)")


def hole_count(shape: str = GEOM) -> Column:
    """Return the number of holes, or 0 for a null shape."""
    return F.expr(f"coalesce(array_size(flatten({shape})) - array_size({shape}), 0)")


def point_count(shape: str = GEOM) -> Column:
    """Return the number of points, including closing and duplicate ones, or 0 for a null shape."""
    return F.expr(
        f"coalesce(aggregate(flatten({shape}), 0L, (n, ring) -> n + size(ring)), 0L)"
    )


def distinct_point_count(shape: str = GEOM) -> Column:
    """Return the number of distinct points, or 0 for a null shape."""
    # array_distinct is quadratic on structs, so sort and drop consecutive duplicates instead.
    sorted_points = f"sort_array(flatten(flatten({shape})))"
    count = f"transform(array({sorted_points}), line -> array_size({_remove_repeated_points('line')}))[0]"
    return F.expr(f"bigint(coalesce({count}, 0))")


def collapsed_ring_count(shape: str = GEOM) -> Column:
    """Return the number of rings with fewer than three distinct points."""
    return F.expr(
        f"array_size(filter(flatten({shape}), ring -> NOT {_has_three_distinct_points('ring')}))"
    )


def fingerprint(shape: str = GEOM) -> Column:
    """Return a 128-bit hash of the segment set, ignoring start points, winding and ring order."""
    ring_hashes = _map_segments(
        "ring", "if(p = q, NULL, xxhash64(least(p, q), greatest(p, q)))"
    )
    shape_hashes = f"flatten(transform(flatten({shape}), ring -> {ring_hashes}))"
    distinct_hashes = f"sort_array(array_except({shape_hashes}, array(bigint(NULL))))"
    digest = "named_struct('high', xxhash64(1, items), 'low', xxhash64(2, items))"
    return F.expr(
        f"transform(array({distinct_hashes}), items -> if(items IS NULL, NULL, {digest}))[0]"
    )


def has_repeated_point(shape: str = GEOM) -> Column:
    """Return whether any ring has consecutive duplicate points."""
    duplicate_flags = _map_segments("ring", "p = q")
    return F.expr(
        f"exists(flatten({shape}), ring -> array_contains({duplicate_flags}, true))"
    )


def has_wrong_winding(shape: str = GEOM) -> Column:
    """Return whether any shell is counter-clockwise or any hole is clockwise."""
    return F.expr(
        f"array_contains(flatten({_map_rings(shape, _is_ring_reversed())}), true)"
    )


def orient_rings(shape: str = GEOM) -> Column:
    """Orient shells clockwise and holes counter-clockwise."""
    return F.expr(_map_rings(shape, f"if({_is_ring_reversed()}, reverse(ring), ring)"))


def remove_repeated_line_points(line: str) -> Column:
    """Remove consecutive duplicate points from a line."""
    return F.expr(_remove_repeated_points(line))


def remove_repeated_points(shape: str = GEOM) -> Column:
    """Remove consecutive duplicate points from each ring of a shape."""
    return F.expr(_map_rings(shape, _remove_repeated_points("ring")))


def remove_collapsed_rings(shape: str = GEOM, keep_orphans: bool = False) -> Column:
    """Remove rings with fewer than three distinct points, returning null if none remain.

    The holes of a collapsed shell are also removed unless `keep_orphans` is set.
    """
    polygons = (
        shape
        if keep_orphans
        else f"filter({shape}, rings -> {_has_three_distinct_points('rings[0]')})"
    )
    filtered = f"transform({polygons}, rings -> filter(rings, ring -> {_has_three_distinct_points('ring')}))"
    non_empty = f"filter({filtered}, rings -> size(rings) > 0)"
    return F.expr(
        f"transform(array({non_empty}), kept -> if(array_size(kept) > 0, kept, NULL))[0]"
    )


def point_shape(x: str, y: str) -> Column:
    """Wrap a point as a degenerate shape so spatial joins can treat it like any other shape."""
    return F.expr(f"array(array(array_repeat(named_struct('x', {x}, 'y', {y}), 2)))")


def _sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def _map_segments(line: str, expr: str) -> str:
    """Build SQL that evaluates `expr` per segment, with `p` and `q` as its start and end points."""
    n = f"size({line}) - 1"
    return f"zip_with(slice({line}, 1, {n}), slice({line}, 2, {n}), (p, q) -> {expr})"


def _map_rings(shape: str, expr: str) -> str:
    """Build SQL that evaluates `expr` per `ring`, with `ring_no` as its index in the polygon."""
    return f"transform({shape}, rings -> transform(rings, (ring, ring_no) -> {expr}))"


def _sum_over_rings(shape: str, expr: str) -> str:
    return _sum(f"flatten({_map_rings(shape, f'if(ring_no = 0, 1, -1) * {expr}')})")


def _length(line: str) -> str:
    return _sum(_map_segments(line, "hypot(q.x - p.x, q.y - p.y)"))


def _clockwise_area(ring: str) -> str:
    # The trapezoid formula is more precise than cross products for coordinates far from the origin.
    return _sum(_map_segments(ring, "(q.x - p.x) * (q.y + p.y) / 2"))


def _is_ring_reversed() -> str:
    return f"if(ring_no = 0, 1, -1) * {_clockwise_area('ring')} < 0"


def _remove_repeated_points(line: str) -> str:
    return f"filter({line}, (p, i) -> i = 0 OR p != {line}[i - 1])"


def _has_three_distinct_points(ring: str) -> str:
    """Build SQL that checks whether a ring has at least three distinct points."""
    other_points = f"array_remove({ring}, {ring}[0])"
    return f"coalesce(array_min({other_points}) != array_max({other_points}), false)"
