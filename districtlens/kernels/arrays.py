"""Conversions between nested Arrow arrays and flat NumPy arrays."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The polygons of one shape. Each is a list of closed rings, stored as (n, 2) arrays, shell first.
Polygons = Sequence[Sequence[np.ndarray]]


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges, given as starts and lengths, into (range ID, element index) arrays."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - counts_to_offsets(counts)[:-1])[range_ids],
    )


def batch_slices(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose sizes sum to roughly `batch_size`."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // batch_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def coordinates(lines: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat x and y arrays for the points of all lines."""
    points = lines.flatten()
    return points.field("x").to_numpy(), points.field("y").to_numpy()


def iter_lines(lines: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield each line as an (n, 2) array."""
    points = np.column_stack(coordinates(lines))
    offsets = counts_to_offsets(list_lengths(lines))
    return (points[start:stop] for start, stop in zip(offsets, offsets[1:]))


def iter_shapes(shapes: pa.ListArray) -> Iterator[Polygons]:
    """Yield the polygons of each shape, or an empty list for a null shape."""
    polygons = shapes.flatten()
    ring_counts = iter(list_lengths(polygons))
    rings = iter_lines(polygons.flatten())
    for polygon_count in list_lengths(shapes):
        yield [
            [next(rings) for _ in range(next(ring_counts))]
            for _ in range(polygon_count)
        ]


def to_shape_array(shapes: Sequence[Polygons]) -> pa.ListArray:
    """Convert shapes to a nested Arrow array. Inverse of `iter_shapes`."""
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    x, y = np.concatenate([np.empty((0, 2)), *rings]).T
    nested = pa.StructArray.from_arrays([x, y], names=["x", "y"])
    for level in (rings, polygons, shapes):
        counts = np.array([len(item) for item in level], dtype=np.int64)
        offsets = counts_to_offsets(counts).astype(np.int32)
        nested = pa.ListArray.from_arrays(offsets, nested, mask=pa.array(counts == 0))
    return nested
