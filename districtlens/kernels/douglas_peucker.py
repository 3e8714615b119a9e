"""Vectorized Douglas-Peucker weights for a batch of arcs, computed one recursion level at a time."""

import numpy as np
import pyarrow as pa

from districtlens.kernels.arrays import (
    batch_slices,
    coordinates,
    list_lengths,
    counts_to_offsets,
    expand_ranges,
)

EARTH_RADIUS = 6_371_000.0

# Limits the size of temporary arrays, regardless of Spark's batch size.
POINT_BATCH_SIZE = 1 << 16


def interior_point_weights(arcs: pa.ListArray, on_sphere: bool = False) -> pa.ListArray:
    """Return the simplification weights of each arc's interior points.

    Each span is split at the point farthest from its chord, with ties broken by smallest (x, y).
    That point's weight is its distance, capped at the weight of the parent split point, so the
    points above any threshold are exactly those that Douglas-Peucker keeps at that tolerance.
    """
    batches = batch_slices(list_lengths(arcs), POINT_BATCH_SIZE)
    return pa.concat_arrays(
        [_compute_weights(arcs[batch], on_sphere) for batch in batches]
    )


def segment_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return planar point-to-segment distances, with coordinates given as complex numbers."""
    chord = end - start
    from_start = point - start
    from_end = point - end
    dot = _dot(from_start, chord)
    chord_squared = _dot(chord, chord)
    cross = from_start.real * chord.imag - from_start.imag * chord.real
    dist_squared = np.where(
        dot <= 0, _dot(from_start, from_start), _dot(from_end, from_end)
    )
    np.divide(
        cross**2,
        chord_squared,
        out=dist_squared,
        where=(dot > 0) & (dot < chord_squared),
    )
    return np.sqrt(dist_squared)


def _compute_weights(arcs: pa.ListArray, on_sphere: bool) -> pa.ListArray:
    x, y = coordinates(arcs)
    offsets = counts_to_offsets(list_lengths(arcs))
    points = _unit_vectors(x, y) if on_sphere else x + 1j * y
    distance_to_chord = _ground_distance if on_sphere else segment_distance

    weights = np.zeros(len(x))
    first = offsets[:-1]
    last = offsets[1:] - 1
    cap = np.full(len(arcs), np.inf)
    # Stop splitting spans whose weight cap is 0, to avoid quadratic time on long straight borders.
    while (active := (last - first > 1) & (cap > 0)).any():
        first = first[active]
        last = last[active]
        cap = cap[active]
        sizes = last - first - 1
        span, interior = expand_ranges(first + 1, sizes)
        distance = distance_to_chord(
            points[interior], points[first[span]], points[last[span]]
        )
        max_distance = np.maximum.reduceat(distance, counts_to_offsets(sizes)[:-1])

        is_farthest = distance == max_distance[span]
        span = span[is_farthest]
        interior = interior[is_farthest]
        order = np.lexsort((y[interior], x[interior], span))
        split = interior[order][np.diff(span, prepend=-1) > 0]

        weights[split] = cap = np.minimum(max_distance, cap)
        first = np.append(first, split)
        last = np.append(split, last)
        cap = np.tile(cap, 2)

    endpoints = np.append(offsets[:-1], offsets[1:] - 1)
    interior_offsets = counts_to_offsets(list_lengths(arcs) - 2).astype(np.int32)
    return pa.ListArray.from_arrays(interior_offsets, np.delete(weights, endpoints))


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.real + a.imag * b.imag


def _unit_vectors(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    lon = np.radians(longitude)
    lat = np.radians(latitude)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _ground_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return distances in metres from points to great-circle segments, given as unit vectors."""
    chord = end - start
    from_start = point - start
    from_end = point - end
    endpoint_distance = np.sqrt(
        np.minimum(_dot3(from_start, from_start), _dot3(from_end, from_end))
    )
    angle = 2 * np.arcsin(np.minimum(endpoint_distance / 2, 1))

    within_segment = (_dot3(from_start, chord) > 0) & (_dot3(from_end, chord) < 0)
    normal = np.cross(start[within_segment], chord[within_segment])
    sine = np.abs(_dot3(from_start[within_segment], normal)) / np.sqrt(
        _dot3(normal, normal)
    )
    angle[within_segment] = np.arcsin(np.minimum(sine, 1))
    return EARTH_RADIUS * angle


def _dot3(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)
