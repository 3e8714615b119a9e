"""Vectorised intersection tests and intersection areas for all shapes in one grid cell.

No clipping is needed. Both results follow from which edges intersect and which rings start inside
which shapes. The intersection area is the integral of y dx along the parts of each boundary that
lie inside the other shape (Green's theorem), and a ring only enters or exits at an edge crossing.

Shared borders and vertices need no special cases because ties are broken by symbolic perturbation:
the second shape is treated as shifted slightly north and, by far less, east. Crossings and
containment use the same comparisons, so they stay consistent under rounding (Smith and Dodgson,
2007).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from districtlens.kernels.arrays import (
    batch_slices,
    coordinates,
    list_lengths,
    counts_to_offsets,
    expand_ranges,
)

# Candidate pairs are processed in batches that fit in the CPU cache.
PAIR_BATCH_SIZE = 1 << 15

# Areas are differences of integrals. Anything below this fraction of them is numerical noise.
RELATIVE_TOLERANCE = 1e-14

Pairs = tuple[np.ndarray, np.ndarray]


class Edges(NamedTuple):
    """Directed line segments."""

    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray

    def take(self, index: np.ndarray) -> "Edges":
        """Return the edges at the given indices."""
        return Edges(*(column[index] for column in self))

    def boxes(self) -> np.ndarray:
        """Return the bounding boxes as rows min_x, min_y, max_x and max_y."""
        return np.concatenate(
            [np.minimum(self[:2], self[2:]), np.maximum(self[:2], self[2:])]
        )

    def turn(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each point's orientation relative to its edge: 1 left, -1 right, 0 collinear."""
        return np.sign(
            (self.x1 - self.x0) * (y - self.y0) - (self.y1 - self.y0) * (x - self.x0)
        )

    def height(self, x: np.ndarray) -> np.ndarray:
        """Interpolate each edge's y at x, clamped to the edge's y range."""
        dx = np.where(self.x0 == self.x1, 1, self.x1 - self.x0)
        y = self.y0 + (self.y1 - self.y0) * ((x - self.x0) / dx)
        return y.clip(np.minimum(self.y0, self.y1), np.maximum(self.y0, self.y1))


class ShapeEdges:
    """A batch of non-null shapes flattened to edges, with edge-to-ring and ring-to-shape indices."""

    def __init__(self, shapes: pa.ListArray):
        polygons = shapes.flatten()
        rings = polygons.flatten()
        x, y = coordinates(rings)
        edge_counts = list_lengths(rings) - 1
        self.ring, start = expand_ranges(
            counts_to_offsets(list_lengths(rings))[:-1], edge_counts
        )
        self.edges = Edges(x[start], y[start], x[start + 1], y[start + 1])
        self.first_edge = counts_to_offsets(edge_counts)[:-1]
        self.shape = (
            np.arange(len(shapes))
            .repeat(list_lengths(shapes))
            .repeat(list_lengths(polygons))
        )

        shell_sign = np.full(len(rings), -1.0)
        shell_sign[counts_to_offsets(list_lengths(polygons))[:-1]] = 1.0
        baseline = self.edges.y0[self.first_edge][self.ring]
        signed_areas = np.bincount(
            self.ring, _area_below(self.edges, baseline), len(rings)
        )
        # 1 if the shape's interior lies to the right of the ring, otherwise -1.
        self.side = shell_sign * np.sign(signed_areas)
        self.ring_areas = self.side * signed_areas
        self.areas = np.bincount(self.shape, self.ring_areas, len(shapes)).astype(float)

        offsets = self.first_edge[np.searchsorted(self.shape, np.arange(len(shapes)))]
        corners = [
            ufunc.reduceat(self.edges[:2], offsets, axis=1)
            for ufunc in (np.minimum, np.maximum)
        ]
        self.boxes = np.concatenate(corners)

    def integrals(
        self, edge_idx: np.ndarray, x: np.ndarray, baseline: float
    ) -> np.ndarray:
        """Integrate (y - baseline) dx from the start of each edge's ring to x on that edge."""
        edge_areas = _area_below(self.edges, baseline)
        # Reset the cumulative sum after each ring to keep it small and preserve precision.
        edge_areas[self.first_edge - 1] -= np.roll(self.side * self.ring_areas, 1)
        partial_edges = self.edges.take(edge_idx)
        partial_edges = partial_edges._replace(x1=x, y1=partial_edges.height(x))
        return np.append(0, edge_areas.cumsum())[edge_idx] + _area_below(
            partial_edges, baseline
        )


def intersect_shapes(
    a: ShapeEdges, b: ShapeEdges, measure: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the intersecting pairs of shapes a[i] and b[j] and, if `measure`, their overlap areas.

    A shape includes its boundary, and its interior is defined by the even-odd rule.
    """
    if not (len(a.areas) and len(b.areas)):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    ring_idx, j = _rings_inside(a, b, ties_below=True)
    contributions = [(a.shape[ring_idx], j, a.ring_areas[ring_idx])]
    ring_idx, i = _rings_inside(b, a, ties_below=False)
    contributions.append((i, b.shape[ring_idx], b.ring_areas[ring_idx]))

    crossings = []
    for a_idx, b_idx in overlapping_boxes(a.edges.boxes(), b.edges.boxes()):
        a_edges = a.edges.take(a_idx)
        b_edges = b.edges.take(b_idx)
        hits = _straddles(a_edges, b_edges) & _straddles(b_edges, a_edges)
        hit_keys = np.unique(
            a.shape[a.ring[a_idx[hits]]] * len(b.areas) + b.shape[b.ring[b_idx[hits]]]
        )
        contributions.append(
            (*np.divmod(hit_keys, len(b.areas)), np.zeros(len(hit_keys)))
        )
        if measure:
            crossing_idx, x, direction = _crossings(a_edges, b_edges)
            crossings.append((a_idx[crossing_idx], b_idx[crossing_idx], x, direction))

    min_y = min(a.boxes[1].min(), b.boxes[1].min())
    max_y = max(a.boxes[3].max(), b.boxes[3].max())
    if crossings:
        a_idx, b_idx, x, direction = map(np.concatenate, zip(*crossings))
        sign = direction * a.side[a.ring[a_idx]] * b.side[b.ring[b_idx]]
        term = sign * (b.integrals(b_idx, x, min_y) - a.integrals(a_idx, x, min_y))
        contributions.append((a.shape[a.ring[a_idx]], b.shape[b.ring[b_idx]], term))

    i, j, terms = map(np.concatenate, zip(*contributions))
    pair_keys, pair_idx = np.unique(i * len(b.areas) + j, return_inverse=True)
    (i, j), areas = np.divmod(pair_keys, len(b.areas)), np.bincount(pair_idx, terms)
    widths = (a.boxes[2] - a.boxes[0])[i] + (b.boxes[2] - b.boxes[0])[j]
    tol = RELATIVE_TOLERANCE * widths * (max_y - min_y)
    max_overlap = np.minimum(a.areas[i], b.areas[j])
    return (
        i,
        j,
        np.select(
            [areas <= tol, areas >= max_overlap - tol], [0.0, max_overlap], areas
        ),
    )


def _area_below(edges: Edges, baseline: np.ndarray | float) -> np.ndarray:
    return (edges.x1 - edges.x0) * ((edges.y0 - baseline) + (edges.y1 - baseline)) / 2


def overlapping_boxes(a: np.ndarray, b: np.ndarray) -> Iterator[Pairs]:
    """Yield batches of index pairs for the boxes in `a` and `b` that overlap or touch.

    The plane is partitioned into horizontal strips, which are concatenated and swept along x.
    """
    all_boxes = np.hstack([a, b])
    min_x, min_y = all_boxes[:2].min(axis=1)
    width = 2 * (all_boxes[2].max() - min_x) or 1.0
    height = 2 * np.mean(all_boxes[3] - all_boxes[1]) or 1.0

    def assign_to_strips(boxes: np.ndarray) -> tuple[np.ndarray, ...]:
        first_strip, last_strip = ((boxes[1::2] - min_y) / height).astype(np.int64)
        box_idx, strip = expand_ranges(first_strip, last_strip - first_strip + 1)
        low, high = (strip * width + (boxes[row][box_idx] - min_x) for row in (0, 2))
        order = np.argsort(low)
        return (
            box_idx[order],
            (strip == first_strip[box_idx])[order],
            low[order],
            high[order],
        )

    (a_idx, a_is_first, *a_span), (b_idx, b_is_first, *b_span) = assign_to_strips(
        a
    ), assign_to_strips(b)
    a = a.take(a_idx, axis=1)
    b = b.take(b_idx, axis=1)
    for i, j in _overlapping_intervals(*a_span, *b_span):
        # To deduplicate, emit a pair only in its first shared strip, where one of the boxes starts.
        overlaps = (
            (a_is_first[i] | b_is_first[j])
            & (a[1][i] <= b[3][j])
            & (b[1][j] <= a[3][i])
        )
        i, j = i[overlaps], j[overlaps]
        overlaps = (a[0][i] <= b[2][j]) & (b[0][j] <= a[2][i])
        yield a_idx[i[overlaps]], b_idx[j[overlaps]]


def _overlapping_intervals(
    a_low: np.ndarray, a_high: np.ndarray, b_low: np.ndarray, b_high: np.ndarray
) -> Iterator[Pairs]:
    """Yield pairs of closed intervals where one starts within the other. Inputs must be sorted."""
    yield from _range_pairs(
        b_low.searchsorted(a_low), b_low.searchsorted(a_high, "right")
    )
    for j, i in _range_pairs(
        *(a_low.searchsorted(bound, "right") for bound in (b_low, b_high))
    ):
        yield i, j


def _range_pairs(starts: np.ndarray, stops: np.ndarray) -> Iterator[Pairs]:
    """Expand ranges into batches of (range index, element index) pairs."""
    counts = stops - starts
    for batch in batch_slices(counts, PAIR_BATCH_SIZE):
        range_idx, element_idx = expand_ranges(starts[batch], counts[batch])
        yield range_idx + batch.start, element_idx


def _rings_inside(rings: ShapeEdges, shapes: ShapeEdges, ties_below: bool) -> Pairs:
    """Find (ring, shape) pairs where the ring starts inside the shape, by upward ray casting."""
    order = np.argsort(rings.edges.x0[rings.first_edge])
    x, y, *_ = rings.edges.take(rings.first_edge[order])
    side, is_below = ("right", np.less_equal) if ties_below else ("left", np.less)
    bounds = x.searchsorted(shapes.edges.x0, side), x.searchsorted(
        shapes.edges.x1, side
    )
    hit_keys = []
    for edge_idx, ring_idx in _range_pairs(np.minimum(*bounds), np.maximum(*bounds)):
        hits = is_below(y[ring_idx], shapes.edges.take(edge_idx).height(x[ring_idx]))
        hit_keys.append((shapes.shape[shapes.ring[edge_idx]] * len(x) + ring_idx)[hits])
    pair_keys, counts = np.unique(np.concatenate(hit_keys), return_counts=True)
    shape_idx, ring_idx = np.divmod(pair_keys[counts % 2 == 1], len(x))
    return order[ring_idx], shape_idx


def _straddles(a: Edges, b: Edges) -> np.ndarray:
    return b.turn(a.x0, a.y0) * b.turn(a.x1, a.y1) <= 0


def _crossings(a: Edges, b: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, x coordinate and direction of each pair of edges that cross.

    The direction is 1 if `a` crosses to the right of `b`, otherwise -1. Between its endpoints, `a`
    can only enter or leave the region below `b` by crossing `b` or passing below an endpoint of `b`.
    """

    def a_endpoint_below_b(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.subtract(x <= b.x1, x <= b.x0, dtype=np.int8) * (y <= b.height(x))

    def a_below_b_endpoint(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.subtract(a.x0 <= x, a.x1 <= x, dtype=np.int8) * (a.height(x) <= y)

    direction = a_endpoint_below_b(a.x1, a.y1) - a_endpoint_below_b(a.x0, a.y0)
    direction += a_below_b_endpoint(b.x1, b.y1) - a_below_b_endpoint(b.x0, b.y0)
    crossing_idx = np.flatnonzero(direction)

    a, b = a.take(crossing_idx), b.take(crossing_idx)
    low = np.maximum(a.boxes()[0], b.boxes()[0])
    high = np.minimum(a.boxes()[2], b.boxes()[2])
    gap_low, gap_high = (np.abs(a.height(x) - b.height(x)) for x in (low, high))
    fraction = gap_low / np.where(gap_low > 0, gap_low + gap_high, 1)
    return crossing_idx, low + fraction * (high - low), direction[crossing_idx]
