"""Compute the area of a shape outside the union of other, possibly overlapping, shapes.

Uses slab decomposition: the plane is split into vertical slabs at every vertex and edge
intersection. No edges cross within a slab, so the uncovered length varies linearly across it and
only needs to be evaluated at the midpoint.
"""

import numpy as np

from districtlens.kernels.arrays import expand_ranges
from districtlens.kernels.overlay import Edges, ShapeEdges, overlapping_boxes

SLAB_BATCH_SIZE = 1 << 13


def uncovered_area(target: ShapeEdges, cover: ShapeEdges) -> float:
    """Return the area of the single shape in `target` not covered by any shape in `cover`."""
    min_x, min_y, max_x, max_y = target.boxes[:, 0]
    edges = Edges(*np.hstack([target.edges, cover.edges]))
    # An upward scan enters a shape at a westward edge that has the interior on its right.
    sides = np.concatenate([target.side[target.ring], cover.side[cover.ring]])
    winding_delta = (sides * np.sign(edges.x0 - edges.x1)).astype(np.int64)
    is_target = np.arange(len(sides)) < len(target.ring)

    boxes = edges.boxes()
    candidates = np.flatnonzero(
        (boxes[0] < max_x) & (boxes[2] > min_x) & (winding_delta != 0)
    )
    in_bbox = candidates[
        (boxes[1, candidates] <= max_y) & (boxes[3, candidates] >= min_y)
    ]
    vertex_xs = boxes[::2, (boxes[1] <= max_y) & (boxes[3] >= min_y)]
    slab_xs = np.unique(
        np.concatenate([*vertex_xs, *_crossings(edges.take(in_bbox))]).clip(
            min_x, max_x
        )
    )
    start_slab, stop_slab = slab_xs.searchsorted(
        boxes[::2, candidates].clip(min_x, max_x)
    )

    area = 0.0
    for start in range(0, len(slab_xs) - 1, SLAB_BATCH_SIZE):
        low, high = (
            bound.clip(start, start + SLAB_BATCH_SIZE)
            for bound in (start_slab, stop_slab)
        )
        candidate_idx, slab = expand_ranges(low, high - low)
        heights = edges.take(candidates[candidate_idx]).height(
            (slab_xs[slab] + slab_xs[slab + 1]) / 2
        )
        order = np.lexsort((heights, slab))
        edge, slab = candidates[candidate_idx[order]], slab[order]
        target_winding, cover_winding = (
            np.cumsum(winding_delta[edge] * mask[edge])
            for mask in (is_target, ~is_target)
        )
        uncovered = np.flatnonzero((target_winding > 0) & (cover_winding <= 0))
        area += np.diff(heights[order])[uncovered] @ np.diff(slab_xs)[slab[uncovered]]
    return float(area)


def _crossings(edges: Edges) -> list[np.ndarray]:
    """Return the x coordinates where pairs of edges cross. Edges must not be vertical."""
    crossing_xs = []
    for i, j in (
        overlapping_boxes(edges.boxes(), edges.boxes()) if len(edges.x0) else ()
    ):
        a, b = edges.take(i[i < j]), edges.take(j[i < j])
        low, high = np.maximum(a.boxes()[0], b.boxes()[0]), np.minimum(
            a.boxes()[2], b.boxes()[2]
        )
        dy_low, dy_high = (a.height(x) - b.height(x) for x in (low, high))
        crosses = dy_low * dy_high < 0
        crossing_xs.append(
            low[crosses]
            + (high - low)[crosses] * dy_low[crosses] / (dy_low - dy_high)[crosses]
        )
    return crossing_xs
