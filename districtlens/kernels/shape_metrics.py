"""Per-shape metrics that cannot be computed with column expressions."""

import numpy as np

from districtlens.kernels.arrays import Polygons
from districtlens.kernels.douglas_peucker import segment_distance

DISTANCE_BATCH_SIZE = 1 << 14

# A polygon narrower than this fraction of its coordinate magnitude is a line at double precision.
RESOLUTION = 1e-13

_QUADRANTS = np.array([-1 - 1j, -1 + 1j, 1 - 1j, 1 + 1j])


def hull_area(polygons: Polygons) -> float:
    """Compute the convex hull area by summing the triangles that Quickhull adds."""
    points = np.concatenate([rings[0] for rings in polygons]) @ [1, 1j]
    leftmost, rightmost = points.min(), points.max()
    area = 0.0
    stack = [(leftmost, rightmost, points), (rightmost, leftmost, points)]
    while stack:
        start, end, candidates = stack.pop()
        edge, vectors = end - start, candidates - start
        cross = edge.real * vectors.imag - edge.imag * vectors.real
        if (outside := cross > 0).any():
            apex = candidates[cross.argmax()]
            area += cross.max() / 2
            stack += [
                (start, apex, candidates[outside]),
                (apex, end, candidates[outside]),
            ]
    return area


def pole_of_inaccessibility(
    polygons: Polygons, quality: float
) -> tuple[float, float, float]:
    """Return an interior point and its clearance, which is at least `quality` times the maximum.

    A zero-area shape has no interior point, so it gets a boundary point and a clearance of 0.
    """
    best = complex(*polygons[0][0][0]), 0.0
    for rings in sorted(polygons, key=lambda rings: -np.ptp(rings[0], axis=0).min()):
        if np.ptp(rings[0], axis=0).min() / 2 <= best[1]:
            break
        start = np.concatenate([ring[:-1] for ring in rings]) @ [1, 1j]
        end = np.concatenate([ring[1:] for ring in rings]) @ [1, 1j]
        best = _refine_pole(best, start, end, quality)
    return best[0].real, best[0].imag, best[1]


def _refine_pole(
    best: tuple[complex, float], start: np.ndarray, end: np.ndarray, quality: float
) -> tuple[complex, float]:
    """Search the polygon with the given edges for a better (point, clearance) than `best`.

    Uses branch and bound on square cells. The clearance within a cell is at most that of its centre
    plus half the diagonal, so a cell is subdivided only if it could contain a better point. Child
    cells only need the edges that can be nearest to some point of the parent.
    """
    seed = _scan_line_midpoint(start, end)
    seed_clearance = segment_distance(np.array([seed]), start, end).min()
    if seed_clearance <= RESOLUTION * np.abs(start).max():
        return best
    best = max(best, (seed, seed_clearance), key=lambda candidate: candidate[1])
    # The width perpendicular to the longest edge bounds any inscribed circle, pruning thin strips.
    longest_edge = (end - start)[np.abs(end - start).argmax()]
    max_clearance = np.ptp(((start - seed) / longest_edge).imag) * abs(longest_edge) / 2

    low, high = (complex(agg(start.real), agg(start.imag)) for agg in (np.min, np.max))
    half_size = max((high - low).real, (high - low).imag) / 2
    stack = [
        (
            np.array([(low + high) / 2]),
            np.array([max_clearance]),
            half_size,
            np.arange(len(start)),
        )
    ]
    while stack:
        centres, bounds, half_size, edges = stack.pop()
        centres = (
            centres[quality * bounds > best[1], None] + half_size / 2 * _QUADRANTS
        ).ravel()
        if not len(centres):
            continue
        half_diagonal = half_size / np.sqrt(2)
        distances = segment_distance(centres[:, None], start[edges], end[edges])
        min_distance = distances.min(axis=1)
        clearance = np.where(
            _points_in_polygon(centres, start, end), min_distance, -min_distance
        )
        if clearance.max() > best[1]:
            best = centres[clearance.argmax()], clearance.max()
        bounds = np.minimum(clearance + half_diagonal, max_clearance)
        candidates = np.flatnonzero(quality * bounds > best[1])
        is_near = (
            distances[candidates] <= min_distance[candidates, None] + 2 * half_diagonal
        )
        batch_size = max(
            1, DISTANCE_BATCH_SIZE // (4 * max(1, is_near.any(axis=0).sum()))
        )
        batches = [
            slice(offset, offset + batch_size)
            for offset in range(0, len(candidates), batch_size)
        ]
        for batch in sorted(batches, key=lambda batch: bounds[candidates[batch]].max()):
            cells = candidates[batch]
            stack.append(
                (
                    centres[cells],
                    bounds[cells],
                    half_size / 2,
                    edges[is_near[batch].any(axis=0)],
                )
            )
    return best


def _scan_line_midpoint(start: np.ndarray, end: np.ndarray) -> complex:
    """Return the midpoint of the longest interior span on the scan line farthest from any vertex."""
    y_values = np.unique(start.imag)
    if len(y_values) < 2:
        return start[0]
    y = y_values[np.diff(y_values).argmax() :][:2].mean()
    a, b = (endpoints[(start.imag > y) != (end.imag > y)] for endpoints in (start, end))
    crossings = np.sort(a.real + (y - a.imag) / (b.imag - a.imag) * (b.real - a.real))
    spans = crossings.reshape(-1, 2)
    return complex(spans[np.diff(spans).argmax()].mean(), y) if len(a) else start[0]


def _points_in_polygon(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    y = points.imag[:, None]
    point_idx, edge_idx = np.nonzero((start.imag > y) != (end.imag > y))
    a = start[edge_idx] - points[point_idx]
    b = end[edge_idx] - points[point_idx]
    crosses_ray = (a.real * b.imag - b.real * a.imag > 0) == (b.imag > a.imag)
    return np.bincount(point_idx[crosses_ray], minlength=len(points)) % 2 == 1
