"""Assembly of polygons with holes from unordered rings or arcs."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from districtlens.kernels.arrays import Polygons


def clockwise_area(ring: np.ndarray) -> float:
    """Return the signed area of a closed ring, negative if it is counter-clockwise."""
    x, y = (ring - ring[0]).T
    return float(np.diff(x) @ (y[1:] + y[:-1])) / 2


def nest_rings(rings: Iterable[np.ndarray]) -> Polygons:
    """Treat clockwise rings as shells and all others as holes of the smallest enclosing shell.

    A ring with no enclosing shell becomes its own polygon instead of being dropped.
    """
    rings_with_area = [(clockwise_area(ring), ring) for ring in rings]
    shells = [(area, [ring]) for area, ring in rings_with_area if area > 0]
    polygons = [polygon for _, polygon in shells]
    if len(shells) == len(rings_with_area):
        return polygons
    shells.sort(key=lambda shell: shell[0])
    extents = np.array([_ring_extent(polygon[0]) for _, polygon in shells]).reshape(
        -1, 4
    )
    for area, ring in rings_with_area:
        if area <= 0:
            candidates = (
                shells[n]
                for n in np.flatnonzero((extents >= _ring_extent(ring)).all(axis=1))
            )
            enclosing = (
                p
                for shell_area, p in candidates
                if shell_area > -area and _contains_ring(p[0], ring)
            )
            if polygon := next(enclosing, None):
                polygon.append(ring)
            else:
                polygons.append([ring])
    return polygons


def stitch_rings(arcs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Join directed arcs into closed rings that never visit a point twice."""
    outgoing_arcs = defaultdict(list)
    for arc in arcs:
        outgoing_arcs[tuple(arc[0])].append(arc)
    for point in list(outgoing_arcs):
        path: dict[tuple[float, float], np.ndarray] = {}
        while outgoing_arcs[point]:
            path[point] = arc = outgoing_arcs[point].pop()
            point = tuple(arc[-1])
            cycle = []
            while point in path:
                cycle.append(path.popitem()[1][:-1])
            if cycle:
                yield np.concatenate([*reversed(cycle), arc[-1:]])


def _ring_extent(ring: np.ndarray) -> np.ndarray:
    """Return the ring's bounding box as (max_x, max_y, -min_x, -min_y)."""
    return np.append(ring.max(axis=0), -ring.min(axis=0))


def _contains_ring(shell: np.ndarray, ring: np.ndarray) -> bool:
    """Test containment using the first point of `ring` not on `shell`, since rings never cross."""
    for point in ring:
        (x0, y0), (x1, y1) = (shell[:-1] - point).T, (shell[1:] - point).T
        cross = x0 * y1 - x1 * y0
        if not np.any((cross == 0) & (x0 * x1 + y0 * y1 <= 0)):
            return bool(
                np.count_nonzero(((y0 > 0) != (y1 > 0)) & ((cross > 0) == (y1 > y0)))
                % 2
            )
    return True
