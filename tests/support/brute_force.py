"""Brute-force reference geometry that shares no code or algorithms with the library."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations, groupby, pairwise

import numpy as np


def get_rings(shape):
    return [ring for polygon in shape or () for ring in polygon]


def get_points(shape):
    return {point for ring in get_rings(shape) for point in ring}


def segments_of(shape):
    edges = (edge for ring in get_rings(shape) for edge in pairwise(ring))
    return frozenset((min(p, q), max(p, q)) for p, q in edges if p != q)


def drop_consecutive_duplicates(line):
    return tuple(point for point, _ in groupby(line))


def length(line):
    return math.fsum(math.dist(p, q) for p, q in pairwise(line))


def clockwise_area(ring):
    shifted = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return math.fsum(q[0] * p[1] - p[0] * q[1] for p, q in pairwise(shifted)) / 2


def area(shape):
    ring_areas = [
        [abs(clockwise_area(ring)) for ring in polygon] for polygon in shape or ()
    ]
    return math.fsum(shell - sum(holes) for shell, *holes in ring_areas)


def perimeter(shape):
    return math.fsum(map(length, get_rings(shape)))


def box(points):
    """Return the bounding box (min x, min y, max x, max y), or four Nones if there are no points."""
    xs, ys = zip(*points) if points else ([None], [None])
    return min(xs), min(ys), max(xs), max(ys)


def moved(shape, transform):
    return shape and tuple(
        tuple(tuple(map(transform, ring)) for ring in rings) for rings in shape
    )


def turn(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def hull_area(shape):
    def build_half_hull(points):
        hull = []
        for point in points:
            while len(hull) > 1 and turn(hull[-2], hull[-1], point) <= 0:
                hull.pop()
            hull.append(point)
        return hull

    points = sorted(get_points(shape))
    return abs(clockwise_area(build_half_hull(points) + build_half_hull(points[::-1])))


def segment_distance(point, start, end):
    dx, dy = end[0] - start[0], end[1] - start[1]
    dot_product = (point[0] - start[0]) * dx + (point[1] - start[1]) * dy
    if 0 < dot_product < dx * dx + dy * dy:
        return abs(turn(start, end, point)) / math.hypot(dx, dy)
    return min(math.dist(point, start), math.dist(point, end))


def exact_segment_distance(point, start, end):
    """Return the point-to-segment distance, using fractions until the square root to preserve ties."""
    (x, y), (dx, dy) = (
        [Fraction(p[k] - start[k]) for k in (0, 1)] for p in (point, end)
    )
    t = min(max((x * dx + y * dy) / (dx * dx + dy * dy or 1), 0), 1)
    return math.sqrt((x - t * dx) ** 2 + (y - t * dy) ** 2)


def ground_distance(point, start, end):
    """Return the point-to-segment distance in metres, using haversine, bearing and cross-track formulas."""

    def distance_and_bearing(a, b):
        (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
        lon_term = math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        haversine = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * lon_term
        north = math.sin(lat_b - lat_a) + 2 * math.sin(lat_a) * lon_term
        east = math.sin(lon_b - lon_a) * math.cos(lat_b)
        return 2 * math.asin(math.sqrt(haversine)), math.atan2(east, north)

    (start_dist, start_bearing), (end_dist, end_bearing) = distance_and_bearing(
        start, point
    ), distance_and_bearing(end, point)
    start_angle = start_bearing - distance_and_bearing(start, end)[1]
    end_angle = end_bearing - distance_and_bearing(end, start)[1]
    if start != end and math.cos(start_angle) > 0 and math.cos(end_angle) > 0:
        return 6_371_000 * abs(math.asin(math.sin(start_dist) * math.sin(start_angle)))
    return 6_371_000 * min(start_dist, end_dist)


def arc_weights(arc, distance=segment_distance):
    weights = [None] * len(arc)
    spans = [(0, len(arc) - 1, math.inf)]
    while spans:
        first, last, max_weight = spans.pop()
        chord = arc[first], arc[last]
        candidates = [
            (-distance(arc[i], *chord), arc[i], i) for i in range(first + 1, last)
        ]
        if candidates:
            neg_distance, _, split = min(candidates)
            weights[split] = min(-neg_distance, max_weight)
            spans += [(first, split, weights[split]), (split, last, weights[split])]
    return weights[1:-1]


class ReferenceTopology:
    """Reference junctions, arcs and simplification weights for a collection of shapes."""

    def __init__(self, shapes, distance):
        self.distance = distance
        segments = frozenset().union(*map(segments_of, shapes))
        degrees = Counter(point for segment in segments for point in segment)
        self.junctions = {point for point, degree in degrees.items() if degree >= 3}
        rings = (ring for shape in shapes for ring in get_rings(shape))
        self.arcs = Counter(
            min(arc, arc[::-1]) for ring in rings for arc in self.stretches(ring)
        )

    def stretches(self, ring):
        """Split a ring into arcs, preserving its direction and beginning at the smallest start point."""
        ring = drop_consecutive_duplicates(ring)
        first = ring.index(min(self.junctions.intersection(ring) or ring))
        ring = ring[first:] + ring[1 : first + 1]
        cuts = [i for i in range(1, len(ring) - 1) if ring[i] in self.junctions]
        return [ring[i : j + 1] for i, j in pairwise([0, *cuts, len(ring) - 1])]

    @cached_property
    def weights(self):
        pairs = (zip(arc[1:-1], arc_weights(arc, self.distance)) for arc in self.arcs)
        return {point: weight for arc in pairs for point, weight in arc}

    def cutoff(self, keep_fraction):
        rank = math.ceil(Fraction(str(keep_fraction)) * len(self.weights))
        return sorted(self.weights.values())[-rank] if rank else None

    def kept(self, keep_fraction):
        cutoff = self.cutoff(keep_fraction)
        interior = {
            p
            for p, weight in self.weights.items()
            if cutoff is not None and weight >= cutoff
        }
        return interior | {arc[end] for arc in self.arcs for end in (0, -1)}


def build_reference_topology(features, distance=segment_distance):
    return _cached_topology(tuple(feature.geom for feature in features), distance)


_cached_topology = cache(ReferenceTopology)


def simplify_shape(shape, retained_points):
    """Return the shape with only the retained points, including any collapsed rings."""

    def simplify_ring(ring):
        points = [point for point in ring if point in retained_points]
        return drop_consecutive_duplicates(points + points[:1])

    return shape and tuple(tuple(map(simplify_ring, polygon)) for polygon in shape)


def encloses(ring):
    return len(set(ring)) >= 3


def drop_collapsed_rings(shape):
    """Remove collapsed rings and the holes of collapsed shells."""
    return tuple(
        tuple(filter(encloses, rings)) for rings in shape or () if encloses(rings[0])
    )


class Region:
    """A shape's boundary and interior, as defined by the even-odd rule."""

    def __init__(self, shape):
        self.starts = [ring[0] for ring in get_rings(shape)]
        self.edges = np.array(
            [p + q for ring in get_rings(shape) for p, q in pairwise(ring)]
        ).T
        self.box = box(get_points(shape))

    def meets(self, other):
        if self._window(other) is None:
            return False
        inside = any(map(other.surrounds, self.starts)) or any(
            map(self.surrounds, other.starts)
        )
        return inside or self._touching_edges(other)[0].size > 0

    def surrounds(self, point):
        x, y = point
        spanning_edges = self.edges[:, (self.edges[0] > x) != (self.edges[2] > x)]
        return bool((_interpolate_y(spanning_edges, x) > y).sum() % 2)

    def holds(self, point):
        west, south, east, north = self.box
        in_bbox = west <= point[0] <= east and south <= point[1] <= north
        return in_bbox and self.meets(Region([[(point, point)]]))

    def clearance(self, point):
        start = self.edges[:2].T
        delta = (self.edges[2:] - self.edges[:2]).T
        t = ((point - start) * delta).sum(axis=1) / np.maximum(
            (delta**2).sum(axis=1), 1e-300
        )
        return float(np.hypot(*(start + delta * t.clip(0, 1)[:, None] - point).T).min())

    def common_area(self, other):
        """Return the intersection area, summed over vertical slabs with no vertex or crossing inside."""
        if self._window(other) is None:
            return 0.0
        a, b = self._touching_edges(other)
        start_side = turn(b[:2], b[2:], a[:2])
        end_side = turn(b[:2], b[2:], a[2:])
        crossings = a[0] + (a[2] - a[0]) * start_side / np.where(
            start_side == end_side, 1, start_side - end_side
        )

        west, _, east, _ = self._window(other)
        edges = np.hstack([self.edges, other.edges])
        slab_bounds = np.unique(np.concatenate([edges[0], crossings]).clip(west, east))
        first, stop = np.sort(
            slab_bounds.searchsorted(edges[::2].clip(west, east)), axis=0
        )
        edge = np.arange(len(first)).repeat(stop - first)
        slab = first[edge] + np.arange(len(edge)) - edge.searchsorted(edge)
        heights = _interpolate_y(
            edges[:, edge], (slab_bounds[slab] + slab_bounds[slab + 1]) / 2
        )

        order = np.lexsort((heights, slab))
        from_self = edge[order] < self.edges.shape[1]
        widths = (
            np.diff(slab_bounds)[slab[order]]
            * (from_self.cumsum() % 2)
            * ((~from_self).cumsum() % 2)
        )
        return float(np.diff(heights[order]) @ widths[:-1])

    def area_outside(self, others):
        """Return the area not covered by any of the other regions, summed over vertical slabs."""
        regions = [self, *(other for other in others if self._window(other))]
        slab_bounds = [region.edges[0] for region in regions]
        for first, second in combinations(regions, 2):
            if first._window(second):
                a, b = first._touching_edges(second)
                start_side = turn(b[:2], b[2:], a[:2])
                end_side = turn(b[:2], b[2:], a[2:])
                t = start_side / np.where(
                    start_side == end_side, 1, start_side - end_side
                )
                slab_bounds.append(a[0] + (a[2] - a[0]) * t)
        total = 0.0
        for west, east in pairwise(
            np.unique(np.concatenate(slab_bounds).clip(*self.box[::2]))
        ):
            self_ys, *other_ys = (
                region._stretches((west + east) / 2) for region in regions
            )
            levels = np.unique(np.concatenate([self_ys, *other_ys]))
            midpoints = (levels[:-1] + levels[1:]) / 2
            uncovered = self_ys.searchsorted(midpoints) % 2 == 1
            for ys in other_ys:
                uncovered &= ys.searchsorted(midpoints) % 2 == 0
            total += np.diff(levels)[uncovered].sum() * (east - west)
        return float(total)

    def _stretches(self, x):
        return np.sort(
            _interpolate_y(self.edges[:, (self.edges[0] > x) != (self.edges[2] > x)], x)
        )

    def _touching_edges(self, other):
        a, b = (region._within(*self._window(other)) for region in (self, other))
        bbox_overlap = (
            np.minimum(a[:2], a[2:])[:, :, None] <= np.maximum(b[:2], b[2:])[:, None]
        )
        bbox_overlap &= (
            np.maximum(a[:2], a[2:])[:, :, None] >= np.minimum(b[:2], b[2:])[:, None]
        )
        i, j = np.nonzero(bbox_overlap[0] & bbox_overlap[1])
        p = a[:2, i]
        q = a[2:, i]
        r = b[:2, j]
        s = b[2:, j]
        intersects = (turn(p, q, r) * turn(p, q, s) <= 0) & (
            turn(r, s, p) * turn(r, s, q) <= 0
        )
        return a[:, i[intersects]], b[:, j[intersects]]

    def _window(self, other):
        west, south = map(max, self.box[:2], other.box[:2])
        east, north = map(min, self.box[2:], other.box[2:])
        return (west, south, east, north) if west <= east and south <= north else None

    def _within(self, west, south, east, north):
        xs, ys = self.edges[::2], self.edges[1::2]
        overlaps_x = (xs.max(axis=0) >= west) & (xs.min(axis=0) <= east)
        return self.edges[
            :, overlaps_x & (ys.max(axis=0) >= south) & (ys.min(axis=0) <= north)
        ]


def _interpolate_y(edges, x):
    x0, y0, x1, y1 = edges
    return y0 + (x - x0) * (y1 - y0) / (x1 - x0)


def with_regions(features):
    return [(feature, Region(feature.geom)) for feature in features if feature.geom]


def find_crossing_segments(segments):
    """Return the indices of the segments that properly cross another segment."""
    ends = np.array([p + q for p, q in segments]).T
    p = ends[:2, :, None]
    q = ends[2:, :, None]
    r = ends[:2, None, :]
    s = ends[2:, None, :]
    straddles = np.sign(turn(p, q, r)) * np.sign(turn(p, q, s)) < 0
    return np.flatnonzero((straddles & straddles.T).any(axis=1)).tolist()


def neighbours(shapes):
    """Given (name, shape) pairs, map each name to the other names that share a segment with it."""
    names_by_segment = defaultdict(set)
    adjacency = defaultdict(set)
    for name, shape in shapes:
        for segment in segments_of(shape):
            names_by_segment[segment].add(name)
    for names in names_by_segment.values():
        for name in names:
            adjacency[name] |= names - {name}
    return adjacency


def bfs_distances(graph, sources, allowed=None):
    """Return breadth-first hop counts from the sources, visiting only `allowed` nodes if given."""
    hops = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for other in graph[node]:
            if other not in hops and (allowed is None or other in allowed):
                hops[other] = hops[node] + 1
                queue.append(other)
    return hops


def components(graph, nodes):
    unvisited, result = set(nodes), []
    while unvisited:
        result.append(set(bfs_distances(graph, [next(iter(unvisited))], unvisited)))
        unvisited -= result[-1]
    return result


def _snyder_t(latitude):
    sine = _E * math.sin(latitude)
    return math.tan(math.pi / 4 - latitude / 2) / ((1 - sine) / (1 + sine)) ** (_E / 2)


def _snyder_m(latitude):
    return math.cos(latitude) / math.sqrt(1 - (_E * math.sin(latitude)) ** 2)


_E = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)
_LOW, _HIGH, _ORIGIN = map(math.radians, (27 + 25 / 60, 34 + 55 / 60, 31 + 10 / 60))
_N = math.log(_snyder_m(_LOW) / _snyder_m(_HIGH)) / math.log(
    _snyder_t(_LOW) / _snyder_t(_HIGH)
)
_AF = 6378137 * _snyder_m(_LOW) / (_N * _snyder_t(_LOW) ** _N)
_RHO_0 = _AF * _snyder_t(_ORIGIN) ** _N


def to_metres(point):
    rho = _AF * _snyder_t(math.radians(point[1])) ** _N
    theta = _N * math.radians(point[0] + 100)
    return 1e6 + rho * math.sin(theta), 1e6 + _RHO_0 - rho * math.cos(theta)


def to_degrees(point):
    x, y = point[0] - 1e6, _RHO_0 - (point[1] - 1e6)
    t = (math.hypot(x, y) / _AF) ** (1 / _N)
    latitude = 0.5
    for _ in range(7):
        sine = _E * math.sin(latitude)
        latitude = math.pi / 2 - 2 * math.atan(
            t * ((1 - sine) / (1 + sine)) ** (_E / 2)
        )
    return math.degrees(math.atan2(x, y) / _N) - 100, math.degrees(latitude)
