"""Test the NumPy kernels against brute force, using coarse coordinates so that ties are common."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from districtlens.kernels.arrays import iter_shapes, to_shape_array
from districtlens.kernels.douglas_peucker import interior_point_weights
from districtlens.kernels.graphs import relax_hop_counts, connected_component_labels
from districtlens.kernels.overlay import ShapeEdges, intersect_shapes
from districtlens.kernels.rings import nest_rings, stitch_rings
from districtlens.kernels.shape_metrics import pole_of_inaccessibility, hull_area
from tests.support import brute_force as bf
from tests.support.world import outline, square

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

points = st.tuples(st.integers(0, 6).map(float), st.integers(0, 6).map(float))
grid_shape_strategy = st.sets(
    st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1
).map(outline)


@st.composite
def stars(draw):
    vertices = draw(st.lists(points, min_size=3, max_size=7, unique=True))
    x, y = np.mean(vertices, axis=0) + [0.013, 0.007]
    ring = sorted(vertices, key=lambda vertex: math.atan2(vertex[1] - y, vertex[0] - x))
    ring.append(ring[0])
    assume(all(bf.turn((x, y), p, q) > 0 for p, q in zip(ring, ring[1:])))
    return ((tuple(ring[:: draw(st.sampled_from([1, -1]))]),),)


def as_arrays(shape):
    return [[np.array(ring) for ring in polygon] for polygon in shape]


def as_tuples(polygons):
    return tuple(
        tuple(tuple(map(tuple, ring.tolist())) for ring in rings) for rings in polygons
    )


def compute_overlay(left, right):
    a, b = (
        ShapeEdges(to_shape_array(list(map(as_arrays, side)))) for side in (left, right)
    )
    i, j, areas = intersect_shapes(a, b, measure=True)
    return dict(zip(zip(i.tolist(), j.tolist()), areas.tolist()))


def brute_force_overlay(left, right):
    return {
        (i, j): a.common_area(b)
        for i, a in enumerate(map(bf.Region, left))
        for j, b in enumerate(map(bf.Region, right))
        if a.meets(b)
    }


@property_test_settings
@given(st.lists(stars(), max_size=3), st.lists(stars(), max_size=3))
def test_overlay_with_shared_vertices_and_edges(left, right):
    assert compute_overlay(left, right) == pytest.approx(
        brute_force_overlay(left, right), abs=1e-9
    )


@property_test_settings
@given(grid_shape_strategy, grid_shape_strategy)
def test_overlay_of_multipolygons_with_holes(left, right):
    assert compute_overlay([left], [right]) == pytest.approx(
        brute_force_overlay([left], [right]), abs=1e-4
    )


@property_test_settings
@given(stars(), stars())
def test_intersection_area_is_robust_to_nearly_coincident_borders(left, right):
    def skew(shape):
        return bf.moved(
            shape, lambda p: (1e6 + 100.1 * p[0] + 33.3 * p[1], 7e5 + 100.7 * p[1])
        )

    expected = sum(compute_overlay([left], [right]).values()) * 100.1 * 100.7
    actual = sum(compute_overlay([skew(left)], [skew(right)]).values())
    assert actual == pytest.approx(expected, abs=1e-5)


MULTIPOLYGON_WITH_HOLE = [[square(0, 0, 10), square(2, 2, 6)[::-1]], [square(20, 0, 2)]]


@pytest.mark.parametrize(
    ("ring", "common_area"),
    [
        pytest.param(square(3, 3, 2), None, id="inside the hole"),
        pytest.param(square(2, 2, 6), 0, id="filling the hole"),
        pytest.param(square(12, 0, 5), None, id="between the polygons"),
        pytest.param(square(10, 10, 1), 0, id="one common corner"),
        pytest.param(square(0.5, 0.5, 1), 1, id="contained"),
        pytest.param(square(19, -1, 4), 4, id="around the second polygon"),
        pytest.param(square(-1, -1, 30), 68, id="around everything"),
    ],
)
def test_overlay_matches_known_areas(ring, common_area):
    assert (
        compute_overlay([MULTIPOLYGON_WITH_HOLE], [[[ring]]]).get((0, 0)) == common_area
    )
    assert (
        compute_overlay([[[ring]]], [MULTIPOLYGON_WITH_HOLE]).get((0, 0)) == common_area
    )


@property_test_settings
@given(
    st.lists(st.lists(points, min_size=2, max_size=12, unique=True), min_size=1),
    st.booleans(),
)
def test_weights_match_reference_and_ignore_direction(arcs, closed):
    def compute_weights(lines):
        return interior_point_weights(
            to_shape_array([as_arrays([lines])]).flatten().flatten()
        ).to_pylist()

    arcs = [arc + arc[:1] if closed else arc for arc in arcs]
    for arc, forwards, backwards in zip(
        arcs, compute_weights(arcs), compute_weights([a[::-1] for a in arcs])
    ):
        assert forwards == pytest.approx(bf.arc_weights(arc, bf.exact_segment_distance))
        assert backwards == forwards[::-1]


def test_spherical_weights_are_in_metres():
    arc = np.array([(10, 60), (10.01, 60.01), (10, 60.02)])
    ((weight,),) = interior_point_weights(
        to_shape_array([[[arc]]]).flatten().flatten(), True
    ).to_pylist()
    assert weight == pytest.approx(556, abs=1)


@property_test_settings
@given(grid_shape_strategy, st.randoms())
def test_rebuilds_polygons_from_shuffled_arcs(shape, rng):
    for polygon in shape:
        topology = bf.ReferenceTopology([[polygon]], bf.segment_distance)
        arcs = [np.array(arc) for ring in polygon for arc in topology.stretches(ring)]
        ((*rebuilt,),) = as_tuples(
            nest_rings(stitch_rings(rng.sample(arcs, len(arcs))))
        )
        assert set(map(frozenset, rebuilt)) == set(map(frozenset, polygon))
        assert set(rebuilt[0]) == set(polygon[0])


def test_assigns_hole_to_smallest_enclosing_shell():
    outer_shell = square(0, 0, 10)
    inner_shell = square(2, 2, 6)
    orphan_hole = square(20, 0, 1)[::-1]
    outer_hole = square(1, 1, 8)[::-1]
    inner_hole = square(3, 3, 1)[::-1]
    nested = nest_rings(
        map(np.array, [inner_hole, outer_shell, orphan_hole, outer_hole, inner_shell])
    )
    assert as_tuples(nested) == (
        (outer_shell, outer_hole),
        (inner_shell, inner_hole),
        (orphan_hole,),
    )


@property_test_settings
@given(st.lists(grid_shape_strategy | st.just(()), min_size=2))
def test_shapes_round_trip_through_arrow(shapes):
    tail = to_shape_array(list(map(as_arrays, shapes)))[1:]
    assert list(map(as_tuples, iter_shapes(tail))) == shapes[1:]


@property_test_settings
@given(stars() | grid_shape_strategy)
def test_hull_area(shape):
    assert hull_area(as_arrays(shape)) == pytest.approx(bf.hull_area(shape))


@pytest.mark.parametrize(
    ("shape", "greatest"),
    [
        (MULTIPOLYGON_WITH_HOLE, 4 - 2 * math.sqrt(2)),
        ([[square(0, 0, 100), square(1, 1, 98)], [square(10, 10, 8)]], 4),
        ([[[(0, 0), (0, 1), (5000, 1), (5000, 0), (0, 0)]]], 0.5),
        ([[[(0, 0), (0, 1 / 16), (1e5, 1 / 16), (1e5, 0), (0, 0)]]], 1 / 32),
        (
            [[[(0, 0), (0, 1 / 16), (8e4, 6e4 + 1 / 16), (8e4, 6e4), (0, 0)]]],
            0.025 + 1e-9,
        ),
    ],
)
def test_pole_of_inaccessibility_has_near_maximal_clearance(shape, greatest):
    x, y, clearance = pole_of_inaccessibility(as_arrays(shape), quality=0.9)
    assert bf.Region(shape).surrounds((x, y))
    assert 0.9 * greatest <= clearance <= greatest


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1))
def test_component_labels_and_hop_counts_match_bfs(rows):
    node, link = (np.unique(column, return_inverse=True)[1] for column in zip(*rows))
    graph = defaultdict(set)
    for node_id, link_id in zip(node, link):
        graph[node_id].update(node[link == link_id])

    roots = {
        member: min(component)
        for component in bf.components(graph, graph)
        for member in component
    }
    assert dict(enumerate(connected_component_labels(node, link))) == roots
    hops = relax_hop_counts(node, link, np.where(node == 0, 0, np.nan))
    assert {n: h for n, h in enumerate(hops) if h < np.inf} == bf.bfs_distances(
        graph, [0]
    )
