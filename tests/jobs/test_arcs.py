"""Tests for the jobs that decompose layers into arcs and simplify them."""

import math
from itertools import pairwise

import pytest

from districtlens.operators.topology import build_topology
from districtlens.plans import arcs, simplification
from districtlens.sources.catalog import load_table
from districtlens.sources.stored import JobOutput
from districtlens.sources.topology_tables import load_topology
from tests.support import brute_force as bf
from tests.support.expected import plans
from tests.support.tables import as_objects, assert_rows_equal, group_rows

PERCENTS = (1, 2, 5, 10, 20)


def build_state_maps(tables, table_name):
    features_by_state = group_rows(tables.rows(table_name), "statefp")
    return {
        state: bf.build_reference_topology(features)
        for (state,), features in features_by_state.items()
    }


def test_build_arcs(spark, tables, out):
    expected = [
        (state, *arc[0], *arc[1], *arc[-1], len(arc), bf.length(arc), n_uses)
        for state, topology in build_state_maps(tables, "vtd_shapes").items()
        for arc, n_uses in topology.arcs.items()
    ]
    assert_rows_equal(arcs.build_arcs(spark, tables.path, out), expected)

    stored = load_topology(JobOutput(spark, out))
    assert stored.features.count() == len(tables.rows("vtd_shapes"))
    assert stored.uses().count() == sum(row[-1] for row in expected)


def test_small_topology_is_partitioned_by_arc_id(spark, tables, capsys):
    build_topology(
        load_table(spark, tables.path, "county_shapes"), ["statefp"]
    ).arcs.explain()
    query_plan = capsys.readouterr().out
    assert "hashpartitioning(arc_id" in query_plan and "Coalesce 1" not in query_plan


def test_ring_arc_refs(spark, tables):
    expected = []
    for districts in plans(tables).values():
        topology = bf.build_reference_topology(districts)
        for district in districts:
            for polygon_no, polygon in enumerate(district.geom or ()):
                for ring_no, ring in enumerate(polygon):
                    for seq, directed_arc in enumerate(topology.stretches(ring)):
                        arc = min(directed_arc, directed_arc[::-1])
                        ref_key = district.fid, polygon_no, ring_no, seq
                        expected.append(
                            (*ref_key, *arc[0], *arc[1], arc != directed_arc)
                        )
    assert_rows_equal(arcs.ring_arc_refs(spark, tables.path), expected)


def test_county_topologies(spark, tables, out):
    state_topologies = build_state_maps(tables, "vtd_shapes")
    expected = []
    expected_arcs = set()
    for county, features in group_rows(
        tables.rows("vtd_shapes"), "statefp", "countyfp"
    ).items():
        rings = [ring for feature in features for ring in bf.get_rings(feature.geom)]
        directed_arcs = (
            arc for ring in rings for arc in state_topologies[county[0]].stretches(ring)
        )
        arcs_before = {min(arc, arc[::-1]) for arc in directed_arcs}
        arcs_after = bf.build_reference_topology(features).arcs
        sizes = len(bf.get_points([rings])), math.fsum(map(bf.length, arcs_after))
        expected.append(
            (*county, len(features), len(arcs_before), len(arcs_after), *sizes)
        )
        expected_arcs |= {(*county, arc) for arc in arcs_after}
    assert_rows_equal(arcs.county_topologies(spark, tables.path, out), expected)

    stored = load_topology(JobOutput(spark, out)).arcs.collect()
    assert {
        (a.statefp, a.countyfp, tuple(map(tuple, a.points))) for a in stored
    } == expected_arcs


def test_quantize_arcs(spark, tables):
    expected = []
    for state, topology in build_state_maps(tables, "county_shapes").items():
        segments = [segment for arc in topology.arcs for segment in pairwise(arc)]
        if not segments:
            continue
        origin = bf.box([point for segment in segments for point in segment])
        step = [
            sum(abs(q[k] - p[k]) for p, q in segments) / len(segments) / 50
            for k in (0, 1)
        ]
        for arc in topology.arcs:
            quantized = [
                [math.floor((p[k] - origin[k]) / step[k] + 0.5) for k in (0, 1)]
                for p in arc
            ]
            for point_no, (a, b) in enumerate(pairwise([(0, 0), *quantized])):
                expected.append(
                    (state, *arc[0], *arc[1], point_no, b[0] - a[0], b[1] - a[1])
                )
    assert_rows_equal(arcs.quantize_arcs(spark, tables.path), expected)


def test_vertex_weights(spark, tables):
    expected = [
        (state, *point, weight if weight >= 0.001 else 0.0)
        for state, topology in build_state_maps(tables, "county_shapes").items()
        for point, weight in topology.weights.items()
    ]
    assert_rows_equal(simplification.vertex_weights(spark, tables.path), expected)


def test_simplify_tracts(spark, tables, out):
    expected, expected_segments = [], {}
    for vintage in (2010, 2012):
        for (state,), tracts in group_rows(
            tables.rows(f"tracts_{vintage}"), "statefp"
        ).items():
            topology = bf.build_reference_topology(tracts, bf.ground_distance)
            retained = topology.kept(0.02)
            interior = topology.weights.keys()
            for tract in tracts:
                simplified = bf.drop_collapsed_rings(
                    bf.simplify_shape(tract.geom, retained)
                )
                expected_segments[vintage, tract.geoid] = bf.segments_of(simplified)
            if topology.arcs:
                counts = len(topology.arcs), len(interior), len(interior & retained)
                expected.append((vintage, state, *counts, topology.cutoff(0.02)))
    assert_rows_equal(
        simplification.simplify_tracts(spark, tables.path, out),
        expected,
        tolerance=1e-4,
    )

    stored = as_objects(JobOutput(spark, out).table("tracts").read())
    assert {
        (t.vintage, t.geoid): bf.segments_of(t.geom) for t in stored
    } == expected_segments


def test_simplify_vtds(spark, tables):
    retained = {
        state: topology.kept(0.05)
        for state, topology in build_state_maps(tables, "vtd_shapes").items()
    }
    expected = []
    for vtd in tables.rows("vtd_shapes"):
        shape = bf.drop_collapsed_rings(
            bf.simplify_shape(vtd.geom, retained[vtd.statefp])
        )
        rings = bf.get_rings(shape)
        counts = len(shape), len(rings) - len(shape), sum(map(len, rings))
        expected.append((vtd.fid, *counts, bf.area(shape)))
    assert_rows_equal(simplification.simplify_vtds(spark, tables.path), expected)


def test_simplification_report(spark, tables):
    expected = []
    for plan, districts in plans(tables).items():
        topology, shapes = bf.build_reference_topology(districts), [
            d.geom for d in districts if d.geom
        ]
        for percent in PERCENTS if shapes else ():
            retained, cutoff = topology.kept(percent / 100), topology.cutoff(
                percent / 100
            )
            simplified = [bf.simplify_shape(shape, retained) for shape in shapes]
            n_collapsed = sum(
                not bf.encloses(ring)
                for shape in simplified
                for ring in bf.get_rings(shape)
            )
            max_area_change = max(
                abs(bf.area(new) / bf.area(old) - 1)
                for old, new in zip(shapes, simplified)
            )
            expected.append(
                (*plan, percent, cutoff, len(retained), n_collapsed, max_area_change)
            )
    assert_rows_equal(
        simplification.simplification_report(spark, tables.path), expected
    )


def repair_crossings(topology):
    """Return the link and crossed-link counts before repair, restored points and pass count."""
    retained, history, restored = topology.kept(0.05), [], set()
    while True:
        retained_indices = {
            arc: [i for i, point in enumerate(arc) if point in retained]
            for arc in topology.arcs
        }
        links = [
            arc[i : j + 1]
            for arc in retained_indices
            for i, j in pairwise(retained_indices[arc])
        ]
        crossed = [
            links[n][1:-1]
            for n in bf.find_crossing_segments([(link[0], link[-1]) for link in links])
        ]
        history.append((len(links), len(crossed)))
        if not any(crossed):
            return *history[0], restored, len(history) - 1
        for dropped in filter(None, crossed):
            max_weight = max(map(topology.weights.get, dropped))
            restored |= {
                point for point in dropped if topology.weights[point] == max_weight
            }
        retained |= restored


def test_repair_simplified_borders(spark, tables, out):
    expected, expected_points = [], set()
    for plan, districts in plans(tables).items():
        if (topology := bf.build_reference_topology(districts)).arcs:
            n_links, n_crossed, restored, n_passes = repair_crossings(topology)
            expected.append((*plan, n_links, n_crossed, len(restored), n_passes))
            expected_points |= {
                (*plan, point) for point in topology.kept(0.05) | restored
            }
    assert_rows_equal(
        simplification.repair_simplified_borders(spark, tables.path, out), expected
    )

    stored = load_topology(JobOutput(spark, out)).arcs.collect()
    assert {
        (a.statefp, a.plan_year, tuple(p)) for a in stored for p in a.points
    } == expected_points
    crossings = JobOutput(spark, out).table("crossings").read().collect()
    assert {tuple(row[:2]) for row in crossings} == {
        row[:2] for row in expected if row[3]
    }


def test_synthetic_dataset_requires_multiple_repair_passes(world):
    assert (
        repair_crossings(bf.build_reference_topology(plans(world)["0001", 1996]))[-1]
        > 1
    )


def test_approx_simplify_cutoff(spark, tables):
    weights_desc = sorted(
        bf.build_reference_topology(tables.rows("vtd_shapes")).weights.values(),
        reverse=True,
    )
    n = len(weights_desc)
    rank_tolerance = math.ceil(len(weights_desc) / 1000)
    rows = sorted(simplification.approx_simplify_cutoff(spark, tables.path).collect())

    assert [row[:2] for row in rows] == [(percent, n) for percent in PERCENTS]
    for row in rows:
        rank = math.ceil(n * row.keep_percent / 100)
        assert (
            pytest.approx(row.cutoff_m)
            in weights_desc[max(rank - rank_tolerance, 1) - 1 : rank + rank_tolerance]
        )
