"""Test the geometry measurement, comparison, audit and adjacency jobs."""

import math
from collections import Counter
from itertools import count, groupby, pairwise, product

import numpy as np
import pytest

from districtlens.plans import audits, districts, neighbours
from districtlens.sources.stored import JobOutput
from tests.support import brute_force as bf
from tests.support import expected as want
from tests.support.tables import as_objects, assert_rows_equal, group_rows


def centroid(shape):
    weighted_sum = np.zeros(2)
    for polygon in shape:
        for ring_index, ring in enumerate(polygon):
            triangles = [
                (bf.turn(ring[0], p, q), np.add(p, q) + ring[0])
                for p, q in pairwise(ring)
            ]
            ring_centroid = sum(
                weight * vertex_sum for weight, vertex_sum in triangles
            ) / sum(3 * weight for weight, _ in triangles)
            weighted_sum += (
                ring_centroid * abs(bf.clockwise_area(ring)) * (-1 if ring_index else 1)
            )
    return (weighted_sum / bf.area(shape)).tolist()


def has_invalid_winding(shape):
    rings = (
        (ring_index, ring)
        for polygon in shape or ()
        for ring_index, ring in enumerate(polygon)
    )
    return any(
        (bf.clockwise_area(ring) > 0) != (ring_index == 0) for ring_index, ring in rings
    )


def has_duplicate_points(shape):
    return any(
        ring != bf.drop_consecutive_duplicates(ring) for ring in bf.get_rings(shape)
    )


def build_vtd_graphs(tables):
    vtds = [vtd for vtd in tables.rows("vtd_shapes") if vtd.cntyvtd and vtd.geom]
    state_groups = group_rows(vtds, "statefp").items()
    return {
        state: bf.neighbours((v.cntyvtd, v.geom) for v in rows)
        for (state,), rows in state_groups
    }


def test_extract_district(spark, tables):
    expected, previous_centres = [], {}
    for (state, year), features in sorted(want.plans(tables).items()):
        for shape in (d.geom for d in features if d.district == 27 and d.geom):
            centre = centroid(shape)
            shift = (
                math.dist(centre, previous_centres[state])
                if state in previous_centres
                else None
            )
            previous_centres[state], shift = centre, shift and (
                shift if shift >= 1 else 0.0
            )
            expected.append(
                (state, year, 27, len(shape), bf.area(shape), *centre, shift)
            )
    assert_rows_equal(
        districts.extract_district(spark, tables.path, district="27"), expected, 1e-5
    )


def test_district_compactness(spark, tables):
    expected = []
    for plan, features in want.plans(tables).items():
        measurements = [
            (d, bf.area(d.geom), bf.perimeter(d.geom)) for d in features if d.geom
        ]
        scores = [
            (
                d.district,
                area,
                perimeter,
                4 * math.pi * area / perimeter**2,
                area / bf.hull_area(d.geom),
            )
            for d, area, perimeter in measurements
        ]
        ranked = enumerate(sorted(scores, key=lambda score: (score[3], score[0])), 1)
        expected += [(*plan, *score, rank) for rank, score in ranked]
    assert_rows_equal(districts.district_compactness(spark, tables.path), expected)


def test_district_versions(spark, tables, out):
    expected, rows = [], tables.rows("district_plans")
    for (state, district), features in group_rows(rows, "statefp", "district").items():
        years = sorted({row.plan_year for row in rows if row.statefp == state})
        shapes_by_year, version_numbers = {
            d.plan_year: bf.segments_of(d.geom) for d in features
        }, count(1)
        for version_years in (
            list(group) for shape, group in groupby(years, shapes_by_year.get) if shape
        ):
            valid_to = min(
                (year for year in years if year > version_years[-1]), default=None
            )
            expected.append(
                (
                    state,
                    district,
                    next(version_numbers),
                    version_years[0],
                    valid_to,
                    len(version_years),
                )
            )
    assert_rows_equal(districts.district_versions(spark, tables.path, out), expected)
    assert_rows_equal(districts.district_versions(spark, tables.path, out), expected)


def test_label_points(spark, tables):
    labels = {
        row.fid: row for row in districts.label_points(spark, tables.path).collect()
    }
    regions = bf.with_regions(tables.rows("district_plans"))
    assert labels.keys() == {district.fid for district, _ in regions}
    for district, region in regions:
        label, (west, south, east, north) = labels[district.fid], region.box
        grid_points = product(
            np.linspace(west, east, 20), np.linspace(south, north, 20)
        )
        assert region.surrounds((label.x, label.y))
        assert label.clearance_m == pytest.approx(region.clearance((label.x, label.y)))
        max_clearance = max(
            map(region.clearance, filter(region.surrounds, grid_points)), default=0
        )
        assert label.clearance_m >= 0.9 * max_clearance


def test_color_districts(spark, tables):
    rows = districts.color_districts(spark, tables.path).collect()
    rows_by_plan = group_rows(rows, "statefp", "plan_year")
    for plan, features in want.plans(tables).items():
        graph = bf.neighbours((d.district, d.geom) for d in features)
        colors = {row.district: row.color for row in rows_by_plan[plan]}
        assert sorted(row.district for row in rows_by_plan[plan]) == sorted(
            d.district for d in features
        )
        for row in rows_by_plan[plan]:
            neighbour_colors = {colors[neighbour] for neighbour in graph[row.district]}
            assert row.n_neighbors == len(graph[row.district])
            assert row.color == next(
                color for color in count(1) if color not in neighbour_colors
            )


def test_race_outlines(spark, tables, out):
    vtds = group_rows(tables.rows("vtd_shapes"), "statefp", "cntyvtd")
    shapes_by_race = {}
    for *race, key in want.tallies(tables, want.HOUSE_OFFICE_PATTERN):
        for vtd in (vtd for vtd in vtds[race[0], key] if vtd.geom):
            shapes_by_race.setdefault(tuple(race), []).append(vtd.geom)
    expected, boundaries = [], {}
    for race, shapes in shapes_by_race.items():
        polygons = {
            bf.segments_of([polygon]): polygon for shape in shapes for polygon in shape
        }
        segment_counts = Counter(
            segment for segments in polygons for segment in segments
        )
        boundaries[race] = {segment for segment, n in segment_counts.items() if n == 1}
        graph = bf.neighbours(enumerate([polygon] for polygon in polygons.values()))
        measurements = bf.area(polygons.values()), math.fsum(
            map(bf.length, boundaries[race])
        )
        expected.append(
            (*race, len(shapes), len(bf.components(graph, graph)), *measurements)
        )
    assert_rows_equal(neighbours.race_outlines(spark, tables.path, out), expected)

    for row in as_objects(JobOutput(spark, out).table("outlines").read()):
        assert (
            bf.segments_of(row.geom)
            == boundaries[row.statefp, row.election_year, row.office]
        )
        assert not has_invalid_winding(row.geom)
        assert all(len(set(ring)) == len(ring) - 1 for ring in bf.get_rings(row.geom))


def test_party_strongholds(spark, tables):
    graphs = build_vtd_graphs(tables)
    keys_by_leader = {}
    for (state, year, _, key), votes in want.tallies(
        tables, want.TOP_OFFICE_PATTERN
    ).items():
        if key in graphs.get(state, ()) and want.leader(votes) != "tie":
            keys_by_leader.setdefault((state, year, want.leader(votes)), []).append(key)
    expected = [
        (state, year, key, party, min(component), len(component))
        for (state, year, party), keys in keys_by_leader.items()
        for component in bf.components(graphs[state], keys)
        for key in component
    ]
    assert_rows_equal(neighbours.party_strongholds(spark, tables.path), expected)


def test_hops_from_district(spark, tables, either_size):
    graphs = build_vtd_graphs(tables)
    district_tallies = want.tallies(tables, want.DISTRICT_27_PATTERN)
    expected = []
    for state, year in group_rows(
        tables.rows("election_returns"), "statefp", "election_year"
    ):
        graph = graphs.get(state, {})
        sources = [
            key
            for key in graph
            if (state, year, "U.S. Rep 27", key) in district_tallies
        ]
        hops = bf.bfs_distances(graph, sources)
        expected += [(state, year, key, hops.get(key)) for key in graph]
    assert_rows_equal(neighbours.hops_from_district(spark, tables.path), expected)


def test_geometry_audit(spark, tables, out):
    vtds, expected = tables.rows("vtd_shapes"), []
    vtds_by_key = group_rows(vtds, "statefp", "cntyvtd")
    shape_counts = Counter(bf.segments_of(vtd.geom) for vtd in vtds)
    for vtd in vtds:
        issues = {
            "no_shape": vtd.geom is None,
            "no_key": not vtd.cntyvtd,
            "shared_key": vtd.cntyvtd
            and len(vtds_by_key[vtd.statefp, vtd.cntyvtd]) > 1,
            "same_shape": vtd.geom and shape_counts[bf.segments_of(vtd.geom)] > 1,
            "repeated_point": has_duplicate_points(vtd.geom),
            "wrong_winding": has_invalid_winding(vtd.geom),
        }
        expected += [
            (vtd.fid, issue, vtd.statefp)
            for issue, detected in issues.items()
            if detected
        ]
    assert_rows_equal(audits.geometry_audit(spark, tables.path, out), expected)

    cleaned = {
        v.fid: v.geom for v in as_objects(JobOutput(spark, out).table("cleaned").read())
    }
    assert all(
        bf.segments_of(cleaned[vtd.fid]) == bf.segments_of(vtd.geom) for vtd in vtds
    )
    assert not any(
        has_duplicate_points(shape) or has_invalid_winding(shape)
        for shape in cleaned.values()
    )


def test_tract_vintage_changes(spark, tables):
    old, new = (
        {
            tract.geoid: bf.segments_of(tract.geom)
            for tract in tables.rows(f"tracts_{year}")
        }
        for year in (2010, 2012)
    )
    expected = []
    for key in old.keys() & new.keys():
        status = "same" if old[key] == new[key] else "reshaped"
        expected.append((key, status if old[key] and new[key] else "unknown", None))
    for status, left, right in (("removed", old, new), ("added", new, old)):
        for key in left.keys() - right.keys():
            same_shape_keys = [
                other_key
                for other_key, shape in right.items()
                if shape and shape == left[key]
            ]
            expected.append((key, status, min(same_shape_keys, default=None)))
    assert_rows_equal(audits.tract_vintage_changes(spark, tables.path), expected)
