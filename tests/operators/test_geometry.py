"""Tests for topology, simplification and coordinate systems, using hand-checkable shapes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from districtlens.functions import crs
from districtlens.functions.geometry import SHAPE_TYPE
from districtlens.operators.reproject import to_lcc, to_wgs84
from districtlens.operators.simplify import simplify_to_levels
from districtlens.operators.spatial_join import filter_intersecting, spatial_join
from districtlens.operators.topology import (
    assemble_polygons,
    build_topology,
    subset_topology,
)
from tests.support import brute_force as bf
from tests.support.tables import as_objects, assert_rows_equal, make_layer
from tests.support.world import LCC_WKT, outline, rotate_rings, square

ADJACENT_SQUARES = [[[square(0, 0, 1)]], [[square(1, 0, 1)]]]


def summarize_arcs(topology):
    return sorted((len(arc.points), arc.n_uses) for arc in topology.arcs.collect())


def test_shared_border_is_single_arc(spark):
    assert summarize_arcs(build_topology(make_layer(spark, ADJACENT_SQUARES), [])) == [
        (2, 2),
        (4, 1),
        (4, 1),
    ]


def test_island_shares_arc_with_matching_hole(spark):
    shapes = [
        [[square(0, 0, 9), square(3, 3, 1)[::-1]]],
        rotate_rings([[square(3, 3, 1)]], 2),
    ]
    assert summarize_arcs(build_topology(make_layer(spark, shapes), [])) == [
        (5, 1),
        (5, 2),
    ]


def test_subset_merges_arcs_where_no_junction_remains(spark):
    topology = build_topology(make_layer(spark, ADJACENT_SQUARES), [])
    assert summarize_arcs(subset_topology(topology, col("fid") == 1)) == [(5, 1)]


def test_arc_ids_are_independent_of_partitioning_feature_ids_and_ring_starts(spark):
    reordered = [
        rotate_rings([[shape[0][0][::-1]]], 1) for shape in reversed(ADJACENT_SQUARES)
    ]
    expected = build_topology(
        make_layer(spark, ADJACENT_SQUARES).coalesce(1), []
    ).arcs.collect()
    assert sorted(
        build_topology(make_layer(spark, reordered), []).arcs.collect()
    ) == sorted(expected)


def test_levels_of_detail_are_nested_and_full_detail_is_lossless(spark, either_size):
    shapes = [
        outline([(0, 0), (1, 1)]),
        outline([(0, 1), (0, 2)]),
        outline([(1, 0)]),
        None,
    ]
    topology = build_topology(
        make_layer(spark, shapes).withColumn("map", lit(1)), ["map"]
    )
    levels = assemble_polygons(
        simplify_to_levels(topology, [0, 0.3, 1]), keep_collapsed=True
    )
    actual = {(row.fid, row.keep): row.geom for row in as_objects(levels)}

    expected = bf.ReferenceTopology(shapes, bf.segment_distance)
    for fid, shape in enumerate(shapes):
        assert bf.segments_of(actual[fid, 1]) == bf.segments_of(shape)
        assert bf.get_points(actual[fid, 0.3]) == bf.get_points(shape) & expected.kept(
            0.3
        )
        assert (
            bf.get_points(actual[fid, 0]) == bf.get_points(shape) & expected.junctions
        )


def test_reprojection_round_trips_known_points(spark):
    ring = [(1e6, 1e6), (1_250_000.0, 630_000.0), (-2e6, 3.5e6)]
    wgs84_layer = to_wgs84(make_layer(spark, [[[ring]]]))
    ((wgs84_ring,),) = as_objects(wgs84_layer)[0].geom
    assert wgs84_ring[0] == pytest.approx((-100, 31 + 10 / 60), abs=1e-10)
    assert wgs84_ring[1] == pytest.approx((-97.461835726, 27.797541758), abs=1e-9)

    ((lcc_ring,),) = as_objects(to_lcc(wgs84_layer))[0].geom
    assert all(
        actual == pytest.approx(expected, abs=1e-5)
        for actual, expected in zip(lcc_ring, ring)
    )


def test_geographic_coordinates_pass_through_unchanged(spark):
    layer = make_layer(spark, ADJACENT_SQUARES, crs.NAD83)
    assert to_wgs84(layer).collect() == layer.collect()
    assert crs.get_crs(to_wgs84(layer)) == crs.WGS84


def test_unknown_crs_raises(spark):
    with pytest.raises(crs.CoordinateSystemError):
        to_wgs84(make_layer(spark, ADJACENT_SQUARES, "albers"))
    per_row_crs_layer = make_layer(spark, ADJACENT_SQUARES, crs.PER_ROW).withColumn(
        "crs", lit("unsupported")
    )
    with pytest.raises(PySparkException, match="unknown coordinate system unsupported"):
        to_wgs84(per_row_crs_layer).collect()


def test_spatial_join_rejects_mixed_projected_and_geographic_crs(spark):
    with pytest.raises(crs.CoordinateSystemError, match="convert one layer first"):
        spatial_join(
            make_layer(spark, ADJACENT_SQUARES),
            make_layer(spark, ADJACENT_SQUARES, crs.NAD83),
        )


def test_crs_is_identified_from_wkt_parameters(spark):
    cases = [
        *((crs.crs_to_wkt(crs_name), crs_name) for crs_name in crs.SUPPORTED_CRS),
        (LCC_WKT.upper().replace(",", " ,\n  "), "lcc"),
        (LCC_WKT.replace("31.1666667", "31.16667"), "unsupported"),
        (LCC_WKT.replace("1983", "1927"), "unsupported"),
        (LCC_WKT.replace("False_Easting", "Scale"), "unsupported"),
        ("", "unsupported"),
        (None, "missing"),
    ]
    wkt_df = spark.createDataFrame([case[:1] for case in cases], "prj string")
    assert_rows_equal(wkt_df.withColumn("crs", crs.describe_wkt("prj")["crs"]), cases)


def test_intersection_filter_uses_exact_geometry_not_bounding_boxes(spark):
    square_with_hole = [[square(0, 0, 9), square(1, 1, 7)]]
    candidates = [
        [[square(3, 3, 1)]],
        [[square(9, 9, 1)]],
        None,
        [[square(20, 0, 1)]],
        square_with_hole,
    ]
    rows = [
        (number, square_with_hole, candidate)
        for number, candidate in enumerate(candidates)
    ]
    pairs = spark.createDataFrame(rows, f"n int, a {SHAPE_TYPE}, b {SHAPE_TYPE}")
    assert_rows_equal(filter_intersecting(pairs, "a", "b").select("n"), [(1,), (4,)])
