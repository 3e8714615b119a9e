"""Tests for the jobs that ingest delivered files, and export and convert layers."""

import math
import re
from itertools import pairwise

from districtlens.functions.crs import LCC, WGS84, get_crs
from districtlens.plans import exports, layers
from districtlens.sources.stored import JobOutput
from tests.support import brute_force as bf
from tests.support import expected as want
from tests.support.formats import WebMap, parse_dbf, parse_shp, read_shapefile
from tests.support.tables import assert_rows_equal, group_rows


def parse_delivery_dbf(delivery):
    return parse_dbf(delivery.dbf, delivery.cpg or "latin-1")


def get_expected_status(delivery):
    if delivery.dbf is None:
        return "no_dbf"
    if (shapes := parse_shp(delivery.shp)) is None:
        return "bad_length"
    return (
        "ok"
        if len(shapes) == len(parse_delivery_dbf(delivery)[1])
        else "count_mismatch"
    )


def find_district_field(field_names):
    return next(
        (n for n in field_names if n.upper() == "DISTRICT" or n.startswith("STR_")),
        None,
    )


def iter_delivery_records(delivery):
    for record_no, (rings, attributes) in enumerate(
        zip(parse_shp(delivery.shp), parse_delivery_dbf(delivery)[1]), 1
    ):
        if attributes is not None:
            district = attributes.get(find_district_field(attributes))
            key = delivery.file_id, record_no, delivery.statefp, delivery.plan_year
            yield (*key, district and int(district)), attributes, rings


def parse_projection(prj):
    """Return the CRS name, the two standard parallels and the linear unit from .prj text."""
    wkt = (prj or "").lower()
    datum = re.findall(r'datum\["(?:d_)?(\w+)', wkt)
    if not wkt.startswith("projcs"):
        crs_by_datum = {"north_american_1983": "nad83", "wgs_1984": "wgs84"}
        return (
            crs_by_datum.get(datum[0], "unsupported") if prj else "missing",
            None,
            None,
            None,
        )
    params = {k: float(v) for k, v in re.findall(r'parameter\["(\w+)",([^]]+)', wkt)}
    low, high = sorted(params.pop(f"standard_parallel_{n}") for n in (1, 2))
    unit = float(wkt.rstrip("]").rpartition(",")[2])
    actual_params = [low, high, unit, *(params[name] for name in sorted(params))]
    lcc_params = [27 + 25 / 60, 34 + 55 / 60, 1, -100, 1e6, 1e6, 31 + 10 / 60]
    is_lcc = "lambert" in wkt and math.dist(actual_params, lcc_params) < 1e-6
    return "lcc" if is_lcc else "unsupported", low, high, unit


def assert_source_fields_preserved(web_map, deliveries):
    records = [
        record for delivery in deliveries for record in iter_delivery_records(delivery)
    ]
    for properties, (key, attributes, _) in zip(
        web_map.properties, records, strict=True
    ):
        assert (properties["file_id"], properties["record_no"]) == key[:2]
        for name, value in attributes.items():
            if isinstance(properties[name], (int, float)):
                assert properties[name] == float(value)
            else:
                assert (properties[name] or "") == (value or "")
        assert not isinstance(properties.get("DISTRICT"), str)


def test_export_shapefiles(spark, tables, out):
    result = exports.export_shapefiles(spark, tables.path, out)
    expected = []
    for (state,), vtds in group_rows(tables.rows("vtd_shapes"), "statefp").items():
        records = read_shapefile(f"{out}/shapefiles/{state}/vtds")
        for record_no, vtd in enumerate(sorted(vtds, key=lambda vtd: vtd.fid), 1):
            oriented_rings = [
                ring if (bf.clockwise_area(ring) > 0) == (ring_no == 0) else ring[::-1]
                for polygon in vtd.geom or ()
                for ring_no, ring in enumerate(polygon)
            ]
            assert records[record_no - 1][1] == oriented_rings
            n_bytes = (
                44 + sum(4 + 16 * len(ring) for ring in oriented_rings)
                if oriented_rings
                else 4
            )
            key = (vtd.cntyvtd or "").rstrip() or None
            n_shells = len(vtd.geom or ())
            ring_counts = n_shells, len(oriented_rings) - n_shells
            expected.append(
                (
                    vtd.fid,
                    state,
                    record_no,
                    key,
                    n_bytes,
                    *ring_counts,
                    bf.area(vtd.geom),
                )
            )
    assert_rows_equal(result, expected)


def test_export_topojson(spark, tables, out):
    result = exports.export_topojson(spark, tables.path, out)
    expected = []
    for (state, county), vtds in group_rows(
        tables.rows("vtd_shapes"), "statefp", "countyfp"
    ).items():
        shapes = [vtd.geom for vtd in sorted(vtds, key=lambda vtd: vtd.fid)]
        web_map = WebMap(f"{out}/maps/{state}/vtds_{county}.topojson")
        assert web_map.name == "vtds"
        for exported_shape, shape in zip(web_map.shapes, shapes, strict=True):
            ring_sizes = [
                len(bf.drop_consecutive_duplicates(ring))
                for ring in bf.get_rings(shape)
            ]
            assert list(map(len, bf.get_rings(exported_shape))) == ring_sizes

        arcs = [
            list(map(bf.to_degrees, arc))
            for arc in bf.build_reference_topology(vtds).arcs
        ]
        segments = [segment for arc in arcs for segment in pairwise(arc)]
        delta_sums = [
            sum(abs(q[axis] - p[axis]) for p, q in segments) for axis in (0, 1)
        ]
        scale = [want.share(total, 50 * len(segments)) for total in delta_sums]
        feature_counts = (
            len(shapes),
            sum(len(shape or ()) > 1 for shape in shapes),
            shapes.count(None),
        )
        origin = bf.box([point for arc in arcs for point in arc])[:2]
        expected.append(
            (
                state,
                county,
                *feature_counts,
                len(arcs),
                sum(map(len, arcs)),
                *origin,
                *scale,
            )
        )
    assert_rows_equal(result, expected, tolerance=1e-13)


def test_reproject_to_wgs84(spark, tables, out):
    expected = [
        (vtd.fid, polygon_no, ring_no, point_no, *bf.to_degrees(point))
        for vtd in tables.rows("vtd_shapes")
        for polygon_no, polygon in enumerate(vtd.geom or ())
        for ring_no, ring in enumerate(polygon)
        for point_no, point in enumerate(ring)
    ]
    assert_rows_equal(layers.reproject_to_wgs84(spark, tables.path, out), expected)
    assert get_crs(JobOutput(spark, out).table("vtds").read()) == WGS84


def test_project_tracts(spark, tables, out):
    expected = []
    for vintage, tract in tables.tracts():
        shape = bf.moved(tract.geom, bf.to_metres)
        measurements = shape and bf.area(shape), shape and bf.perimeter(shape)
        expected.append(
            (vintage, tract.geoid, *measurements, *bf.box(bf.get_points(shape)))
        )
    assert_rows_equal(
        layers.project_tracts(spark, tables.path, out), expected, tolerance=1e-4
    )
    assert get_crs(JobOutput(spark, out).table("tracts").read()) == LCC


def test_shorten_field_names(spark, tables):
    tracts = tables.rows("tracts_2012")
    census_by_geoid = {row.geoid2: row for row in tables.rows("census_hispanic")}
    matched = [
        census_by_geoid[tract.geoid]
        for tract in tracts
        if tract.geoid in census_by_geoid
    ]
    fields = []
    for table, rows in (("tracts_2012", tracts), ("census_hispanic", matched)):
        for n, name in enumerate(name for name in vars(rows[0]) if name != "geom"):
            short_name = (
                table[:10]
                if n == 0
                else f"{table[:8]}_{n}" if n < 10 else f"{table[:8]}{n}"
            )
            fields.append(
                (
                    f"{table}.{name}",
                    short_name,
                    sum(vars(r)[name] is not None for r in rows),
                )
            )
    expected = [(field_no, *field) for field_no, field in enumerate(fields, 1)]
    assert_rows_equal(layers.shorten_field_names(spark, tables.path), expected)
