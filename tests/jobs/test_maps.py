"""Test the reports and output files of the map jobs, decoding files with an independent reader."""

from collections import Counter
from pathlib import Path

import pytest

from districtlens.plans import publishing, tract_maps
from districtlens.sources.stored import MissingOutputError, JobOutput
from tests.support import brute_force as bf
from tests.support import expected as want
from tests.support.formats import WebMap, read_files_recursively, read_shapefile
from tests.support.tables import as_objects, assert_rows_equal, group_rows


def sort_by_fid(features):
    return sorted(features, key=lambda feature: feature.fid)


def attributes(feature):
    return {name: value for name, value in vars(feature).items() if name != "geom"}


def drawn(features, retained_points):
    return [
        bf.moved(bf.simplify_shape(feature.geom, retained_points), bf.to_degrees)
        for feature in features
    ]


def is_extracted(county):
    return county.fename is not None and county.fename in "QUORVANE"


def assert_shapefile_and_topojson(out, stem, features, retained_points):
    web_map = WebMap(f"{out}/maps/{stem}.topojson")
    want.assert_map_matches_shapes(web_map, drawn(features, retained_points))
    assert web_map.properties == list(map(attributes, features))

    assert "WGS_1984" in Path(f"{out}/shapefiles/{stem}.prj").read_text()
    records = read_shapefile(f"{out}/shapefiles/{stem}")
    for (fields, rings), feature in zip(records, features, strict=True):
        expected_shape = bf.drop_collapsed_rings(
            bf.moved(bf.simplify_shape(feature.geom, retained_points), bf.to_degrees)
        )
        assert int(fields["fid"]) == feature.fid
        assert sum(map(bf.clockwise_area, rings)) == pytest.approx(
            bf.area(expected_shape)
        )


def test_district_tracts(spark, tables, out):
    pairs = [pair for pair in want.simplified_district_tracts(tables) if pair[2] == 27]
    expected = [
        (vintage, tract.geoid, tract.statefp, 27) for vintage, tract, _ in pairs
    ]
    assert_rows_equal(tract_maps.district_tracts(spark, tables.path, out), expected)

    stored = as_objects(JobOutput(spark, out).table("tracts").read())
    expected_records = {
        (v, t.geoid): vars(t) | {"vintage": v, "district": 27} for v, t, _ in pairs
    }
    assert {(t.vintage, t.geoid): vars(t) for t in stored} == expected_records


def make_tract_property_lookup(tables):
    total = want.adults(tables, "census_total")
    hispanic = want.adults(tables, "census_hispanic")
    values_by_geoid = {
        row.geoid2: (
            row.geodisplaylabel,
            want.percent(hispanic.get(row.geoid2), total[row.geoid2]),
        )
        for row in tables.rows("census_total")
    }
    return lambda tract: dict(
        zip(("geo_label", "hisp_perc"), values_by_geoid.get(tract.geoid, (None, None)))
    )


def group_tracts_by_map(tables):
    tracts_by_map = {}
    for vintage, tract, district in want.simplified_district_tracts(tables):
        tracts_by_map.setdefault((vintage, tract.statefp, district), []).append(tract)
    return {
        key: sorted(tracts, key=lambda tract: tract.geoid)
        for key, tracts in tracts_by_map.items()
    }


def assert_tract_map(path, tracts, get_properties):
    web_map = WebMap(path)
    retained_points = bf.build_reference_topology(tracts, bf.ground_distance).kept(0.02)
    want.assert_map_matches_shapes(
        web_map, [bf.simplify_shape(tract.geom, retained_points) for tract in tracts]
    )
    assert web_map.properties == list(map(get_properties, tracts))


def test_demographic_map(spark, tables, out):
    result = tract_maps.demographic_map(spark, tables.path, out)
    expected = []
    get_properties = make_tract_property_lookup(tables)
    for (vintage, state, district), tracts in group_tracts_by_map(tables).items():
        if district == 27:
            path = f"{out}/published/{state}/tracts_{vintage}.topojson"
            assert_tract_map(path, tracts, get_properties)
            expected += [
                (vintage, t.geoid, state, *get_properties(t).values()) for t in tracts
            ]
    assert_rows_equal(result, expected)


def test_all_district_demographic_maps(spark, tables, out):
    result = tract_maps.all_district_demographic_maps(spark, tables.path, out)
    expected = []
    get_properties = make_tract_property_lookup(tables)
    adult_counts = want.get_complete_adult_counts(tables)
    majority_geoids = {
        geoid
        for geoid, (total, hispanic) in adult_counts.items()
        if 0 < total < 2 * hispanic
    }
    for (vintage, state, district), tracts in group_tracts_by_map(tables).items():
        path = f"{out}/maps/{state}/tracts_{vintage}_{district}.topojson"
        assert_tract_map(path, tracts, get_properties)
        n_unmatched = sum(
            get_properties(tract)["geo_label"] is None for tract in tracts
        )
        n_majority = sum(tract.geoid in majority_geoids for tract in tracts)
        expected.append(
            (vintage, state, district, len(tracts), n_unmatched, n_majority)
        )
    assert_rows_equal(result, expected)


def group_features_by_race(tables, offices):
    """Group matched features by (state, year, office), sorted by fid. Omit races with no matches."""
    vtds = group_rows(tables.rows("vtd_shapes"), "statefp", "cntyvtd")
    features_by_race = {}
    for state, year, office, key in want.tallies(tables, offices):
        features_by_race.setdefault((state, year, office), []).extend(vtds[state, key])
    return {
        race: sort_by_fid(features)
        for race, features in features_by_race.items()
        if features
    }


def test_publish_all_maps(spark, tables, out):
    counties = tables.rows("county_shapes")
    feature_counts = Counter(
        ("plan", d.statefp, d.plan_year) for d in tables.rows("district_plans")
    )
    feature_counts.update(("county", county.statefp, 2010) for county in counties)
    feature_counts.update(
        ("extract", county.statefp, 2010) for county in filter(is_extracted, counties)
    )
    pairs = want.simplified_district_tracts(tables)
    feature_counts.update(
        ("tract", t.statefp, vintage)
        for vintage, t, district in pairs
        if district == 27
    )
    feature_counts.update(
        {
            ("election", *r[:2]): len(f)
            for r, f in group_features_by_race(tables, want.DISTRICT_27_PATTERN).items()
        }
    )
    expected = [(*key, n_features) for key, n_features in feature_counts.items()]
    assert_rows_equal(publishing.publish_all_maps(spark, tables.path, out), expected)

    published = read_files_recursively(f"{out}/published")
    manifest = JobOutput(spark, out).table("published_maps").read().collect()
    assert {f"{row.product}/{row.file}" for row in manifest} == published.keys()
    maps = {
        row[:3]: WebMap(f"{out}/published/{row.product}/{row.file}") for row in manifest
    }
    for _, state, year in (key for key in maps if key[0] == "extract"):
        assert (
            maps["extract", state, year].transform
            == maps["county", state, year].transform
        )

    rerun_df = publishing.publish_all_maps(
        spark, tables.path, out, skip=publishing.STAGES
    )
    assert_rows_equal(rerun_df, expected)
    assert read_files_recursively(f"{out}/published") == published


def test_tract_maps_cannot_be_published_without_plans(spark, world, out):
    with pytest.raises(MissingOutputError, match="without stage 'plans'"):
        publishing.publish_all_maps(spark, world.path, out, skip=["plans"])
