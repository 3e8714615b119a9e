"""Expected intermediate results, computed from the input rows and shared by several job tests."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

from tests.support import brute_force as bf
from tests.support.tables import group_rows

ADULT_COLUMNS = [f"d{number:03}" for number in (*range(7, 26), *range(31, 50))]
HOUSE_OFFICE_PATTERN = r"U\.S\. Rep [0-9]+"
TOP_OFFICE_PATTERN = "President|Governor"
DISTRICT_27_PATTERN = r"U\.S\. Rep 27"


def percent(part, total):
    if part is None or not total:
        return 0
    return math.floor(Fraction(100 * part, total) + Fraction(1, 2))


def share(part, total):
    return part / total if total else None


def leader(votes):
    return (
        "tie" if votes["D"] == votes["R"] else max("DR", key=lambda party: votes[party])
    )


def get_returns_for_offices(tables, offices):
    return [
        row
        for row in tables.rows("election_returns")
        if re.fullmatch(offices, row.office)
    ]


@cache
def tallies(tables, offices):
    """Return votes by party for each (state, year, office, VTD) whose office matches the pattern."""
    votes = defaultdict(Counter)
    for row in get_returns_for_offices(tables, offices):
        if row.cntyvtd:
            key = row.statefp, row.election_year, row.office, row.cntyvtd
            votes[key][row.party] += row.votes or 0
    return dict(votes)


def adults(tables, table_name, skip_nulls=False):
    counts = {
        row.geoid2: [getattr(row, column) for column in ADULT_COLUMNS]
        for row in tables.rows(table_name)
    }
    return {
        geoid: sum(filter(None, values)) if skip_nulls or None not in values else None
        for geoid, values in counts.items()
    }


def get_complete_adult_counts(tables):
    """Return (adults, Hispanic adults) for each tract where both counts are non-null."""
    total = adults(tables, "census_total")
    hispanic = adults(tables, "census_hispanic")
    pairs = {geoid: (count, hispanic.get(geoid)) for geoid, count in total.items()}
    return {geoid: pair for geoid, pair in pairs.items() if None not in pair}


def plans(tables):
    return group_rows(tables.rows("district_plans"), "statefp", "plan_year")


def get_point_count_and_bounds(shape, retained_points, to_degrees=bf.to_degrees):
    """Return the count and bounding box (west, south, east, north) of a shape's retained points."""
    points = bf.get_points(shape) & retained_points
    return len(points), *bf.box(list(map(to_degrees, points)))


@cache
def simplified_district_tracts(tables):
    """Return (vintage, tract, district number) for each tract that intersects a simplified district."""
    pairs = []
    for (state, year), districts in plans(tables).items():
        if vintage := {2006: 2010, 2012: 2012}.get(year):
            retained_points = bf.build_reference_topology(districts).kept(0.05)
            tracts = bf.with_regions(
                group_rows(tables.rows(f"tracts_{vintage}"), "statefp")[state,]
            )
            for district in districts:
                if rings := list(
                    filter(
                        bf.encloses,
                        bf.get_rings(bf.simplify_shape(district.geom, retained_points)),
                    )
                ):
                    region = bf.Region(bf.moved([rings], bf.to_degrees))
                    pairs += [
                        (vintage, t, district.district)
                        for t, r in tracts
                        if region.meets(r)
                    ]
    return pairs


@cache
def projected_tracts(tables):
    """Return (tract, region in metres, area) for each 2010 tract that has a geometry."""
    shapes = (
        (t, bf.moved(t.geom, bf.to_metres))
        for t in tables.rows("tracts_2010")
        if t.geom
    )
    return [(tract, bf.Region(shape), bf.area(shape)) for tract, shape in shapes]


@cache
def crosswalk(tables):
    """Return (tract, VTD feature, intersection area, tract share, feature share), excluding slivers."""
    rows = []
    vtds = bf.with_regions(tables.rows("vtd_shapes"))
    for tract, tract_region, tract_area in projected_tracts(tables):
        for vtd, vtd_region in vtds:
            overlap = vtd.statefp == tract.statefp and tract_region.common_area(
                vtd_region
            )
            if overlap and overlap >= 0.01 * min(tract_area, bf.area(vtd.geom)):
                rows.append(
                    (
                        tract,
                        vtd,
                        overlap,
                        overlap / tract_area,
                        overlap / bf.area(vtd.geom),
                    )
                )
    return rows


def internal_point(tract):
    return bf.to_metres((float(tract.intptlon), float(tract.intptlat)))


def assert_map_matches_shapes(web_map, shapes):
    """Assert that the map's features match the shapes, in order, after snapping to its grid."""
    for actual, shape in zip(web_map.shapes, shapes, strict=True):
        snapped = bf.moved(shape, web_map.snap)
        assert bf.segments_of(actual) == bf.segments_of(snapped)
        assert bf.get_points(actual) == bf.get_points(snapped)
        assert list(map(len, actual or ())) == list(map(len, shape or ()))
