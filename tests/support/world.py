"""A small synthetic dataset covering all input tables and their edge cases.

All states, names, votes and counts are fictional, as are the malformed lines and corrupt files.
Geometries are unions of grid cells with jittered edges.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import count, pairwise, product

from tests.support import formats
from tests.support.brute_force import (
    clockwise_area,
    components,
    moved,
    get_rings,
    to_degrees,
)

CELL_SIZE_M = 2048
POINTS_PER_EDGE = 8

# Grid cells of two adjacent states. A third state has rows but no geometry.
CELLS_BY_STATE = {
    "0001": list(product(range(6), range(6))),
    "0002": list(product(range(6, 8), range(4))),
}
STATE_WITHOUT_GEOMETRY = "0003"

EDGE_CASE_OFFICES = (
    "U.S. Rep 27 ",
    "u.s. rep 27",
    "U.S. Rep ",
    "U.S. Rep 27\n",
    "UxS. Rep 3",
    ' Prop 1: "roads", bridges\\ and\r\nmore, é😀 ' + "very long " * 110,
    "#1 \\N",
    "",
)

# Vote overrides by cell: zero votes, a tie at exactly 12.5%, null votes, and exactly 57.5%.
EDGE_CASE_VOTES = {
    (0, 2): {"D": 0, "R": 0},
    (0, 3): {"D": 25, "R": 25, "G": 150},
    (1, 3): {"D": None, "R": None},
    (3, 3): {"D": 23, "R": 17},
}

LCC_WKT = (
    'PROJCS["Grid",GEOGCS["Base",DATUM["D_North_American_1983",'
    'SPHEROID["GRS_80",6378137,298.257222101]],PRIMEM["Greenwich",0],UNIT["Degree",0.01745329]],'
    'PROJECTION["Lambert_Conformal_Conic"],PARAMETER["standard_parallel_1",34.916666666667],'
    'PARAMETER["standard_parallel_2",27.416666666667],PARAMETER["Central_Meridian",-100.0],'
    'PARAMETER["Latitude_Of_Origin",31.1666667],PARAMETER["False_Easting",1e6],'
    'PARAMETER["False_Northing",1000000],UNIT["Meter",1.0]]'
)
WGS84_WKT = 'GEOGCS["World",DATUM["WGS_1984",SPHEROID["WGS",6378137,298.257]],UNIT["degree",0.017]]'


def position(u, v):
    return 950_000.0 + CELL_SIZE_M * u, 780_000.0 + CELL_SIZE_M * v


def square(x, y, side):
    """Return a square as a closed clockwise ring."""
    x, y = float(x), float(y)
    return (x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)


def make_edge_points(start, end):
    """Return the jittered points between adjacent grid corners, identical in either direction."""
    if start > end:
        return make_edge_points(end, start)[::-1]
    rng, (x, y) = random.Random(repr((start, end))), position(*start)
    points = [(x, y)]
    for step in range(1, POINTS_PER_EDGE):
        offset = CELL_SIZE_M * step / POINTS_PER_EDGE
        jitter = rng.randint(-3000, 3000) / 16
        points.append(
            (x + offset, y + jitter) if start[0] < end[0] else (x + jitter, y + offset)
        )
    return [*points, position(*end)]


def outline(cells):
    """Return the union of the grid cells as a multipolygon, or None if `cells` is empty."""
    adjacency = {
        (u, v): [(u - 1, v), (u + 1, v), (u, v - 1), (u, v + 1)] for u, v in cells
    }
    polygons = []
    for component in sorted(map(sorted, components(adjacency, cells))):
        cell_rings = (
            [(u, v), (u, v + 1), (u + 1, v + 1), (u + 1, v), (u, v)]
            for u, v in component
        )
        edges = {edge for ring in cell_rings for edge in pairwise(ring)}
        rings = [
            (
                *(
                    point
                    for a, b in pairwise(ring)
                    for point in make_edge_points(a, b)[:-1]
                ),
                position(*ring[0]),
            )
            for ring in _trace_rings(
                sorted(edge for edge in edges if edge[::-1] not in edges)
            )
        ]
        polygons.append(tuple(sorted(rings, key=clockwise_area, reverse=True)))
    return tuple(polygons) or None


def _trace_rings(edges):
    path = []
    while edges:
        path = path if len(path) > 1 else [edges[0][0]]
        edge = next(edge for edge in edges if edge[0] == path[-1])
        edges.remove(edge)
        if edge[1] in path:
            start = path.index(edge[1])
            yield [*path[start:], edge[1]]
            del path[start:]
        path.append(edge[1])


def rotate_rings(shape, offset):
    """Return the same geometry with each ring starting at vertex index `offset`."""
    return tuple(
        tuple(ring[offset:] + ring[1 : offset + 1] for ring in rings) for rings in shape
    )


def county_of(cell):
    return f"{1 + 2 * (cell[0] // 2) + 10 * (cell[1] // 3):03}"


def get_vtd_key(cell):
    return f"{int(county_of(cell))}00{cell[0] % 2}{cell[1]}" + (
        "B" if cell[1] == 4 else ""
    )


def build_synthetic_tables():
    rng = random.Random(7)
    tracts = _make_tracts(2010)
    total, hispanic = _make_census_rows([tract["geoid"] for tract in tracts], rng)
    returns = _make_returns(rng)
    return {
        "election_returns": returns,
        "return_amendments": _make_amendments(returns, rng),
        "vtd_shapes": _make_vtds(),
        "county_shapes": _make_counties(),
        "district_plans": _make_plans(),
        "plan_files": _make_plan_files(),
        "tracts_2010": [
            {k if k == "geom" else f"{k}10": v for k, v in t.items()} for t in tracts
        ],
        "tracts_2012": _make_tracts(2012),
        "census_total": total,
        "census_hispanic": hispanic,
        "survey_lines": _make_survey_lines([tract["geoid"] for tract in tracts], rng),
        "estimate_lines": _make_estimate_lines(rng),
        "census_blocks": _make_blocks(rng),
        "draft_plans": _make_draft_plans(),
    }


def _make_vtds():
    rows = {
        cell: dict(statefp=state, countyfp=county_of(cell), cntyvtd=get_vtd_key(cell))
        | dict(geom=outline([cell]))
        for state, cells in CELLS_BY_STATE.items()
        for cell in cells
    }
    x, y = position(1.25, 1.25)
    hole = square(x, y, 900)
    island = square(x + 300, y + 300, 200)
    enclave = square(*position(3.25, 1.25), 700)
    rows[1, 1]["geom"] = ((rows[1, 1]["geom"][0][0], hole[::-1]), (island,))
    rows[3, 1]["geom"] = ((rows[3, 1]["geom"][0][0], enclave[::-1]),)
    rows["enclave"] = rows[3, 1] | dict(
        cntyvtd=get_vtd_key((0, 0)), geom=rotate_rings([[enclave]], 2)
    )
    rows[2, 2]["geom"] = ((rows[2, 2]["geom"][0][0][::-1],),)
    ring = rows[2, 3]["geom"][0][0]
    rows[2, 3]["geom"] = ((ring[:1] + ring[:5] + ring[4:] + ring[-1:],),)
    rows["copy"] = rows[2, 1] | dict(geom=rotate_rings(rows[2, 1]["geom"], 3))
    rows["copy with other key"] = rows[2, 1] | dict(cntyvtd="007 ")
    rows[4, 4]["geom"], rows[0, 5]["cntyvtd"], rows[5, 0]["cntyvtd"] = None, None, ""
    rows["shapeless"] = dict(
        statefp=STATE_WITHOUT_GEOMETRY, countyfp="001", cntyvtd="10000", geom=None
    )
    ids = [2**62 + 1, -5, *range(900, 0, -7)]
    return [row | {"fid": fid} for fid, row in zip(ids, rows.values())]


def _make_counties():
    names = iter(
        ["QUORVANE", "VANE", None, "Quorvane", "QUORVANES", 'Añil, "Old"', "", "OTHER"]
    )
    rows = [dict(statefp=STATE_WITHOUT_GEOMETRY, fips="001", fename="ORVAN", geom=None)]
    for state, cells in CELLS_BY_STATE.items():
        for fips in sorted(set(map(county_of, cells))):
            shape = outline([cell for cell in cells if county_of(cell) == fips])
            rows.append(dict(statefp=state, fips=fips, fename=next(names), geom=shape))
    return [
        row | dict(fid=n, cntykey=n, shape_area=2.5e7 + n / 3)
        for n, row in enumerate(rows)
    ]


def _assign_district(year, cell):
    """Return the cell's district in the given plan year.

    The plans cover stripes, an enclave, a checkerboard whose cells touch only at corners, and
    geometries that recur in a later plan.
    """
    u, v = cell
    if year in (1982, 1984, 2002):
        return 26 + u // 2 % 3
    if year == 1992:
        return 9 + (u + v) % 2
    if year == 2006:
        return 28 if cell == (2, 2) else 27 if v < 4 and u not in (4, 7) else 26
    return 27 if u + v < 5 else 100 + v // 2


def _make_plans():
    rows = [
        dict(statefp=STATE_WITHOUT_GEOMETRY, plan_year=2006, district=27, geom=None)
    ]
    for (state, cells), year in product(
        CELLS_BY_STATE.items(), (1982, 1984, 1992, 2002, 2006, 2012)
    ):
        for district in sorted({_assign_district(year, cell) for cell in cells}):
            shape = outline(
                [cell for cell in cells if _assign_district(year, cell) == district]
            )
            shape = (
                None
                if (year, district) == (1984, 28)
                else rotate_rings(shape, year % 7)
            )
            rows.append(
                dict(statefp=state, plan_year=year, district=district, geom=shape)
            )

    # Add a plan that cuts through cells, with a hole so close to a long stretch of the exterior
    # ring that simplification makes the rings intersect.
    x, y = position(0.5, 0.5)
    exterior_arc = [
        (x + 100 * i, y + 4000 + i * (80 - i) + 9 * (i * i % 5)) for i in range(81)
    ]
    hole_arc = [
        (x + 100 * i, y + 3985 + i * (80 - i) + 4 * (i * i % 3)) for i in range(10, 71)
    ]
    hole = (hole_arc[0], (x + 4000, y + 2000), *hole_arc[::-1])
    shape = ((((x, y), *exterior_arc, (x + 8000, y), (x, y)), hole),)
    rows.append(dict(statefp="0001", plan_year=1996, district=27, geom=shape))
    rows[-1]["planmoddat"] = "8/7/1996"
    return [row | {"fid": fid} for fid, row in enumerate(rows, 1)]


def _make_draft_plans():
    """Build draft plans with shifted, overlapping, duplicate, reverse-wound and null geometries."""

    def make_stripe(min_v, max_v, shift=0.0):
        shape = outline(
            [cell for cell in CELLS_BY_STATE["0001"] if min_v <= cell[1] <= max_v]
        )
        return moved(shape, lambda point: (point[0] + shift, point[1] - shift / 2))

    reversed_stripe = tuple(
        tuple(ring[::-1] for ring in rings) for rings in make_stripe(1, 3, -40.5)
    )
    drafts = {
        ("0001", 1): [make_stripe(0, 1), make_stripe(2, 3, 7.25), make_stripe(4, 5)],
        ("0001", 2): [
            make_stripe(0, 1),
            reversed_stripe,
            make_stripe(1, 1, 11.0),
            make_stripe(0, 1),
            None,
        ],
        ("0002", 1): [None],
    }
    rows = [
        dict(statefp=state, draft_no=draft_no, district=index % 3, geom=shape)
        for (state, draft_no), shapes in drafts.items()
        for index, shape in enumerate(shapes)
    ]
    return [row | {"fid": fid} for fid, row in enumerate(rows, 1)]


def _make_blocks(rng):
    """Build census blocks across the grid.

    Edge cases include blocks in a polygon hole, on the island inside that hole, outside their own
    state, and without coordinates.
    """
    locations = [
        (state, (u, v), (u + rng.random(), v + rng.random()))
        for state, cells in CELLS_BY_STATE.items()
        for u, v in cells * 3
        if v != 5 or u < 2
    ]
    locations += [
        ("0001", (1, 1), point)
        for point in [(1.3, 1.3), (1.45, 1.45), (6.5, 0.5), None]
    ]
    rows = []
    for block_id, (state, (u, v), point) in enumerate(
        [*locations, (STATE_WITHOUT_GEOMETRY, (20, 0), (20, 0))]
    ):
        persons = (
            0 if (u // 2, v) == (1, 4) else rng.choice([None, 0, 50, 50, block_id])
        )
        row = dict(
            block_id=block_id,
            statefp=state,
            persons=persons,
            adults=persons and persons // 2,
        )
        row["geoid2"] = f"{state}{county_of((u, v))}{u - u % 2:02}{v}000"
        if point:
            lon, lat = to_degrees(position(*point))
            row |= dict(intptlat=f"{lat:+011.7f}", intptlon=f"{lon:+012.7f}")
        rows.append(row)
    return rows


def _make_plan_files():
    def make_file_set(
        year, districts, fields, prj=LCC_WKT, cpg=None, transform=tuple, **overrides
    ):
        district_cells = (
            [c for c in CELLS_BY_STATE["0001"] if _assign_district(2006, c) == d]
            for d in districts
        )
        shp, shx = formats.encode_shp_and_shx(
            [get_rings(moved(outline(c), transform))[::-1] for c in district_cells]
        )
        attributes = [{"SEAT": "Peñón" if d else "", "COLOR": "3"} for d in districts]
        rows = [
            [attrs.get(f[0], str(d or "")) for f in fields]
            for attrs, d in zip(attributes, districts)
        ]
        dbf_data = formats.dbf(
            fields, rows, cpg or "latin-1", deleted=[1] if year == 1966 else []
        )
        files = dict(shp=shp, shx=shx, dbf=dbf_data, prj=prj, cpg=cpg)
        return (
            dict(statefp="0001", plan_year=year, layer_name=f"../house {year}")
            | files
            | overrides
        )

    text_fields = [("STR_1966_1", "C", 4), ("SEAT", "C", 12)]
    numeric_fields = [("District", "N", 9)]
    truncated_shp = formats.encode_shp_and_shx([[square(0, 0, 1)]])[0][:-10]
    file_sets = [
        make_file_set(1966, [27, 26, 26, None], text_fields),
        make_file_set(1966, [28], text_fields, cpg="UTF-8", shx=None),
        make_file_set(
            1968,
            [26, 27, 28],
            [("SEAT", "C", 9), *numeric_fields],
            WGS84_WKT,
            "UTF-8",
            to_degrees,
        ),
        make_file_set(1972, [27], [("COLOR", "N", 4)]),
        make_file_set(1972, [26], numeric_fields, prj=None),
        make_file_set(
            1974,
            [26],
            numeric_fields,
            prj=LCC_WKT.replace('"Meter",1.0', '"Foot",0.3048'),
        ),
        make_file_set(1974, [27], numeric_fields, dbf=None),
        make_file_set(1974, [28], numeric_fields, shp=truncated_shp),
        make_file_set(
            1976, [26, 27], numeric_fields, dbf=formats.dbf(numeric_fields, [["26"]])
        ),
        make_file_set(1976, [28], numeric_fields, shp=b""),
        make_file_set(1976, [], numeric_fields),
    ]
    return [row | {"file_id": file_id} for file_id, row in enumerate(file_sets, 1)]


def _make_tracts(vintage):
    def to_shifted_degrees(point):
        return tuple(
            round(value, 6) for value in to_degrees((point[0] + 1.5, point[1] - 1.0))
        )

    rows = []
    for state, cells in [*CELLS_BY_STATE.items(), (STATE_WITHOUT_GEOMETRY, [(20, 0)])]:
        for u, v in (cell for cell in cells if cell[0] % 2 == 0):
            cells_by_tract = {f"{u:02}{v}000": [(u, v), (u + 1, v)]}
            if vintage == 2012 and u == 2:
                revisions = [
                    {"020001": [(2, 0)], "020002": [(3, 0)]},
                    {"029900": [(2, 1), (3, 1)]},
                ]
                cells_by_tract = [*revisions, {"022000": [(2, 2)]}, cells_by_tract][
                    min(v, 3)
                ]
            for code, tract_cells in cells_by_tract.items():
                lon, lat = to_shifted_degrees(
                    position(
                        tract_cells[-1][0] + 0.45 - v % 2 * (len(tract_cells) - 1),
                        v + 0.3,
                    )
                )
                has_null_geom = state == STATE_WITHOUT_GEOMETRY or (vintage, u, v) == (
                    2010,
                    4,
                    5,
                )
                shape = rotate_rings(
                    moved(outline(tract_cells), to_shifted_degrees), vintage % 5
                )
                keys = dict(statefp=state, countyfp=county_of((u, v)), tractce=code)
                rows.append(
                    dict(
                        keys,
                        geoid="".join(keys.values()),
                        aland=8_000_000 if v else None,
                    )
                    | dict(
                        namelsad=f"Census Tract {code}",
                        geom=None if has_null_geom else shape,
                    )
                    | dict(intptlat=f"{lat:+011.7f}", intptlon=f"{lon:+012.7f}")
                )
    return rows


def _make_census_rows(geoids, rng):
    def make_row(geoid, band_counts):
        males = band_counts[:23]
        females = band_counts[23:]
        values = [sum(band_counts), sum(males), *males, sum(females), *females]
        identifiers = dict(
            geoid2=geoid,
            geoid=f"1400000US{geoid}",
            geodisplaylabel=f'"T" {geoid}, Añil',
        )
        return identifiers | {f"d{n:03}": value for n, value in enumerate(values, 1)}

    total, hispanic = [], []
    for index, geoid in enumerate([*geoids, "0001099000000"]):
        peak_band, hispanic_share = (1, 7, 13, 20)[index % 4], rng.random()
        band_counts = [
            rng.randint(40, 60) * (9 if abs(n % 23 - peak_band) < 2 else 1)
            for n in range(46)
        ]
        band_counts = [0] * 46 if index == 3 else band_counts
        total.append(make_row(geoid, band_counts))
        hispanic.append(
            make_row(
                geoid,
                [int(n * (1.2 if index == 8 else hispanic_share)) for n in band_counts],
            )
        )
    total[1]["d010"] = total[14]["d001"] = hispanic[2]["d040"] = hispanic[9]["d004"] = (
        None
    )
    total[4]["d002"] += 1
    hispanic[5]["d026"] += 1
    del hispanic[7], total[6]
    return total + total[:2], hispanic + hispanic[:1] * 2


def _make_returns(rng):
    rows = []
    for year, (state, cells) in product(
        (2008, 2010, 2012, 2014), CELLS_BY_STATE.items()
    ):
        election_night = datetime(year, 11, 5, 1, tzinfo=UTC)
        for cell in (cell for cell in cells if (year, cell) != (2010, (1, 0))):
            base_dem_share = random.Random(repr(cell)).uniform(0.25, 0.75)
            district = _assign_district(2006 if year < 2012 else 2012, cell)
            offices = [
                "President" if year % 4 == 0 else "Governor",
                f"U.S. Rep {district}",
            ]
            offices += {(0, 1): ["U.S. Rep 26"], (1, 2): EDGE_CASE_OFFICES}.get(
                cell, []
            )
            reported_at = election_night + timedelta(
                minutes=rng.randint(0, 12) * 7.5, microseconds=cell[0]
            )
            for office in offices:
                dem_share = base_dem_share + rng.uniform(-0.03, 0.03)
                votes = {
                    "D": int(800 * dem_share),
                    "R": int(800 * (1 - dem_share)),
                    "L": 20,
                    None: 3,
                }
                votes = EDGE_CASE_VOTES.get(cell, votes)
                vtd_keys = dict(
                    cntyvtd=get_vtd_key(cell), statefp=state, countyfp=county_of(cell)
                )
                rows += [
                    dict(
                        vtd_keys,
                        election_year=year,
                        office=office,
                        party=party,
                        votes=n,
                    )
                    | dict(candidate=f'Núñez, "{party}" Jr.', reported_at=reported_at)
                    for party, n in votes.items()
                    if (office, party) != ("U.S. Rep 102", "R")
                ]
    overrides = [
        {},
        {},
        {"votes": None},
        {"cntyvtd": None},
        {"cntyvtd": ""},
        {"cntyvtd": "0099"},
    ]
    overrides += [
        {"party": "d"},
        {"party": "R "},
        {"party": ""},
        {"candidate": "Other"},
    ]
    edge_cases = [
        row | override for override in overrides for row in rng.sample(rows, 12)
    ]
    for row in rng.sample(rows, 40):
        edge_cases.append(
            row
            | dict(reported_at=row["reported_at"] + timedelta(days=rng.randint(1, 5)))
        )
    edge_cases.append(
        rows[4]
        | dict(statefp=STATE_WITHOUT_GEOMETRY, cntyvtd="10000", office="U.S. Rep 27")
    )
    return rng.sample(
        rows + edge_cases + rows[:1] * 30, len(rows) + len(edge_cases) + 30
    )


def _make_amendments(returns, rng):
    target_rows = rng.sample([row for row in returns if row["cntyvtd"]], 25)
    target_rows += [
        target_rows[0] | {"candidate": "Unlisted"},
        target_rows[1] | {"cntyvtd": ""},
    ]
    rows = [
        rng.choice(target_rows)
        | dict(amendment_id=amendment_id, kind=rng.choice(["set", "set", "void"]))
        | dict(votes=rng.choice([None, 0, 41, 500]))
        | dict(issued_at=datetime(2015, 1, rng.randint(1, 3), tzinfo=UTC))
        for amendment_id in range(120)
    ]
    return rng.sample(rows + rows[:20], 140)


def _make_survey_lines(geoids, rng):
    rows, ids = [], count(1)
    for year in (2010, 2012):
        lines = [
            "\ufeffGEO.id,GEO.id2,GEO.display-label,a,b,c,d,e,f\r",
            "Id,Id2,Place,a,b,c,d,e,f",
        ]
        for index, geoid in enumerate(geoids[1:] + geoids[2:6]):
            values = [
                str(rng.randint(*bounds))
                for bounds in [(3000, 4000), (0, 900)] + [(0, 999)] * 4
            ]
            special_values = [
                "*****",
                "$*****",
                "**",
                "(X)",
                "N",
                "-",
                "",
                " 5",
                "-3",
                "0",
            ]
            if index < len(special_values):
                values[(1, 5, 4, 0)[index % 4] if index < 9 else 0] = special_values[
                    index
                ]
            label = f'"Tract {index}, ""Añil"" County"'
            lines.append(
                ",".join([f"US{geoid}", geoid, label, *values]) + "\r" * (index % 2)
            )
        lines += ["", "\r", 'US1,1,"a, b",1,2,3', "US1,1,a,1,2,3,4,5,6,7"]
        file_metadata = dict(file_name=f"survey_{year}.csv", survey_year=year)
        rows += [
            dict(file_metadata, line_id=next(ids), line_text=line) for line in lines
        ]
    return rows


def _make_estimate_lines(rng):
    rows, ids = [], count(1)
    for county, year in [
        ("0001001", 90),
        ("0001001", 93),
        ("0001003", 99),
        ("0009001", 91),
    ]:
        group_codes = product(range(19), range(1, 9), (1, 2))
        lines = [
            f"{year}{county} {a:2} {r} {e}{rng.randint(0, 999):7}"
            for a, r, e in group_codes
        ]
        if year == 93:
            lines[:4] = [lines[0][:16] + "     NA", lines[1][:12], "", lines[3] + "\r"]
            lines += [
                lines[9][:16] + "      1",
                lines[9] + "0",
                lines[9][:16] + "    -12",
            ]
            invalid_codes = ("19 1 1", " 1 9 1", " 1 1 3", "1  1 1")
            lines += [f"{year}{county} {codes}      5" for codes in invalid_codes]
        rows += [
            dict(file_name=f"{county}/{year}", line_id=next(ids), line_text=line)
            for line in lines
        ]
    return rows
