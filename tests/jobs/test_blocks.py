"""Check block assignments, block votes, survey estimates and the plan audit against brute force."""

import csv
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest

from districtlens.operators.apportion import apportion
from districtlens.plans import blocks, plan_audit
from districtlens.sources.stored import JobOutput
from tests.support import brute_force as bf
from tests.support import expected as want
from tests.support.formats import read_files_recursively
from tests.support.tables import InputTables, assert_rows_equal, group_rows
from tests.support.world import square


@cache
def holders(tables, layer):
    """Map each block_id to the features in its state that contain its internal point."""
    regions = bf.with_regions(tables.rows(layer))
    features_by_block = defaultdict(list)
    for block in tables.rows("census_blocks"):
        if block.intptlat and block.intptlon:
            point = want.internal_point(block)
            candidates = (
                (f, region) for f, region in regions if f.statefp == block.statefp
            )
            features_by_block[block.block_id] = [
                feature for feature, region in candidates if region.holds(point)
            ]
    return features_by_block


def test_block_assignment(spark, tables, out):
    features_by_block = holders(tables, "district_plans")
    expected = []
    for block in tables.rows("census_blocks"):
        for state, year in (
            plan for plan in want.plans(tables) if plan[0] == block.statefp
        ):
            districts = [
                f.district
                for f in features_by_block[block.block_id]
                if f.plan_year == year
            ]
            expected.append((block.block_id, year, state, min(districts, default=None)))
    assert_rows_equal(blocks.block_assignment(spark, tables.path, out), expected)

    unassigned = [row[:3] for row in expected if row[3] is None]
    assert unassigned
    assert_rows_equal(JobOutput(spark, out).table("unassigned").read(), unassigned)
    files = read_files_recursively(f"{out}/assignments")
    assert files.keys() == {
        f"{state}/blocks_{year}.csv" for _, year, state, _ in expected
    }
    assert sum(content.count(b"\n") - 1 for content in files.values()) == len(expected)


def allocate_largest_remainder(total, weights):
    weights = weights if any(weights.values()) else dict.fromkeys(weights, 1)
    quotas = {
        key: divmod(total * weight, sum(weights.values()))
        for key, weight in weights.items()
    }
    unallocated = total - sum(quotient for quotient, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda key: (-quotas[key][1], key))[:unallocated]
    return {
        key: quotient + (key in rounded_up) for key, (quotient, _) in quotas.items()
    }


def test_block_votes(spark, tables, out):
    adults = defaultdict(dict)
    votes = defaultdict(lambda: [0, 0, 0])
    for block in tables.rows("census_blocks"):
        features = sorted(
            holders(tables, "vtd_shapes")[block.block_id], key=lambda f: f.fid
        )
        if features and features[0].cntyvtd:
            adults[block.statefp, features[0].cntyvtd][block.block_id] = (
                block.adults or 0
            )
    for row in tables.rows("election_returns"):
        if row.office in ("President", "Governor"):
            party_index = {"D": 0, "R": 1}.get(row.party, 2)
            votes[row.election_year, row.statefp, row.cntyvtd][party_index] += (
                row.votes or 0
            )

    expected, unallocated = [], defaultdict(list)
    for (year, *vtd), totals in votes.items():
        block_adults = adults[*vtd]
        shares = [allocate_largest_remainder(total, block_adults) for total in totals]
        expected += [
            (block, year, *vtd, *(share[block] for share in shares))
            for block in block_adults
        ]
        if not block_adults:
            unallocated[vtd[0], year].append(totals)
    assert_rows_equal(blocks.block_votes(spark, tables.path, out), expected)
    expected_report = [
        (*election, *map(sum, zip(*totals))) for election, totals in unallocated.items()
    ]
    assert_rows_equal(JobOutput(spark, out).table("unplaced").read(), expected_report)


def test_apportion_is_exact_for_large_totals_and_groups(spark, either_size):
    total = 2**62 + 12345
    weights = {n: 10**14 + n % 7 for n in range(200)}
    members_df = spark.createDataFrame(list(weights.items()), "id int, size long")
    members_df = members_df.selectExpr("*", "'vtd' AS g", f"{total} AS votes")
    shares_df = apportion(
        members_df, ["g"], ["votes"], "size", "id", len(weights)
    ).select("id", "votes")
    assert_rows_equal(shares_df, allocate_largest_remainder(total, weights).items())


def test_district_survey_estimates(spark, tables, out):
    estimates, weights = {}, defaultdict(Counter)
    for line in sorted(tables.rows("survey_lines"), key=lambda line: line.line_id):
        cells = next(
            csv.reader([line.line_text.removeprefix("\ufeff").removesuffix("\r")]), []
        )
        if len(cells) == 9 and cells[0] not in ("GEO.id", "Id"):
            raw_values = [cells[n] for n in (3, 4, 7, 8)]
            raw_values[1::2] = [
                "0" if text in ("*****", "$*****") else text
                for text in raw_values[1::2]
            ]
            parsed_values = (
                list(map(int, raw_values))
                if all(map(str.isdigit, raw_values))
                else None
            )
            estimates.setdefault((line.survey_year, cells[1]), parsed_values)
    blocks_by_tract = group_rows(tables.rows("census_blocks"), "geoid2")
    for (tract,), tract_blocks in blocks_by_tract.items():
        population = sum(block.persons or 0 for block in tract_blocks)
        for block in tract_blocks:
            containing_features = holders(tables, "district_plans")[block.block_id]
            for features in group_rows(containing_features, "plan_year").values():
                f = min(features, key=lambda f: (f.district, f.fid))
                weight = (
                    (block.persons or 0) / population
                    if population
                    else 1 / len(tract_blocks)
                )
                weights[f.fid, f.statefp, f.plan_year, f.district][tract] += weight

    expected = []
    years = {year for year, _ in estimates}
    for (fid, *district), tract_weights in weights.items():
        for year in years:
            candidates = [
                (weight, estimates.get((year, tract)))
                for tract, weight in tract_weights.items()
            ]
            if terms := [
                [w * value for value in row] for w, row in candidates if w and row
            ]:
                sums = [
                    math.hypot(*t) if n % 2 else sum(t)
                    for n, t in enumerate(zip(*terms))
                ]
                expected.append((fid, year, *district, len(terms), *sums))
    assert_rows_equal(
        blocks.district_survey_estimates(spark, tables.path, out),
        expected,
        tolerance=1e-6,
    )

    all_keys = estimates.keys() | {
        (year, tract) for year in years for (tract,) in blocks_by_tract
    }
    excluded = [
        key
        for key in all_keys
        if not estimates.get(key) or key[1:] not in blocks_by_tract
    ]
    assert_rows_equal(
        JobOutput(spark, out).table("left_out").read().drop("reason"), excluded
    )


def test_plan_coverage_audit(spark, tables):
    expected, counties = [], bf.with_regions(tables.rows("county_shapes"))
    for source, (table, plan_column) in plan_audit.SOURCES.items():
        for plan, features in group_rows(
            tables.rows(table), "statefp", plan_column
        ).items():
            regions, faults = bf.with_regions(sorted(features, key=lambda f: f.fid)), []
            for county, county_region in (
                pair for pair in counties if pair[0].statefp == plan[0]
            ):
                gap_area = county_region.area_outside([region for _, region in regions])
                faults.append(("gap", county.fid, None, None, None, None, gap_area))
            for (a, region_a), (b, region_b) in combinations(regions, 2):
                overlap_area = region_a.common_area(region_b)
                faults.append(
                    (
                        "overlap",
                        a.fid,
                        b.fid,
                        a.district,
                        b.district,
                        None,
                        overlap_area,
                    )
                )
            faults = [fault for fault in faults if fault[-1] > 1]
            for f in (feature for feature, _ in regions if len(feature.geom) > 1):
                detached_area = sum(
                    sorted(bf.area([polygon]) for polygon in f.geom)[:-1]
                )
                faults.append(
                    (
                        "not_contiguous",
                        f.fid,
                        None,
                        f.district,
                        None,
                        len(f.geom),
                        detached_area,
                    )
                )
            expected += [(source, *plan, *fault) for fault in faults]
    assert {row[3] for row in expected} == {"gap", "overlap", "not_contiguous"}
    assert_rows_equal(
        plan_audit.plan_coverage_audit(spark, tables.path), expected, tolerance=0.01
    )


def test_gap_area_counts_overlapping_districts_once(spark, tmp_path):
    shapes = [
        square(0, 0, 60),
        square(20, 20, 60)[::-1],
        square(30, 30, 40),
        square(0, 0, 60),
    ]
    drafts = [
        dict(fid=n, district=n, draft_no=1, geom=[[ring]])
        for n, ring in enumerate(shapes)
    ]
    rows = {
        "county_shapes": [dict(fid=9, geom=[[square(0, 0, 100)]])],
        "draft_plans": drafts,
    }
    rows = {
        name: [row | {"statefp": "0001"} for row in table_rows]
        for name, table_rows in rows.items()
    }
    faults_df = plan_audit.plan_coverage_audit(
        spark, InputTables.write(tmp_path, rows).path
    )
    (gap,) = faults_df.filter("fault = 'gap'").collect()
    assert gap.area_m2 == pytest.approx(100**2 - 2 * 60**2 + 40**2)
