"""Tests for block assignment lists: the shuffle key and handling of null and duplicate rows."""

import re
from districtlens.execution import materialize
from districtlens.plans import blocks
from tests.support.tables import InputTables, assert_rows_equal
from tests.support.world import square


def test_blocks_are_shuffled_before_exploding_by_plan(
    spark, tmp_path, monkeypatch, capsys
):
    covering_geom = [[square(-(10**7), -(10**7), 2 * 10**7)]]
    disjoint_geom = [[square(10**8, 0, 1)]]
    features = [
        (2002, 7, covering_geom),
        (2002, 3, covering_geom),
        (2002, None, covering_geom),
    ]
    features += [(2012, 1, disjoint_geom), (2012, 2, None), (None, 5, covering_geom)]
    plan_rows = [
        dict(statefp="0001", plan_year=y, district=d, geom=shape)
        for y, d, shape in features
    ]
    block_values = [
        (1, "0001", "+31"),
        (1, "0001", "+31"),
        (2, "0001", None),
        (None, "0001", "+31"),
    ]
    block_values += [(3, None, "+31"), (4, "0002", "+31")]
    block_rows = [
        dict(block_id=n, statefp=s, intptlat=lat, intptlon="-100")
        for n, s, lat in block_values
    ]
    tables = InputTables.write(
        tmp_path, {"district_plans": plan_rows, "census_blocks": block_rows}
    )

    monkeypatch.setattr(
        blocks, "materialize", lambda df: df.explain() or materialize(df)
    )
    district_by_year = {2002: 3, 2012: None, None: 5}
    expected = [
        (n, year, "0001", district)
        for n in (1, None)
        for year, district in district_by_year.items()
    ]
    expected += [(2, year, "0001", None) for year in district_by_year]
    assert_rows_equal(blocks.block_assignment(spark, tables.path), expected)

    (exchange,) = re.findall(
        r"Exchange hashpartitioning\(block_id.*", capsys.readouterr().out
    )
    assert "plan_year" not in exchange
