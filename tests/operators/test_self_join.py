"""Test that a spatial self-join matches a join of two identical layers but shuffles fewer shapes."""

from itertools import product

import pytest
from pyspark.sql import GroupedData

from districtlens import limits
from districtlens.functions.crs import LCC, with_crs
from districtlens.functions.geometry import SHAPE_TYPE
from districtlens.operators.spatial_join import spatial_join
from districtlens.plans import plan_audit
from tests.support.tables import InputTables, as_tuples, assert_rows_equal
from tests.support.world import square


@pytest.mark.parametrize(
    ("on", "join_points"), [(["plan"], 1000), (["plan"], 20), ([], 40)]
)
def test_self_join_matches_join_of_identical_layers(
    spark, monkeypatch, on, join_points
):
    rings = [square(7 * x, 7 * y, 8) for x, y in product(range(-2, 2), repeat=2)]
    rings += [
        square(-300, -300, 600),
        square(-40, -40, 80),
        square(0, 0, 0),
        square(900, 0, 1),
    ]
    rows = [(1, fid, [[ring]]) for fid, ring in enumerate(rings)]
    rows += [rows[0], (1, 50, None), (1, None, [[rings[1]]]), (None, 51, [[rings[0]]])]
    rows += [(2, 1, [[square(-1, -1, 2)]]), (2, 2, [[square(0, 0, 500)]]), (3, 1, None)]
    layer = with_crs(
        spark.createDataFrame(rows, f"plan int, fid long, geom {SHAPE_TYPE}"), LCC
    )
    renames = {name: f"other_{name}" for name in ("plan", "fid") if name not in on}

    def join_as_json(right):
        joined = spatial_join(layer, right, on, areas=True, keep_shape=True)
        return joined.selectExpr("to_json(struct(*))")

    expected = as_tuples(join_as_json(layer.withColumnsRenamed(renames)))
    monkeypatch.setattr(limits, "JOIN_POINTS", join_points)
    assert_rows_equal(join_as_json(renames), expected)


def test_small_plan_shuffles_each_district_once(spark, monkeypatch):
    shapes = [
        [[square(8 * x - 4, 8 * y - 4, 9)]] for x, y in product(range(3), repeat=2)
    ]
    rows = [("draft", "0001", 1, fid, fid, shape) for fid, shape in enumerate(shapes)]
    columns = "source string, statefp string, plan_no int, fid long, district int"
    plans = with_crs(spark.createDataFrame(rows, f"{columns}, geom {SHAPE_TYPE}"), LCC)
    group_sizes = []
    original_apply = GroupedData.applyInArrow

    def record_sizes_and_apply(grouped, *args):
        group_sizes.extend(group["count"] for group in grouped.count().collect())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_sizes_and_apply)
    assert plan_audit._find_overlaps(plans).count() == 40
    assert group_sizes == [len(shapes)]


def test_audit_handles_duplicate_features_and_nulls(spark, tmp_path):
    first = [[square(0, 0, 60)]]
    second = [[square(20, 20, 60)]]
    features = [(1, 1, first), (1, 1, first), (1, 2, second), (1, 3, None)]
    features += [(None, 4, first), (None, 5, second), (2, None, first), (2, 6, second)]
    drafts = [
        dict(draft_no=draft_no, fid=fid, district=1, geom=shape)
        for draft_no, fid, shape in features
    ]
    counties = [dict(fid=9, geom=[[square(0, 0, 100)]])] * 2 + [dict(fid=8, geom=None)]
    tables = {"county_shapes": counties, "draft_plans": drafts}
    tables = {
        name: [row | {"statefp": "0001"} for row in rows]
        for name, rows in tables.items()
    }
    faults = plan_audit.plan_coverage_audit(
        spark, InputTables.write(tmp_path, tables).path
    )
    expected = [
        (1, "gap", 9, 4400.0),
        (1, "overlap", 1, 1600.0),
        (None, "gap", 9, 10000.0),
    ]
    assert_rows_equal(faults.select("plan_no", "fault", "fid", "area_m2"), 2 * expected)
