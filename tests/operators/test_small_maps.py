"""Test that processing small maps one at a time gives the same results as the large-map path."""

import random
import re
from itertools import product

import pytest

from districtlens import limits
from districtlens.functions.crs import LCC, with_crs
from districtlens.functions.geometry import SHAPE_TYPE
from districtlens.operators.topology import arc_uses, build_topology, distinct_arcs
from tests.support.tables import as_tuples, assert_rows_equal
from tests.support.world import square


@pytest.fixture
def maps(spark):
    """Return overlapping grids of 1 to 16 cells, each with a duplicate, a filled hole, a spike and a null."""
    spiked = [
        (0.0, 0.0),
        (-1.0, 0.0),
        (-2.0, 0.0),
        (-1.0, 0.0),
        (-1.0, -1.0),
        (0.0, 0.0),
    ]
    hole = square(11, 11, 1)
    edge_cases = [
        [[square(0, 0, 1)]],
        [[square(10, 10, 3), hole[::-1]]],
        [[hole]],
        [[spiked]],
        None,
    ]
    rows = []
    for side in range(1, 5):
        cells = [[[square(x, y, 1)]] for x, y in product(range(side), repeat=2)]
        rows += [(side, fid, shape) for fid, shape in enumerate(cells + edge_cases)]
    return with_crs(
        spark.createDataFrame(rows, f"side int, fid long, geom {SHAPE_TYPE}"), LCC
    )


def test_splits_small_maps_into_arcs_with_one_shuffle(maps, capsys):
    arc_uses(maps, ["side"]).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("map_points", [0, 60])
def test_arcs_are_independent_of_map_size_threshold(maps, monkeypatch, map_points):
    def get_arc_uses_as_json():
        return arc_uses(maps, ["side"]).selectExpr("to_json(struct(*))")

    expected = as_tuples(get_arc_uses_as_json())
    monkeypatch.setattr(limits, "MAP_POINTS", map_points)
    assert_rows_equal(get_arc_uses_as_json(), expected)


def get_shuffled_columns(plan):
    """Return the input column names of every shuffle in a formatted query plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", "".join(inputs)))


def test_distinct_arcs_of_small_maps_need_no_shuffle(maps, capsys):
    layer = maps.selectExpr("*", "explode(sequence(1, 10)) AS edition")
    build_topology(layer, ["side", "edition"]).arcs.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("map_points", [60, 1000])
def test_per_map_arc_counts_match_grouped_counts(maps, monkeypatch, map_points):
    # Random rings that may self-intersect, backtrack, be a single point or be empty.
    rng = random.Random(1)
    lattice = list(product((0.0, 1.0, 2.0), repeat=2))
    lines = [rng.choices(lattice, k=rng.randrange(7)) for _ in range(600)]
    rows = [(5 + n // 3, n, [[line + line[:1]]]) for n, line in enumerate(lines)]
    rows += [*rows[::5], (None, 1, [[square(0, 0, 1)]]), (1, None, [[square(0, 0, 1)]])]
    layer = with_crs(
        maps.union(maps.sparkSession.createDataFrame(rows, maps.schema)), LCC
    )
    monkeypatch.setattr(limits, "MAP_POINTS", map_points)

    uses = arc_uses(layer, ["side"])
    topology = build_topology(layer, ["side"])
    summary_exprs = ("hex(arc_id)", "side", "n_uses")
    expected = as_tuples(distinct_arcs(uses, ["side"]).selectExpr(*summary_exprs))
    assert_rows_equal(topology.arcs.selectExpr(*summary_exprs), expected)
    assert topology.arcs.join(uses, ["arc_id", "side", "points"], "left_anti").isEmpty()
    assert topology.refs.columns == uses.drop("points").columns
