"""Test that operators that choose a strategy by input size give the same results on both paths."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from districtlens import limits
from districtlens.execution import (
    broadcast_if_small,
    checkpoint_iteration,
    check_broadcastable,
)
from districtlens.operators.apportion import apportion
from districtlens.operators.borders import feature_contacts
from districtlens.operators.coloring import greedy_colors
from districtlens.operators.graph import connected_components, hop_counts
from districtlens.operators.lookup import with_possible_match
from districtlens.operators.ranking import (
    number_rows,
    share_cutoffs,
    with_group_totals,
    with_preceding,
)
from districtlens.operators.spatial_join import spatial_join
from tests.support import brute_force as bf
from tests.support.tables import assert_rows_equal, make_layer
from tests.support.world import square


def test_broadcasts_only_dataframes_known_to_be_small(spark, tiny_limits, capsys):
    for n_rows, bound, expect_hint in [
        (2, None, True),
        (2, 50, True),
        (3, None, False),
        (3, 3, False),
    ]:
        broadcast_if_small(spark.range(n_rows), bound).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


@pytest.mark.parametrize("wide", ["repeat('x', {})", "struct(sequence(1, {}))"])
def test_wide_rows_can_exceed_broadcast_byte_limit(spark, monkeypatch, wide):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 1000)
    for size, fits in [(10, True), (600, False)]:
        assert (
            check_broadcastable(
                spark.range(2).selectExpr(f"{wide.format(size)} AS v"), 2
            )[1]
            == fits
        )


def test_checkpointed_state_has_accurate_size_statistics(spark, capsys):
    state, n_odd = checkpoint_iteration(
        spark.range(10**5).join(spark.range(10**5), "id"), "id % 2 = 1"
    )
    state.explain("cost")
    assert n_odd == 50_000 and "KiB" in capsys.readouterr().out


def test_running_totals_with_skewed_group(spark, either_size):
    rng, rows, expected = random.Random(1), [], []
    for group, size in [("hot", 300), ("a", 1), ("z", 70)]:
        values = [rng.randint(0, 999) for _ in range(size)]
        preceding = zip(accumulate(values, initial=0), [None, *accumulate(values, max)])
        rows += [(group, position, value) for position, value in enumerate(values)]
        expected += [(*row, *totals) for row, totals in zip(rows[-size:], preceding)]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, place int, v bigint"
    )
    result = with_preceding(
        df, ["g"], ["place"], {"total": col("v")}, {"peak": col("v")}
    )
    assert_rows_equal(result, expected)


def test_group_totals_treat_null_as_a_key(spark, either_size):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 5), (2, 7)], "g int, v int")
    expected = [(None, 1, 3), (None, 2, 3), (1, 5, 5), (2, 7, 7)]
    assert_rows_equal(with_group_totals(df, ["g"], total=F.sum("v")), expected)


def test_cutoffs_are_exact_with_ties_zeros_and_clustered_values(spark, either_size):
    rng, shares = random.Random(2), [0, 0.07, 0.5, 1]
    groups = {
        "wide": [rng.lognormvariate(0, 9) for _ in range(100)],
        "crowded": [5 + rng.random() * 10 ** -rng.choice([3, 9]) for _ in range(400)],
        "tied": [0.0] * 200 + [3.0] * 100,
        "empty": [],
    }
    rows = [
        (name, values[start::7])
        for name, values in groups.items()
        for start in range(7)
    ]
    expected = [
        (name, float(share), sorted(values)[-rank])
        for (name, values), share in product(groups.items(), shares)
        if (rank := math.ceil(Fraction(str(share)) * len(values)))
    ]
    df = spark.createDataFrame(rows, "g string, weights array<double>")
    assert_rows_equal(
        share_cutoffs(df, ["g"], "weights", shares, max_values=800),
        expected,
        tolerance=0,
    )


@pytest.fixture
def maze(spark):
    """Return a sparse grid graph with a many-node link and a high-degree node, and its neighbour sets."""
    rng, links = random.Random(3), [[0, *range(100, 170)]]
    for node in range(64):
        adjacent = [
            other
            for other in (node + 8, node + 1)
            if other < 64 and other % 8 >= node % 8
        ]
        links += [[node], *([node, other] for other in adjacent if rng.random() < 0.6)]
    links += [[63, leaf] for leaf in range(200, 280)]
    neighbours = defaultdict(set)
    for nodes in links:
        for node in nodes:
            neighbours[node] |= set(nodes) - {node}
    rows = [("map", node, link) for link, nodes in enumerate(links) for node in nodes]
    return spark.createDataFrame(rows, "g string, node int, link int"), neighbours


def test_connected_components(maze, either_size):
    graph, neighbours = maze
    components = bf.components(neighbours, neighbours)
    assert len(components) > 2
    expected = [
        ("map", node, min(component)) for component in components for node in component
    ]
    assert_rows_equal(connected_components(graph, ["g"]), expected)


def test_hop_counts(maze, either_size):
    graph, neighbours = maze
    hops = bf.bfs_distances(neighbours, [100, 60])
    assert max(hops.values()) > 5 and len(hops) < len(neighbours)
    result = hop_counts(graph.withColumn("is_source", expr("node IN (100, 60)")), ["g"])
    assert_rows_equal(result, [("map", node, hops.get(node)) for node in neighbours])


def test_coloring_is_independent_of_block_size(maze, monkeypatch):
    graph, neighbours = maze

    def compute_colors():
        nodes = graph.select("g", "node").distinct()
        colored = greedy_colors(nodes, graph, ["g"]).collect()
        assert all(row.n_neighbors == len(neighbours[row.node]) for row in colored)
        return {row.node: row.color for row in colored}

    single_block_colors = compute_colors()
    monkeypatch.setattr(limits, "TASK_ROWS", 40)
    assert compute_colors() == single_block_colors
    for node, color in single_block_colors.items():
        neighbour_colors = {single_block_colors[other] for other in neighbours[node]}
        assert color not in neighbour_colors and neighbour_colors >= set(
            range(1, color)
        )


def test_colors_large_clique_without_enumerating_pairs(spark):
    links = "explode(if(id < 50000, array(0), if(id = 50000, array(0, 1), array(1)))) AS link"
    graph = spark.range(50_003).selectExpr("'map' AS g", "id AS node", links)
    colored = greedy_colors(
        graph.select("g", "node").distinct(), graph, ["g"]
    ).toPandas()
    assert sorted(colored[colored.node <= 50_000].color) == list(range(1, 50_002))
    assert sorted(colored[colored.node >= 50_000].color) == [1, 2, 3]


def test_row_numbers_and_cutoffs_treat_null_as_a_key(spark, either_size):
    df = spark.range(200).selectExpr(
        "if(id % 2 = 0, 'a', NULL) AS g", "id", "array(id + 1D) AS v"
    )
    numbered = number_rows(df, ["g"], ["id"], "n").select("id", "n")
    assert_rows_equal(numbered, [(n, n // 2) for n in range(200)])
    assert_rows_equal(
        share_cutoffs(df, ["g"], "v", [0.1], 200),
        [("a", 0.1, 181.0), (None, 0.1, 182.0)],
    )


def test_feature_contacts_with_many_duplicate_shapes(spark):
    shapes = [[[square(0, 0, 1)]]] * 250 + [[[square(1, 0, 1)]], [[square(-1, -1, 1)]]]
    shared_lengths = {250: 1.0, 251: 0.0}
    expected = [
        (a, b, shared_lengths.get(b, 4.0))
        for a in range(250)
        for b in range(a + 1, 252)
    ]
    assert_rows_equal(feature_contacts(make_layer(spark, shapes)), expected)


def test_spatial_join_with_mixed_sizes_and_duplicate_shapes(spark, either_size):
    rng = random.Random(4)

    def make_random_squares(count):
        origins = ((rng.randint(-70, 70), rng.randint(-70, 70)) for _ in range(count))
        return [
            [[square(x, y, rng.choice([1, 2, 8, 16, 64, 500]))]] for x, y in origins
        ]

    left = [
        None,
        [[((64.0, 64.0),) * 2]],
        *make_random_squares(60),
        *[[[square(60, 60, 4)]]] * 100,
    ]
    right = [None, *make_random_squares(40), *[[[square(64, 64, 4)]]] * 90]
    regions = (
        [(n, s, bf.Region(s)) for n, s in enumerate(side) if s]
        for side in (left, right)
    )
    expected = [
        (i, j, a.common_area(b), bf.area(left_shape), bf.area(right_shape))
        for (i, left_shape, a), (j, right_shape, b) in product(*regions)
        if a.meets(b)
    ]
    layers = make_layer(spark, left), make_layer(spark, right, id_column="other")
    assert_rows_equal(spatial_join(*layers, areas=True), expected)


def test_possible_match_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "BROADCAST_ROWS", 100)
    df = spark.range(100_000)
    key_hash = xxhash64("id")
    flagged = with_possible_match(
        df, "maybe", key_hash, df.where("id < 2000").select(key_hash)
    )
    assert flagged.columns == ["id", "maybe"] and flagged.count() == 100_000
    assert flagged.where("maybe AND id < 2000").count() == 2000
    assert flagged.where("maybe AND id >= 2000").count() < 500


def test_apportion_limits_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(limits, "TASK_ROWS", 400)
    members = spark.range(4000).selectExpr(
        "id", "id div 4 AS g", "1 AS size", "6L AS votes"
    )
    shares = apportion(members, ["g"], ["votes"], "size", "id", 4)
    rows = shares.select("id", "votes", spark_partition_id().alias("task")).toPandas()
    assert rows.task.value_counts().max() <= 400
    assert list(rows.sort_values("id").votes) == [2, 2, 1, 1] * 1000
