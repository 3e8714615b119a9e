"""Tests for k-means tree nearest neighbour search, using brute-force k-NN as the reference."""

from math import inf, nan

import numpy as np
import pytest

from districtlens.llm import neighbours
from districtlens.llm.kmeans_tree import build_tree
from tests.llm.corpus import with_conflicting_columns
from tests.support.tables import assert_rows_equal, group_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return with_conflicting_columns(df).selectExpr("*", "0 AS leaf", "0 AS query_id")


def brute_force_knn(points, query_id, k=10):
    distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1)).tolist()
    nearest = sorted(
        (distance, n) for n, distance in enumerate(distances) if n != query_id
    )[:k]
    return [
        (query_id, rank, n, distance) for rank, (distance, n) in enumerate(nearest, 1)
    ]


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    return centres[rng.integers(40, size=4000)] + rng.normal(0, 0.5, (4000, 16))


def test_recall_generalises_beyond_calibration_queries(spark, clustered):
    vectors = make_vectors_df(spark, enumerate(clustered.tolist()))
    index = neighbours.build_index(vectors, sample_values=16 * 1500, leaf_size=10)
    result = neighbours.search(
        index, vectors.filter("vec_id % 20 = 0"), calibration_queries=60
    )

    assert index.rows.count() == len(clustered)
    assert result.recall >= 0.95 and result.leaf_visits < index.tree.n_leaves / 10
    rows_by_query = group_rows(result.neighbours.collect(), "query_id")
    hits = 0
    for (query_id,), rows in rows_by_query.items():
        assert sorted(row["rank"] for row in rows) == list(range(1, 11))
        expected_ids = {
            vec_id for _, _, vec_id, _ in brute_force_knn(clustered, query_id)
        }
        hits += len(expected_ids & {row.vec_id for row in rows})
    assert len(rows_by_query) == 200 and hits >= 0.92 * 2000


def test_full_recall_gives_exact_ranks_with_duplicates_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 3 * 8)
    points = np.random.default_rng(2).integers(1, 5, size=(300, 3)) + 1e6
    points[::3] = points[0]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = neighbours.build_index(vectors, leaf_size=8)
    result = neighbours.search(
        index, vectors.filter("vec_id % 10 = 0"), target_recall=1
    )
    expected = [
        row
        for query_id in range(0, 300, 10)
        for row in brute_force_knn(points, query_id)
    ]
    assert_rows_equal(result.neighbours, expected)


def test_invalid_vectors_are_ignored(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
        [1.0] * 3,
    ]
    valid = [(10, [1.0, 0.0]), (11, [4.0, 4.0]), (11, [4.0, 4.0]), (12, [1.0, 0.0])]
    vectors = make_vectors_df(spark, [*enumerate(invalid), (None, [1.0, 1.0]), *valid])
    actual = neighbours.search(neighbours.build_index(vectors), vectors).neighbours
    expected = [(10, 1, 12, 0.0), (10, 2, 11, 5.0), (11, 1, 10, 5.0), (11, 2, 12, 5.0)]
    assert_rows_equal(actual, [*expected, (12, 1, 10, 0.0), (12, 2, 11, 5.0)])


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert neighbours.search(
            neighbours.build_index(vectors), queries
        ).neighbours.isEmpty()


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves(clustered):
    tree = build_tree(clustered[:1000], branching=4, leaf_size=20)
    for point, leaf in zip(clustered[-20:], tree.leaves_of(clustered[-20:])):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.n_leaves)
        )
