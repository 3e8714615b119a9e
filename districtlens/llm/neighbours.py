"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is built on a bounded sample, and every vector is assigned to a leaf. Queries visit leaves
in best-bin-first order. The number of visits is calibrated by answering a sample of the queries by
brute force and increasing the visits until that sample reaches the target recall.

Leaves are packed into blocks of bounded size, and a large leaf spans several blocks. Each query is
shuffled once to each block it visits, and hot blocks are salted across several tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    inline,
    lag,
    row_number,
)

from districtlens.execution import (
    broadcast_if_small,
    materialize_with_count,
    materialize,
    repartition_for_compute,
)
from districtlens.kernels.arrays import counts_to_offsets, expand_ranges
from districtlens.llm.frames import bounded_sample
from districtlens.llm.kmeans_tree import KMeansTree, build_tree
from districtlens.llm.shortlists import Shortlists, as_matrix

# Maximum vector components per task, applied separately to candidates and queries.
BLOCK_VALUES = 2_000_000

_RESULT_SCHEMA = "query_id long, vec_id long, leaf int, score double"


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and the indexed vectors, as rows of (vec_id, embedding, leaf)."""

    tree: KMeansTree
    rows: DataFrame
    dimension: int


@dataclass(frozen=True)
class SearchResult:
    """The neighbours found, the leaf visits per query, and the recall measured at that setting."""

    neighbours: DataFrame
    leaf_visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    sample_values: int = 2_000_000,
    branching: int = 16,
    leaf_size: int = 32,
) -> TreeIndex:
    """Index `vectors` (vec_id, embedding), fitting the tree on up to `sample_values` components.

    Rows are dropped if the id or vector is null, or if the vector is all zeros, has a null or
    non-finite component, or does not have the most common dimension.
    """
    vectors = _filter_valid_vectors(vectors)
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimension, n_rows = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = vectors.filter(F.size("embedding") == dimension)
    sample = bounded_sample(
        vectors, ["vec_id"], max(1, sample_values // dimension), n_rows
    )
    tree = build_tree(
        as_matrix(sample.toArrow()["embedding"], dimension), branching, leaf_size
    )

    @arrow_udf("int")
    def assign_leaf(embedding: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(as_matrix(embedding, dimension)))

    return TreeIndex(
        tree, vectors.withColumn("leaf", assign_leaf("embedding")), dimension
    )


def search(
    index: TreeIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    calibration_queries: int = 300,
) -> SearchResult:
    """Find neighbours (query_id, rank, vec_id, score) for `queries` (vec_id, embedding).

    Returns the `k` nearest candidates found per query, or all of them if there are fewer, excluding
    the query's own id. The score is the exact distance, and ties are broken by the smaller id.
    Queries that fail the index's validation return no rows. Duplicate rows count once, and if
    several queries share an id, the smallest vector is used.
    """
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    queries = queries.groupBy(col("vec_id").alias("query_id"))
    queries, n_queries = materialize_with_count(
        queries.agg(F.min("embedding").alias("query"))
    )
    candidates = materialize(_cap_duplicate_vectors(index.rows, k))
    leaf_sizes = np.zeros(index.tree.n_leaves, np.int64)
    for leaf, size in candidates.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size

    sample_queries = bounded_sample(
        queries, ["query_id"], calibration_queries, n_queries
    ).toArrow()
    n_visits, recall = _tune_leaf_visits(
        _required_leaf_visits(index, candidates, sample_queries, k), target_recall
    )
    matches = _search_leaves(index, candidates, leaf_sizes, queries, n_visits, k)
    neighbours = _top_k_per_query(matches, k).select(
        "query_id", "rank", "vec_id", "score"
    )
    return SearchResult(neighbours, n_visits, recall)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above infinity, so checking the min and max catches every non-finite component.
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(
        """vec_id IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)
        AND array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')
        AND (array_min(embedding) != 0 OR array_max(embedding) != 0)"""
    )


def _cap_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest distinct ids per vector. Equal vectors tie, so no others can rank."""
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    capped = rows.withColumn("copy", dense_rank().over(by_id)).filter(
        col("copy") <= k + 1
    )
    is_duplicate = lag("vec_id").over(by_id).eqNullSafe(col("vec_id"))
    return capped.withColumn("copy", is_duplicate).filter("NOT copy").drop("copy")


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return matches.withColumn("rank", row_number().over(by_distance)).filter(
        col("rank") <= k
    )


def _required_leaf_visits(
    index: TreeIndex, candidates: DataFrame, sample_queries: pa.Table, k: int
) -> list[np.ndarray]:
    """Return, per sample query, the number of leaf visits needed to reach each true neighbour."""
    dimension = index.dimension
    query_ids = sample_queries["query_id"].to_numpy()
    query_vectors = as_matrix(sample_queries["query"], dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shortlists = Shortlists(query_ids, query_vectors, k)
        for batch in batches:
            shortlists.offer(
                np.arange(len(query_ids)), *_to_numpy_columns(batch, dimension)
            )
        yield from shortlists.table().to_batches()

    ground_truth = _top_k_per_query(
        candidates.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
    )
    vector_by_id = dict(zip(query_ids.tolist(), query_vectors))
    required_visits = []
    for query_id, leaves in sorted(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    ):
        visit_order = np.fromiter(index.tree.best_bins(vector_by_id[query_id]), int)
        required_visits.append(np.argsort(visit_order)[leaves] + 1)
    return required_visits


def _tune_leaf_visits(
    required_visits: list[np.ndarray], target_recall: float
) -> tuple[int, float]:
    """Return (visits, recall) once sample recall is 1 or two standard errors above the target."""
    n_visits = 1
    while required_visits:
        recalls = np.array(
            [np.mean(required <= n_visits) for required in required_visits]
        )
        if (
            recalls.min() == 1
            or recalls.mean() - 2 * recalls.std() / sqrt(len(required_visits))
            >= target_recall
        ):
            return n_visits, float(recalls.mean())
        n_visits = ceil(n_visits * 1.1)
    return n_visits, 1.0


def _search_leaves(
    index: TreeIndex,
    candidates: DataFrame,
    leaf_sizes: np.ndarray,
    queries: DataFrame,
    n_visits: int,
    k: int,
) -> DataFrame:
    """Return each query's nearest candidates per block, searching only the leaves it visits."""
    spark = candidates.sparkSession
    tree = index.tree
    dimension = index.dimension
    max_task_rows = max(1, BLOCK_VALUES // dimension)
    target_block_rows = int(leaf_sizes.sum()) // (
        4 * spark.sparkContext.defaultParallelism
    )
    layout = _BlockLayout(leaf_sizes, min(max_task_rows, max(target_block_rows, 64)))

    leaf_ranges = pa.table(
        {"leaf": np.arange(len(leaf_sizes)), "first": layout.firsts, "size": leaf_sizes}
    )
    block_id = expr(
        f"(first + pmod(xxhash64(vec_id), size)) div {layout.block_rows} AS block"
    )
    block_candidates = candidates.join(
        broadcast(spark.createDataFrame(leaf_ranges)), "leaf"
    )
    block_candidates = block_candidates.select(block_id, "vec_id", "leaf", "embedding")

    @arrow_udf("array<struct<block: long, leaves: array<int>>>")
    def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        route_type = pa.list_(
            pa.struct([("block", pa.int64()), ("leaves", pa.list_(pa.int32()))])
        )
        for batch in batches:
            for points in np.array_split(
                as_matrix(batch, dimension), len(batch) // 64 + 1
            ):
                routes = (
                    layout.stops(tree.best_bins(point), n_visits, k) for point in points
                )
                yield pa.array(list(routes), route_type)

    routed_queries = materialize(
        repartition_for_compute(queries, "query_id").select(
            "*", inline(route_queries("query"))
        )
    )
    salt_counts = routed_queries.groupBy("block").agg(
        F.ceil(count("*") / max_task_rows).alias("n_shares")
    )
    salt_counts = broadcast_if_small(salt_counts)
    query_salt = expr("pmod(xxhash64(query_id), n_shares)")
    all_salts = expr("explode(sequence(0, n_shares - 1))")
    salted_queries, salted_candidates = (
        df.join(salt_counts, "block").withColumn("share", salt).drop("n_shares")
        for df, salt in ((routed_queries, query_salt), (block_candidates, all_salts))
    )
    cogrouped = salted_queries.groupBy("block", "share").cogroup(
        salted_candidates.groupBy("block", "share")
    )
    return cogrouped.applyInArrow(
        lambda block_queries, rows: _search_block(block_queries, rows, dimension, k),
        _RESULT_SCHEMA,
    )


class _BlockLayout:
    """A contiguous layout of leaves with the given sizes, split into blocks of `block_rows` rows."""

    def __init__(self, sizes: np.ndarray, block_rows: int):
        self.sizes = sizes
        self.firsts = counts_to_offsets(sizes)[:-1]
        self.block_rows = block_rows

    def stops(
        self, ranked_leaves: Iterator[int], min_visits: int, k: int
    ) -> list[tuple[int, np.ndarray]]:
        """Take at least `min_visits` leaves, until they hold over `k` rows, and group them by block."""
        visited, n_rows = [], 0
        for leaf in ranked_leaves:
            visited.append(leaf)
            n_rows += self.sizes[leaf]
            if len(visited) >= min_visits and n_rows > k:
                break
        visited = np.sort(visited).astype(np.int32)
        visited = visited[self.sizes[visited] > 0]
        first_block = self.firsts[visited] // self.block_rows
        last_block = (self.firsts[visited] + self.sizes[visited] - 1) // self.block_rows
        leaf_indices, block_ids = expand_ranges(
            first_block, last_block - first_block + 1
        )
        unique_blocks, offsets = np.unique(block_ids, return_index=True)
        return list(zip(unique_blocks, np.split(visited[leaf_indices], offsets[1:])))


def _search_block(
    queries: pa.Table, block: pa.Table, dimension: int, k: int
) -> pa.Table:
    query_vectors = as_matrix(queries["query"], dimension)
    shortlists = Shortlists(queries["query_id"].to_numpy(), query_vectors, k)
    ids, leaves, points = _to_numpy_columns(block.sort_by("leaf"), dimension)
    leaves_per_query = queries["leaves"].combine_chunks()
    query_leaves, query_indices = (
        leaves_per_query.flatten().to_numpy(),
        leaves_per_query.value_parent_indices().to_numpy(),
    )
    order = np.argsort(query_leaves, kind="stable")
    query_leaves, query_indices = query_leaves[order], query_indices[order]
    for leaf in np.unique(query_leaves):
        row_slice, query_slice = (
            slice(*np.searchsorted(keys, [leaf, leaf + 1]))
            for keys in (leaves, query_leaves)
        )
        shortlists.offer(
            query_indices[query_slice],
            ids[row_slice],
            leaves[row_slice],
            points[row_slice],
        )
    return shortlists.table()


def _to_numpy_columns(
    rows: pa.Table | pa.RecordBatch, dimension: int
) -> tuple[np.ndarray, ...]:
    points = as_matrix(rows["embedding"], dimension)
    return rows["vec_id"].to_numpy(), rows["leaf"].to_numpy(), points
