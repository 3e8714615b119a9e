"""Exact k-nearest-neighbor selection over the candidates supplied for a block of queries."""

from itertools import product

import numpy as np
import pyarrow as pa

_TILE_SIZE = 256
_MAX_PENDING = 1_000_000
# Conservative bound on the relative rounding error of a distance computed from dot products.
_ROUNDING_TOLERANCE = 1e-11


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(float).reshape(len(combined), dimension)


class Shortlists:
    """Top-k accumulator that prunes by dot product, then computes exact distances for the rest."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._squares = (queries**2).sum(axis=1)
        self._upper_bounds = np.full((len(queries), k), np.inf)
        self._found = [
            tuple(np.empty(0, dtype) for dtype in (int, int, np.int32, float))
        ]
        self._pending = 0

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        leaves: np.ndarray,
        points: np.ndarray,
    ) -> None:
        """Add candidates for the queries at `query_indices`, excluding self-matches by id."""
        for query_start, point_start in product(
            range(0, len(query_indices), _TILE_SIZE), range(0, len(ids), _TILE_SIZE)
        ):
            tile = slice(point_start, point_start + _TILE_SIZE)
            self._offer_tile(
                query_indices[query_start : query_start + _TILE_SIZE],
                ids[tile],
                leaves[tile],
                points[tile],
            )
            if self._pending > _MAX_PENDING:
                self._trim()

    def table(self) -> pa.Table:
        """Return each query's top k as (query_id, vec_id, leaf, score); the smaller id wins ties."""
        self._trim()
        query_indices, *neighbor_columns = self._found[0]
        return pa.table(
            [self._query_ids[query_indices], *neighbor_columns],
            ["query_id", "vec_id", "leaf", "score"],
        )

    def _offer_tile(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        leaves: np.ndarray,
        points: np.ndarray,
    ) -> None:
        queries = self._queries[query_indices]
        not_self = self._query_ids[query_indices, None] != ids
        scale = self._squares[query_indices, None] + (points**2).sum(axis=1)
        estimate = np.where(not_self, scale - 2 * (queries @ points.T), np.inf)
        bounds = np.hstack(
            [self._upper_bounds[query_indices], estimate + _ROUNDING_TOLERANCE * scale]
        )
        bounds = self._upper_bounds[query_indices] = np.partition(bounds, self._k - 1)[
            :, : self._k
        ]
        row, column = np.nonzero(
            not_self & ~(estimate - _ROUNDING_TOLERANCE * scale > bounds[:, -1:])
        )
        distances = np.sqrt(((queries[row] - points[column]) ** 2).sum(axis=1))
        self._found.append((query_indices[row], ids[column], leaves[column], distances))
        self._pending += len(row)

    def _trim(self) -> None:
        query_indices, ids, leaves, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, scores, query_indices))
        rank = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k = order[rank < self._k]
        self._found, self._pending = [
            (query_indices[top_k], ids[top_k], leaves[top_k], scores[top_k])
        ], 0
