"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2009)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class Branch:
    """An internal node with one centroid per child. Integer children are leaf ids."""

    centres: np.ndarray
    children: list["Branch | int"]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree. Leaves are numbered depth first, so each subtree has contiguous leaf ids."""

    root: Branch | int
    n_leaves: int

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by descending to the nearest child at every level."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                nearest = _nearest_centre(points[indices], node.centres)
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest children and pushes their siblings onto a priority queue
        ordered by distance. The next descent starts from the nearest node in the queue.
        """
        heap, tie_breaker = [(0.0, 0, self.root)], 1
        while heap:
            node = heappop(heap)[2]
            while not isinstance(node, int):
                distances = ((node.centres - query) ** 2).sum(axis=1)
                nearest = int(distances.argmin())
                for i, distance in enumerate(distances.tolist()):
                    if i != nearest:
                        heappush(heap, (distance, tie_breaker + i, node.children[i]))
                node = node.children[nearest]
                tie_breaker = tie_breaker + len(distances)
            yield node


def build_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Recursively cluster the distinct points of `sample` into leaves of at most `leaf_size`."""
    rng, n_leaves = np.random.default_rng(0), 0

    def build_subtree(points: np.ndarray) -> Branch | int:
        nonlocal n_leaves
        if len(points) > leaf_size:
            centres = _k_means(
                points, min(branching, ceil(len(points) / leaf_size)), rng
            )
            assignments = _nearest_centre(points, centres)
            if len(non_empty := np.unique(assignments)) > 1:
                return Branch(
                    centres[non_empty],
                    [build_subtree(points[assignments == i]) for i in non_empty],
                )
        n_leaves += 1
        return n_leaves - 1

    root = build_subtree(np.unique(sample, axis=0))
    return KMeansTree(root, n_leaves)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_STEPS):
        membership = (
            _nearest_centre(points, centres) == np.arange(len(centres))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)
