"""Graph algorithms that run within a single block of rows.

The graph is an incidence list: row k connects node_ids[k] to link_ids[k], and nodes that share a
link are neighbours. Node and link IDs are zero-based.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from districtlens.kernels.arrays import counts_to_offsets, expand_ranges


def dense_ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    return pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def connected_component_labels(
    node_ids: np.ndarray, link_ids: np.ndarray
) -> np.ndarray:
    """Label each node with its component's smallest node ID, using hooking and pointer jumping."""
    root = np.arange(node_ids.max() + 1)
    while True:
        min_root = np.full(link_ids.max() + 1, len(root))
        np.minimum.at(min_root, link_ids, root[node_ids])
        if np.array_equal(min_root[link_ids], root[node_ids]):
            return root
        np.minimum.at(root, root[node_ids], min_root[link_ids])
        while not np.array_equal(root, root[root]):
            root = root[root]


def relax_hop_counts(
    node_ids: np.ndarray, link_ids: np.ndarray, initial_hops: np.ndarray
) -> np.ndarray:
    """Return each node's minimum hop count, relaxing the per-row upper bounds in `initial_hops`."""
    node_hops = np.full(node_ids.max() + 1, np.inf)
    np.fmin.at(node_hops, node_ids, initial_hops)
    link_hops = np.full(link_ids.max() + 1, np.inf)
    node_to_links = _IncidenceIndex(node_ids, link_ids)
    link_to_nodes = _IncidenceIndex(link_ids, node_ids)
    frontier = np.flatnonzero(np.isfinite(node_hops))
    while len(frontier):
        updated_links = node_to_links.lower(
            frontier, node_hops[frontier] + 1, link_hops
        )
        frontier = link_to_nodes.lower(
            updated_links, link_hops[updated_links], node_hops
        )
    return node_hops


class _IncidenceIndex:
    """CSR-style index of a block's rows, keyed by either node or link."""

    def __init__(self, source: np.ndarray, target: np.ndarray):
        self.targets = target[np.argsort(source)]
        self.counts = np.bincount(source)
        self.starts = counts_to_offsets(self.counts)

    def lower(
        self, sources: np.ndarray, candidate_hops: np.ndarray, min_hops: np.ndarray
    ) -> np.ndarray:
        """Relax `min_hops` in place for the targets of `sources` and return the updated targets."""
        source_idx, row_idx = expand_ranges(self.starts[sources], self.counts[sources])
        improved = candidate_hops[source_idx] < min_hops[self.targets[row_idx]]
        targets = self.targets[row_idx[improved]]
        np.minimum.at(min_hops, targets, candidate_hops[source_idx[improved]])
        return np.unique(targets)
