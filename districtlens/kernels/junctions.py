"""Junction detection and shared-arc counting for the rings of a single map."""

import numpy as np
import pyarrow as pa

from districtlens.kernels.arrays import (
    coordinates,
    list_lengths,
    counts_to_offsets,
    expand_ranges,
)


def junction_positions(rings: pa.ListArray) -> pa.ListArray:
    """Return each ring's sorted junction positions: points that recur with different neighbours."""
    sizes = list_lengths(rings)
    starts = counts_to_offsets(sizes)[:-1]
    point_ids = _point_ranks(rings)
    ring_idx, vertex_idx = expand_ranges(starts, np.maximum(sizes - 1, 0))
    position = vertex_idx - starts[ring_idx]
    point_id = point_ids[vertex_idx]

    prev_id = point_ids[
        np.where(position == 0, vertex_idx + sizes[ring_idx] - 2, vertex_idx - 1)
    ]
    low, high = np.sort([prev_id, point_ids[vertex_idx + 1]], axis=0)
    # The tip of a spike has a single segment, so two touching tips do not form a junction.
    neighbour_key = np.where(low == high, 0, low * len(point_ids) + high)
    reference_key = np.zeros(len(point_ids), np.int64)
    is_junction = np.zeros(len(point_ids), bool)
    reference_key[point_id] = neighbour_key
    is_junction[point_id[neighbour_key != reference_key[point_id]]] = True

    is_cut = is_junction[point_id]
    offsets = counts_to_offsets(np.bincount(ring_idx[is_cut], minlength=len(sizes)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), position[is_cut].astype(np.int32)
    )


def use_counts(rings: pa.ListArray, cuts: pa.ListArray) -> pa.ListArray:
    """Count how often the map uses each arc of each ring. Occurrences after the first get 0.

    Arcs start at the `cuts`, or at the smallest point of a ring with no cuts. An arc is identified
    by its first segment, taken in whichever direction gives the smaller segment key.
    """
    sizes = list_lengths(rings)
    point_ids = _point_ranks(rings)
    starts = counts_to_offsets(sizes)[:-1]
    n_cuts = list_lengths(cuts)
    n_arcs = np.maximum(n_cuts, sizes > 1)
    offsets = counts_to_offsets(n_arcs)
    ring_idx, arc_idx = expand_ranges(offsets[:-1], n_arcs)

    arc_start = np.zeros(len(arc_idx), np.int64)
    uncut = n_cuts[ring_idx] == 0
    arc_start[~uncut] = cuts.flatten().to_numpy()
    arc_start[uncut] = [
        point_ids[starts[n] : starts[n] + sizes[n]].argmin() for n in ring_idx[uncut]
    ]
    n_edges = sizes[ring_idx] - 1
    is_last = arc_idx + 1 == offsets[ring_idx + 1]
    arc_end = (
        arc_start[np.where(is_last, offsets[ring_idx], arc_idx + 1)] + is_last * n_edges
    )

    def get_point_id(position: np.ndarray) -> np.ndarray:
        return point_ids[
            starts[ring_idx]
            + np.where(position > n_edges, position - n_edges, position)
        ]

    forward_key = get_point_id(arc_start) * len(point_ids) + get_point_id(arc_start + 1)
    reverse_key = get_point_id(arc_end) * len(point_ids) + get_point_id(arc_end - 1)
    unique_arcs = np.unique_all(np.minimum(forward_key, reverse_key))
    counts = np.zeros(len(arc_idx), np.int32)
    counts[unique_arcs.indices] = unique_arcs.counts
    return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)


def _point_ranks(rings: pa.ListArray) -> np.ndarray:
    x, y = map(_ranks, coordinates(rings))
    return _ranks(x * len(y) + y)


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
