"""Clustering on histograms, whose size is independent of the input row count."""

import numpy as np

SEED_TRIALS = 10


def optimal_classes(
    values: np.ndarray, counts: np.ndarray, n_classes: int
) -> np.ndarray:
    """Assign 1-based classes to ascending values, minimising the within-class squared error."""
    # Entry [i, j] of each matrix is a sum over the values at positions i to j - 1.
    prefix_sums = (
        np.cumsum(np.append(0, counts * values**power)) for power in range(3)
    )
    n_rows, sums, sum_squares = (
        prefix[None, :] - prefix[:, None] for prefix in prefix_sums
    )
    errors = np.where(n_rows > 0, sum_squares - sums**2 / np.maximum(n_rows, 1), np.inf)

    min_error, backpointers = errors[0], []
    for _ in range(min(n_classes, len(values)) - 1):
        candidate_errors = min_error[:, None] + errors
        min_error = candidate_errors.min(axis=0)
        backpointers.append(candidate_errors.argmin(axis=0))

    is_class_start = np.zeros(len(values), dtype=int)
    end = len(values)
    for backpointer in reversed(backpointers):
        end = backpointer[end]
        is_class_start[end] = 1
    return 1 + is_class_start.cumsum()


def seed_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted centres from the best of several deterministic weighted k-means++ runs."""
    rng, k = np.random.default_rng(0), min(k, len(np.unique(points, axis=0)))
    seeds = (_sample_centres(points, weights, k, rng) for _ in range(SEED_TRIALS))
    _, centres = min(
        (_refine_centres(points, weights, seed) for seed in seeds),
        key=lambda run: run[0],
    )
    return np.unique(centres, axis=0)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _sample_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(points, 1, p=weights / weights.sum())
    while len(centres) < k:
        sample_weights = weights * _squared_distances(points, centres).min(axis=1)
        centres = np.vstack(
            [centres, rng.choice(points, p=sample_weights / sample_weights.sum())]
        )
    return centres


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until the squared error stops decreasing."""
    error = np.inf
    while True:
        distances = _squared_distances(points, centres)
        if weights @ distances.min(axis=1) >= error:
            return error, centres
        error, labels = weights @ distances.min(axis=1), distances.argmin(axis=1)
        cluster_masks = (labels == cluster for cluster in np.unique(labels))
        centres = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in cluster_masks]
        )
