"""Newton's method for fitting small linear models on bounded samples."""

from collections.abc import Callable

import numpy as np

# Maps margins to the loss values and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS = 100
_TOLERANCE = 1e-8


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log(1 + exp(-margin)) and its first and second derivatives."""
    error_prob = np.exp(-np.logaddexp(0, margins))
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the SVM loss max(0, 1 - margin)**2 and its first and second derivatives."""
    slack = np.maximum(0, 1 - margins)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def fit_linear(
    features: np.ndarray,
    loss: Loss,
    ridge: float | np.ndarray,
    sample_weight: float | np.ndarray = 1.0,
) -> np.ndarray:
    """Return the w that minimises sum(sample_weight * loss(features @ w)) + sum(ridge * w**2) / 2.

    Every row is fitted towards a positive margin, so the caller must negate negative-class rows.
    """
    ridge = np.broadcast_to(ridge, features.shape[1])

    def objective(w: np.ndarray) -> float:
        return np.sum(sample_weight * loss(features @ w)[0]) + ridge @ w**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        _, slope, curvature = loss(features @ weights)
        gradient = features.T @ (sample_weight * slope) + ridge * weights
        active_rows = features[curvature > 0]
        active_rows *= np.sqrt(sample_weight * curvature)[curvature > 0, None]
        step = np.linalg.solve(active_rows.T @ active_rows + np.diag(ridge), gradient)
        current_objective = objective(weights)
        if gradient @ step <= _TOLERANCE * (1 + current_objective):
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights
