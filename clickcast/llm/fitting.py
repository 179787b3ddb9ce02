"""Newton's method for fitting the small linear models used by the corpus filters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-6
_ROWS_PER_BLOCK = 1024


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a weighted logistic regression on 0/1 labels. Return the coefficients followed by the intercept."""

    def loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimize(loss, features, labels, weights, ridge)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss in the primal. Return the coefficients followed by the intercept."""

    def loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - margins, 0)
        return slack**2 / 2, -slack, np.sign(slack)

    return _minimize(loss, features, labels, weights, ridge)


def _minimize(
    loss: Callable,
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    ridge: float,
):
    """Minimize the L2-regularized loss. ``loss`` returns its value and first two derivatives at each signed margin."""
    signs = np.where(labels == 0, -1.0, 1.0)
    penalties = np.append(np.full(features.shape[1], ridge), ridge / 100)

    def compute_margins(coefficients: np.ndarray) -> np.ndarray:
        return signs * (features @ coefficients[:-1] + coefficients[-1])

    def objective(coefficients: np.ndarray) -> float:
        return (
            weights @ loss(compute_margins(coefficients))[0]
            + penalties @ coefficients**2 / 2
        )

    coefficients = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        _, slopes, curvatures = loss(compute_margins(coefficients))
        sample_gradients = weights * signs * slopes
        gradient = (
            np.append(sample_gradients @ features, sample_gradients.sum())
            + penalties * coefficients
        )
        step = np.linalg.solve(
            _hessian(features, weights * curvatures, penalties), gradient
        )
        current_objective = objective(coefficients)
        if gradient @ step <= _TOLERANCE * current_objective:
            break
        while objective(coefficients - step) > current_objective:
            step /= 2
        coefficients -= step
    return coefficients


def _hessian(
    features: np.ndarray, curvatures: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Accumulate the Hessian over row blocks to avoid copying the full feature matrix."""
    hessian = np.diag(penalties)
    active_rows = np.flatnonzero(curvatures > 0)
    for rows in np.array_split(active_rows, 1 + len(active_rows) // _ROWS_PER_BLOCK):
        block = np.column_stack([features[rows], np.ones(len(rows))]) * np.sqrt(
            curvatures[rows, None]
        )
        hessian += block.T @ block
    return hessian
