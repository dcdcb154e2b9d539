"""Logistic regression on inputs of bounded size. Targets are probabilities, so soft labels are supported."""

from __future__ import annotations

import numpy as np

from almanac.llm.arrays import RaggedArray

DENSE_ITERATIONS = 500
SPARSE_ITERATIONS = 120


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_dense(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2_strength: float,
) -> np.ndarray:
    """Fit weights for a few dense features, with per-row ``sample_weights`` and L2 regularisation towards ``prior``.

    Every step uses a fixed upper bound on the Hessian of the loss (Böhning, 1992), so it never overshoots.
    """
    inverse_hessian = np.linalg.inv(
        (features.T * sample_weights) @ features / 4 + l2_strength * np.eye(len(prior))
    )
    weights = prior.astype(float)
    for _ in range(DENSE_ITERATIONS):
        errors = sample_weights * (sigmoid(features @ weights) - targets)
        weights -= inverse_hessian @ (
            features.T @ errors + l2_strength * (weights - prior)
        )
    return weights


def fit_sparse(
    indices: RaggedArray, values: np.ndarray, targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit ``n_features`` weights followed by the bias, using Nesterov momentum. Rows must have L2 norm at most 1."""
    weights = lookahead = np.zeros(n_features + 1)
    for step in range(SPARSE_ITERATIONS):
        errors = (sigmoid(sparse_log_odds(indices, values, lookahead)) - targets) / len(
            targets
        )
        gradient = np.append(
            np.bincount(
                indices.values, values * np.repeat(errors, indices.lengths), n_features
            ),
            errors.sum(),
        )
        prev_weights = weights
        weights = lookahead - 2 * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def sparse_log_odds(
    indices: RaggedArray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return indices.sum(weights[indices.values] * values) + weights[-1]
