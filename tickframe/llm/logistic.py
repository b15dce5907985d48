"""Logistic regression on a sparse matrix that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 30
CONJUGATE_GRADIENT_STEPS = 30


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimize L2-regularized log loss on the ``train_mask`` rows, using a truncated Newton method."""

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            train_mask @ (np.logaddexp(0, logits) - labels * logits)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        neg_gradient = (
            features.transposed_times(train_mask * (labels - probabilities))
            - penalty * weights
        )
        step = _conjugate_gradients(
            features,
            train_mask * probabilities * (1 - probabilities),
            penalty,
            neg_gradient,
        )
        current_loss = loss(weights)
        if step @ neg_gradient <= 1e-4 * current_loss:
            break
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


def _conjugate_gradients(
    features: SparseMatrix, curvature: np.ndarray, penalty: float, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = rhs`` without forming the Hessian."""
    step = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-2 * (rhs @ rhs):
            break
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
