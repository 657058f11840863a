"""Logistic regression on a small sparse matrix."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.shape[::-1], self.columns, self.rows, self.values)

    def with_columns(self, column_mask: np.ndarray) -> SparseMatrix:
        """Return the columns selected by the boolean ``column_mask``, reindexed from zero."""
        entry_mask = column_mask[self.columns]
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        return SparseMatrix(
            (self.shape[0], int(column_mask.sum())),
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-margins))


def softplus(margins: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, margins)


def fit_logistic(
    sparse: SparseMatrix,
    dense: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with L-BFGS and return the weights of the sparse and dense features.

    ``l2_penalties`` holds one penalty per feature: sparse features first, then dense.
    """

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = sparse.times(weights) + dense @ weights[sparse.shape[1] :]
        residuals = sample_weights * (sigmoid(margins) - labels)
        loss = (
            sample_weights @ (softplus(margins) - labels * margins)
            + l2_penalties @ weights**2 / 2
        )
        return (
            loss,
            np.concatenate([sparse.transposed().times(residuals), residuals @ dense])
            + l2_penalties * weights,
        )

    sum_squares = np.bincount(
        sparse.columns, sparse.values**2 * sample_weights[sparse.rows], sparse.shape[1]
    )
    preconditioner = 1 / (
        np.concatenate([sum_squares, sample_weights @ dense**2]) / 4 + l2_penalties
    )
    weights, history = np.zeros(len(l2_penalties)), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = compute_loss_and_gradient(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history, preconditioner)
        if -gradient @ step <= _TOLERANCE * loss:
            break
        while (trial := compute_loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return tuple(np.split(weights, [sparse.shape[1]]))


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``vector``. ``history`` holds (step, gradient difference) pairs."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector * preconditioner
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (preconditioner * grad_diff))
    for step, grad_diff in history:
        vector += (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
