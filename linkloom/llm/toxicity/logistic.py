"""Logistic regression with counterfactual logit pairing, on a sparse matrix of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-10


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted column sums ``X.T @ row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_weights(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    n_columns: int,
    pairing_weight: float,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise the mean log loss plus ``pairing_weight`` times the pairs' mean squared logit gap.

    ``pair_diffs`` holds the features of each sentence minus those of its counterfactual.
    """
    weight_per_pair = pairing_weight * features.n_rows / max(pair_diffs.n_rows, 1)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        logit_gaps = pair_diffs.times(weights)
        log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return (
            log_loss
            + weight_per_pair * (logit_gaps @ logit_gaps)
            + l2_penalty / 2 * (weights @ weights),
            features.column_sums(sigmoid(logits) - labels, n_columns)
            + pair_diffs.column_sums(2 * weight_per_pair * logit_gaps, n_columns)
            + l2_penalty * weights,
        )

    return _minimize_lbfgs(compute_loss_and_gradient, np.zeros(n_columns))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search.

    ``loss_fn`` must return both the loss and its gradient.
    """
    loss, gradient = loss_fn(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(_MAX_ITERATIONS):
        step = _compute_lbfgs_step(gradient, history)
        while (trial := loss_fn(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    step *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        step += weight_delta * (
            alphas.pop() - grad_delta @ step / (weight_delta @ grad_delta)
        )
    return step
