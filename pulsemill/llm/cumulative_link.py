"""Maximum likelihood estimation for the proportional-odds model (McCullagh, 1980).

A row with score ``s`` has a grade above the ``k``-th with probability ``sigmoid(s -
threshold[k])``. The score is linear in the features, with weights shared across all thresholds.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_STEPS = 500
_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, of length ``n_rows``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], n_rows
        ).astype(float)


class Penalty(NamedTuple):
    """L2 and L1 regularisation strengths. A positive ``lasso`` also keeps weights non-negative."""

    ridge: float
    lasso: float = 0.0


def fit(
    matrix: SparseRows, n_cols: int, labels: np.ndarray, penalty: Penalty
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to zero-based ordinal ``labels`` (two or more classes).

    The model is parameterised by the weights, the first threshold and the logarithms of the gaps
    between thresholds, which keeps the thresholds ordered.
    """
    n_thresholds = int(labels.max())
    scale = np.ones(n_cols + n_thresholds) / np.sqrt(len(labels))
    scale[:n_cols] = 1 / np.sqrt(
        np.bincount(matrix.columns, matrix.values**2, n_cols) + 1
    )
    matrix_t = SparseRows(matrix.columns, matrix.rows, matrix.values)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            params * scale, [n_cols, n_cols + 1]
        )
        return weights, np.concatenate([first_threshold, np.exp(log_gaps)])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, deltas = unpack(params)
        scores = matrix.times(weights, len(labels))
        loss, score_grad, threshold_grad = log_loss(scores, np.cumsum(deltas), labels)
        loss += penalty.ridge / 2 * weights @ weights + penalty.lasso * weights.sum()
        weight_grad = (
            matrix_t.times(score_grad, n_cols) + penalty.ridge * weights + penalty.lasso
        )
        delta_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], deltas[1:]]
        )
        return loss, np.concatenate([weight_grad, delta_grad]) * scale

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    base_logits = np.log(label_cdf / (1 - label_cdf))
    init_params = np.concatenate(
        [np.zeros(n_cols), base_logits[:1], np.log(np.diff(base_logits))]
    )
    lower_bounds = np.full(n_cols + n_thresholds, -np.inf)
    if penalty.lasso:
        lower_bounds[:n_cols] = 0
    weights, deltas = unpack(_minimise(objective, init_params / scale, lower_bounds))
    return weights, np.cumsum(deltas)


def log_loss(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the scores and the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[labels] - scores
    upper = edges[labels + 1] - scores
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
    gap_grad = 1 / gap_factor - 1
    lower_grad = _sigmoid(lower) + gap_grad
    upper_grad = -_sigmoid(-upper) - gap_grad
    edge_grad = np.bincount(labels, lower_grad, len(edges))
    edge_grad += np.bincount(labels + 1, upper_grad, len(edges))
    return float(loss.sum()), -(lower_grad + upper_grad), edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimise(
    objective: Objective, params: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` with projected L-BFGS, subject to ``params >= lower_bounds``."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=5)
    for _ in range(_MAX_STEPS):
        free = (params > lower_bounds) | (gradient < 0)
        direction = _compute_search_direction(
            gradient * free, [(s * free, y * free) for s, y in history]
        )
        for step_size in 0.5 ** np.arange(40):
            trial_params = np.maximum(params + step_size * direction, lower_bounds)
            trial_loss, trial_gradient = objective(trial_params)
            if trial_loss < loss + 1e-4 * min(0.0, gradient @ (trial_params - params)):
                break
        else:
            break
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
        if recent_losses[0] - loss < _TOLERANCE * max(loss, 1.0):
            break
        recent_losses.append(loss)
    return params


def _compute_search_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past steps ``s`` and gradient differences ``y``."""
    history = [(s, y) for s, y in history if s @ y > 1e-12]
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    if history:
        s, y = history[-1]
        direction = direction * (s @ y) / (y @ y)
    for s, y in history:
        direction = direction + s * (alphas.pop() - y @ direction / (s @ y))
    return direction
