"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

ROWS_PER_BLOCK = 500
MAX_ITERATIONS = 150
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    feature_indices: np.ndarray,
    row_lengths: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised log loss.

    Row ``i`` consists of the next ``row_lengths[i]`` entries of ``feature_indices``. Feature ``j``
    has the value ``scales[j]`` wherever it occurs.
    """
    split_points = np.arange(ROWS_PER_BLOCK, len(labels), ROWS_PER_BLOCK)
    index_blocks = np.split(feature_indices, np.cumsum(row_lengths)[split_points - 1])
    blocks = list(
        zip(
            index_blocks,
            np.split(row_lengths, split_points),
            np.split(labels, split_points),
        )
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        loss = l2_penalty / 2 * weights @ weights
        gradient = np.append(l2_penalty * weights, 0)
        for indices, lengths, targets in blocks:
            row_indices = np.repeat(np.arange(len(lengths)), lengths)
            log_odds = bias + np.bincount(
                row_indices, (weights * scales).take(indices), len(lengths)
            )
            errors = sigmoid(log_odds) - targets
            loss += (np.logaddexp(0, log_odds) - targets * log_odds).sum()
            gradient[:-1] += (
                np.bincount(indices, errors[row_indices], len(scales)) * scales
            )
            gradient[-1] += errors.sum()
        return loss, gradient

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(len(scales) + 1))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimise the loss using limited-memory BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        params = params + step
        if loss - trial[0] <= TOLERANCE * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += step * (alphas.pop() - grad_diff @ result / (step @ grad_diff))
    return result
