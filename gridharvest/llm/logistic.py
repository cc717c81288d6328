"""Sigmoid function and L2-regularized logistic regression for sparse matrices that fit in a single task."""

from collections import deque

import numpy as np

_STEPS = 200
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    l2_penalties: np.ndarray,
) -> np.ndarray:
    """Fit weights on a COO matrix with L-BFGS, minimizing total log loss plus `sum(l2_penalties * weights**2) / 2`."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(row_indices, values * weights[col_indices], len(labels))
        loss = (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ labels
            + (l2_penalties * weights) @ weights / 2
        )
        return (
            loss,
            np.bincount(
                col_indices,
                values * (sigmoid(log_odds) - labels)[row_indices],
                len(weights),
            )
            + l2_penalties * weights,
        )

    weights, history = np.zeros(len(l2_penalties)), deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = loss_and_gradient(weights)
    hessian_diag = np.bincount(col_indices, values**2 / 4, len(weights)) + l2_penalties
    for _ in range(_STEPS):
        step = -_apply_inverse_hessian(gradient, history, hessian_diag)
        while (candidate := loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if loss - candidate[0] <= _TOLERANCE * loss:
            break
        history.append((step, candidate[1] - gradient))
        weights, (loss, gradient) = weights + step, candidate
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, hessian_diag: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the most recent (step, gradient difference) pairs.

    The Hessian diagonal at zero weights is used as a preconditioner, so features don't need to be scaled.
    """
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction /= hessian_diag
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
