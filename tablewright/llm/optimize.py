"""L-BFGS optimizer for fitting this package's small models on bounded-size samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
"""A function of the parameters that returns the loss and its gradient."""


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    iterations: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find a local minimum using limited-memory BFGS with a backtracking line search."""
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(iterations):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(30):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        grad_delta = next_gradient - gradient
        improvement = loss - next_loss
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * max(abs(loss), 1.0):
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (two-loop recursion)."""
    if not history:
        return gradient / max(float(np.linalg.norm(gradient)), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def sum_by_group(
    group_ids: np.ndarray, table: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``table[rows]`` by group, equivalent to multiplying a sparse 0/1 matrix by ``table``."""
    column_sums = [
        np.bincount(group_ids, column[rows], num_groups) for column in table.T.copy()
    ]
    return np.stack(column_sums, axis=1).astype(np.float64, copy=False)
