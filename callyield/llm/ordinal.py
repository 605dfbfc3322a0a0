"""Cumulative-link (proportional odds) regression on sparse rows: P(grade > k) = sigmoid(w . x - threshold k)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 300
HISTORY = 10
TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ residuals``."""
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )


def exceedance_probabilities(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each margin and each threshold k."""
    return _sigmoid(margins[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with L2 regularization on the weights.

    Grades must be numbered from 0, with at least two levels and every level present. Gaps between thresholds are fitted
    in log space, which keeps the thresholds ordered.
    """
    n_features = features.shape[1]
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :].clip(-20, 20))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        margins = features.times(weights)
        lower = cutpoints[grades] - margins
        upper = cutpoints[grades + 1] - margins
        gap_factor = -np.expm1(cutpoints[grades] - cutpoints[grades + 1])
        loss = np.sum(
            np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
        )
        grad_lower = _sigmoid(lower) + 1 / gap_factor - 1
        grad_upper = _sigmoid(upper) - 1 / gap_factor
        grad_cutpoints = (
            np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * np.array(
            [1, *np.diff(cutpoints[1:-1])]
        )
        grad_weights = penalty * weights - features.transposed_times(
            grad_lower + grad_upper
        )
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_gaps]
        )

    init_thresholds = np.log(grade_cdf / (1 - grade_cdf))
    solution = _minimize_lbfgs(
        objective,
        np.concatenate(
            [
                np.zeros(n_features),
                init_thresholds[:1],
                np.log(np.diff(init_thresholds)),
            ]
        ),
    )
    return solution[:n_features], unpack_thresholds(solution)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` from the initial ``params`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=HISTORY)
    for _ in range(MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= TOLERANCE * loss:
            break
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
