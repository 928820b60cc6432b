"""Cumulative-link ordinal regression (McCullagh, 1980): P(grade > k) = sigmoid(weights . x - thresholds[k])."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# If the grades are perfectly separable, further iterations only inflate the weights.
MAX_ITERATIONS = 400


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold index k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, num_features: int, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the shared weights and increasing thresholds by L2-penalised maximum likelihood.

    ``labels`` must encode at least two grades as consecutive integers from 0. The thresholds are parameterized as the
    first threshold followed by the logs of successive differences, which keeps them in order.
    """

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])])

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = features.times(weights)
        upper = cutpoints[labels + 1] - scores
        lower = cutpoints[labels] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors for numerical stability.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.sum(
                np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
            )
            + ridge * weights @ weights / 2
        )
        grad_upper = _sigmoid(upper) - 1 / gap_factor
        grad_lower = 1 / gap_factor - _sigmoid(-lower)
        grad_weights = np.bincount(
            features.columns,
            -(grad_upper + grad_lower)[features.rows] * features.values,
            num_features,
        )
        grad_cutpoints = np.bincount(
            labels + 1, grad_upper, len(cutpoints)
        ) + np.bincount(labels, grad_lower, len(cutpoints))
        grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.exp(
            [0, *params[num_features + 1 :]]
        )
        return loss, np.concatenate(
            [grad_weights + ridge * weights, grad_threshold_params]
        )

    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    fitted = _minimize_lbfgs(
        compute_loss_and_grad,
        np.concatenate([np.zeros(num_features), logits[:1], np.log(np.diff(logits))]),
    )
    return fitted[:num_features], unpack_thresholds(fitted)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss stops decreasing or ``MAX_ITERATIONS`` is reached."""
    loss, grad = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        with np.errstate(all="ignore"):
            while not (trial := loss_fn(params + step))[0] <= loss + 1e-4 * (
                grad @ step
            ):
                step /= 2
        if loss - trial[0] <= 1e-9 * max(loss, 1):
            return params + step
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
