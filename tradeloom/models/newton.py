"""Newton's method for concave log likelihoods, where each evaluation is one pass over the observations."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tradeloom.models.linear import find_independent_terms

# Convergence is quadratic, so a step of this size leaves an error of about its square.
STEP_TOLERANCE = 1e-6
MAX_EVALUATIONS = 200


class LikelihoodEvaluation(NamedTuple):
    """A log likelihood, its gradient, its negative Hessian, and the terms' weighted sums of squares."""

    value: float
    gradient: np.ndarray
    information: np.ndarray
    scale: np.ndarray


def maximise(
    evaluate: Callable[[np.ndarray], LikelihoodEvaluation], start: np.ndarray
) -> np.ndarray | None:
    """Return the maximum likelihood coefficients, or ``None`` if there is no unique, finite solution.

    Both failure modes produce a singular information matrix. With collinear terms this happens immediately.
    Under separation, where a combination of terms perfectly predicts zero outcomes, it happens after a few
    diverging steps.
    """
    params, current = start, evaluate(start)
    scale, damping = current.scale, 1.0
    for _ in range(MAX_EVALUATIONS):
        if not find_independent_terms(current.information, scale).all():
            return None
        step = np.linalg.solve(current.information, current.gradient)
        if np.all(np.abs(step) <= STEP_TOLERANCE * np.maximum(np.abs(params), 1)):
            return params + step
        candidate = evaluate(params + damping * step)
        if np.isfinite(
            candidate.value
        ) and candidate.value >= current.value - 1e-10 * abs(current.value):
            params = params + damping * step
            current = candidate
            damping = min(1.0, 4 * damping)
        else:
            damping /= 4
    raise ArithmeticError(f"No maximum was reached in {MAX_EVALUATIONS} passes")
