"""Scale one year's exporter-by-importer matrix to observed row and column totals within a single task."""

from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-11

_SWEEPS_PER_NEWTON_STEP = 25
_MAX_NEWTON_STEPS = 200


class ScalingResult(NamedTuple):
    """Scaling factors and the ``fitted`` matrix: each cell's weight times its row and column factors."""

    row_factors: np.ndarray
    column_factors: np.ndarray
    fitted: np.ndarray


def scale_to_totals(weights: np.ndarray, observed: np.ndarray) -> ScalingResult:
    """Scale ``weights`` so that its row and column totals match those of ``observed``.

    The totals can force cells with positive weight to zero, which iterative scaling only reaches asymptotically.
    Those cells are detected first and fitted as exactly zero, and the factors make their products negligible.
    """
    row_mask = observed.any(axis=1)
    column_mask = observed.any(axis=0)
    row_factors = np.zeros(len(row_mask))
    column_factors = np.zeros(len(column_mask))
    fitted = np.zeros(weights.shape)
    if row_mask.any():
        active = np.ix_(row_mask, column_mask)
        row_level, column_level = _compute_support_levels(
            weights[active] > 0, observed[active] > 0
        )
        feasible_weights = weights[active] * (row_level[:, None] == column_level)
        row_scale, column_scale = _solve_scaling_factors(
            feasible_weights, observed[active]
        )
        fitted[active] = row_scale[:, None] * feasible_weights * column_scale
        level_ratio = 10.0 ** min(30, 200 / max(row_level.max(), 1))
        row_factors[row_mask], column_factors[column_mask] = (
            row_scale / level_ratio**row_level,
            column_scale * level_ratio**column_level,
        )
    return ScalingResult(row_factors, column_factors, fitted)


def solve_two_way_effects(
    weights: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for additive row and column effects whose weighted totals match the given sums.

    The sums have one column per variable. Rows and columns with zero weight get an effect of 0.
    """
    row_weight, column_weight = (
        np.where(total > 0, total, 1.0) for total in (weights.sum(1), weights.sum(0))
    )
    shares = weights / row_weight[:, None]
    sqrt_weight = np.sqrt(column_weight)[:, None]
    schur_complement = np.eye(len(sqrt_weight)) - weights.T @ shares / (
        sqrt_weight * sqrt_weight.T
    )
    eigvals, eigvecs = np.linalg.eigh(schur_complement)
    eigvecs = eigvecs[:, eigvals > 1e-13]
    eigvals = eigvals[eigvals > 1e-13, None]
    column_effects = (
        eigvecs
        @ (eigvecs.T @ ((column_sums - shares.T @ row_sums) / sqrt_weight) / eigvals)
        / sqrt_weight
    )
    return row_sums / row_weight[:, None] - shares @ column_effects, column_effects


def _compute_support_levels(
    is_allowed: np.ndarray, has_trade: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign levels so that an allowed cell can be positive if and only if its row and column levels are equal.

    Row ``i`` has an edge to row ``k`` if it is allowed in a column where ``k`` trades. With the totals fixed,
    trade can only be reallocated around a cycle. Rows on a common cycle have the same reachable set; for any
    other edge, ``i`` reaches strictly more rows than ``k``.
    """
    reachable = is_allowed.astype(np.float32) @ has_trade.T.astype(np.float32) > 0
    while not np.array_equal(
        reachable,
        expanded := np.linalg.matrix_power(reachable.astype(np.float32), 2) > 0,
    ):
        reachable = expanded
    row_level = np.unique(reachable.sum(axis=1), return_inverse=True)[1]
    return row_level, row_level[has_trade.argmax(axis=0)]


def _solve_scaling_factors(
    weights: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run iterative proportional fitting, with Newton steps to accelerate slow convergence."""
    row_totals = observed.sum(axis=1)
    column_totals = observed.sum(axis=0)
    column_scale = np.ones(len(column_totals))
    for _ in range(_MAX_NEWTON_STEPS):
        for _ in range(_SWEEPS_PER_NEWTON_STEP):
            column_scale = column_totals / (
                row_totals / (weights @ column_scale) @ weights
            )
        row_scale = row_totals / (weights @ column_scale)
        fitted = row_scale[:, None] * weights * column_scale
        residual = column_totals - fitted.sum(axis=0)
        if not np.abs(residual / column_totals).max() > TOLERANCE:
            return row_scale, column_scale
        step = solve_two_way_effects(
            fitted, np.zeros((len(row_scale), 1)), residual[:, None]
        )[1][:, 0]
        column_scale = column_scale * np.exp(step / max(1.0, np.abs(step).max()))
    raise ArithmeticError("The matrix could not be scaled to its totals")
