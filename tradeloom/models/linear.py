"""Least squares regression from Gram matrices."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A term counts as collinear if earlier terms leave less than this share of its sum of squares unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def cross_products(columns: Sequence[str], weight: str = "1d") -> Column:
    """Build an aggregate for the upper triangle of the weighted Gram matrix of the given SQL expressions."""
    sums = (
        f"coalesce(sum({weight} * ({a}) * ({b})), 0)"
        for a, b in combinations_with_replacement(columns, 2)
    )
    return F.expr(f"array({', '.join(sums)})")


def sum_arrays(column: str, length: int) -> Column:
    """Build an aggregate for the element-wise sum of fixed-length arrays."""
    sums = (f"coalesce(sum({column}[{i}]), 0)" for i in range(length))
    return F.expr(f"array({', '.join(sums)})")


def symmetric_from_triangle(triangle: Sequence[float]) -> np.ndarray:
    """Rebuild a symmetric matrix from the upper triangle produced by ``cross_products``."""
    size = int((2 * len(triangle)) ** 0.5)
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = triangle
    return matrix + np.triu(matrix, 1).T


def gram_matrix(
    df: DataFrame, columns: Sequence[str], weight: str = "1d"
) -> np.ndarray:
    """Compute the weighted Gram matrix of ``columns`` in a single pass."""
    return symmetric_from_triangle(df.agg(cross_products(columns, weight)).first()[0])


def linear_index(terms: Sequence[str], coefficients: Sequence[float]) -> str:
    """Return SQL for the linear predictor: the sum of each term times its coefficient."""
    return " + ".join(
        f"{float(coefficient)!r}d * {term}"
        for term, coefficient in zip(terms, coefficients)
    )


def find_independent_terms(
    gram: np.ndarray, scale: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask of the terms that are linearly independent of earlier terms.

    ``scale`` holds each term's sum of squares before any fixed effects are absorbed.
    """
    residual_gram = gram.copy()
    scale = np.diag(gram) if scale is None else scale
    is_independent = np.zeros(len(gram), bool)
    for i in range(len(gram)):
        is_independent[i] = residual_gram[i, i] > COLLINEARITY_TOLERANCE * scale[i]
        if is_independent[i]:
            residual_gram -= np.outer(
                residual_gram[i] / residual_gram[i, i], residual_gram[i]
            )
    return is_independent


def least_squares(gram: np.ndarray, scale: np.ndarray | None = None) -> np.ndarray:
    """Regress the last variable in ``gram`` on the others. Collinear terms get NaN coefficients."""
    term_idx = np.flatnonzero(find_independent_terms(gram[:-1, :-1], scale))
    coefficients = np.full(len(gram) - 1, np.nan)
    coefficients[term_idx] = np.linalg.solve(
        gram[np.ix_(term_idx, term_idx)], gram[term_idx, -1]
    )
    return coefficients


def clustered_standard_errors(
    df: DataFrame,
    columns: Sequence[str],
    gram: np.ndarray,
    coefficients: np.ndarray,
    cluster_keys: Sequence[str],
) -> np.ndarray:
    """Compute cluster-robust (sandwich) standard errors for a ``least_squares`` fit of ``columns``.

    No small-sample correction is applied.
    """
    term_idx = np.flatnonzero(~np.isnan(coefficients))
    std_errors = np.full(len(coefficients), np.nan)
    if len(term_idx):
        terms = [columns[i] for i in term_idx]
        residuals = df.withColumn(
            "residual",
            F.expr(f"{columns[-1]} - ({linear_index(terms, coefficients[term_idx])})"),
        )
        scores = residuals.groupBy(*cluster_keys).agg(
            *(F.expr(f"sum({term} * residual) AS {term}") for term in terms)
        )
        gram_inv = np.linalg.inv(gram[np.ix_(term_idx, term_idx)])
        std_errors[term_idx] = np.sqrt(
            np.maximum(np.diag(gram_inv @ gram_matrix(scores, terms) @ gram_inv), 0)
        )
    return std_errors
