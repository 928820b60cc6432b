"""Poisson gravity model with exporter-year and importer-year fixed effects.

For given trade costs, the optimal fixed effects reproduce every country's export and import totals. Each pass
profiles them out by balancing every year's matrix, so Newton's method only solves for the three cost terms.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels, to_matrix
from tradeloom.models.design import (
    COST_TERMS,
    COUNTRY_YEAR_EFFECTS,
    ORDERED_PAIR,
    build_coefficient_table,
    with_cost_terms,
)
from tradeloom.models.newton import LikelihoodEvaluation, maximise
from tradeloom.networks.balancing import MAX_COUNTRIES_PER_TASK, validate_matrix_sizes
from tradeloom.networks.scaling import scale_to_totals, solve_two_way_effects
from tradeloom.plans.groups import apply_to_groups
from tradeloom.plans.workspace import materialize


def fit_structural(
    pairs: DataFrame, *, max_countries: int = MAX_COUNTRIES_PER_TASK
) -> DataFrame:
    """Estimate trade cost coefficients from a square panel. The result is empty unless they are unique and finite.

    Exporter-years and importer-years with no trade are dropped because their fixed effects would be infinite.
    """
    max_flows = [
        F.max("trade_value").over(Window.partitionBy(*keys))
        for keys in COUNTRY_YEAR_EFFECTS
    ]
    costs = with_cost_terms(pairs).select(
        "year", *ORDERED_PAIR, "trade_value", *COST_TERMS
    )
    cells = materialize(
        costs.withColumn("is_active", F.least(*max_flows) > 0)
        .filter("is_active")
        .drop("is_active")
    )
    n_obs, coefficients = cells.count(), None
    if n_obs:
        validate_matrix_sizes(cells, max_countries)
        coefficients = maximise(
            partial(_evaluate_by_year, cells), np.zeros(len(COST_TERMS))
        )
    return build_coefficient_table(pairs.sparkSession, COST_TERMS, coefficients, n_obs)


def _evaluate_by_year(
    cells: DataFrame, coefficients: np.ndarray
) -> LikelihoodEvaluation:
    schema = "value double, gradient array<double>, information array<array<double>>, scale array<double>"
    results = apply_to_groups(
        cells, ["year"], partial(_evaluate_year, coefficients=coefficients), schema
    ).collect()
    return LikelihoodEvaluation(
        *(
            np.array([row[name] for row in results], float).sum(axis=0)
            for name in LikelihoodEvaluation._fields
        )
    )


def _evaluate_year(cells: pa.Table, coefficients: np.ndarray) -> dict[str, list]:
    (_, exporter_idx), (_, importer_idx) = factorize_labels(
        cells["exporter"]
    ), factorize_labels(cells["importer"])
    observed = to_matrix(exporter_idx, importer_idx, cells["trade_value"])
    terms = np.stack(
        [to_matrix(exporter_idx, importer_idx, cells[name]) for name in COST_TERMS],
        axis=-1,
    )
    linear_predictor = terms[exporter_idx, importer_idx] @ coefficients
    weights = np.zeros(observed.shape)
    # Clip the exponent so that the weights can still be scaled when a trial step overshoots.
    weights[exporter_idx, importer_idx] = np.exp(
        np.maximum(linear_predictor - linear_predictor.max(), -100)
    )
    fitted = scale_to_totals(weights, observed).fitted

    weighted = fitted[..., None] * terms
    exporter_effects, importer_effects = solve_two_way_effects(
        fitted, weighted.sum(axis=1), weighted.sum(axis=0)
    )
    demeaned = terms - exporter_effects[:, None] - importer_effects
    return {
        "value": [observed[observed > 0] @ np.log(fitted[observed > 0])],
        "gradient": [np.einsum("ij,ijk->k", observed - fitted, demeaned)],
        "information": [
            np.einsum("ij,ijk,ijl->kl", fitted, demeaned, demeaned).tolist()
        ],
        "scale": [(weighted * terms).sum(axis=(0, 1))],
    }
