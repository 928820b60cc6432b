"""Gravity models that include zero-trade pairs: Poisson pseudo-maximum likelihood (PPML) and a participation logit."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.models.design import (
    CLASSIC_TERMS,
    ORDERED_PAIR,
    build_coefficient_table,
    with_classic_terms,
)
from tradeloom.models.linear import (
    cross_products,
    least_squares,
    linear_index,
    symmetric_from_triangle,
)
from tradeloom.models.newton import LikelihoodEvaluation, maximise
from tradeloom.plans.workspace import materialize


class Family(NamedTuple):
    """A GLM family with its canonical link, as SQL over the outcome ``y``, linear predictor ``index`` and ``mean``."""

    mean: str
    variance: str
    log_likelihood: str


POISSON = Family("exp(index)", "mean", "y * index - mean")
LOGIT = Family(
    "1 / (1 + exp(-index))",
    "mean * (1 - mean)",
    "y * index - greatest(index, 0) - log1p(exp(-abs(index)))",
)


def fit_poisson(pairs: DataFrame) -> DataFrame:
    """Regress trade on log GDPs and trade costs by PPML (Santos Silva and Tenreyro). Empty if no maximum is found."""
    observations = materialize(
        with_classic_terms(pairs).selectExpr(*CLASSIC_TERMS, "trade_value AS y")
    )
    n_obs, products = observations.agg(
        F.count("*"), cross_products([*CLASSIC_TERMS, "ln(y)"], "y")
    ).first()
    gram = symmetric_from_triangle(products)
    evaluate = partial(_evaluate_likelihood, observations, POISSON, CLASSIC_TERMS)
    coefficients = None
    if total_trade := gram[0, 0]:
        # Initialise with trade-weighted least squares in logs: the Newton step from a perfect fit, near the optimum.
        coefficients = maximise(evaluate, np.nan_to_num(least_squares(gram)))
        if coefficients is None:
            # That initial estimate ignores zero-trade rows, where one outlier can dominate all other observations.
            coefficients = maximise(
                evaluate,
                np.r_[np.log(total_trade / n_obs), np.zeros(len(CLASSIC_TERMS) - 1)],
            )
    return build_coefficient_table(
        pairs.sparkSession, CLASSIC_TERMS, coefficients, n_obs
    )


def predict_link_probabilities(pairs: DataFrame, year: int) -> DataFrame:
    """Predict the ``probability`` that each pair trades in ``year``, using a logit fitted on earlier years."""
    observations = materialize(
        with_classic_terms(pairs).withColumn("trades", F.col("trade_value") > 0)
    )
    history = observations.filter(F.col("year") < year).withColumn(
        "y", F.col("trades").cast("double")
    )
    coefficients = maximise(
        partial(_evaluate_likelihood, history, LOGIT, CLASSIC_TERMS),
        np.zeros(len(CLASSIC_TERMS)),
    )
    if coefficients is None:
        return observations.limit(0).selectExpr(
            *ORDERED_PAIR, "trades", "double(NULL) AS probability"
        )
    linear_predictor = F.expr(linear_index(CLASSIC_TERMS, coefficients))
    scored = observations.filter(F.col("year") == year).withColumn(
        "index", linear_predictor
    )
    return scored.selectExpr(*ORDERED_PAIR, "trades", f"{LOGIT.mean} AS probability")


def _evaluate_likelihood(
    observations: DataFrame,
    family: Family,
    terms: Sequence[str],
    coefficients: np.ndarray,
) -> LikelihoodEvaluation:
    fitted = observations.withColumn("index", F.expr(linear_index(terms, coefficients)))
    log_likelihood, gradient, products = (
        fitted.withColumn("mean", F.expr(family.mean))
        .agg(
            F.expr(f"sum({family.log_likelihood})"),
            F.expr(
                f"array({', '.join(f'sum((y - mean) * {term})' for term in terms)})"
            ),
            cross_products(terms, family.variance),
        )
        .first()
    )
    information = symmetric_from_triangle(products)
    return LikelihoodEvaluation(
        log_likelihood, np.array(gradient), information, np.diag(information)
    )
