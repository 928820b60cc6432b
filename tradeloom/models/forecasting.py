"""One-step-ahead forecasts of product flows, using a single autoregression pooled over all flows."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.numbers import bounded_exp
from tradeloom.models.linear import gram_matrix, linear_index
from tradeloom.operators.flows import FLOW_KEY, sum_trade_by
from tradeloom.plans.workspace import materialize

# Cap on trend extrapolation, regardless of how old a flow's history is.
MAX_TREND_YEARS = 20

# The fit is shrunk towards these prior coefficients, weighted as PRIOR_STEPS pseudo-observations. This keeps forecasts
# stable for short histories: the prior assumes no drift and that half of the last deviation persists.
PRIOR = {"intercept": 0.0, "last_deviation": 0.5, "trend_years": 0.0}
PRIOR_STEPS = 15

# Log deviations from a flow's median are clipped to this bound, so that a single duplicated download or
# mistyped value does not dominate the level.
MAX_DEVIATION = 1.25

_TERMS = tuple(PRIOR)


def forecast_flows(imports: DataFrame, year: int) -> DataFrame:
    """Return ``last_value``, ``forecast_value`` and ``actual_value`` for each flow observed before ``year``.

    A flow's level is a robust mean of its past log values. The next deviation from that level is regressed on the
    last deviation, which measures persistence, and on the years elapsed since the flow's mean observation year.
    Only transitions that end before ``year`` are used for fitting; the actual value is included for evaluation.
    """
    window = Window.partitionBy(*FLOW_KEY).orderBy("year")
    next_year = F.lead("year", 1, year).over(window)
    # After the aggregation a flow has one row per year, which bounds the size of the collected list.
    flows = sum_trade_by(
        imports.filter(F.col("year") <= year), "year", *FLOW_KEY
    ).select(
        "*",
        next_year.alias("next_year"),
        F.lead("trade_value").over(window).alias("next_value"),
        F.sort_array(F.collect_list(F.ln("trade_value")).over(window)).alias("past"),
        F.least(next_year - F.avg("year").over(window), F.lit(MAX_TREND_YEARS)).alias(
            "trend_years"
        ),
    )
    deviation_sum = f"aggregate(past, 0d, (total, value) -> total + {_clip_deviation('value - median')})"
    transitions = materialize(
        flows.filter(F.col("year") < year)
        .withColumn(
            "median",
            F.expr("(past[(size(past) - 1) DIV 2] + past[size(past) DIV 2]) / 2"),
        )
        .withColumn("level", F.expr(f"median + {deviation_sum} / size(past)"))
        .withColumns(
            {
                "intercept": F.lit(1.0),
                "last_deviation": F.expr(_clip_deviation("ln(trade_value) - level")),
            }
        )
        .drop("past", "median")
    )

    gram = gram_matrix(
        transitions.filter(F.col("next_year") < year),
        [*_TERMS, _clip_deviation("ln(next_value) - level")],
    )
    mean_squares = np.diag(gram)[:-1] / max(gram[0, 0], 1)
    penalty = PRIOR_STEPS * np.maximum(mean_squares, 1e-6)
    coefficients = np.linalg.solve(
        gram[:-1, :-1] + np.diag(penalty),
        gram[:-1, -1] + penalty * list(PRIOR.values()),
    )
    forecast = bounded_exp(F.col("level") + F.expr(linear_index(_TERMS, coefficients)))
    return transitions.filter(F.col("next_year") == year).select(
        *FLOW_KEY,
        F.col("trade_value").alias("last_value"),
        F.col("next_value").alias("actual_value"),
        forecast.alias("forecast_value"),
    )


def _clip_deviation(deviation: str) -> str:
    return f"greatest(-{MAX_DEVIATION}d, least({MAX_DEVIATION}d, {deviation}))"
