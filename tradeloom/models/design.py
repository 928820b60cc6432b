"""Estimation samples and regressors for gravity equations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tradeloom.plans.frames import literal_frame

COST_TERMS = ("ln_distance", "contig", "comlang_off")
CLASSIC_TERMS = ("intercept", "ln_gdp_exporter", "ln_gdp_importer", *COST_TERMS)
ORDERED_PAIR = ("exporter", "importer")
COUNTRY_YEAR_EFFECTS = (("exporter", "year"), ("importer", "year"))


def with_cost_terms(df: DataFrame) -> DataFrame:
    """Keep rows where all ``COST_TERMS`` are defined, adding ``ln_distance`` and ``ln_value`` (null for zero trade)."""
    valid_df = df.filter(
        "distw_harmonic > 0 AND contig IS NOT NULL AND comlang_off IS NOT NULL"
    )
    return valid_df.selectExpr(
        "*", "ln(distw_harmonic) AS ln_distance", "ln(trade_value) AS ln_value"
    )


def with_classic_terms(pairs: DataFrame) -> DataFrame:
    """Compute ``CLASSIC_TERMS`` from the output of ``build_pair_panel``, dropping rows where any is undefined."""
    return with_cost_terms(
        pairs.filter("gdp_exporter > 0 AND gdp_importer > 0")
    ).selectExpr(
        "year",
        *ORDERED_PAIR,
        "trade_value",
        "ln_value",
        "1d AS intercept",
        "ln(gdp_exporter) AS ln_gdp_exporter",
        "ln(gdp_importer) AS ln_gdp_importer",
        *COST_TERMS,
    )


def build_coefficient_table(
    spark: SparkSession,
    terms: Sequence[str],
    coefficients: np.ndarray | None,
    n_obs: int,
) -> DataFrame:
    """Return one row per term, or an empty DataFrame if any coefficient is not identified."""
    is_identified = coefficients is not None and not np.isnan(coefficients).any()
    rows = (
        [(term, value, n_obs) for term, value in zip(terms, coefficients)]
        if is_identified
        else []
    )
    return literal_frame(spark, rows, "term string, coefficient double, n_obs bigint")
