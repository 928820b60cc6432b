"""Log-linear gravity models, fitted by ordinary least squares (OLS) on positive trade flows."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.models.absorption import absorb_fixed_effects
from tradeloom.models.design import (
    CLASSIC_TERMS,
    COST_TERMS,
    COUNTRY_YEAR_EFFECTS,
    ORDERED_PAIR,
    build_coefficient_table,
    with_classic_terms,
    with_cost_terms,
)
from tradeloom.models.linear import (
    COLLINEARITY_TOLERANCE,
    clustered_standard_errors,
    cross_products,
    gram_matrix,
    least_squares,
    sum_arrays,
    symmetric_from_triangle,
)
from tradeloom.operators.ranking import add_row_numbers
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.sizing import broadcast_if_small
from tradeloom.plans.workspace import materialize

_COLUMNS = (*CLASSIC_TERMS, "ln_value")


def fit_classic(pairs: DataFrame) -> DataFrame:
    """Regress log trade on log GDPs and trade costs, with standard errors clustered by ordered pair.

    Returns an empty DataFrame if the model is not identified.
    """
    observations = materialize(with_classic_terms(pairs.filter("trade_value > 0")))
    gram = gram_matrix(observations, _COLUMNS)
    coefficients, rows = least_squares(gram), []
    if not np.isnan(coefficients).any():
        std_errors = clustered_standard_errors(
            observations, _COLUMNS, gram, coefficients, ORDERED_PAIR
        )
        n_obs = gram[0, 0]
        sum_y = gram[0, -1]
        sum_y_squared = gram[-1, -1]
        total_ss = sum_y_squared - sum_y**2 / n_obs
        residual_ss = sum_y_squared - coefficients @ gram[:-1, -1]
        r_squared = (
            1 - residual_ss / total_ss
            if total_ss > COLLINEARITY_TOLERANCE * sum_y_squared
            else None
        )
        rows = [
            (*estimate, int(n_obs), r_squared)
            for estimate in zip(CLASSIC_TERMS, coefficients, std_errors)
        ]
    schema = "term string, coefficient double, std_error double, n_obs bigint, r_squared double"
    return literal_frame(pairs.sparkSession, rows, schema)


def bootstrap_term(
    pairs: DataFrame, term: str = "ln_distance", replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of one ``fit_classic`` term.

    Ordered pairs are resampled as clusters. Each replicate needs only the cross products of its sampled pairs,
    so the observations are scanned once.
    """
    spark = pairs.sparkSession
    term_idx = CLASSIC_TERMS.index(term)
    schema = "term string, replicates int, coefficient double, std_error double, ci_low double, ci_high double"
    # Parse the two three-letter codes as one base-36 number to get a sort key that is independent of row order.
    pair_key = F.conv(F.concat(*ORDERED_PAIR), 36, 10).cast("long").alias("code")
    observations = with_classic_terms(pairs.filter("trade_value > 0"))
    clusters = materialize(
        observations.groupBy(pair_key).agg(cross_products(_COLUMNS).alias("sums"))
    )
    sums_agg = sum_arrays("sums", math.comb(len(_COLUMNS) + 1, 2))
    n_clusters, sums = clusters.agg(F.count("*"), sums_agg).first()
    coefficients = least_squares(symmetric_from_triangle(sums))
    if np.isnan(coefficients).any():
        return literal_frame(spark, [], schema)

    indexed = add_row_numbers(
        clusters.withColumn("sample", F.lit(0)), ["sample"], "code"
    ).select("position", "sums")
    draws = spark.range(replicates * n_clusters).select(
        (F.col("id") % replicates).alias("replicate"),
        (F.pmod(F.xxhash64("id", F.lit(seed)), n_clusters) + 1).alias("position"),
    )
    samples = (
        draws.join(broadcast_if_small(indexed), "position")
        .groupBy("replicate")
        .agg(sums_agg)
        .collect()
    )
    estimates = np.array(
        [
            least_squares(symmetric_from_triangle(sums))[term_idx]
            for _, sums in sorted(samples)
        ]
    )
    std_error = np.nanstd(estimates, ddof=1)
    interval = np.nanpercentile(estimates, [2.5, 97.5])
    return literal_frame(
        spark,
        [(term, replicates, coefficients[term_idx], std_error, *interval)],
        schema,
    )


def fit_with_effects(flows: DataFrame) -> DataFrame:
    """Regress log product flows on trade costs with exporter-year, importer-year and product fixed effects."""
    observations = with_cost_terms(flows.filter("trade_value > 0"))
    absorbed = absorb_fixed_effects(
        observations, [*COUNTRY_YEAR_EFFECTS, ["cmd_code"]], [*COST_TERMS, "ln_value"]
    )
    coefficients = least_squares(absorbed.gram, absorbed.scale)
    return build_coefficient_table(
        flows.sparkSession, COST_TERMS, coefficients, absorbed.n_obs
    )


def fit_per_product(
    flows: DataFrame, min_observations: int = 30, min_pairs: int = 5
) -> DataFrame:
    """Regress log flows on log GDPs and log distance for each product with enough data to identify the model.

    The regressions are solved from covariances by Cramer's rule, so even the largest product needs only one
    aggregation.
    """
    log_flows = flows.filter(
        "gdp_exporter > 0 AND gdp_importer > 0 AND distw_harmonic > 0"
    ).selectExpr(
        "cmd_code",
        "least(exporter, importer) || greatest(exporter, importer) AS pair",
        "ln(gdp_exporter) AS e",
        "ln(gdp_importer) AS i",
        "ln(distw_harmonic) AS d",
        "ln(trade_value) AS y",
    )
    moments = log_flows.groupBy("cmd_code").agg(
        F.count("*").alias("n_obs"),
        F.count_distinct("pair").alias("pairs"),
        *(F.avg(name).alias(f"mean_{name}") for name in "eidy"),
        *(F.expr(f"min({name}) < max({name}) AS varies_{name}") for name in "eidy"),
        *(
            F.covar_pop(*cols).alias(cols)
            for cols in ("ee", "ei", "ed", "ii", "id", "dd", "ey", "iy", "dy", "yy")
        ),
    )
    eligible_products = moments.filter(
        (F.col("n_obs") >= min_observations) & (F.col("pairs") >= min_pairs)
    )
    cofactors = eligible_products.selectExpr(
        "*",
        "ii * dd - id * id AS c_ee",
        "ed * id - ei * dd AS c_ei",
        "ei * id - ed * ii AS c_ed",
        "ee * dd - ed * ed AS c_ii",
        "ei * ed - ee * id AS c_id",
        "ee * ii - ei * ei AS c_dd",
    ).withColumn("determinant", F.expr("ee * c_ee + ei * c_ei + ed * c_ed"))
    is_full_rank = f"varies_e AND varies_i AND varies_d AND determinant > {COLLINEARITY_TOLERANCE} * ee * ii * dd"
    slopes = cofactors.filter(is_full_rank).selectExpr(
        "*",
        "(c_ee * ey + c_ei * iy + c_ed * dy) / determinant AS b_gdp_exporter",
        "(c_ei * ey + c_ii * iy + c_id * dy) / determinant AS b_gdp_importer",
        "(c_ed * ey + c_id * iy + c_dd * dy) / determinant AS b_distance",
    )
    return slopes.selectExpr(
        "cmd_code",
        "n_obs",
        "mean_y - b_gdp_exporter * mean_e - b_gdp_importer * mean_i - b_distance * mean_d AS intercept",
        "b_gdp_exporter",
        "b_gdp_importer",
        "b_distance",
        "if(varies_y, (b_gdp_exporter * ey + b_gdp_importer * iy + b_distance * dy) / yy, NULL) AS r_squared",
    )
