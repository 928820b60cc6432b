"""DuckDB SQL equivalent of ``gravity_by_product``, the only model job with a closed-form solution."""

from tradeloom.jobs.shared_sql import build_query


def _residualize_sql(column: str, regressor: str) -> str:
    return f"{column} - regr_slope({column}, {regressor}) OVER (PARTITION BY cmd_code) * {regressor}"


# Orthogonalize the regressors (Gram-Schmidt), then recover the coefficients by back substitution.
GRAVITY_BY_PRODUCT_SQL = build_query(
    """
    SELECT cmd_code, n_obs, intercept, b_gdp_exporter, b_gdp_importer, b_distance, r_squared
    FROM (SELECT cmd_code, count(*) AS n_obs, regr_slope(y, d2) AS b_distance,
                 regr_slope(y, i1) - b_distance * regr_slope(d, i1) AS b_gdp_importer,
                 regr_slope(y, e) - b_gdp_importer * regr_slope(i, e) - b_distance * regr_slope(d, e)
                     AS b_gdp_exporter,
                 avg(y) - b_gdp_exporter * avg(e) - b_gdp_importer * avg(i) - b_distance * avg(d) AS intercept,
                 if(min(y) < max(y), regr_r2(y, e) + regr_r2(y, i1) + regr_r2(y, d2), NULL) AS r_squared
          FROM second_step GROUP BY cmd_code
          HAVING n_obs >= 30 AND count(DISTINCT pair) >= 5 AND least(var_pop(e), var_pop(i1), var_pop(d2)) > 1e-18)
    """,
    log_flows="""
        SELECT cmd_code, list_sort([exporter, importer]) AS pair, ln(trade_value) AS y,
               ln(x.ny_gdp_mktp_cd) AS e, ln(m.ny_gdp_mktp_cd) AS i, ln(distw_harmonic) AS d
        FROM product_flows f
        JOIN default_indicators x ON x.country_iso = exporter AND x.year = f.year AND x.ny_gdp_mktp_cd > 0
        JOIN default_indicators m ON m.country_iso = importer AND m.year = f.year AND m.ny_gdp_mktp_cd > 0
        JOIN directed_gravity ON origin = exporter AND destination = importer AND distw_harmonic > 0
    """,
    first_step=f"SELECT *, {_residualize_sql('i', 'e')} AS i1, {_residualize_sql('d', 'e')} AS d1 FROM log_flows",
    second_step=f"SELECT *, {_residualize_sql('d1', 'i1')} AS d2 FROM first_step",
)
