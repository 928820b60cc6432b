"""DuckDB SQL equivalents of the report jobs."""

from itertools import combinations

from tradeloom.config import DEFAULT_GRAVITY_VARIABLES, DEFAULT_SERIES
from tradeloom.jobs.shared_sql import string_list_sql, series_column_name, build_query

PANEL_VARIABLES = (
    "year",
    "qty_unit_code",
    "qty",
    "net_wgt",
    "primary_value",
    *(
        f"{series_column_name(series)}_{role}"
        for role in ("reporter", "partner")
        for series in DEFAULT_SERIES
    ),
    *DEFAULT_GRAVITY_VARIABLES,
)


def _statistics_sql(expr: str, prefix: str = "") -> str:
    return f"""
        count({expr}) AS {prefix}count, avg({expr}) AS {prefix}mean,
        if(count({expr}) > 1 AND min({expr}) = max({expr}), 0, stddev_samp({expr})) AS {prefix}std,
        min({expr}) AS {prefix}min, quantile_cont({expr}, 0.25) AS {prefix}p25,
        quantile_cont({expr}, 0.5) AS {prefix}p50, quantile_cont({expr}, 0.75) AS {prefix}p75,
        max({expr}) AS {prefix}max
    """


def _wide_statistics_sql(key: str) -> str:
    aggregates_sql = ", ".join(
        _statistics_sql(f"{name}::DOUBLE", f"{name}_") for name in PANEL_VARIABLES
    )
    return build_query(
        f"SELECT {key}, {aggregates_sql} FROM full_panel WHERE {key} IS NOT NULL GROUP BY {key}"
    )


SUMMARY_REPORT_SQL = build_query(f"""
    SELECT unnest(['Yearly_Reporters', 'CountryYearMatrix', 'MissingData', 'ProductSummary', 'WB_Variable_Map',
                   'Unique_Combos_Year', 'Stats_by_Reporter', 'Stats_by_Year', 'Stats_by_Product']) AS sheet,
           unnest(range(1, 10))::INTEGER AS position,
           unnest([years, dated_reporters, years, product_years, legend_rows, years, reporters, years, products])
               AS row_count
    FROM (SELECT count(DISTINCT year) AS years, count(DISTINCT reporter_iso) AS reporters,
                 count(DISTINCT reporter_iso) FILTER (year IS NOT NULL) AS dated_reporters,
                 count(DISTINCT cmd_code) AS products, count(DISTINCT year || ':' || cmd_code) AS product_years,
                 (SELECT count(*) FROM indicator_catalog WHERE series IN ({string_list_sql(DEFAULT_SERIES)})) AS legend_rows
          FROM dated_trade HAVING count(*) > 0)
""")

REPORTERS_PER_YEAR_SQL = build_query("""
    SELECT year, count(DISTINCT reporter_iso) AS unique_reporters FROM dated_trade WHERE year IS NOT NULL GROUP BY ALL
""")

REPORTER_YEAR_COUNTS_SQL = build_query(
    """
    SELECT reporter_iso, year, count(row_id) AS obs_count
    FROM (SELECT reporter_iso, unnest((SELECT list(DISTINCT year) FROM keyed)) AS year
          FROM (SELECT DISTINCT reporter_iso FROM keyed))
    LEFT JOIN keyed USING (reporter_iso, year) GROUP BY ALL
    """,
    keyed="SELECT * FROM dated_trade WHERE year IS NOT NULL AND reporter_iso IS NOT NULL",
)

MISSING_DATA_SQL = build_query("""
    SELECT year, count(*) - count(COLUMNS(* EXCLUDE (year, row_id, fetched_at)))
    FROM full_panel WHERE year IS NOT NULL GROUP BY year
""")

PRODUCT_SUMMARY_SQL = build_query("""
    SELECT year, cmd_code, count(*) AS obs_count
    FROM dated_trade WHERE year IS NOT NULL AND cmd_code IS NOT NULL GROUP BY ALL
""")

COMBINATIONS_PER_YEAR_SQL = build_query("""
    SELECT year, count(DISTINCT [reporter_iso, partner_iso, cmd_code]) AS unique_combos
    FROM dated_trade WHERE year IS NOT NULL GROUP BY ALL
""")

STATS_LONG_SQL = build_query(
    " UNION ALL ".join(
        f"""SELECT '{key}' AS grouped_by, {key}::VARCHAR AS group_value, variable, {_statistics_sql("value")}
            FROM panel_cells WHERE {key} IS NOT NULL GROUP BY {key}, variable"""
        for key in ("reporter_iso", "year", "cmd_code")
    ),
    panel_cells=f"""
        SELECT reporter_iso, year, cmd_code, unnest([{string_list_sql(PANEL_VARIABLES)}]) AS variable,
               unnest([{", ".join(PANEL_VARIABLES)}]) AS value
        FROM full_panel
    """,
)

STATS_BY_REPORTER_SQL = _wide_statistics_sql("reporter_iso")
STATS_BY_YEAR_SQL = _wide_statistics_sql("year")
STATS_BY_PRODUCT_SQL = _wide_statistics_sql("cmd_code")

_CORRELATION_PAIRS_SQL = ", ".join(
    f"""{{variable_a: '{a}', variable_b: '{b}', n_obs: regr_count({a}, {b})::BIGINT,
          correlation: if(min({a} + 0 * {b}) < max({a} + 0 * {b}) AND min({b} + 0 * {a}) < max({b} + 0 * {a}),
                          corr({a}, {b}), NULL)}}"""
    for a, b in combinations(sorted(PANEL_VARIABLES), 2)
)

CORRELATIONS_SQL = build_query(
    f"SELECT unnest(pairs, recursive := true) FROM (SELECT [{_CORRELATION_PAIRS_SQL}] AS pairs FROM full_panel)"
)
