"""DuckDB reference queries for the study jobs."""

from tradeloom.functions.text import MISSING_TOKENS
from tradeloom.jobs.shared_sql import (
    parse_double_sql,
    enrich_trade_sql,
    string_list_sql,
    zero_pad_sql,
    build_query,
)
from tradeloom.operators.gravity import CATALOG_VARIABLES

_VALIDITY_PREDICATES = {
    **{name: f"{parse_double_sql(name)} IS NOT NULL" for name in CATALOG_VARIABLES},
    **{
        name: f"{name} NOT IN ({string_list_sql(MISSING_TOKENS)})"
        for name in ("ref_year", "pact_type")
    },
}

_VIEWS = {
    "study_codes": """
        SELECT DISTINCT study_id, country_code AS reporter_code
        FROM study_configs JOIN code_table
          ON reporters = ['all'] OR list_contains([upper(entry) FOR entry IN reporters], iso3)
    """,
    "study_economies": """
        SELECT DISTINCT study_id, upper(entry) AS economy
        FROM (SELECT study_id, unnest(reporters || partners) AS entry FROM study_configs
              UNION ALL
              SELECT study_id, iso3 FROM study_configs JOIN code_table ON reporters = ['all'] OR partners = ['all'])
        WHERE upper(entry) <> 'ALL'
    """,
    "study_values": """
        SELECT study_id, country_iso, year, series,
               coalesce(if(use_codes, NULL, description), series) AS label, obs_value
        FROM study_configs
        JOIN study_economies USING (study_id)
        JOIN yearly_values ON country_iso = economy
        LEFT JOIN (SELECT DISTINCT ON (series) series, description FROM indicator_catalog ORDER BY line_no DESC)
          USING (series)
        WHERE list_contains(series_list, series) AND list_contains(year_list, year)
    """,
    "study_rows": f"""
        SELECT s.study_id, t.*, partners = ['all'] OR list_contains(partners, partner_iso) AS is_kept
        FROM study_configs s
        JOIN study_codes c USING (study_id)
        JOIN annual_goods t ON {zero_pad_sql("t.reporter_code")} = c.reporter_code AND t.flow_code = s.flow_code
        WHERE list_contains(year_list, year)
          AND if(regexp_full_match(cmd_level, 'AG[0-9]+'),
                 regexp_full_match(cmd_code, '[0-9]*') AND length(cmd_code) = TRY_CAST(cmd_level[3:] AS INTEGER),
                 cmd_code = cmd_level)
    """,
    "variable_counts": " UNION ALL ".join(
        f"""SELECT '{name}' AS variable, {index} AS place, {name in CATALOG_VARIABLES} AS is_numeric,
                   count(DISTINCT pair_key) AS pairs_with_value FROM pair_lines WHERE {predicate}"""
        for index, (name, predicate) in enumerate(_VALIDITY_PREDICATES.items())
    ),
    "study_variables": """
        SELECT study_id, variable,
               row_number() OVER (PARTITION BY study_id
                                  ORDER BY list_position(gravity_list, variable), place)::INTEGER AS position,
               is_numeric, pairs_with_value
        FROM study_configs
        JOIN variable_counts ON if(gravity_list = ['all'], is_numeric, list_contains(gravity_list, variable))
    """,
}

DEFAULT_STUDY_PANEL_SQL = build_query(
    enrich_trade_sql("default_slice", "known_indicators")
)

STUDY_OUTPUT_COUNTS_SQL = build_query(
    """
    SELECT study_id,
           (SELECT count(DISTINCT (country_iso, year)) FROM study_values WHERE study_id = s.study_id)
               AS indicator_rows,
           coalesce(loaded, 0) AS loaded_rows, coalesce(years, 0) AS years_saved, coalesce(kept, 0) AS merged_rows,
           if(merge_data, merged_rows, 0) AS panel_rows,
           if(panel_rows > 0, (SELECT count(*) FROM study_variables WHERE study_id = s.study_id), 0)
               AS gravity_columns,
           if(panel_rows > 0, 9, 0)::BIGINT AS report_tables
    FROM study_configs s
    LEFT JOIN (SELECT study_id, count(*) AS loaded, count(DISTINCT year) AS years, count(*) FILTER (is_kept) AS kept
               FROM study_rows GROUP BY ALL) USING (study_id)
    """,
    **_VIEWS,
)

REPORTER_CODES_SQL = build_query(
    "SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY reporter_code)::INTEGER AS position FROM study_codes",
    **_VIEWS,
)

UNKNOWN_REPORTERS_SQL = build_query("""
    SELECT * FROM (SELECT study_id, generate_subscripts(reporters, 1)::INTEGER AS position,
                          unnest(reporters) AS reporter
                   FROM study_configs WHERE reporters IS DISTINCT FROM ['all'])
    WHERE reporter IS NOT NULL AND upper(reporter) NOT IN (SELECT iso3 FROM code_table)
""")

ECONOMY_UNIVERSE_SQL = build_query(
    "SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY economy)::INTEGER AS position FROM study_economies",
    **_VIEWS,
)

STUDY_INDICATORS_SQL = build_query("SELECT * FROM study_values", **_VIEWS)

STUDY_TRADE_SQL = build_query(
    """
    SELECT study_id, row_id, year, reporter_iso, partner_iso, flow_code, cmd_code, qty, net_wgt, primary_value
    FROM study_rows WHERE is_kept
    """,
    **_VIEWS,
)

STUDY_VARIABLES_SQL = build_query("SELECT * FROM study_variables", **_VIEWS)

INDICATOR_LEGEND_SQL = build_query("""
    SELECT study_id, row_number() OVER (PARTITION BY study_id ORDER BY line_no)::INTEGER AS position,
           series, description
    FROM (SELECT study_id, line_no, series, description
          FROM study_configs JOIN indicator_catalog ON list_contains(series_list, series) WHERE NOT use_codes
          UNION ALL
          SELECT study_id, generate_subscripts(series_list, 1), unnest(series_list), '(Default Code Used)'
          FROM study_configs WHERE use_codes)
    WHERE series IS NOT NULL
""")
