"""DuckDB SQL views shared by the reference queries of multiple jobs.

Reference queries define each job's expected output, favoring clarity over performance. Tests compare the
Spark results against them. They run on the input tables, registered as views under their table names.
"""

import re
from collections.abc import Iterable

from tradeloom.config import DEFAULT_GRAVITY_VARIABLES, DEFAULT_SERIES
from tradeloom.functions.text import MISSING_TOKENS
from tradeloom.sources.schemas import RECORD_KEY


def string_list_sql(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double_sql(expr: str) -> str:
    whitespace = r"[ \t\n\r\f\v]*"
    number_pattern = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    return finite_or_null_sql(
        f"TRY_CAST(regexp_extract({expr}, '^{whitespace}{number_pattern}{whitespace}$', 1) AS DOUBLE)"
    )


def parse_int_sql(expr: str) -> str:
    return f"CASE WHEN {parse_double_sql(expr)} % 1 = 0 THEN TRY_CAST({parse_double_sql(expr)} AS INTEGER) END"


def zero_pad_sql(expr: str) -> str:
    return f"repeat('0', greatest(3 - length({expr}), 0)) || {expr}"


def trim_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def series_column_name(series: str) -> str:
    return series.lower().replace(".", "_")


def collapse_pairs_sql(variables: Iterable[str], group_key: str) -> str:
    aggregations = ", ".join(
        f"arg_min({parse_double_sql(name)}, line_no) AS {name}" for name in variables
    )
    return f"SELECT {group_key}, {aggregations} FROM pair_lines GROUP BY ALL"


def enrich_trade_sql(
    trade_view: str, indicators_view: str = "default_indicators", leading: str = ""
) -> str:
    """Build the panel query by joining indicators and gravity variables to a view with trade columns and ``year``."""
    indicator_columns = ", ".join(
        f"{role}.{series_column_name(series)} AS {series_column_name(series)}_{role}"
        for role in ("reporter", "partner")
        for series in DEFAULT_SERIES
    )
    return f"""
        SELECT {leading} row_id, type_code, freq_code, cl_code, t.year, reporter_code, reporter_iso, flow_code,
               partner_iso, partner2_code, cmd_code, cmd_desc, customs_code, mot_code, qty_unit_code,
               {finite_or_null_sql("qty")} AS qty, {finite_or_null_sql("net_wgt")} AS net_wgt,
               {finite_or_null_sql("primary_value")} AS primary_value, is_reported, fetched_at, {indicator_columns},
               distw_harmonic, contig, comlang_off
        FROM {trade_view} t
        LEFT JOIN {indicators_view} reporter ON reporter.country_iso = reporter_iso AND reporter.year = t.year
        LEFT JOIN {indicators_view} partner ON partner.country_iso = partner_iso AND partner.year = t.year
        LEFT JOIN directed_gravity ON origin = reporter_iso AND destination = partner_iso
    """


RECORD_KEY_SQL = ", ".join(RECORD_KEY)

GOODS_FILTER_SQL = "type_code = 'C' AND cl_code = 'HS' AND partner2_code = '0' AND customs_code = 'C00' AND mot_code = '0'"

_SERIES_PIVOT_SQL = ", ".join(
    f"max(obs_value) FILTER (series = '{series}') AS {series_column_name(series)}"
    for series in DEFAULT_SERIES
)

# Views are listed in dependency order: each may reference those defined above it.
_VIEWS = {
    "code_table": f"""
        SELECT iso3, country_code, 'builtin' AS source FROM builtin_countries
        UNION ALL
        SELECT iso3, arg_max({zero_pad_sql("country_code")}, line_no), 'mapping'
        FROM (SELECT line_no, upper({trim_sql("iso3")}) AS iso3, {trim_sql("country_code")} AS country_code
              FROM country_mapping)
        WHERE iso3 <> '' AND country_code <> '' AND iso3 NOT IN (SELECT iso3 FROM builtin_countries)
        GROUP BY iso3
    """,
    "all_requests": """
        SELECT DISTINCT CAST(unnest(range(2012, 2024)) AS INTEGER) AS year, country_code AS reporter_code
        FROM code_table
    """,
    "pair_lines": f"""
        SELECT *, least(iso3_o, iso3_d) AS country_a, greatest(iso3_o, iso3_d) AS country_b,
               country_a || '-' || country_b AS pair_key
        FROM gravity_raw
        WHERE iso3_o NOT IN ({string_list_sql(MISSING_TOKENS)}) AND iso3_d NOT IN ({string_list_sql(MISSING_TOKENS)})
    """,
    "pair_gravity": collapse_pairs_sql(
        DEFAULT_GRAVITY_VARIABLES, "country_a, country_b"
    ),
    "directed_gravity": """
        SELECT country_a AS origin, country_b AS destination, distw_harmonic, contig, comlang_off FROM pair_gravity
        UNION SELECT country_b, country_a, distw_harmonic, contig, comlang_off FROM pair_gravity
    """,
    "yearly_values": f"""
        SELECT economy AS country_iso, TRY_CAST(time_code[3:] AS INTEGER) AS year, series,
               max({finite_or_null_sql("obs_value")}) AS obs_value
        FROM indicator_values
        WHERE time_code = 'YR' || TRY_CAST(time_code[3:] AS INTEGER)
        GROUP BY ALL
    """,
    "default_indicators": f"""
        SELECT country_iso, year, {_SERIES_PIVOT_SQL}
        FROM yearly_values WHERE series IN ({string_list_sql(DEFAULT_SERIES)}) GROUP BY ALL
    """,
    "known_indicators": """
        SELECT * FROM default_indicators
        WHERE country_iso IN (SELECT iso3 FROM code_table) AND year BETWEEN 2012 AND 2023
    """,
    "dated_trade": f"SELECT *, {parse_int_sql('ref_period')} AS year FROM trade_flows",
    "dated_refetches": f"SELECT *, {parse_int_sql('ref_period')} AS year FROM trade_refetches",
    "annual_goods": f"SELECT * FROM dated_trade WHERE {GOODS_FILTER_SQL} AND freq_code = 'A' AND year IS NOT NULL",
    "default_slice": f"""
        SELECT * FROM annual_goods
        WHERE flow_code = 'M' AND regexp_full_match(cmd_code, '[0-9]{{2}}') AND year BETWEEN 2012 AND 2023
          AND {zero_pad_sql("reporter_code")} IN (SELECT country_code FROM code_table)
    """,
    "full_panel": enrich_trade_sql("dated_trade"),
    "product_lines": """
        SELECT *, if(flow_code = 'M', partner_iso, reporter_iso) AS exporter,
               if(flow_code = 'M', reporter_iso, partner_iso) AS importer, cmd_code[:2] AS chapter
        FROM annual_goods
        WHERE flow_code IN ('M', 'X') AND regexp_full_match(cmd_code, '[0-9]{6}')
          AND isfinite(primary_value) AND primary_value > 0 AND reporter_iso <> partner_iso
          AND regexp_full_match(reporter_iso, '[A-Z]{3}') AND regexp_full_match(partner_iso, '[A-Z]{3}')
    """,
    "import_lines": "SELECT * FROM product_lines WHERE flow_code = 'M'",
    "product_flows": """
        SELECT year, exporter, importer, cmd_code, sum(primary_value) AS trade_value FROM import_lines GROUP BY ALL
    """,
    "pair_flows": """
        SELECT year, exporter, importer, sum(trade_value) AS trade_value, count(*) AS product_count
        FROM product_flows GROUP BY ALL
    """,
    "export_shares": """
        SELECT *, trade_value / sum(trade_value) OVER (PARTITION BY year, exporter) AS export_share,
               sum(trade_value) OVER (PARTITION BY year, cmd_code)
                   / sum(trade_value) OVER (PARTITION BY year) AS world_share
        FROM (SELECT year, exporter, cmd_code, sum(trade_value) AS trade_value FROM product_flows GROUP BY ALL)
    """,
    "parsed_responses": """
        SELECT *, CASE WHEN json_type(content) = 'ARRAY'
                        AND len(list_filter(json_type(content, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                       THEN json_extract(content, '$[*]') END AS record_list
        FROM (SELECT *, if(json_type(document) = 'ARRAY', document, document -> '$.dataset') AS content
              FROM (SELECT DISTINCT *, CAST(if(json_valid(body), body, NULL) AS JSON) AS document
                    FROM trade_responses))
    """,
    "response_records": """
        SELECT response_id, request_year, reporter_code, unnest(record_list) AS record,
               CAST(generate_subscripts(record_list, 1) AS INTEGER) AS record_no
        FROM parsed_responses
    """,
}


def build_query(select_sql: str, **extra_views: str) -> str:
    """Return ``select_sql`` with the shared and extra views it depends on prepended as CTEs."""
    ctes, combined_sql = [], select_sql
    for name, view_sql in reversed({**_VIEWS, **extra_views}.items()):
        if re.search(rf"\b{name}\b", combined_sql):
            ctes.insert(0, f"{name} AS ({view_sql})")
            combined_sql += f" {view_sql}"
    return f"WITH RECURSIVE {', '.join(ctes)} {select_sql}" if ctes else select_sql
