"""DuckDB SQL equivalents of the panel jobs."""

from tradeloom.config import GDP, POPULATION
from tradeloom.jobs.shared_sql import (
    GOODS_FILTER_SQL,
    parse_double_sql,
    build_query,
    parse_int_sql,
)
from tradeloom.operators.panel import YEARLY_VARIABLES
from tradeloom.sources.schemas import RECORD_KEY

PANEL_SQL = build_query("SELECT * FROM full_panel")

_TEXT_COLUMNS = [
    name for name in (*RECORD_KEY, "reporter_code", "cmd_desc") if name != "ref_period"
]
_EMPTY_AS_NULL_SQL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS
)

PANEL_FROM_CSV_SQL = build_query(
    f"SELECT * REPLACE ({_EMPTY_AS_NULL_SQL}) FROM full_panel"
)

SQUARE_PANEL_SQL = build_query("""
    SELECT m.year, exporter, importer, coalesce(trade_value, 0) AS trade_value,
           coalesce(product_count, 0) AS product_count, e.ny_gdp_mktp_cd AS gdp_exporter,
           i.ny_gdp_mktp_cd AS gdp_importer, distw_harmonic, contig, comlang_off
    FROM (SELECT DISTINCT year, importer FROM pair_flows) m
    JOIN (SELECT DISTINCT exporter FROM pair_flows) ON exporter <> importer
    LEFT JOIN pair_flows USING (year, exporter, importer)
    LEFT JOIN default_indicators e ON e.country_iso = exporter AND e.year = m.year
    LEFT JOIN default_indicators i ON i.country_iso = importer AND i.year = m.year
    LEFT JOIN directed_gravity ON origin = exporter AND destination = importer
""")

GRAVITY_BY_DIRECTION_AND_YEAR_SQL = build_query(
    f"""
    SELECT row_id, year, origin, destination, gravity_year,
           {", ".join(f"{parse_double_sql(name)} AS {name}" for name in YEARLY_VARIABLES)}
    FROM shipments
    LEFT JOIN editions ON iso3_o = origin AND iso3_d = destination AND gravity_year <= year
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gravity_year DESC, line_no) = 1
    """,
    shipments="""
        SELECT row_id, year, if(flow_code IN ('X', 'RX'), reporter_iso, partner_iso) AS origin,
               if(flow_code IN ('X', 'RX'), partner_iso, reporter_iso) AS destination
        FROM dated_trade WHERE freq_code = 'A'
    """,
    editions=f"SELECT *, {parse_int_sql('ref_year')} AS gravity_year FROM pair_lines",
)


def _asof_indicator_sql(name: str, series: str, role: str) -> str:
    history_sql = f"""
        FROM yearly_values v
        WHERE series = '{series}' AND country_iso = {role}_iso AND obs_value IS NOT NULL
          AND v.year BETWEEN 1000 AND 9999 AND v.year <= t.year
    """
    return f"""
        (SELECT arg_max(obs_value, v.year) {history_sql}) AS {name}_{role},
        (SELECT max(v.year) {history_sql}) AS {name}_{role}_year
    """


ASOF_INDICATORS_SQL = build_query(f"""
    SELECT row_id, year, {_asof_indicator_sql("gdp", GDP, "reporter")}, {_asof_indicator_sql("pop", POPULATION, "reporter")},
           {_asof_indicator_sql("gdp", GDP, "partner")}, {_asof_indicator_sql("pop", POPULATION, "partner")}
    FROM dated_trade t WHERE freq_code = 'A'
""")

MONTHLY_TO_ANNUAL_SQL = build_query(f"""
    SELECT t.*, month_count = 12 AS is_complete, r.ny_gdp_mktp_cd AS gdp_reporter, p.ny_gdp_mktp_cd AS gdp_partner
    FROM (SELECT TRY_CAST(ref_period[:4] AS INTEGER) AS year, reporter_iso, partner_iso, flow_code, cmd_code,
                 sum(primary_value) AS trade_value, count(DISTINCT ref_period) AS month_count
          FROM trade_flows
          WHERE {GOODS_FILTER_SQL} AND freq_code = 'M' AND isfinite(primary_value)
            AND regexp_full_match(ref_period, '[0-9]{{6}}') AND ref_period[5:] BETWEEN '01' AND '12'
            AND reporter_iso || partner_iso || flow_code || cmd_code IS NOT NULL
          GROUP BY ALL) t
    LEFT JOIN default_indicators r ON r.country_iso = reporter_iso AND r.year = t.year
    LEFT JOIN default_indicators p ON p.country_iso = partner_iso AND p.year = t.year
""")
