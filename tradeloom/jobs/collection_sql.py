"""DuckDB SQL equivalents of the collection jobs."""

from tradeloom.config import DEFAULT_GRAVITY_VARIABLES
from tradeloom.jobs.shared_sql import collapse_pairs_sql, zero_pad_sql, build_query

COUNTRY_CODES_SQL = build_query("SELECT * FROM code_table")

COLLAPSED_GRAVITY_SQL = build_query(
    collapse_pairs_sql(DEFAULT_GRAVITY_VARIABLES, "pair_key")
)

KNOWN_COUNTRY_INDICATORS_SQL = build_query("SELECT * FROM known_indicators")

LOADED_TRADE_SQL = build_query(
    "SELECT *, coalesce(partner_iso IN (SELECT iso3 FROM builtin_countries), false) AS in_merged FROM default_slice"
)

ROWS_PER_REQUEST_SQL = build_query(f"""
    SELECT r.year, coalesce(r.reporter_code, 'total') AS reporter_code, count(row_id) AS row_count,
           count(row_id) = 0 AS is_empty
    FROM all_requests r
    LEFT JOIN default_slice t ON t.year = r.year AND {zero_pad_sql("t.reporter_code")} = r.reporter_code
    GROUP BY r.year, ROLLUP (r.reporter_code)
""")

CAPPED_SLICES_SQL = build_query(f"""
    SELECT row_id, year, code AS reporter_code, row_number() OVER (slice ORDER BY row_id) AS position,
           count(*) OVER slice AS slice_rows, slice_rows > 500000 AS truncated,
           partner_iso, cmd_code, primary_value
    FROM (SELECT *, {zero_pad_sql("reporter_code")} AS code FROM dated_trade)
    WHERE year IS NOT NULL AND code IS NOT NULL
    WINDOW slice AS (PARTITION BY year, code)
    QUALIFY position <= 500000
""")
