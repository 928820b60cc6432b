"""DuckDB SQL equivalents of the data quality jobs."""

from tradeloom.jobs.shared_sql import (
    RECORD_KEY_SQL,
    parse_double_sql,
    string_list_sql,
    build_query,
    trim_sql,
)
from tradeloom.operators.gravity import CATALOG_VARIABLES

RULE_VIOLATIONS_SQL = build_query(
    """
    SELECT row_id, reason
    FROM (SELECT row_id,
                 unnest(['bad_year', 'bad_reporter', 'bad_partner', 'bad_product', 'bad_value', 'repeated']) AS reason,
                 unnest(rules) AS is_met
          FROM checked)
    WHERE is_met IS NOT TRUE
    """,
    checked=f"""
        SELECT row_id,
               [year IS NOT NULL, reporter_iso IN (SELECT iso3 FROM code_table),
                partner_iso = 'W00' OR partner_iso IN (SELECT iso3 FROM code_table),
                regexp_full_match(cmd_code, 'TOTAL|([0-9][0-9]){{1,3}}'),
                isfinite(primary_value) AND primary_value >= 0,
                row_id = min(row_id) OVER (PARTITION BY {RECORD_KEY_SQL}, reporter_code, cmd_desc, qty_unit_code, qty,
                                                        net_wgt, primary_value, is_reported)] AS rules
        FROM dated_trade
    """,
)

JOIN_COVERAGE_SQL = build_query("""
    SELECT year, reporter_iso, count(*) AS row_count, count(ny_gdp_mktp_cd_reporter) AS with_reporter_gdp,
           count(ny_gdp_mktp_cd_partner) AS with_partner_gdp,
           count(distw_harmonic + contig + comlang_off) AS with_gravity,
           count(*) FILTER (is_complete) AS complete_rows, coalesce(sum(primary_value), 0) AS total_value,
           coalesce(sum(primary_value) FILTER (is_complete), 0) AS complete_value
    FROM (SELECT *, ny_gdp_mktp_cd_reporter + ny_gdp_mktp_cd_partner + distw_harmonic + contig + comlang_off
                        + primary_value IS NOT NULL AS is_complete
          FROM full_panel)
    WHERE year IS NOT NULL AND reporter_iso IS NOT NULL GROUP BY ALL
""")

COUNTRY_CODE_AUDIT_SQL = build_query(
    f"""
    SELECT *, code IN (SELECT iso3 FROM code_table) AS is_known,
           (SELECT iso3 FROM code_table
            WHERE iso3 = upper({trim_sql("code")}) AND code NOT IN (SELECT iso3 FROM code_table)) AS suggested
    FROM (SELECT code, count(*) FILTER (place = 1) AS reporter_rows, count(*) FILTER (place = 2) AS partner_rows,
                 count(*) FILTER (place = 3) AS indicator_rows, count(*) FILTER (place = 4) AS origin_rows,
                 count(*) FILTER (place = 5) AS destination_rows
          FROM mentions WHERE code IS NOT NULL GROUP BY code)
    """,
    mentions="""
        SELECT reporter_iso AS code, 1 AS place FROM trade_flows
        UNION ALL SELECT partner_iso, 2 FROM trade_flows
        UNION ALL SELECT economy, 3 FROM indicator_values
        UNION ALL SELECT iso3_o, 4 FROM gravity_raw
        UNION ALL SELECT iso3_d, 5 FROM gravity_raw
    """,
)

GRAVITY_CONFLICTS_SQL = build_query(f"""
    SELECT pair_key, variable, count(DISTINCT value) AS distinct_values, min(value) AS min_value,
           max(value) AS max_value, arg_min(value, line_no) AS kept_value
    FROM (SELECT *, {parse_double_sql("cell")} AS value
          FROM (SELECT pair_key, line_no, unnest([{string_list_sql(CATALOG_VARIABLES)}]) AS variable,
                       unnest([{", ".join(CATALOG_VARIABLES)}]) AS cell
                FROM pair_lines))
    GROUP BY ALL HAVING distinct_values > 1
""")

REPORTING_GAPS_SQL = build_query(
    """
    SELECT reporter_iso, flow_code, min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year,
           count(*)::INTEGER AS gap_years
    FROM (SELECT *, year - row_number() OVER (PARTITION BY reporter_iso, flow_code ORDER BY year) AS run
          FROM expected ANTI JOIN reported USING (reporter_iso, flow_code, year))
    GROUP BY reporter_iso, flow_code, run
    """,
    reported="""
        SELECT * FROM dated_trade
        WHERE freq_code = 'A' AND flow_code IN ('M', 'X') AND reporter_iso IS NOT NULL AND year BETWEEN 2012 AND 2023
    """,
    expected="""
        SELECT *, unnest(range(2012, 2024)) AS year
        FROM (SELECT DISTINCT reporter_iso, unnest(['M', 'X']) AS flow_code FROM reported)
    """,
)

CHAPTER_ROLLUP_CHECK_SQL = build_query("""
    SELECT *, CASE WHEN chapter_value IS NULL THEN 'no_total' WHEN line_value IS NULL THEN 'no_lines'
                   WHEN abs(chapter_value - line_value) < 0.5 THEN 'match' ELSE 'differs' END AS status
    FROM (SELECT year, reporter_iso, partner_iso, flow_code, cmd_code[:2] AS chapter,
                 sum(primary_value) FILTER (length(cmd_code) = 2) AS chapter_value,
                 sum(primary_value) FILTER (length(cmd_code) = 6) AS line_value,
                 count(DISTINCT cmd_code) FILTER (length(cmd_code) = 6) AS line_count
          FROM annual_goods
          WHERE regexp_full_match(cmd_code, '[0-9]{2}|[0-9]{6}') AND isfinite(primary_value)
            AND reporter_iso IS NOT NULL AND flow_code IS NOT NULL AND partner_iso <> 'W00'
          GROUP BY ALL)
""")

WORLD_TOTAL_CHECK_SQL = build_query("""
    SELECT *, partner_value / nullif(world_value, 0) AS coverage
    FROM (SELECT year, reporter_iso, flow_code, cmd_code,
                 sum(primary_value) FILTER (partner_iso = 'W00') AS world_value,
                 coalesce(sum(primary_value) FILTER (partner_iso IS DISTINCT FROM 'W00'), 0) AS partner_value,
                 count(DISTINCT nullif(partner_iso, 'W00')) AS partner_count
          FROM annual_goods
          WHERE isfinite(primary_value) AND reporter_iso || flow_code || cmd_code IS NOT NULL GROUP BY ALL)
    WHERE world_value IS NOT NULL
""")

_MIRROR_JOIN_SQL = """
    SELECT * FROM (SELECT * RENAME (trade_value AS import_value) FROM product_flows)
    FULL JOIN (SELECT year, exporter, importer, cmd_code, sum(primary_value) AS export_value
               FROM product_lines WHERE flow_code = 'X' GROUP BY ALL) USING (year, exporter, importer, cmd_code)
"""

MIRROR_FLOWS_SQL = build_query(
    """
    SELECT *, import_value / export_value AS ratio, coalesce(import_value, export_value) AS best_value,
           if(import_value IS NULL, 'exporter', if(export_value IS NULL, 'importer', 'both')) AS reported_by
    FROM both_reports
    """,
    both_reports=_MIRROR_JOIN_SQL,
)

RECONCILED_FLOWS_SQL = build_query(
    """
    SELECT year, exporter, importer, cmd_code, import_value, export_value, markup,
           CASE WHEN export_value IS NULL THEN 1 WHEN import_value IS NULL THEN 0
                WHEN as_importer + as_exporter = 0 THEN 0.5
                ELSE (1 / as_importer) / (1 / as_importer + 1 / as_exporter) END AS importer_weight,
           coalesce(exp(importer_weight * ln(import_value / markup) + (1 - importer_weight) * ln(export_value)),
                    import_value / markup, export_value) AS reconciled_value
    FROM (SELECT *, (sum(miss) OVER buyer + 10 * avg(miss) OVER ()) / (count(miss) OVER buyer + 10) AS as_importer,
                 (sum(miss) OVER seller + 10 * avg(miss) OVER ()) / (count(miss) OVER seller + 10) AS as_exporter
          FROM misses WINDOW buyer AS (PARTITION BY importer), seller AS (PARTITION BY exporter))
    """,
    both_reports=_MIRROR_JOIN_SQL,
    misses="""
        SELECT *, exp(coalesce(avg(gap) OVER (), 0)) AS markup, (gap - avg(gap) OVER ()) ^ 2 AS miss
        FROM (SELECT *, ln(import_value / export_value) AS uncut, if(abs(uncut) > 2, 2 * sign(uncut), uncut) AS gap
              FROM both_reports)
    """,
)

UNIT_VALUE_OUTLIERS_SQL = build_query("""
    SELECT row_id, year, exporter, importer, cmd_code, primary_value / net_wgt AS unit_value,
           median(primary_value / net_wgt) OVER product AS median_unit_value, unit_value / median_unit_value AS ratio
    FROM import_lines WHERE isfinite(net_wgt) AND net_wgt > 0
    WINDOW product AS (PARTITION BY cmd_code)
    QUALIFY count(*) OVER product >= 5 AND (ratio > 10 OR ratio < 0.1)
""")
