"""DuckDB reference queries for the output of the streaming jobs after all input has been processed.

The ingestion and panel streams produce the same final results as their batch jobs and reuse those queries.
"""

from tradeloom.jobs.shared_sql import RECORD_KEY_SQL, finite_or_null_sql, build_query

HOURLY_HEALTH_SQL = build_query("""
    SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER (len(record_list) > 0) AS ok_responses,
           count(*) FILTER (len(record_list) = 0) AS empty_responses,
           count(*) FILTER (record_list IS NULL) AS failed_responses,
           coalesce(sum(len(record_list)), 0)::BIGINT AS records
    FROM parsed_responses GROUP BY ALL
""")

LATEST_RECORDS_SQL = build_query(f"""
    SELECT *, count(*) OVER record AS versions, min(fetched_at) OVER record AS first_fetched_at
    FROM trade_flows WINDOW record AS (PARTITION BY {RECORD_KEY_SQL})
    QUALIFY row_number() OVER (record ORDER BY fetched_at DESC, row_id DESC) = 1
""")

COVERAGE_BY_REPORTER_SQL = build_query(f"""
    SELECT year, reporter_iso, count(*) AS row_count, count(DISTINCT partner_iso) AS partner_count,
           count(*) - count(value) AS missing_values, avg(value) AS mean_value, min(value) AS min_value,
           max(value) AS max_value,
           if(count(value) > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS std_value,
           max(fetched_at) AS last_fetched_at
    FROM (SELECT *, {finite_or_null_sql("primary_value")} AS value FROM dated_trade)
    WHERE year IS NOT NULL AND reporter_iso IS NOT NULL GROUP BY ALL
""")

OPEN_MIRROR_ALERTS_SQL = build_query("""
    SELECT year, exporter, importer, cmd_code,
           last(primary_value ORDER BY fetched_at, row_id) FILTER (flow_code = 'M') AS import_value,
           last(primary_value ORDER BY fetched_at, row_id) FILTER (flow_code = 'X') AS export_value
    FROM product_lines GROUP BY ALL HAVING import_value > 2 * export_value OR export_value > 2 * import_value
""")
