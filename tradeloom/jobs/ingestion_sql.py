"""DuckDB SQL equivalents of the ingestion jobs."""

from tradeloom.jobs.shared_sql import parse_double_sql, build_query


def _json_number_sql(path: str) -> str:
    return parse_double_sql(f"(record ->> '$.{path}')")


FLATTENED_RECORDS_SQL = build_query(f"""
    SELECT response_id, record_no, record ->> 'typeCode' AS type_code, record ->> 'freqCode' AS freq_code,
           record ->> 'period' AS ref_period, record ->> 'reporterCode' AS reporter_code,
           record ->> 'reporterISO' AS reporter_iso, record ->> 'flowCode' AS flow_code,
           record ->> 'partnerISO' AS partner_iso, record ->> 'cmdCode' AS cmd_code,
           record ->> 'cmdDesc' AS cmd_desc, {_json_number_sql("primaryValue")} AS primary_value,
           {_json_number_sql("netWgt")} AS net_wgt, {_json_number_sql("quantity.amount")} AS quantity_amount,
           record ->> '$.quantity.unit.code' AS quantity_unit_code,
           record ->> '$.quantity.unit.abbr' AS quantity_unit_abbr, record ->> '$.estimate.flag' AS estimate_flag,
           if(json_type(record, '$.isReported') = 'BOOLEAN', (record ->> 'isReported') = 'true', NULL)
               AS is_reported
    FROM response_records
""")

REJECTED_RESPONSES_SQL = build_query(r"""
    SELECT response_id, request_year, reporter_code,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'no_body'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN record_list IS NOT NULL THEN 'empty'
                ELSE 'unrecognised' END AS reason,
           if(json_type(document, '$.error') = 'VARCHAR', document ->> '$.error', NULL) AS error_text
    FROM parsed_responses WHERE coalesce(len(record_list), 0) = 0
""")

RECORDS_PER_REQUEST_SQL = build_query(f"""
    SELECT request_year, reporter_code, count(DISTINCT response_id) AS responses, count(*) AS records,
           sum({_json_number_sql("primaryValue")}) AS total_value
    FROM response_records GROUP BY ALL
""")

PENDING_REQUESTS_SQL = build_query("""
    SELECT year AS request_year, r.reporter_code, count(response_id) AS attempts, max(fetched_at) AS last_tried,
           ((row_number() OVER (PARTITION BY year ORDER BY r.reporter_code) + 19) // 20)::INTEGER AS batch_no
    FROM all_requests r
    LEFT JOIN parsed_responses p ON p.request_year = r.year AND p.reporter_code = r.reporter_code
    GROUP BY year, r.reporter_code HAVING count(record_list) = 0
""")
