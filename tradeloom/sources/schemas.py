"""Declared schemas of the input tables. Codes are strings to preserve leading zeros."""

TRADE_SCHEMA = """
    row_id bigint, type_code string, freq_code string, cl_code string, ref_period string,
    reporter_code string, reporter_iso string, flow_code string, partner_iso string, partner2_code string,
    cmd_code string, cmd_desc string, customs_code string, mot_code string, qty_unit_code int, qty double,
    net_wgt double, primary_value double, is_reported boolean, fetched_at timestamp
"""

# Trade API column names, accepted as aliases for the columns above.
API_COLUMN_MAPPING = {
    "typeCode": "type_code",
    "freqCode": "freq_code",
    "clCode": "cl_code",
    "period": "ref_period",
    "reporterCode": "reporter_code",
    "reporterISO": "reporter_iso",
    "flowCode": "flow_code",
    "partnerISO": "partner_iso",
    "partner2Code": "partner2_code",
    "cmdCode": "cmd_code",
    "cmdDesc": "cmd_desc",
    "customsCode": "customs_code",
    "motCode": "mot_code",
    "qtyUnitCode": "qty_unit_code",
    "netWgt": "net_wgt",
    "primaryValue": "primary_value",
    "isReported": "is_reported",
}

# Common header aliases in the two manually maintained spreadsheets.
SHEET_COLUMN_MAPPINGS = {
    "country_mapping": {"ISO3": "iso3", "CountryCode": "country_code"},
    "indicator_catalog": {"ID": "series", "Description": "description"},
}

# Trade columns required by every job. Other columns are optional unless a specific job requires them.
TRADE_KEYS = ("ref_period", "reporter_iso", "partner_iso")

TABLE_SCHEMAS = {
    "trade_flows": TRADE_SCHEMA,
    "trade_refetches": TRADE_SCHEMA,
    "trade_responses": (
        "response_id bigint, request_year int, reporter_code string, fetched_at timestamp, body string"
    ),
    "trade_chunks": "chunk_id bigint, file_name string, csv_text string",
    "indicator_values": "economy string, time_code string, series string, obs_value double",
    "study_configs": """
        study_id bigint, year_list array<int>, reporters array<string>, partners array<string>,
        series_list array<string>, gravity_list array<string>, cmd_level string, flow_code string,
        use_codes boolean, merge_data boolean
    """,
}

# Optional tables and their required columns. Other columns pass through.
OPTIONAL_TABLES = {
    "gravity_raw": ("line_no", "iso3_o", "iso3_d"),
    "indicator_catalog": ("line_no", "series", "description"),
    "country_mapping": ("line_no", "iso3", "country_code"),
    "builtin_countries": ("iso3", "country_code"),
}

# Composite key of a trade record. Rows with the same key are versions of the same record.
RECORD_KEY = (
    "type_code",
    "freq_code",
    "cl_code",
    "ref_period",
    "reporter_iso",
    "flow_code",
    "partner_iso",
    "partner2_code",
    "cmd_code",
    "customs_code",
    "mot_code",
)
