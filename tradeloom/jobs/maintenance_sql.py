"""DuckDB SQL equivalents of the maintenance jobs."""

from tradeloom.jobs.shared_sql import (
    RECORD_KEY_SQL,
    enrich_trade_sql,
    finite_or_null_sql,
    build_query,
)

_VIEWS = {
    "first_run": "SELECT 'trade_flows' AS source, year, * EXCLUDE (year) FROM dated_trade",
    "second_run": "SELECT 'trade_refetches' AS source, year, * EXCLUDE (year) FROM dated_refetches",
    "first_annual": "SELECT * FROM first_run WHERE freq_code = 'A' AND year IS NOT NULL",
    "second_annual": "SELECT * FROM second_run WHERE freq_code = 'A' AND year IS NOT NULL",
}

RERUN_YEARS_SQL = build_query(
    "SELECT * FROM second_annual UNION ALL SELECT * FROM first_annual ANTI JOIN second_annual USING (year)",
    **_VIEWS,
)

UPSERT_TRADE_SQL = build_query(
    f"""
    SELECT * EXCLUDE (year) FROM (SELECT * FROM first_run UNION ALL SELECT * FROM second_run)
    QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY_SQL} ORDER BY fetched_at DESC, source DESC, row_id DESC) = 1
    """,
    **_VIEWS,
)

REFRESH_PANEL_SQL = build_query(
    enrich_trade_sql("replaced", leading="source,"),
    **_VIEWS,
    replaced="""
        SELECT * FROM second_annual WHERE reporter_iso IS NOT NULL
        UNION ALL SELECT * FROM first_annual ANTI JOIN second_annual USING (year, reporter_iso)
    """,
)


def _diff_input_sql(relation: str) -> str:
    return f"""
        SELECT [{RECORD_KEY_SQL}] AS record, row_id, year, reporter_iso, partner_iso, flow_code, cmd_code,
               {finite_or_null_sql("primary_value")} AS value
        FROM {relation} SEMI JOIN dated_refetches USING (year, reporter_iso)
        QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY_SQL} ORDER BY fetched_at DESC, row_id DESC) = 1
    """


REVISION_DIFF_SQL = build_query(
    """
    SELECT CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'revised' END AS change,
           coalesce(n.row_id, o.row_id) AS row_id, coalesce(n.year, o.year) AS year,
           coalesce(n.reporter_iso, o.reporter_iso) AS reporter_iso,
           coalesce(n.partner_iso, o.partner_iso) AS partner_iso, coalesce(n.flow_code, o.flow_code) AS flow_code,
           coalesce(n.cmd_code, o.cmd_code) AS cmd_code, o.value AS old_value, n.value AS new_value
    FROM old_records o FULL JOIN new_records n ON to_json(o.record) = to_json(n.record)
    WHERE o.row_id IS NULL OR n.row_id IS NULL OR o.value IS DISTINCT FROM n.value
    """,
    old_records=_diff_input_sql("dated_trade"),
    new_records=_diff_input_sql("(FROM dated_refetches)"),
)
