"""Track the latest version of each record, and discrepancies between a flow's import and export reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators.flows import FLOW_KEY, select_product_lines
from tradeloom.operators.records import (
    newest_records,
    record_partition_expr,
    reduce_repeats,
)
from tradeloom.sinks.snapshots import SnapshotTable
from tradeloom.streaming.queries import (
    RunningStream,
    start_merge_stream,
    build_stream_writer,
)

_FLOW_CODE_BY_COLUMN = {"import_value": "M", "export_value": "X"}


def start_latest_records(
    trade: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    *,
    expected_bytes: int = 0,
) -> RunningStream:
    """Maintain a table of the latest row per record, with its ``versions`` count and ``first_fetched_at``.

    The table is as large as the trade data, so it serves as the state instead of being duplicated in a state store.
    ``expected_bytes`` is its expected final size, and sets the partition granularity on the first run.
    """
    rows = trade.selectExpr("*", "1L AS versions", "fetched_at AS first_fetched_at")
    table = SnapshotTable(
        trade.sparkSession,
        f"{output_dir}/table",
        partial(reduce_repeats, reduce=_merge_record_versions),
    )
    table.create(rows.schema, record_partition_expr(expected_bytes))
    query = (
        build_stream_writer(rows, output_dir, trigger_interval)
        .foreachBatch(table.append)
        .start()
    )
    return RunningStream(
        query, open_latest_records_table(trade.sparkSession, output_dir).read
    )


def open_latest_records_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Open the table maintained by ``start_latest_records``. Write cost is roughly proportional to batch size.

    Unlike the stream, readers do not identify duplicate records first, so their filters are pushed down to the scan.
    """
    return SnapshotTable(spark, f"{output_dir}/table", _merge_record_versions)


def _merge_record_versions(rows: DataFrame) -> DataFrame:
    return newest_records(
        rows, versions=F.sum("versions"), first_fetched_at=F.min("first_fetched_at")
    )


def start_mirror_alerts(
    trade: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    *,
    factor: float = 2.0,
) -> RunningStream:
    """Maintain a table of flows whose latest import and export values differ by a ratio greater than ``factor``.

    The state holds the latest report from each side, so a revision that fixes a discrepancy also clears its alert.
    """
    key_columns = ["year", *FLOW_KEY]

    def merge_alerts(alerts: DataFrame, updates: DataFrame) -> DataFrame:
        discrepancies = updates.filter(
            F.greatest(*_FLOW_CODE_BY_COLUMN) > factor * F.least(*_FLOW_CODE_BY_COLUMN)
        )
        return alerts.join(updates, key_columns, "left_anti").unionByName(discrepancies)

    latest_value_exprs = [
        F.expr(
            f"max_by(primary_value, struct(fetched_at, row_id)) FILTER (WHERE flow_code = '{code}') AS {name}"
        )
        for name, code in _FLOW_CODE_BY_COLUMN.items()
    ]
    matched_flows = (
        select_product_lines(trade)
        .groupBy(*key_columns)
        .agg(*latest_value_exprs)
        .dropna(subset=list(_FLOW_CODE_BY_COLUMN))
    )
    return start_merge_stream(
        matched_flows,
        output_dir,
        trigger_interval,
        mode="update",
        combine=merge_alerts,
        partition_by="year % 10000",
    )
