"""Streaming jobs that process all available input and stop. Rerunning with the same ``output_dir`` resumes a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeloom.pipelines.inputs import DataFolder
from tradeloom.plans.sizing import estimated_bytes, repartition_small_source
from tradeloom.plans.workspace import resolve_output_dir
from tradeloom.sources.responses import REQUEST_COLUMNS
from tradeloom.sources.tables import stream_table
from tradeloom.streaming.coverage import start_coverage
from tradeloom.streaming.panel import start_panel
from tradeloom.streaming.records import start_latest_records, start_mirror_alerts
from tradeloom.streaming.responses import start_health, start_ingestion


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and flatten trade API responses as they arrive."""
    responses = stream_table(spark, data_dir, "trade_responses")
    return (
        start_ingestion(responses, _folder(spark, output_dir, "ingestion"))
        .finish()
        .drop(*REQUEST_COLUMNS)
    )


def stream_download_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count successful, empty and failed responses per hour."""
    responses = stream_table(spark, data_dir, "trade_responses")
    return start_health(responses, _folder(spark, output_dir, "health")).finish()


def stream_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Enrich incoming trade rows with indicators and gravity variables, and append them to the panel."""
    data = DataFolder(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "panel")
    lookups = data.indicators(), data.gravity_if_available()
    return start_panel(
        _read_repartitioned_trade_stream(data),
        *lookups,
        stream_dir,
        partition_by=partition_by,
    ).finish()


def stream_latest_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each trade record across repeated and out-of-order downloads."""
    data = DataFolder(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "latest_records")
    return start_latest_records(
        _read_repartitioned_trade_stream(data),
        stream_dir,
        expected_bytes=estimated_bytes(data.trade),
    ).finish()


def stream_coverage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update coverage, missing-value counts and value statistics by year and reporter."""
    trade = stream_table(spark, data_dir, "trade_flows")
    return start_coverage(trade, _folder(spark, output_dir, "coverage")).finish()


def stream_mirror_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming import and export reports of each flow, and flag those that differ by more than a factor of 2."""
    trade = stream_table(spark, data_dir, "trade_flows")
    return start_mirror_alerts(
        trade, _folder(spark, output_dir, "mirror_alerts")
    ).finish()


def _read_repartitioned_trade_stream(data: DataFolder) -> DataFrame:
    return repartition_small_source(
        stream_table(data.spark, data.path, "trade_flows"),
        "row_id",
        size=estimated_bytes(data.trade),
    )


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/{name}_stream"
