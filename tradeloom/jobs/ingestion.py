"""Jobs that parse raw downloads into trade rows and identify requests to retry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.config import DEFAULT_YEARS
from tradeloom.operators.trade import build_requests
from tradeloom.operators.validation import find_pending_requests
from tradeloom.pipelines.downloads import describe_downloads
from tradeloom.pipelines.ingestion import YearlyRecordStore, save_chunks, save_responses
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.plans.sizing import repartition_small_source
from tradeloom.plans.workspace import resolve_output_dir
from tradeloom.sinks.datasets import save
from tradeloom.sources.response_fields import count_fields
from tradeloom.sources.responses import (
    REQUEST_COLUMNS,
    deduplicate_responses,
    parse_responses,
    get_rejected_responses,
    get_response_outcomes,
)
from tradeloom.sources.tables import read_table


def ingest_trade_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten JSON API responses into trade rows, and quarantine failed and empty responses."""
    output_root = resolve_output_dir(spark, output_dir)
    responses_df = deduplicate_responses(_responses(spark, data_dir))
    records_dataset, _ = save_responses(
        responses_df, f"{output_root}/records", f"{output_root}/rejected"
    )
    return records_dataset.read().drop(*REQUEST_COLUMNS)


def rejected_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the rejection reason for each response without records, and save those responses with their raw bodies."""
    rejected_df = deduplicate_responses(
        get_rejected_responses(
            parse_responses(
                repartition_small_source(_responses(spark, data_dir)), fields=()
            )
        )
    )
    return (
        save(rejected_df, f"{resolve_output_dir(spark, output_dir)}/rejected")
        .read()
        .drop("fetched_at", "body")
    )


def response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and value types in the API records, to detect data that flattening would drop."""
    return count_fields(deduplicate_responses(_responses(spark, data_dir)))


def describe_download_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric field in the downloads, including undeclared ones, by reporter, year and product."""
    return describe_downloads(DataFolder(spark, data_dir))


def resume_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_sitting: int = 1,
) -> DataFrame:
    """Run a resumable year-by-year load of the responses, and count the saved records per request.

    The first run stops after ``first_sitting`` years, so that a misconfiguration fails fast. The second run
    resumes from the output directory alone, exactly as a restart after a failure would.
    """
    responses_df = _responses(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/records"
    YearlyRecordStore(responses_df, path).load(max_years=first_sitting)
    resumed_store = YearlyRecordStore(responses_df, path)
    resumed_store.load()
    return (
        resumed_store.read()
        .groupBy("request_year", F.col("request_reporter_code").alias("reporter_code"))
        .agg(
            F.count_if(F.col("record_no") == 1).alias("responses"),
            F.count("*").alias("records"),
            F.sum("primary_value").alias("total_value"),
        )
    )


def retry_plan(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Find the years and reporters that still lack a valid response, and batch them for retry."""
    requests_df = build_requests(years, DataFolder(spark, data_dir).all_reporters)
    return find_pending_requests(
        requests_df,
        get_response_outcomes(repartition_small_source(_responses(spark, data_dir))),
    )


def union_trade_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union downloaded CSV files with differing schemas into one table, and quarantine malformed lines."""
    output_root = resolve_output_dir(spark, output_dir)
    chunks_df = repartition_small_source(read_table(spark, data_dir, "trade_chunks"))
    records_dataset, _ = save_chunks(
        chunks_df, f"{output_root}/chunk_records", f"{output_root}/ragged_lines"
    )
    return records_dataset.read()


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_responses")
