"""Jobs that incrementally update saved datasets with refetched data."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.records import diff_records, with_source
from tradeloom.operators.trade import select_annual_rows
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.refresh import overwrite_slices, upsert_download
from tradeloom.plans.sizing import repartition_small_source
from tradeloom.plans.workspace import resolve_output_dir
from tradeloom.sinks.datasets import save_by_year

DOWNLOAD_TABLES = ("trade_flows", "trade_refetches")


def rerun_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save annual trade partitioned by year, then overwrite each partition present in the refetched data."""
    data = DataFolder(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/trade_by_year"
    for name in DOWNLOAD_TABLES:
        dataset = save_by_year(select_annual_rows(_read_download(data, name)), path)
    return dataset.read().select("source", "year", *data.trade.columns)


def upsert_trade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert both downloads into a saved table, keeping the latest version of each record."""
    data = DataFolder(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/trade_records"
    for name in DOWNLOAD_TABLES:
        table = upsert_download(path, _read_download(data, name))
    return table.read()


def refresh_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the annual panel partitioned by year, then overwrite the refetched (year, reporter) slices."""
    data = DataFolder(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/panel_by_year"
    initial_df, refetched_df = (
        data.panel(select_annual_rows(_read_download(data, name)))
        for name in DOWNLOAD_TABLES
    )
    save_by_year(initial_df, path)
    return overwrite_slices(path, refetched_df).read()


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that were added, removed or revised in the refetched data."""
    return diff_records(*map(DataFolder(spark, data_dir).table, DOWNLOAD_TABLES))


def _read_download(data: DataFolder, name: str) -> DataFrame:
    return with_source(repartition_small_source(data.table(name), "row_id"), name)
