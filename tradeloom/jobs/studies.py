"""Jobs that run studies end to end or return the data selected by each stored configuration."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.config import Study
from tradeloom.functions.names import quoted
from tradeloom.operators import studies
from tradeloom.operators.indicators import INDICATOR_KEY, build_safe_column_names
from tradeloom.operators.panel import rename_indicators
from tradeloom.pipelines.downloads import run_download_study
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.stored_studies import run_stored_studies
from tradeloom.pipelines.study import StudyOutputs, run_study
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.sizing import repartition_small_source
from tradeloom.plans.workspace import resolve_output_dir
from tradeloom.sources.download_records import RECORD_COLUMNS


def run_trade_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Write a study's indicators, trade data, panel and report, and return the panel.

    Indicator columns are written with catalog labels but returned with stable, safe names for downstream code.
    """
    data = DataFolder(spark, data_dir)
    return _read_panel_with_plain_names(
        data, study, run_study(data, study, resolve_output_dir(spark, output_dir))
    )


def run_study_from_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Run a study end to end from raw JSON responses and CSV files, and return the panel.

    The saved panel and report also include fields outside the declared schema.
    """
    data = DataFolder(spark, data_dir)
    outputs = run_download_study(data, study, resolve_output_dir(spark, output_dir))
    panel = _read_panel_with_plain_names(data, study, outputs)
    return panel.select(
        *RECORD_COLUMNS, *map(quoted, panel.columns[len(outputs.yearly_trade.schema) :])
    )


def run_configured_studies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stored configuration, and return the row, column and table counts of each study's output."""
    results = run_stored_studies(
        DataFolder(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    rows = [
        (
            study_id,
            outputs.indicators.rows,
            outputs.yearly_trade.rows,
            len(outputs.yearly_trade.years),
            outputs.merged_trade.rows if outputs.merged_trade else 0,
            outputs.panel.rows if outputs.panel else 0,
            len(outputs.gravity_variables),
            len(outputs.report),
        )
        for study_id, outputs in results.items()
    ]
    schema = (
        "study_id bigint, indicator_rows bigint, loaded_rows bigint, years_saved bigint, merged_rows bigint, "
        "panel_rows bigint, gravity_columns bigint, report_tables bigint"
    )
    return literal_frame(spark, rows, schema)


def resolve_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each study's reporters to the sorted numeric country codes used in the trade data."""
    data = DataFolder(spark, data_dir)
    return studies.resolve_reporter_codes(data.table("study_configs"), data.codes)


def unknown_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporters each study skips because they have no numeric code, to help catch typos."""
    data = DataFolder(spark, data_dir)
    return studies.find_unmatched_reporters(data.table("study_configs"), data.codes)


def economy_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries whose indicators each study needs: all its reporters and partners."""
    data = DataFolder(spark, data_dir)
    return studies.resolve_economies(data.table("study_configs"), data.codes)


def study_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's indicator values, with integer years and readable labels."""
    data = DataFolder(spark, data_dir)
    return studies.select_study_indicators(
        data.table("study_configs"), data.indicator_values, data.codes, data.catalog
    )


def study_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's trade rows by year, reporter, product level, flow and partner, in one scan."""
    data = DataFolder(spark, data_dir)
    configs = data.table("study_configs")
    return studies.filter_study_partners(
        studies.load_study_trade(configs, data.stored_trade(), data.codes), configs
    ).select(
        "study_id",
        "row_id",
        "year",
        "reporter_iso",
        "partner_iso",
        "flow_code",
        "cmd_code",
        "qty",
        "net_wgt",
        "primary_value",
    )


def study_gravity_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study's gravity variables, with the number of country pairs that have a value for each."""
    data = DataFolder(spark, data_dir)
    return studies.select_study_variables(
        data.table("study_configs"),
        repartition_small_source(data.raw_gravity, "line_no"),
    )


def indicator_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study's series codes and descriptions for its report legend."""
    data = DataFolder(spark, data_dir)
    return studies.build_legends(
        data.table("study_configs"), data.optional("indicator_catalog")
    )


def _read_panel_with_plain_names(
    data: DataFolder, study: Study, outputs: StudyOutputs
) -> DataFrame:
    """Read the saved panel with safe indicator column names, or return an empty panel if none was written."""
    if outputs.panel is None:
        empty_trade = literal_frame(data.spark, [], outputs.yearly_trade.schema)
        return data.panel(empty_trade, study.series, study.gravity_variables)
    labels = outputs.indicators.schema.names[len(INDICATOR_KEY) :]
    return rename_indicators(
        outputs.panel.read(), labels, build_safe_column_names(study.series).values()
    )
