"""Run a full study directly from downloaded API responses and files, preserving all their fields."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.config import Study
from tradeloom.functions.numbers import decimal_number
from tradeloom.operators.panel import REPORTING_ROLES
from tradeloom.operators.statistics import describe
from tradeloom.operators.trade import filter_partners
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.report import STATISTICS_SHEETS
from tradeloom.pipelines.study import (
    StudyOutputs,
    save_indicators,
    save_panel_and_report,
)
from tradeloom.plans.frames import literal_array
from tradeloom.plans.parallel import run_concurrently
from tradeloom.plans.sizing import has_rows, repartition_small_source
from tradeloom.plans.workspace import materialize, scratch_tables
from tradeloom.sinks.datasets import save, save_by_year
from tradeloom.sources.chunks import parse_chunk_lines, ragged_lines
from tradeloom.sources.download_records import (
    download_records,
    get_field_text,
    find_numeric_fields,
    with_extra_fields,
)
from tradeloom.sources.responses import (
    deduplicate_responses,
    parse_responses,
    get_rejected_responses,
)


def run_download_study(data: DataFolder, study: Study, output_dir: str) -> StudyOutputs:
    """Run the equivalent of ``run_study`` on the records in ``trade_responses`` and ``trade_chunks``.

    The requests already filter by slice, year and reporter, so only the partner filter is applied. Responses
    without records are written to ``rejected``, and lines with the wrong field count to ``ragged_lines``.
    """
    responses, chunks = _load_downloads(data)
    rejected = get_rejected_responses(parse_responses(responses, fields=()))
    malformed = ragged_lines(parse_chunk_lines(chunks)).withColumn(
        "reason", F.lit("wrong_field_count")
    )
    gravity = (
        data.gravity_if_available(study.gravity_variables) if study.merge_data else None
    )
    with scratch_tables(data.spark) as store:
        records, indicators, *_ = run_concurrently(
            data.spark,
            partial(download_records, responses, chunks, store),
            partial(save_indicators, data, study, output_dir),
            partial(save, rejected, f"{output_dir}/rejected", study.file_format),
            partial(save, malformed, f"{output_dir}/ragged_lines", study.file_format),
        )
        indicator_columns = [
            f"{name}_{role}"
            for name in indicators.schema.names
            for role in REPORTING_ROLES
        ]
        trade = with_extra_fields(
            records,
            [
                "ref_period",
                *indicator_columns,
                *(() if gravity is None else gravity.columns),
            ],
        )
        yearly, merged = (
            save_by_year(trade, f"{output_dir}/trade_by_year", study.file_format),
            None,
        )
        if yearly.rows:
            merged = save(
                filter_partners(trade, study.partners),
                f"{output_dir}/trade_merged",
                study.file_format,
            )
    return save_panel_and_report(
        data, study, output_dir, StudyOutputs(indicators, yearly, merged), gravity
    )


def describe_downloads(data: DataFolder) -> DataFrame:
    """Compute statistics by reporter, year and product for each numeric download field, keeping its original name."""
    keys = list(STATISTICS_SHEETS.values())
    with scratch_tables(data.spark) as store:
        records = download_records(*_load_downloads(data), store)
        variables = {
            path: decimal_number(get_field_text(path))
            for path in find_numeric_fields(records)
        }
        if has_rows(records.filter("year IS NOT NULL")):
            variables["year"] = F.col("year")
        # Use positional aliases: field names may differ only in case, but column names are case-insensitive.
        aliases = [str(index) for index in range(len(variables))]
        stats = describe(
            records.select(*keys, *variables.values()).toDF(*keys, *aliases),
            keys,
            aliases,
        )
        field_name = F.get(literal_array(variables), F.col("variable").cast("int"))
        return materialize(stats.withColumn("variable", field_name))


def _load_downloads(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return deduplicate_responses(
        data.table("trade_responses")
    ), repartition_small_source(data.table("trade_chunks"))
