"""End-to-end study pipeline: save indicators and trade, join them into a panel, and write the report."""

import logging
import re
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from tradeloom.config import Study, is_wildcard
from tradeloom.functions.names import quoted
from tradeloom.functions.pairs import PAIR_COLUMNS
from tradeloom.operators import studies
from tradeloom.operators.countries import select_economies, select_reporters
from tradeloom.operators.indicators import (
    build_labelled_column_names,
    select_values,
    pivot_indicators,
)
from tradeloom.operators.panel import build_trade_panel
from tradeloom.operators.profile import Lookups
from tradeloom.operators.trade import cap_slices, filter_partners, load_trade
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.report import finalise_report, write_report
from tradeloom.plans.parallel import run_concurrently
from tradeloom.sinks.datasets import WriteResult, save, save_by_year
from tradeloom.sources.configs import build_study_lists

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyOutputs:
    """The outputs of one run. An output this run did not write is ``None``, even if an earlier run wrote it."""

    indicators: WriteResult
    yearly_trade: WriteResult
    merged_trade: WriteResult | None = None
    panel: WriteResult | None = None
    gravity_variables: tuple[str, ...] = ()
    report: dict[str, WriteResult] = field(default_factory=dict)


def run_study(data: DataFolder, study: Study, output_dir: str) -> StudyOutputs:
    """Run one study and write it to ``output_dir``, overwriting its previous outputs.

    The gravity data, code sheet and catalog are optional: the run continues if any is missing or unreadable.
    """
    indicators, yearly_trade = run_concurrently(
        data.spark,
        partial(save_indicators, data, study, output_dir),
        partial(save_yearly_trade, data, study, output_dir),
    )
    gravity = (
        data.gravity_if_available(study.gravity_variables) if study.merge_data else None
    )
    return merge_and_report(data, study, output_dir, indicators, yearly_trade, gravity)


def save_indicators(
    data: DataFolder,
    study: Study,
    output_dir: str,
    countries: DataFrame | None = None,
    values: DataFrame | None = None,
) -> WriteResult:
    """Save the study's indicator series, one row per country and year.

    Pass ``countries`` if they are already resolved, and ``values`` if the indicator table is already filtered.
    """
    if values is None:
        values = data.indicator_values
    if countries is None:
        countries = select_economies(data.codes, study.reporters, study.partners)
    column_names = build_labelled_column_names(
        study.series, None if study.use_codes else data.catalog
    )
    pivoted = pivot_indicators(
        select_values(values, study.years, countries), column_names
    )
    return save(pivoted, f"{output_dir}/indicators", study.file_format)


def save_yearly_trade(data: DataFolder, study: Study, output_dir: str) -> WriteResult:
    """Save the study's trade slice for its reporters and all partners, with one partition per non-empty year."""
    if not is_wildcard(study.reporters):
        for row in studies.find_unmatched_reporters(
            build_study_lists(data.spark, study), data.codes
        ).collect():
            log.warning(
                "Skipping the reporter %r, which has no numeric code", row.reporter
            )
    trade = data.stored_trade(numbered=study.max_records is not None)
    study_trade = load_trade(
        trade,
        study.years,
        select_reporters(data.codes, study.reporters),
        study.trade_slice,
    )
    if study.max_records is not None:
        study_trade = cap_slices(study_trade, study.max_records).select(
            *map(quoted, study_trade.columns)
        )
    return save_by_year(
        study_trade,
        f"{output_dir}/trade_{_level_name(study)}_by_year",
        study.file_format,
    )


def save_merged_trade(
    yearly_trade: WriteResult, study: Study, output_dir: str
) -> WriteResult | None:
    """Filter the years just loaded by partner and save them as one dataset. Return ``None`` if no rows were loaded."""
    if not yearly_trade.rows:
        return None
    merged = filter_partners(yearly_trade.read_written(), study.partners)
    return save(
        merged, f"{output_dir}/trade_{_level_name(study)}_merged", study.file_format
    )


def merge_and_report(
    data: DataFolder,
    study: Study,
    output_dir: str,
    indicators: WriteResult,
    yearly_trade: WriteResult,
    gravity: DataFrame | None,
) -> StudyOutputs:
    """Write the merged trade and, if non-empty, the panel and report, using the saved indicators and yearly trade."""
    outputs = StudyOutputs(
        indicators, yearly_trade, save_merged_trade(yearly_trade, study, output_dir)
    )
    return save_panel_and_report(data, study, output_dir, outputs, gravity)


def save_panel_and_report(
    data: DataFolder,
    study: Study,
    output_dir: str,
    outputs: StudyOutputs,
    gravity: DataFrame | None,
) -> StudyOutputs:
    """Save the panel and report and add them to ``outputs``, unless merging is disabled or there is no trade data."""
    if not study.merge_data:
        return outputs
    if outputs.merged_trade is None or not outputs.merged_trade.rows:
        finalise_report(data.spark, {}, f"{output_dir}/report", study.file_format)
        return outputs
    trade = outputs.merged_trade.read()
    lookups = Lookups(outputs.indicators.read(), gravity)
    # Partition Parquet by year to enable partition pruning. CSV is unpartitioned, as each file must hold every column.
    partition_columns = ["year"] if study.file_format == "parquet" else []
    panel, report = run_concurrently(
        data.spark,
        lambda: save(
            build_trade_panel(trade, *lookups),
            f"{output_dir}/panel",
            study.file_format,
            partition_by=partition_columns,
        ),
        partial(
            write_report,
            trade,
            build_legend(data, study),
            f"{output_dir}/report",
            study.file_format,
            lookups=lookups,
        ),
    )
    variables = () if gravity is None else tuple(gravity.drop(*PAIR_COLUMNS).columns)
    return replace(outputs, panel=panel, gravity_variables=variables, report=report)


def build_legend(data: DataFolder, study: Study) -> DataFrame:
    """Build the legend for the study's report, with ``series`` and ``description`` columns."""
    legend = studies.build_legends(
        build_study_lists(data.spark, study), data.optional("indicator_catalog")
    )
    return legend.orderBy("position").select("series", "description")


def _level_name(study: Study) -> str:
    """Format the product level for use in a path, so that runs at different levels can share an output directory."""
    return "_".join(
        re.findall(r"[A-Za-z0-9]+", str(study.trade_slice.cmd_level or "ALL"))
    )
