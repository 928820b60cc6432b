"""Run all stored studies in one batch so that they share scans of the large tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.config import Study, deduplicate_entries
from tradeloom.functions.names import quoted
from tradeloom.functions.pairs import PAIR_COLUMNS
from tradeloom.operators.gravity import resolve_variables, collapse_gravity
from tradeloom.operators.indicators import select_values
from tradeloom.operators.studies import resolve_economies, load_study_trade
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.study import StudyOutputs, merge_and_report, save_indicators
from tradeloom.plans.parallel import run_concurrently
from tradeloom.plans.sizing import repartition_small_source
from tradeloom.plans.workspace import Materializer, scratch_tables
from tradeloom.sinks.datasets import WriteResult, save_many_by_year
from tradeloom.sources.configs import study_from_row
from tradeloom.sources.tables import table_or_none


def run_stored_studies(data: DataFolder, output_dir: str) -> dict[int, StudyOutputs]:
    """Run every study in ``study_configs``, scanning the trade, indicator and gravity tables once each.

    Yearly trade is written to ``trade_by_year/study_id=<id>``, and each study's other outputs to ``study_<id>``.
    """
    configs = data.table("study_configs")
    studies = {row.study_id: study_from_row(row) for row in configs.collect()}

    def save_all_yearly_trade() -> dict[int, WriteResult]:
        trade = load_study_trade(configs, data.stored_trade(), data.codes)
        return save_many_by_year(
            trade, f"{output_dir}/trade_by_year", "study_id", studies
        )

    # Scratch tables have size statistics, so a study can join a small one without checkpointing and measuring it.
    with scratch_tables(data.spark) as store:
        countries = store(resolve_economies(configs, data.codes))
        values, yearly_trade, gravity = run_concurrently(
            data.spark,
            partial(store, _select_requested_indicators(data, studies, countries)),
            save_all_yearly_trade,
            partial(_load_gravity_by_study, data, studies, store),
        )

        def save_study_outputs(study_id: int) -> StudyOutputs:
            study = studies[study_id]
            study_dir = f"{output_dir}/study_{study_id}"
            indicators = save_indicators(
                data,
                study,
                study_dir,
                countries.filter(F.col("study_id") == study_id),
                values,
            )
            return merge_and_report(
                data,
                study,
                study_dir,
                indicators,
                yearly_trade[study_id],
                gravity.get(study_id),
            )

        return dict(
            zip(
                studies,
                run_concurrently(
                    data.spark,
                    *(partial(save_study_outputs, study_id) for study_id in studies),
                ),
            )
        )


def _select_requested_indicators(
    data: DataFolder, studies: Mapping[int, Study], countries: DataFrame
) -> DataFrame:
    """Filter the indicator table to the series, years and countries requested by any study."""
    series = deduplicate_entries(
        code for study in studies.values() for code in study.series
    )
    years = [year for study in studies.values() for year in study.years]
    return select_values(data.indicator_values, years, countries).filter(
        F.col("series").isin(series)
    )


def _load_gravity_by_study(
    data: DataFolder, studies: Mapping[int, Study], store: Materializer
) -> dict[int, DataFrame]:
    """Return gravity data for each study that can use it.

    Variables are aggregated independently, so all studies share one materialized table.
    """
    raw = table_or_none(data.optional("gravity_raw"))
    variables_by_study = {
        study_id: variables
        for study_id, study in studies.items()
        if raw is not None
        and study.merge_data
        and (variables := resolve_variables(raw, study.gravity_variables))
    }
    if not variables_by_study:
        return {}
    requested_variables = [
        name for names in variables_by_study.values() for name in names
    ]
    gravity = store(
        collapse_gravity(repartition_small_source(raw, "line_no"), requested_variables)
    )
    return {
        study_id: gravity.select(*PAIR_COLUMNS, *map(quoted, names))
        for study_id, names in variables_by_study.items()
    }
