"""Convert between ``Study`` objects and rows of the ``study_configs`` table."""

from pyspark.sql import DataFrame, Row, SparkSession

from tradeloom.config import Study, TradeSlice
from tradeloom.plans.frames import literal_frame


def study_from_row(row: Row) -> Study:
    """Build a ``Study`` from a ``study_configs`` row."""
    return Study(
        years=row.year_list,
        reporters=row.reporters,
        partners=row.partners,
        series=row.series_list,
        gravity_variables=row.gravity_list,
        trade_slice=TradeSlice(cmd_level=row.cmd_level, flow_code=row.flow_code),
        use_codes=row.use_codes,
        merge_data=row.merge_data,
    )


def build_study_lists(spark: SparkSession, study: Study) -> DataFrame:
    """Return a study's country and series lists as the single-row DataFrame that ``operators.studies`` expects."""
    return literal_frame(
        spark,
        [
            (
                0,
                list(study.reporters),
                list(study.partners),
                list(study.series),
                study.use_codes,
            )
        ],
        "study_id bigint, reporters array<string>, partners array<string>, series_list array<string>, "
        "use_codes boolean",
    )
