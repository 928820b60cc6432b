"""Jobs that prepare the panel inputs: country codes, gravity data, indicators and trade."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.config import DEFAULT_GRAVITY_VARIABLES, DEFAULT_YEARS, Study
from tradeloom.operators.gravity import CATALOG_VARIABLES, collapse_gravity
from tradeloom.operators.indicators import INDICATOR_KEY, build_safe_column_names
from tradeloom.operators.trade import (
    MAX_RECORDS,
    cap_slices,
    count_loaded,
    load_trade,
    build_requests,
)
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.study import (
    save_indicators,
    save_merged_trade,
    save_yearly_trade,
)
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.workspace import resolve_output_dir
from tradeloom.sources.tables import OptionalTable, table_or_none, read_optional_file


def load_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country code table from the manually maintained sheet, with built-in codes taking precedence."""
    return DataFolder(spark, data_dir).codes


def prepare_gravity(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = DEFAULT_GRAVITY_VARIABLES,
) -> DataFrame:
    """Collapse the gravity data to one row per unordered pair, with numeric distance, border and language columns.

    Logs the problem and returns an empty DataFrame if the data or all of the variables are unavailable.
    """
    return _collapse_gravity_or_empty(
        spark, DataFolder(spark, data_dir).optional("gravity_raw"), variables
    )


def collapse_gravity_file(
    spark: SparkSession, path: str, split_csv: bool = False
) -> DataFrame:
    """Collapse all 34 catalog variables from a CSV file with a header, or a directory of part files, in file order.

    A missing or unreadable file is logged and yields an empty DataFrame. ``split_csv`` splits a file across
    tasks, which requires that no field contains a line break.
    """
    raw = read_optional_file(spark, path, "gravity_raw", split_csv=split_csv)
    return _collapse_gravity_or_empty(spark, raw, CATALOG_VARIABLES)


def collect_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Save labeled indicators for all known countries, and return them with sanitized column names."""
    dataset = save_indicators(
        DataFolder(spark, data_dir), study, resolve_output_dir(spark, output_dir)
    )
    return dataset.read().toDF(
        *INDICATOR_KEY, *build_safe_column_names(study.series).values()
    )


def collect_trade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the default trade slice by year, then as one table filtered to partners in the built-in code table.

    Returns the yearly rows; ``in_merged`` flags those that passed the partner filter.
    """
    data = DataFolder(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    study = Study(partners=[row.iso3 for row in data.builtin_codes.collect()])
    yearly_trade = save_yearly_trade(data, study, output_root)
    save_merged_trade(yearly_trade, study, output_root)
    return yearly_trade.read_written().withColumn(
        "in_merged", F.col("partner_iso").isin(study.partners).eqNullSafe(True)
    )


def load_counts(
    spark: SparkSession, data_dir: str, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Count the rows loaded for every requested year and reporter, to detect empty responses."""
    data = DataFolder(spark, data_dir)
    return count_loaded(
        load_trade(data.trade, years, data.all_reporters),
        build_requests(years, data.all_reporters),
    )


def cap_slice_rows(
    spark: SparkSession, data_dir: str, max_records: int = MAX_RECORDS
) -> DataFrame:
    """Apply the API's record limit per year and reporter, and flag truncated slices."""
    return cap_slices(DataFolder(spark, data_dir).trade, max_records).selectExpr(
        "row_id",
        "year",
        "slice_code AS reporter_code",
        "position",
        "slice_rows",
        "truncated",
        "partner_iso",
        "cmd_code",
        "primary_value",
    )


def _collapse_gravity_or_empty(
    spark: SparkSession, raw: OptionalTable, variables: Sequence[str]
) -> DataFrame:
    collapsed_df = collapse_gravity(table_or_none(raw), variables, by=["pair_key"])
    if collapsed_df is None:
        null_columns = dict.fromkeys(variables, F.lit(None).cast("double"))
        return literal_frame(spark, [], "pair_key string").withColumns(null_columns)
    return collapsed_df
