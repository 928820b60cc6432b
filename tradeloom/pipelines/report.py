"""Build the nine report tables that describe a panel's coverage, missing data and distributions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import coverage
from tradeloom.operators.profile import Lookups, PanelProfile
from tradeloom.operators.statistics import pivot_statistics
from tradeloom.operators.trade import cast_extra_measures
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.parallel import run_concurrently
from tradeloom.plans.sizing import has_rows
from tradeloom.plans.workspace import Materializer, materialize, scratch_tables
from tradeloom.sinks.datasets import WriteResult, save
from tradeloom.sources.filesystem import Location

STATISTICS_SHEETS = {
    "Stats_by_Reporter": "reporter_iso",
    "Stats_by_Year": "year",
    "Stats_by_Product": "cmd_code",
}
LEGEND_SHEET = "WB_Variable_Map"

# Report sheet names, in display order.
SHEETS = (
    "Yearly_Reporters",
    "CountryYearMatrix",
    "MissingData",
    "ProductSummary",
    LEGEND_SHEET,
    "Unique_Combos_Year",
    *STATISTICS_SHEETS,
)


def write_report(
    panel: DataFrame,
    legend: DataFrame,
    folder: str,
    file_format: str = "parquet",
    *,
    lookups: Lookups | None = None,
) -> dict[str, WriteResult]:
    """Write each sheet under its name in ``folder``, sorted by key, plus a ``contents`` table that lists them.

    Passing only the trade rows as ``panel``, along with ``lookups``, is much cheaper than passing a joined panel.
    Sheets whose required columns are missing are skipped, and an empty panel produces no report. Leftover sheets
    from a previous report are overwritten with empty tables, so stale data cannot be mistaken for current results.
    """
    spark, write_results = panel.sparkSession, {}

    def save_sheets(tables: dict[str, DataFrame]) -> None:
        tasks = (
            partial(save, table, f"{folder}/{name}", file_format)
            for name, table in tables.items()
        )
        write_results.update(zip(tables, run_concurrently(spark, *tasks)))

    with scratch_tables(spark) as store:
        profile = PanelProfile(
            cast_extra_measures(panel), lookups, store, for_report=True
        )
        if has_rows(profile.counts):
            run_concurrently(
                spark,
                lambda: save_sheets(_build_statistics_sheets(profile, store)),
                lambda: save_sheets(
                    {**_build_coverage_sheets(profile), LEGEND_SHEET: legend}
                ),
            )
    report = {name: write_results[name] for name in SHEETS if name in write_results}
    finalise_report(spark, report, folder, file_format)
    return report


def finalise_report(
    spark: SparkSession, report: dict[str, WriteResult], folder: str, file_format: str
) -> None:
    """Clear stale sheets and write ``contents``. Nothing is written if there are no current or stale sheets."""
    stale_sheets = [
        name
        for name in Location(spark, folder).names()
        if name in SHEETS and name not in report
    ]
    for name in stale_sheets:
        save(
            literal_frame(spark, [], "not_in_this_report string"),
            f"{folder}/{name}",
            file_format,
        )
    if report or stale_sheets:
        save(
            build_table_of_contents(spark, report).coalesce(1),
            f"{folder}/contents",
            file_format,
        )


def describe_panel(
    trade: DataFrame, lookups: Lookups, keys: Sequence[str], only_attached: bool = False
) -> DataFrame:
    """Compute long-format statistics for the numeric columns of the panel defined by ``trade`` and ``lookups``."""
    with scratch_tables(trade.sparkSession) as store:
        return materialize(
            PanelProfile(trade, lookups, store).statistics(
                keys, only_attached=only_attached
            )
        )


def build_table_of_contents(
    spark: SparkSession, report: dict[str, WriteResult]
) -> DataFrame:
    """Return the ``sheet`` name, ``position`` and ``row_count`` of each table in a report."""
    rows = (
        (name, SHEETS.index(name) + 1, result.rows) for name, result in report.items()
    )
    return literal_frame(spark, rows, "sheet string, position int, row_count bigint")


def _build_coverage_sheets(profile: PanelProfile) -> dict[str, DataFrame]:
    counts = profile.counts
    by_pair = profile.by_pair
    row_count = F.col("rows")
    build_combinations = partial(
        coverage.combinations_per_year, by_pair, counted=F.col("products")
    )
    sheet_specs = {
        "Yearly_Reporters": (
            partial(coverage.reporters_per_year, by_pair),
            ["year"],
            ["reporter_iso"],
        ),
        "CountryYearMatrix": (
            partial(coverage.reporter_year_matrix, by_pair, row_count),
            ["reporter_iso"],
            ["year"],
        ),
        "MissingData": (profile.missing_per_year, ["year"], []),
        "ProductSummary": (
            partial(coverage.rows_per_product, counts, row_count),
            ["year", "cmd_code"],
            [],
        ),
        "Unique_Combos_Year": (build_combinations, ["year"], coverage.COMBINATION_KEY),
    }
    return {
        name: _sort_sheet(build(), *sort_key)
        for name, (build, sort_key, required_columns) in sheet_specs.items()
        if {*sort_key, *required_columns} <= set(counts.columns)
    }


def _build_statistics_sheets(
    profile: PanelProfile, store: Materializer
) -> dict[str, DataFrame]:
    keys = {
        name: key
        for name, key in STATISTICS_SHEETS.items()
        if key in profile.counts.columns
    }
    if not keys or not profile.variables:
        return {}
    stats = store(profile.statistics(list(keys.values())))
    schema = profile.counts.schema
    return {
        name: _sort_sheet(pivot_statistics(stats, schema[key], profile.variables), key)
        for name, key in keys.items()
    }


def _sort_sheet(sheet: DataFrame, *sort_key: str) -> DataFrame:
    """Sort a sheet. Per-year and per-reporter sheets are coalesced to one file to skip a global sort's sampling pass."""
    return (
        sheet.orderBy(*sort_key)
        if "cmd_code" in sort_key
        else sheet.coalesce(1).sortWithinPartitions(*sort_key)
    )
