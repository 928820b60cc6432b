"""Coverage, missing data and descriptive statistics of the panel."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.config import Study
from tradeloom.operators import coverage, sketches
from tradeloom.operators.correlations import pairwise_correlations
from tradeloom.operators.panel import prepare_panel_rows
from tradeloom.operators.profile import PanelProfile
from tradeloom.operators.statistics import numeric_variables, pivot_statistics
from tradeloom.operators.trade import select_annual_rows, with_year
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.report import (
    STATISTICS_SHEETS,
    build_table_of_contents,
    describe_panel,
    write_report,
)
from tradeloom.pipelines.study import build_legend
from tradeloom.plans.workspace import materialize, resolve_output_dir, scratch_tables
from tradeloom.sinks.datasets import save


def summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the panel's nine coverage, missing-data and statistics tables, and return a table of contents."""
    data = DataFolder(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    report = write_report(
        data.spread_trade,
        build_legend(data, Study()),
        f"{output_path}/report",
        lookups=data.lookups(),
    )
    return build_table_of_contents(spark, report)


def yearly_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct reporting countries in each year."""
    return coverage.reporters_per_year(with_year(DataFolder(spark, data_dir).trade))


def country_year_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a zero-filled matrix of row counts by reporter and year, and return it in long format."""
    matrix = coverage.reporter_year_matrix(
        with_year(DataFolder(spark, data_dir).trade)
    ).orderBy("reporter_iso")
    return coverage.unpivot_matrix(
        save(
            matrix, f"{resolve_output_dir(spark, output_dir)}/country_year_matrix"
        ).read()
    )


def missing_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of every panel column in each year, including nulls from unmatched joins."""
    return coverage.missing_per_year(DataFolder(spark, data_dir).panel())


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by product and year."""
    return coverage.rows_per_product(with_year(DataFolder(spark, data_dir).trade))


def unique_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct reporter, partner and product combinations in each year."""
    return coverage.combinations_per_year(with_year(DataFolder(spark, data_dir).trade))


def stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every numeric panel column by reporter, year and product, in long format for charting."""
    data = DataFolder(spark, data_dir)
    return describe_panel(
        data.spread_trade, data.lookups(), list(STATISTICS_SHEETS.values())
    )


def stats_by_reporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every numeric panel column by reporter, in wide format."""
    return _compute_wide_statistics(spark, data_dir, "reporter_iso")


def stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every numeric panel column by year, in wide format."""
    return _compute_wide_statistics(spark, data_dir, "year")


def stats_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every numeric panel column by product, in wide format."""
    return _compute_wide_statistics(spark, data_dir, "cmd_code")


def panel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all numeric panel columns to detect collinearity before modelling."""
    data = DataFolder(spark, data_dir)
    panel = data.panel(data.spread_trade)
    return pairwise_correlations(panel, numeric_variables(panel))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quartiles of every numeric panel column, avoiding the repeated scans that exact quartiles need.

    Trade measures use sketches. Indicators and pair variables have low cardinality, so value counts are cheaper.
    """
    data = DataFolder(spark, data_dir)
    panel_rows = prepare_panel_rows(data.trade)
    measure_quartiles = sketches.approximate_quartiles(
        panel_rows, "year", numeric_variables(panel_rows)
    )
    lookup_stats = describe_panel(
        data.trade, data.lookups(), ["year"], only_attached=True
    )
    return measure_quartiles.union(
        lookup_stats.selectExpr("*", "int(group_value) AS year").select(
            *measure_quartiles.columns
        )
    )


def approx_unique_combos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save compact yearly sketches and use them to estimate yearly and cumulative counts of distinct combinations."""
    yearly_sketches = sketches.build_combination_sketches(
        select_annual_rows(DataFolder(spark, data_dir).trade)
    )
    return sketches.estimate_cumulative_combinations(
        save(
            yearly_sketches, f"{resolve_output_dir(spark, output_dir)}/sketches"
        ).read()
    )


def _compute_wide_statistics(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    with scratch_tables(spark) as store:
        profile = PanelProfile(data.spread_trade, data.lookups(), store)
        return pivot_statistics(
            materialize(profile.statistics([key])),
            profile.counts.schema[key],
            profile.variables,
        )
