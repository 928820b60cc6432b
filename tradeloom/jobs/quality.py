"""Data quality checks that detect invalid rows, mismatched codes and incomplete downloads before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import coverage, reconciliation, validation
from tradeloom.operators.flows import select_product_lines
from tradeloom.operators.gravity import find_conflicting_values
from tradeloom.operators.prices import find_price_outliers
from tradeloom.operators.trade import select_annual_rows
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.plans.sizing import repartition_small_source
from tradeloom.plans.workspace import resolve_output_dir
from tradeloom.sinks.datasets import save


def validate_trade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate downloaded trade rows before they enter a panel, and return one row per rule violation.

    A single partitioned write saves valid rows under ``status=accepted``, and invalid rows with their
    failure reasons under ``status=set_aside``.
    """
    data = DataFolder(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/validated"
    validated_df = validation.with_validation_errors(data.stored_trade(), data.codes)
    status = F.when(F.size("reasons") == 0, "accepted").otherwise("set_aside")
    dataset = save(
        validated_df.withColumn("status", status), path, partition_by=["status"]
    )
    return (
        dataset.read()
        .filter("status = 'set_aside'")
        .select("row_id", F.explode("reasons").alias("reason"))
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and trade value that a gravity model would drop due to missing data, by year and reporter."""
    return coverage.model_coverage(DataFolder(spark, data_dir).panel())


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each country code per source column, since a misspelled join key silently fails to match."""
    data = DataFolder(spark, data_dir)
    return validation.audit_codes(
        data.codes,
        validation.count_codes(
            data.trade, {"reporter_iso": "reporter_rows", "partner_iso": "partner_rows"}
        ),
        validation.count_codes(data.indicator_values, {"economy": "indicator_rows"}),
        validation.count_codes(
            data.raw_gravity, {"iso3_o": "origin_rows", "iso3_d": "destination_rows"}
        ),
    )


def gravity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences in gravity values across years or directions that deduplicating by country pair hides."""
    return find_conflicting_values(
        repartition_small_source(DataFolder(spark, data_dir).raw_gravity, "line_no")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive years in which a country reported no imports or no exports."""
    return coverage.find_reporting_gaps(
        select_annual_rows(DataFolder(spark, data_dir).trade)
    )


def chapter_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up six-digit product lines to chapters and reconcile them with the downloaded chapter totals."""
    return reconciliation.reconcile_chapter_totals(DataFolder(spark, data_dir).trade)


def world_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile world totals with the sum over partners to detect incomplete or duplicate downloads."""
    return reconciliation.reconcile_world_totals(DataFolder(spark, data_dir).trade)


def mirror_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flow's importer- and exporter-reported values, using the mirror value when one is missing."""
    return reconciliation.compare_mirror_flows(
        select_product_lines(DataFolder(spark, data_dir).trade)
    )


def reconcile_mirror_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both reports of each flow into one value, weighting reporters with smaller discrepancies higher."""
    return reconciliation.reconciled_flows(
        select_product_lines(DataFolder(spark, data_dir).trade)
    )


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag imports whose value per kilogram is above 10x or below 0.1x the product median."""
    return find_price_outliers(DataFolder(spark, data_dir).imports)
