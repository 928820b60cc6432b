"""Gravity equations and predictive models. Jobs return no rows if the model is not identifiable from the data."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.config import DEFAULT_YEARS, GDP
from tradeloom.models import likelihood, log_linear
from tradeloom.models.clustering import importer_types
from tradeloom.models.equilibrium import simulate_cost_scenario
from tradeloom.models.forecasting import forecast_flows
from tradeloom.models.pacts import estimate_agreement_effects
from tradeloom.models.structural import fit_structural
from tradeloom.models.weights import estimate_weights
from tradeloom.operators.flows import FLOW_KEY, sum_trade_by
from tradeloom.operators.indicators import pivot_indicators
from tradeloom.operators.panel import (
    TRADING_ROLES,
    add_gravity,
    add_indicators,
    build_pair_panel,
    densify_pairs,
)
from tradeloom.pipelines.inputs import DataFolder

# Year excluded from training and used to evaluate the predictive models.
HOLDOUT_YEAR = DEFAULT_YEARS[-1]


def gravity_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the classic gravity equation by OLS on country pairs with positive trade."""
    return log_linear.fit_classic(
        _build_observed_trade_panel(DataFolder(spark, data_dir), "exporter", "importer")
    )


def bootstrap_distance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the distance coefficient from 200 resamples of the country pairs."""
    return log_linear.bootstrap_term(
        _build_observed_trade_panel(DataFolder(spark, data_dir), "exporter", "importer")
    )


def gravity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a separate gravity equation for every six-digit product."""
    return log_linear.fit_per_product(
        _build_observed_trade_panel(DataFolder(spark, data_dir), *FLOW_KEY)
    )


def gravity_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade cost effects on product flows with exporter-year, importer-year and product fixed effects."""
    data = DataFolder(spark, data_dir)
    return log_linear.fit_with_effects(
        add_gravity(sum_trade_by(data.imports, "year", *FLOW_KEY), data.gravity())
    )


def gravity_ppml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gravity equation in levels by PPML, so that pairs with zero trade are included."""
    return likelihood.fit_poisson(DataFolder(spark, data_dir).square_panel())


def structural_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade cost effects in levels, including zeros, with exporter-year and importer-year fixed effects."""
    data = DataFolder(spark, data_dir)
    return fit_structural(add_gravity(densify_pairs(data.imports), data.gravity()))


def trade_pact_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of trade agreements in subsequent years, with pair and country-year fixed effects."""
    data = DataFolder(spark, data_dir)
    return estimate_agreement_effects(data.imports, data.raw_gravity)


def trade_link_model(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict each country pair's probability of trading in a year from size, distance, contiguity and language."""
    return likelihood.predict_link_probabilities(
        DataFolder(spark, data_dir).square_panel(), year
    )


def impute_net_weight(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Impute missing import net weights, and predict the weights of a holdout year for evaluation."""
    return estimate_weights(DataFolder(spark, data_dir).imports, year)


def forecast_trade(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Forecast each product flow for a year from its history before that year."""
    return forecast_flows(DataFolder(spark, data_dir).imports, year)


def cluster_importers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group importers into eight clusters by their annual product mix."""
    return importer_types(DataFolder(spark, data_dir).imports)


def _build_observed_trade_panel(data: DataFolder, *keys: str) -> DataFrame:
    return build_pair_panel(
        sum_trade_by(data.imports, "year", *keys), data.indicator_values, data.gravity()
    )


def trade_cost_scenario(
    spark: SparkSession, data_dir: str, cost_factor: float = 1.1
) -> DataFrame:
    """Simulate export, price and real wage changes when all cross-border trade costs are scaled by ``cost_factor``."""
    data = DataFolder(spark, data_dir)
    pair_flows = sum_trade_by(data.imports, "year", "exporter", "importer")
    gdp = pivot_indicators(data.indicator_values, {GDP: "gdp"})
    return simulate_cost_scenario(
        add_indicators(pair_flows, gdp, TRADING_ROLES), cost_factor
    )
