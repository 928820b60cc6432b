"""Unit values (value per kilogram), used as a price proxy and to detect incorrectly reported units."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.numbers import is_positive
from tradeloom.operators.flows import FLOW_KEY
from tradeloom.operators.statistics import describe
from tradeloom.plans.sizing import lookup


def find_price_outliers(
    imports: DataFrame, max_ratio: float = 10.0, min_rows: int = 5
) -> DataFrame:
    """Find rows whose unit value differs from the product's exact median by more than a factor of ``max_ratio``."""
    with_weight = imports.filter(is_positive("net_wgt"))
    unit_values = with_weight.selectExpr(
        "row_id", "year", *FLOW_KEY, "primary_value / net_wgt AS unit_value"
    )
    product_stats = describe(unit_values, ["cmd_code"], ["unit_value"]).filter(
        F.col("count") >= min_rows
    )
    medians = lookup(
        product_stats.selectExpr("group_value AS cmd_code", "p50 AS median_unit_value")
    )
    with_ratio = unit_values.join(medians, "cmd_code").selectExpr(
        *unit_values.columns,
        "median_unit_value",
        "try_divide(unit_value, median_unit_value) AS ratio"
    )
    return with_ratio.filter(~F.col("ratio").between(1 / max_ratio, max_ratio))


def decompose_price_and_volume(imports: DataFrame, max_ratio: float = 4.0) -> DataFrame:
    """Decompose each importer's year-over-year change into ``price_factor`` times ``volume_factor``.

    The price factor is a Törnqvist index over flows with a net weight in both years. Flows whose unit value changes
    by more than a factor of ``max_ratio`` are excluded, since this indicates a change of unit or quality.
    ``matched_share`` is the matched flows' share of the year's import value, among rows with a net weight.
    """
    flows = (
        imports.filter(is_positive("net_wgt"))
        .groupBy("year", *FLOW_KEY)
        .agg(
            F.sum("primary_value").alias("value"),
            F.expr("sum(primary_value) / sum(net_wgt) AS price"),
        )
    )
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy("year")
    price_ratio = F.try_divide("price", F.lag("price").over(flow_window))
    is_matched = (
        F.lag("year").over(flow_window) + 1 == F.col("year")
    ) & price_ratio.between(1 / max_ratio, max_ratio)
    yearly_changes = flows.withColumns(
        {
            "log_change": F.ln(price_ratio),
            "now": F.when(is_matched, F.col("value")),
            "before": F.when(is_matched, F.lag("value").over(flow_window)),
        }
    )
    factors = yearly_changes.groupBy("year", "importer").agg(
        F.count("now").alias("matched_flows"),
        F.expr("sum(now) / sum(value) AS matched_share"),
        F.expr("sum(now) / sum(before) AS value_factor"),
        F.expr(
            "exp((sum(now * log_change) / sum(now) + sum(before * log_change) / sum(before)) / 2) AS price_factor"
        ),
    )
    return factors.filter("matched_flows > 0").withColumn(
        "volume_factor", F.expr("value_factor / price_factor")
    )
