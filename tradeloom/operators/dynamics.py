"""Year-over-year changes in product flows. Each window holds one aggregated row per year or per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.config import GDP, GDP_CONSTANT_PRICES
from tradeloom.operators.flows import FLOW_KEY, sum_trade_by
from tradeloom.operators.indicators import pivot_indicators
from tradeloom.plans.sizing import lookup
from tradeloom.plans.workspace import materialize


def real_growth(imports: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Deflate each flow by its importer's GDP deflator and compute its year-over-year ``growth_factor``."""
    gdp = pivot_indicators(
        raw_indicators, {GDP: "nominal", GDP_CONSTANT_PRICES: "fixed"}
    ).filter("nominal > 0 AND fixed > 0")
    gdp = lookup(gdp.withColumnRenamed("country_iso", "importer"))
    flows = sum_trade_by(imports, "year", *FLOW_KEY).join(
        gdp, ["year", "importer"], "left"
    )
    deflated = flows.selectExpr(
        "year", *FLOW_KEY, "trade_value", "trade_value * fixed / nominal AS real_value"
    )
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy("year")
    previous_value = F.when(
        F.lag("year").over(flow_window) + 1 == F.col("year"),
        F.lag("real_value").over(flow_window),
    )
    with_previous = deflated.withColumn("previous_real_value", previous_value)
    return with_previous.withColumn(
        "growth_factor", F.try_divide("real_value", "previous_real_value")
    )


def product_margins(imports: DataFrame) -> DataFrame:
    """Decompose each country pair's year-over-year change into new, discontinued and continuing products.

    The importer must have reported in both years; otherwise every product would appear new or discontinued.
    """
    # Duplicate each flow into the following year so that a single aggregation aligns both years.
    stack_expr = "stack(2, year, trade_value, NULL, try_add(year, 1), NULL, trade_value) AS (year, now, before)"
    products = (
        sum_trade_by(imports, "year", *FLOW_KEY)
        .selectExpr(*FLOW_KEY, stack_expr)
        .groupBy("year", *FLOW_KEY)
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    pairs = products.groupBy("year", "importer", "exporter").agg(
        F.expr("count_if(before IS NULL) AS new_products"),
        F.expr("count_if(now IS NULL) AS lost_products"),
        F.expr("count(now + before) AS kept_products"),
        F.expr("sum(if(before IS NULL, now, 0)) AS new_value"),
        F.expr("sum(if(now + before IS NULL, 0, now)) AS kept_value"),
        F.expr("sum(if(now IS NULL, before, 0)) AS lost_value"),
        F.expr("sum(if(now + before IS NULL, 0, before)) AS kept_value_before"),
    )
    importer_window = Window.partitionBy("year", "importer")
    current_count = F.sum(F.expr("new_products + kept_products")).over(importer_window)
    previous_count = F.sum(F.expr("lost_products + kept_products")).over(
        importer_window
    )
    flagged = pairs.withColumn(
        "is_comparable", (current_count > 0) & (previous_count > 0)
    )
    return flagged.filter("is_comparable").drop("is_comparable")


def find_trade_spells(imports: DataFrame) -> DataFrame:
    """Find each flow's runs of consecutive years. Set ``is_censored`` if the importer has no data the next year."""
    flows = materialize(sum_trade_by(imports, "year", *FLOW_KEY))
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    spell_id = F.col("year").cast("long") - F.row_number().over(
        Window.partitionBy(*FLOW_KEY).orderBy("year")
    )
    spells = (
        flows.withColumn("run", spell_id)
        .groupBy(*FLOW_KEY, "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("spell_years"),
            F.sum("trade_value").alias("trade_value"),
        )
    )
    next_year_reports = flows.selectExpr(
        "importer", "try_subtract(year, 1) AS last_year", "true AS goes_on"
    ).distinct()
    return spells.join(
        lookup(next_year_reports), ["importer", "last_year"], "left"
    ).selectExpr(
        *FLOW_KEY,
        "first_year",
        "last_year",
        "spell_years",
        "trade_value",
        "goes_on IS NULL AS is_censored",
    )


def constant_shares(imports: DataFrame) -> DataFrame:
    """Project each exporter's previous-year sales assuming constant market shares at three levels.

    The levels are world, product and market (one importer's purchases of one product). Only importers that report
    in both years are included. ``new_market_value`` is the value sold in markets with no trade the previous year.
    """
    market_keys = ["year", "importer", "cmd_code"]
    flows = materialize(sum_trade_by(imports, "year", *FLOW_KEY)).selectExpr(
        *FLOW_KEY,
        "stack(2, year, 0d, trade_value, try_add(year, 1), trade_value, 0d) AS (year, before, now)",
    )
    importer_window = Window.partitionBy("year", "importer")
    product_window = Window.partitionBy("year", "cmd_code")
    markets = flows.groupBy(*market_keys).agg(
        F.sum("before").alias("before"), F.sum("now").alias("now")
    )
    flagged = markets.withColumn(
        "in_both",
        F.least(
            F.max("before").over(importer_window), F.max("now").over(importer_window)
        )
        > 0,
    )
    growth_factors = flagged.filter("in_both").select(
        *market_keys,
        F.try_divide("now", "before").alias("of_market"),
        F.try_divide(
            F.sum("now").over(product_window), F.sum("before").over(product_window)
        ).alias("of_product"),
    )
    exporters = (
        flows.join(growth_factors, market_keys)
        .groupBy("year", "exporter")
        .agg(
            F.sum("before").alias("value_before"),
            F.expr("coalesce(sum(before * of_product), 0) AS at_product_growth"),
            F.expr("coalesce(sum(before * of_market), 0) AS at_market_growth"),
            F.expr("sum(if(of_market IS NULL, now, 0)) AS new_market_value"),
            F.sum("now").alias("trade_value"),
        )
    )
    year_window = Window.partitionBy("year")
    at_world_growth = (
        F.col("value_before")
        * F.sum("trade_value").over(year_window)
        / F.sum("value_before").over(year_window)
    )
    return exporters.select(
        *exporters.columns[:3],
        at_world_growth.alias("at_world_growth"),
        *exporters.columns[3:],
    )
