"""Trade structure metrics: totals, shares, concentration and specialisation.

The functions take the output of ``flows.select_import_lines`` or ``flows.select_product_lines`` and aggregate
before any window or join, so window sizes are bounded by the number of countries or products, regardless of skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.config import GDP, POPULATION
from tradeloom.operators.flows import FLOW_KEY, sum_imports_and_exports_by, sum_trade_by
from tradeloom.operators.indicators import pivot_indicators
from tradeloom.plans.sizing import lookup
from tradeloom.plans.workspace import materialize


def build_totals_cube(imports: DataFrame) -> DataFrame:
    """Compute row count, trade value and distinct product count over a cube of year, importer, exporter and chapter.

    All 16 grouping sets are included. Rolled-up dimensions are marked with ``*``.
    """
    flows = imports.groupBy(F.col("year").cast("string"), *FLOW_KEY, "chapter").agg(
        F.count("*").alias("row_count"), F.sum("primary_value").alias("trade_value")
    )
    sums = [
        F.sum("row_count").alias("row_count"),
        F.sum("trade_value").alias("trade_value"),
    ]
    # Keep cmd_code in the grouping key until the last step, so a row count can replace a distinct count.
    dimensions = ["year", "importer", "exporter", "chapter"]
    products = (
        _with_totals(flows, *dimensions[:3]).groupBy(*dimensions, "cmd_code").agg(*sums)
    )
    return (
        _with_totals(products, "chapter")
        .groupBy(*dimensions)
        .agg(*sums, F.count("*").alias("product_count"))
    )


def _with_totals(df: DataFrame, *dimensions: str) -> DataFrame:
    for name in dimensions:
        df = df.withColumn(name, F.explode(F.array(name, F.lit("*"))))
    return df


def largest_suppliers(imports: DataFrame, top: int = 5) -> DataFrame:
    """Return each importer's ``top`` exporters per year, with their share of its total imports."""
    market_window = Window.partitionBy("year", "importer")
    ranked = sum_trade_by(imports, "year", "importer", "exporter").select(
        "year",
        "importer",
        F.row_number()
        .over(market_window.orderBy(F.desc("trade_value"), "exporter"))
        .alias("position"),
        "exporter",
        "trade_value",
        (F.col("trade_value") / F.sum("trade_value").over(market_window)).alias(
            "share"
        ),
    )
    return ranked.filter(F.col("position") <= top)


def supplier_concentration(imports: DataFrame) -> DataFrame:
    """Compute the supplier Herfindahl-Hirschman index and the top supplier per year, importer and product."""
    value = F.col("trade_value")
    total = F.sum("trade_value")
    return (
        sum_trade_by(imports, "year", *FLOW_KEY)
        .groupBy("year", "importer", "cmd_code")
        .agg(
            total.alias("trade_value"),
            F.count("*").alias("supplier_count"),
            (F.sum(value * value) / total / total).alias("hhi"),
            F.min_by("exporter", F.struct(-value, "exporter")).alias("top_exporter"),
            (F.max(value) / total).alias("top_share"),
        )
    )


def revealed_advantage(imports: DataFrame) -> DataFrame:
    """Compute Balassa's ``rca``: a product's share of a country's exports divided by its share of world trade."""
    exports = materialize(sum_trade_by(imports, "year", "exporter", "cmd_code"))
    value = F.col("trade_value")
    products = exports.groupBy("year", "cmd_code").agg(
        F.sum(value).alias("trade_value")
    )
    world_share = value / F.sum(value).over(Window.partitionBy("year"))
    world_shares = products.select("year", "cmd_code", world_share.alias("world_share"))
    shares = exports.withColumn(
        "export_share",
        value / F.sum(value).over(Window.partitionBy("year", "exporter")),
    )
    return shares.join(lookup(world_shares), ["year", "cmd_code"]).selectExpr(
        *shares.columns, "world_share", "try_divide(export_share, world_share) AS rca"
    )


def leading_exports(imports: DataFrame, min_share: float = 1e-4) -> DataFrame:
    """Return the exporter-product combinations that account for at least ``min_share`` of total trade.

    Key cardinality is bounded by countries times products and values are pre-aggregated before the shuffle, so
    exact sums cost no more than a heavy-hitter sketch. The only error in ``estimated_value`` is rounding.
    """
    exports = materialize(sum_trade_by(imports, "exporter", "cmd_code"))
    with_total = exports.withColumn(
        "total_value", exports.agg(F.sum("trade_value")).scalar()
    )
    # The tolerance keeps combinations exactly at the threshold despite floating-point rounding.
    leading = with_total.filter(
        F.col("trade_value") >= F.col("total_value") * (min_share * (1 - 1e-9))
    )
    return leading.withColumnRenamed("trade_value", "estimated_value")


def two_way_trade(lines: DataFrame) -> DataFrame:
    """Compute ``intra_share``, the Grubel-Lloyd index of intra-industry trade, per year, reporter and partner."""
    key = ["year", "reporter_iso", "partner_iso"]
    products = sum_imports_and_exports_by(lines, *key, "cmd_code").fillna(
        0.0, ["import_value", "export_value"]
    )
    overlap = F.least("import_value", "export_value")
    pairs = products.groupBy(*key).agg(
        F.sum(F.col("import_value") + F.col("export_value")).alias("total_value"),
        F.sum(2 * overlap).alias("matched_value"),
        F.count_if(overlap > 0).alias("two_way_products"),
    )
    return pairs.withColumn(
        "intra_share", F.col("matched_value") / F.col("total_value")
    )


def openness(lines: DataFrame, indicator_values: DataFrame) -> DataFrame:
    """Compute each reporter's yearly exports, imports, trade balance, trade-to-GDP ratio and trade per capita."""
    totals = sum_imports_and_exports_by(lines, "year", "reporter_iso").fillna(
        0.0, ["import_value", "export_value"]
    )
    indicators = pivot_indicators(
        indicator_values, {GDP: "gdp", POPULATION: "population"}
    )
    indicators = lookup(indicators.withColumnRenamed("country_iso", "reporter_iso"))
    return totals.join(indicators, ["year", "reporter_iso"], "left").selectExpr(
        "year",
        "reporter_iso",
        "export_value AS exports",
        "import_value AS imports",
        "export_value - import_value AS balance",
        "gdp",
        "population",
        "if(gdp > 0, (export_value + import_value) / gdp, NULL) AS openness",
        "if(population > 0, (export_value + import_value) / population, NULL) AS trade_per_head",
    )
