"""Standard descriptive measures of international trade, computed on annual six-digit goods flows."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import dynamics, geography, prices, structure
from tradeloom.operators.flows import select_product_lines
from tradeloom.operators.relatedness import compute_product_density
from tradeloom.operators.similarity import product_mix_similarity
from tradeloom.pipelines.inputs import DataFolder


def trade_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of trade totals by year, importer, exporter and chapter for drill-down analysis."""
    return structure.build_totals_cube(DataFolder(spark, data_dir).imports)


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each importer's five largest suppliers in each year."""
    return structure.largest_suppliers(DataFolder(spark, data_dir).imports)


def import_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplier concentration for each importer and product."""
    return structure.supplier_concentration(DataFolder(spark, data_dir).imports)


def comparative_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revealed comparative advantage (RCA) by exporter and product."""
    return structure.revealed_advantage(DataFolder(spark, data_dir).imports)


def dominant_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exporter-product combinations that account for at least 0.01% of world trade."""
    return structure.leading_exports(DataFolder(spark, data_dir).imports)


def export_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise similarity of exporters' product mixes, as a measure of how directly they compete."""
    return product_mix_similarity(DataFolder(spark, data_dir).imports)


def intra_industry_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country pair's intra-industry share: two-way trade in the same products."""
    return structure.two_way_trade(
        select_product_lines(DataFolder(spark, data_dir).trade)
    )


def trade_openness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's reported exports and imports relative to its GDP and population."""
    data = DataFolder(spark, data_dir)
    return structure.openness(select_product_lines(data.trade), data.indicator_values)


def real_trade_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate each product flow to constant prices and compute its real annual growth."""
    data = DataFolder(spark, data_dir)
    return dynamics.real_growth(data.imports, data.indicator_values)


def import_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each importer's annual change in imports into price and volume, using unit values per kilogram."""
    return prices.decompose_price_and_volume(DataFolder(spark, data_dir).imports)


def growth_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country pair's annual change in trade into new, discontinued and continuing products."""
    return dynamics.product_margins(DataFolder(spark, data_dir).imports)


def trade_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of uninterrupted trade spells per country pair and product, for survival analysis."""
    return dynamics.find_trade_spells(DataFolder(spark, data_dir).imports)


def country_remoteness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's GDP-weighted distance from all others, a standard control in gravity models."""
    data = DataFolder(spark, data_dir)
    return geography.remoteness(data.gravity(["distw_harmonic"]), data.indicator_values)


def trade_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade by distance band, showing how much is between countries sharing a border or language."""
    data = DataFolder(spark, data_dir)
    return geography.trade_by_distance_band(data.imports, data.gravity())


def constant_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's export growth into world demand, product, destination and market share effects."""
    return dynamics.constant_shares(DataFolder(spark, data_dir).imports)


def product_relatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relatedness density for each country and product, to identify export diversification opportunities."""
    return compute_product_density(DataFolder(spark, data_dir).imports)
