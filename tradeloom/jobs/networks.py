"""Analyses of world trade as a network of countries."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.networks.balancing import fit_distance_only_trade
from tradeloom.networks.borders import count_border_crossings
from tradeloom.networks.centrality import supplier_centrality
from tradeloom.networks.communities import build_community_history
from tradeloom.networks.complexity import exporter_complexity
from tradeloom.networks.components import find_supply_blocs
from tradeloom.operators.panel import add_gravity, densify_pairs
from tradeloom.pipelines.inputs import DataFolder


def trade_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's centrality as a supplier in each year's trade network."""
    return supplier_centrality(DataFolder(spark, data_dir).imports)


def trade_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by linking each importer to its top supplier, by year and chapter."""
    return find_supply_blocs(DataFolder(spark, data_dir).imports)


def trade_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the trade network and track their merges and splits over time."""
    return build_community_history(DataFolder(spark, data_dir).imports)


def border_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minimum land border crossings between countries, a finer measure than binary contiguity."""
    return count_border_crossings(DataFolder(spark, data_dir).gravity(["contig"]))


def balance_trade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bilateral trade from distance alone, constrained to each country's export and import totals."""
    data = DataFolder(spark, data_dir)
    return fit_distance_only_trade(
        add_gravity(densify_pairs(data.imports), data.gravity(["distw_harmonic"]))
    )


def economic_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score exporters' economic complexity from the diversity and ubiquity of the products they specialise in."""
    return exporter_complexity(DataFolder(spark, data_dir).imports)
