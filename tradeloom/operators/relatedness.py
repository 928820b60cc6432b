"""Product density (Hidalgo et al., 2007): the proximity of each product to a country's specialisations.

A self-join on exporter would emit a row for every pair of its products. Instead, each task compares two blocks of one
year's products as matrices, and the partial sums from these tiles are aggregated.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels
from tradeloom.operators.structure import revealed_advantage
from tradeloom.plans.groups import apply_to_groups
from tradeloom.plans.workspace import materialize

# Approximate number of product pairs compared per task, regardless of the total number of products.
PAIRS_PER_BLOCK = 4_000_000

# Floating-point tolerance: summation order can push a share that equals the world share slightly below it.
_AT_LEAST_ONE = 1 - 1e-12


def compute_product_density(
    imports_df: DataFrame, pairs_per_block: int = PAIRS_PER_BLOCK
) -> DataFrame:
    """Compute ``is_specialised`` and ``density`` for each year, exporter and product.

    Every exporter and every product has at least one row with RCA >= 1, so filtering to those rows loses none of them.
    """
    specialised_df = revealed_advantage(imports_df).filter(
        F.col("rca") >= _AT_LEAST_ONE
    )
    specialities_df = materialize(specialised_df.select("year", "exporter", "cmd_code"))
    num_blocks = (
        specialities_df.select("cmd_code").distinct().count() // isqrt(pairs_per_block)
        + 1
    )
    bucketed_df = specialities_df.withColumn(
        "home", F.pmod(F.xxhash64("cmd_code"), F.lit(num_blocks))
    )
    replicated_df = bucketed_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    scored_df = replicated_df.selectExpr(
        *specialities_df.columns,
        "home AS block",
        "partner AS other",
        "true AS is_scored",
    )
    neighbours_df = replicated_df.selectExpr(
        *specialities_df.columns,
        "partner AS block",
        "home AS other",
        "false AS is_scored",
    )
    schema = "exporter string, cmd_code string, is_total boolean, is_specialised boolean, proximity double"
    tiles_df = apply_to_groups(
        scored_df.union(neighbours_df),
        ["year", "block", "other"],
        _sum_tile_proximities,
        schema,
    )
    sums_df = tiles_df.groupBy("year", "exporter", "cmd_code", "is_total").agg(
        F.bool_or("is_specialised").alias("is_specialised"),
        F.sum("proximity").alias("proximity"),
    )
    total_proximity = F.max(F.when(F.col("is_total"), F.col("proximity"))).over(
        Window.partitionBy("year", "cmd_code")
    )
    density_df = sums_df.withColumn(
        "density", F.try_divide("proximity", total_proximity)
    )
    return density_df.filter("NOT is_total").drop("is_total", "proximity")


def _sum_tile_proximities(specialities: pa.Table) -> dict[str, np.ndarray]:
    """Sum each scored product's proximity to the other block, over each exporter's specialisations and in total."""
    exporters, exporter_idx = factorize_labels(specialities["exporter"])
    products, product_idx = factorize_labels(specialities["cmd_code"])
    is_scored = specialities["is_scored"].to_numpy()
    is_total = np.arange(len(exporters) + 1) == len(exporters)

    def build_block_matrix(row_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        product_ids, row_idx = np.unique(product_idx[row_mask], return_inverse=True)
        matrix = np.zeros((len(product_ids), len(is_total)))
        matrix[row_idx, exporter_idx[row_mask]] = 1
        return product_ids, matrix

    (scored_ids, scored), (neighbour_ids, neighbours) = build_block_matrix(
        is_scored
    ), build_block_matrix(~is_scored)
    proximity = (
        scored
        @ neighbours.T
        / np.maximum(scored.sum(axis=1)[:, None], neighbours.sum(axis=1))
    )
    proximity[scored_ids[:, None] == neighbour_ids] = 0
    return {
        "exporter": np.tile(np.append(exporters, None), len(scored_ids)),
        "cmd_code": np.repeat(products[scored_ids], len(is_total)),
        "is_total": np.tile(is_total, len(scored_ids)),
        "is_specialised": scored.ravel() > 0,
        "proximity": (proximity @ (neighbours + is_total)).ravel(),
    }
