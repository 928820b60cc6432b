"""Pairwise Finger-Kreinin similarity of exporters' product mixes.

A self-join on product would emit a row for every exporter pair of every product. Instead, exporters are
partitioned into blocks, and each task compares two blocks as arrays and emits only the final result for each pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels, to_matrix
from tradeloom.operators.flows import sum_trade_by
from tradeloom.plans.groups import apply_to_groups
from tradeloom.plans.workspace import materialize

EXPORTERS_PER_BLOCK = 64


def product_mix_similarity(
    imports_df: DataFrame, block_size: int = EXPORTERS_PER_BLOCK
) -> DataFrame:
    """Sum the smaller export share of each common product, per year and exporter pair with a product in common."""
    exports_df = materialize(sum_trade_by(imports_df, "year", "exporter", "cmd_code"))
    # Safe to collect: exporters are three-letter codes, so there are at most 26 ** 3.
    exporters = sorted(
        code for (code,) in exports_df.select("exporter").distinct().collect()
    )
    num_blocks = math.ceil(len(exporters) / block_size)
    block_id = sum(
        (
            (F.col("exporter") >= boundary).cast("int")
            for boundary in exporters[block_size::block_size]
        ),
        F.lit(0),
    )
    replicated_df = exports_df.withColumns(
        {
            "block": block_id,
            "other": F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))),
        }
    )
    tiles_df = replicated_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    schema = "exporter_a string, exporter_b string, common_products bigint, similarity double"
    return apply_to_groups(
        tiles_df, ["year", "low", "high"], _compare_blocks, schema
    ).drop("low", "high")


def _compare_blocks(tile: pa.Table) -> dict[str, np.ndarray]:
    exporters, exporter_idx = factorize_labels(tile["exporter"])
    _, product_idx = factorize_labels(tile["cmd_code"])
    shares = to_matrix(product_idx, exporter_idx, tile["trade_value"])
    is_exported = shares > 0
    shares /= shares.sum(axis=0)

    common_counts = np.array([is_exported[mask].sum(axis=0) for mask in is_exported.T])
    similarity = np.array(
        [
            np.minimum(shares[mask], shares[mask, idx, None]).sum(axis=0)
            for idx, mask in enumerate(is_exported.T)
        ]
    )
    # Pairs within the same block appear in several tiles. Emit them only from the diagonal tile to avoid duplicates.
    block_ids, other_block_ids = np.zeros((2, len(exporters)), int)
    block_ids[exporter_idx], other_block_ids[exporter_idx] = (
        tile["block"].to_numpy(),
        tile["other"].to_numpy(),
    )
    a, b = np.nonzero(
        np.triu(common_counts, 1) * (other_block_ids[:, None] == block_ids)
    )
    return {
        "exporter_a": exporters[a],
        "exporter_b": exporters[b],
        "common_products": common_counts[a, b],
        "similarity": similarity[a, b],
    }
