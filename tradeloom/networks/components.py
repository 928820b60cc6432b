"""Connected components of graphs in which each node has at most one outgoing link.

Such a graph has no more links than nodes, so a group of countries always fits in a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels
from tradeloom.operators.flows import sum_trade_by
from tradeloom.plans.groups import apply_to_groups


def find_choice_components(choices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the connected components in each group, given one link from each ``node`` to its ``choice``.

    Returns each node's ``component``, labelled by its smallest node, and the component's ``size``.
    """
    return apply_to_groups(
        choices, keys, _label_components, "node string, component string, size bigint"
    )


def find_supply_blocs(imports: DataFrame) -> DataFrame:
    """Find the blocs formed by linking each importer to its largest supplier, per year and chapter."""
    top_supplier = F.min_by("exporter", F.struct(-F.col("trade_value"), "exporter"))
    suppliers = sum_trade_by(imports, "year", "chapter", "importer", "exporter")
    choices = suppliers.groupBy("year", "chapter", F.col("importer").alias("node")).agg(
        top_supplier.alias("choice")
    )
    return find_choice_components(choices, ["year", "chapter"]).toDF(
        "year", "chapter", "country", "bloc", "bloc_size"
    )


def _label_components(choices: pa.Table) -> dict[str, np.ndarray]:
    nodes, source_idx, target_idx = factorize_labels(choices["node"], choices["choice"])
    successor = np.arange(len(nodes))
    min_node = np.arange(len(nodes))
    successor[source_idx] = target_idx
    # Pointer jumping: each iteration doubles the distance covered. All nodes in a component lead to the same
    # cycle, so the smallest node on that cycle identifies the component.
    for _ in range(len(nodes).bit_length()):
        successor, min_node = successor[successor], np.minimum(
            min_node, min_node[successor]
        )
    _, first_idx, component, size = np.unique(
        min_node[successor], return_index=True, return_inverse=True, return_counts=True
    )
    return {
        "node": nodes,
        "component": nodes[first_idx][component],
        "size": size[component],
    }
