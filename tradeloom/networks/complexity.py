"""Economic complexity by Hidalgo and Hausmann's method of reflections."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels
from tradeloom.networks import MAX_LINKS_PER_TASK
from tradeloom.operators.structure import revealed_advantage
from tradeloom.plans.groups import apply_to_groups, groups_fit_in_task
from tradeloom.plans.workspace import materialize

# Mathematically equal shares can differ by floating-point error, depending on the order of summation.
_ROUNDING_TOLERANCE = 1e-13


def exporter_complexity(
    imports: DataFrame, reflections: int = 18, *, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Compute ``diversity`` and ``complexity`` per year and exporter, using the given number of reflections.

    An exporter is linked to the products in which it has a revealed comparative advantage, and their count is
    its initial score. Each pair of reflections averages the scores over each product's exporters, then over
    each exporter's products.
    """
    if reflections < 0 or reflections % 2:
        raise ValueError(
            "Only an even number of reflections rates exporters by their diversity"
        )
    advantages = revealed_advantage(imports).filter(
        F.col("rca") >= 1 - _ROUNDING_TOLERANCE
    )
    links = materialize(advantages.select("year", "exporter", "cmd_code"))
    if groups_fit_in_task(links, ["year"], max_links):
        complexity_fn = partial(_complexity_for_year, passes=reflections // 2)
        return apply_to_groups(
            links,
            ["year"],
            complexity_fn,
            "exporter string, diversity bigint, complexity double",
        )
    return _complexity_by_joins(links, reflections // 2)


def _complexity_for_year(links: pa.Table, passes: int) -> dict[str, np.ndarray]:
    exporters, exporter_idx = factorize_labels(links["exporter"])
    _, product_idx = factorize_labels(links["cmd_code"])
    diversity = np.bincount(exporter_idx)
    ubiquity = np.bincount(product_idx)
    score = diversity.astype(float)
    for _ in range(passes):
        product_score = np.bincount(product_idx, score[exporter_idx]) / ubiquity
        score = np.bincount(exporter_idx, product_score[product_idx]) / diversity
    return {"exporter": exporters, "diversity": diversity, "complexity": score}


def _complexity_by_joins(links: DataFrame, passes: int) -> DataFrame:
    exporter_keys = ["year", "exporter"]
    product_keys = ["year", "cmd_code"]
    diversity = F.count("*").alias("diversity")
    avg_score = F.avg("complexity").alias("complexity")
    scores = links.groupBy(*exporter_keys).agg(
        diversity, F.count("*").cast("double").alias("complexity")
    )
    for _ in range(passes):
        product_scores = (
            links.join(scores, exporter_keys).groupBy(*product_keys).agg(avg_score)
        )
        scores = materialize(
            links.join(product_scores, product_keys)
            .groupBy(*exporter_keys)
            .agg(diversity, avg_score)
        )
    return scores
