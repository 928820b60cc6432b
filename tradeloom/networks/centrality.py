"""Weighted PageRank on each year's trade network, with links directed from importers to their suppliers."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels
from tradeloom.networks import MAX_LINKS_PER_TASK
from tradeloom.operators.flows import sum_trade_by
from tradeloom.plans.groups import apply_to_groups, groups_fit_in_task
from tradeloom.plans.workspace import materialize


def supplier_centrality(
    imports: DataFrame,
    damping: float = 0.85,
    *,
    tolerance: float = 1e-13,
    max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Compute the PageRank ``score`` for each year and country. Scores sum to 1 within a year.

    A country distributes its score to its suppliers in proportion to import value, or uniformly to all countries
    if it reports no imports (a dangling node). Each iteration shrinks the error by a factor of ``damping``,
    which guarantees convergence.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    links = materialize(sum_trade_by(imports, "year", "exporter", "importer"))
    if groups_fit_in_task(links, ["year"], max_links):
        pagerank_fn = partial(_pagerank_for_year, damping=damping, tolerance=tolerance)
        return apply_to_groups(
            links, ["year"], pagerank_fn, "country string, score double"
        )
    return _pagerank_by_joins(links, damping, tolerance)


def _pagerank_for_year(
    links: pa.Table, damping: float, tolerance: float
) -> dict[str, np.ndarray]:
    countries, exporter_idx, importer_idx = factorize_labels(
        links["exporter"], links["importer"]
    )
    n_countries = len(countries)
    value = links["trade_value"].to_numpy()
    share = value / np.bincount(importer_idx, value, n_countries)[importer_idx]
    score = np.full(n_countries, 1 / n_countries)
    delta = np.inf
    while delta > tolerance:
        received = damping * np.bincount(
            exporter_idx, share * score[importer_idx], n_countries
        )
        updated = received + (1 - received.sum()) / n_countries
        score, delta = updated, np.abs(updated - score).max()
    return {"country": countries, "score": score}


def _pagerank_by_joins(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    year_window = Window.partitionBy("year")
    value = F.col("trade_value")
    shares = materialize(
        links.withColumn(
            "share", value / F.sum(value).over(Window.partitionBy("year", "importer"))
        )
    )
    countries = links.select(
        "year", F.explode(F.array("exporter", "importer")).alias("country")
    ).distinct()
    scores = countries.withColumn("score", 1 / F.count("*").over(year_window))
    while True:
        contributions = shares.join(
            scores.withColumnRenamed("country", "importer"), ["year", "importer"]
        )
        received = contributions.groupBy(
            "year", F.col("exporter").alias("country")
        ).agg((damping * F.sum(F.col("share") * F.col("score"))).alias("received"))
        score = F.col("received") + (1 - F.sum("received").over(year_window)) / F.count(
            "*"
        ).over(year_window)
        joined = scores.join(received, ["year", "country"], "left").fillna(
            0.0, ["received"]
        )
        updated = materialize(
            joined.select(
                "year", "country", score.alias("score"), F.col("score").alias("before")
            )
        )
        scores = updated.drop("before")
        if updated.filter(
            F.abs(F.col("score") - F.col("before")) > tolerance
        ).isEmpty():
            return scores
