"""Detect and track communities of countries that trade more with each other than their sizes predict.

Each year's network is clustered with the Louvain method, using Leicht and Newman's directed modularity: a link
contributes its value minus its expected value, the exporter's exports times the importer's share of all imports.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels
from tradeloom.networks import MAX_LINKS_PER_TASK
from tradeloom.networks.components import find_choice_components
from tradeloom.operators.flows import sum_trade_by
from tradeloom.plans.groups import apply_to_groups, groups_fit_in_task
from tradeloom.plans.workspace import materialize

_COMMUNITY_KEY = ["year", "label"]


def build_community_history(
    imports: DataFrame, *, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return one row per year and country, with its community and that community's lifecycle event.

    ``community`` is an ID that is stable across years. ``internal_share`` is the share of the community's exports
    that goes to its own members, and ``expected_share`` is the share predicted by size alone. For ``event`` and
    ``previous_community`` see ``track_communities``.
    """
    links = materialize(sum_trade_by(imports, "year", "exporter", "importer"))
    members = materialize(detect_yearly_communities(links, max_links))
    return (
        track_communities(members)
        .join(_compute_cohesion(links, members), _COMMUNITY_KEY)
        .drop("label")
    )


def detect_yearly_communities(
    links: DataFrame, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Assign each ``year`` and ``country`` a community ``label``, which is one member's country code.

    Each year's links, at most one per pair of countries, are clustered in a single task. ``max_links`` bounds
    that task's memory: a larger network raises ``ValueError`` rather than falling back to another algorithm.
    """
    if not groups_fit_in_task(links, ["year"], max_links):
        raise ValueError(
            f"A year has over {max_links:,} trade links; check the country codes, or raise max_links"
        )
    return apply_to_groups(
        links, ["year"], _detect_communities_for_year, "country string, label string"
    )


def track_communities(members: DataFrame) -> DataFrame:
    """Match each year's communities to the previous year's by membership overlap.

    A community's parent is its largest overlap in the previous year, and its successor (``is_heir``) is its
    largest overlap in the next. It keeps its parent's ``community`` ID if it is that parent's successor.

    ``event`` is ``merged`` for a community with several predecessors, ``split`` for one of several children,
    ``reshuffled`` for both, ``new`` if there is no parent, and ``continued`` otherwise.
    ``previous_community`` is the country's own community in the previous year.
    """
    prev_members = members.selectExpr(
        "try_add(year, 1) AS year", "country", "label AS earlier"
    )
    transitions = members.join(prev_members, ["year", "country"], "left")
    overlaps = (
        transitions.filter("earlier IS NOT NULL")
        .groupBy("year", "earlier", "label")
        .count()
    )
    current_window = Window.partitionBy(*_COMMUNITY_KEY)
    prev_window = Window.partitionBy("year", "earlier")
    ranked = overlaps.withColumns(
        {
            "is_heir": F.row_number().over(
                prev_window.orderBy(F.desc("count"), "label")
            )
            == 1,
            "is_parent": F.row_number().over(
                current_window.orderBy(F.desc("count"), "earlier")
            )
            == 1,
        }
    )
    is_merged = (
        F.count_if(F.col("is_heir") | F.col("is_parent")).over(current_window) > 1
    )
    is_split = F.count_if(F.col("is_heir") | F.col("is_parent")).over(prev_window) > 1
    event = (
        F.when(is_merged & is_split, "reshuffled")
        .when(is_merged, "merged")
        .when(is_split, "split")
    )
    parents = materialize(
        ranked.withColumn("event", event.otherwise("continued")).filter("is_parent")
    )

    # A lineage is a chain with one community per year, identified by its earliest community.
    node_id = "concat(year, '-', label)"
    prev_node_id = "concat(try_subtract(year, 1), '-', earlier)"
    edges = parents.filter("is_heir").selectExpr(
        "0 AS history", f"{node_id} AS node", f"{prev_node_id} AS choice"
    )
    lineages = find_choice_components(edges, ["history"]).select("node", "component")
    with_lineage = (
        transitions.join(
            parents.select(*_COMMUNITY_KEY, "event"), _COMMUNITY_KEY, "left"
        )
        .join(lineages.toDF("node", "lineage"), F.expr(f"node = {node_id}"), "left")
        .join(
            lineages.toDF("earlier_node", "earlier_lineage"),
            F.expr(f"earlier_node = {prev_node_id}"),
            "left",
        )
    )
    return with_lineage.selectExpr(
        *_COMMUNITY_KEY,
        "country",
        f"coalesce(lineage, {node_id}) AS community",
        "count(*) OVER (PARTITION BY year, label) AS community_size",
        "coalesce(event, 'new') AS event",
        f"coalesce(earlier_lineage, {prev_node_id}) AS previous_community",
    )


def _aggregate_community_links(links: DataFrame, members: DataFrame) -> DataFrame:
    for role in ("exporter", "importer"):
        links = links.join(members.toDF("year", role, "label"), ["year", role]).drop(
            role
        )
        links = links.withColumnRenamed("label", role)
    return links.groupBy("year", "exporter", "importer").agg(
        F.sum("trade_value").alias("trade_value")
    )


def _compute_cohesion(links: DataFrame, members: DataFrame) -> DataFrame:
    endpoints = _aggregate_community_links(links, members).selectExpr(
        "year",
        "exporter = importer AS is_internal",
        "stack(2, exporter, trade_value, 0d, importer, 0d, trade_value) AS (label, sold, bought)",
    )
    community_stats = endpoints.groupBy(*_COMMUNITY_KEY).agg(
        F.expr(
            "try_divide(sum(if(is_internal, sold, 0)), sum(sold)) AS internal_share"
        ),
        F.sum("bought").alias("bought"),
    )
    return community_stats.selectExpr(
        *_COMMUNITY_KEY,
        "internal_share",
        "bought / sum(bought) OVER (PARTITION BY year) AS expected_share",
    )


def _detect_communities_for_year(links: pa.Table) -> dict[str, np.ndarray]:
    links = links.sort_by([("exporter", "ascending"), ("importer", "ascending")])
    countries, exporter_idx, importer_idx = factorize_labels(
        links["exporter"], links["importer"]
    )
    value = links["trade_value"].to_numpy()
    community = np.arange(len(countries))
    while True:
        merged = _move_nodes(
            community[exporter_idx], community[importer_idx], value / value.sum()
        )
        if merged.max() == community.max():
            first_member = np.unique(community, return_index=True)[1]
            return {"country": countries, "label": countries[first_member][community]}
        community = merged[community]


def _move_nodes(
    source: np.ndarray, target: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Run the Louvain local moving phase until no node changes community.

    Nodes are visited in descending order of weighted degree and moved to maximise the modularity gain.
    """
    n_nodes = max(source.max(), target.max()) + 1
    out_degree = np.bincount(source, weight, n_nodes)
    in_degree = np.bincount(target, weight, n_nodes)
    endpoint = np.r_[source, target]
    neighbour = np.r_[target, source]
    link_weight = np.tile(weight * (source != target), 2)
    incident_links = np.split(
        np.argsort(endpoint, kind="stable"), np.bincount(endpoint).cumsum()[:-1]
    )
    community = np.arange(n_nodes)
    community_out_degree = out_degree.copy()
    community_in_degree = in_degree.copy()
    has_moved = True
    while has_moved:
        has_moved = False
        for node in np.argsort(-(out_degree + in_degree), kind="stable"):
            current_community = community[node]
            links = incident_links[node]
            community_out_degree[current_community] -= out_degree[node]
            community_in_degree[current_community] -= in_degree[node]
            expected = (
                out_degree[node] * community_in_degree
                + in_degree[node] * community_out_degree
            )
            gain = (
                np.bincount(community[neighbour[links]], link_weight[links], n_nodes)
                - expected
            )
            if gain.max() > gain[current_community] + 1e-10 * (
                out_degree[node] + in_degree[node]
            ):
                community[node], has_moved = gain.argmax(), True
            community_out_degree[community[node]] += out_degree[node]
            community_in_degree[community[node]] += in_degree[node]
    return np.unique(community, return_inverse=True)[1]
