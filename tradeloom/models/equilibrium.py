"""General equilibrium effects of trade cost changes, using exact hat algebra (Dekle, Eaton and Kortum, 2008)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.functions.arrays import factorize_labels
from tradeloom.networks.balancing import MAX_COUNTRIES_PER_TASK, validate_matrix_sizes
from tradeloom.plans.groups import apply_to_groups
from tradeloom.plans.workspace import materialize

TOLERANCE = 1e-11
_MAX_NEWTON_STEPS = 500
_MAX_LOG_STEP = 0.1

_RESULT_COLUMNS = (
    "exports",
    "new_exports",
    "wage_factor",
    "price_factor",
    "real_wage_factor",
)


def simulate_cost_scenario(
    pairs: DataFrame,
    cost_factor: float = 1.1,
    elasticity: float = 4.0,
    max_countries: int = MAX_COUNTRIES_PER_TASK,
) -> DataFrame:
    """Simulate each year's exports, wages and prices with all cross-border costs multiplied by ``cost_factor``.

    ``pairs`` holds trade values and both GDPs. Domestic sales are GDP minus exports, so a country is included only if
    its GDP exceeds its exports and it belongs to the largest strongly connected component of the export graph.
    """
    columns = ("year", "exporter", "importer", "trade_value", "gdp_exporter")
    links = materialize(pairs.filter("trade_value > 0").select(*columns))
    validate_matrix_sizes(links, max_countries)
    solve = partial(_solve_year, cost_factor=cost_factor, elasticity=elasticity)
    return apply_to_groups(
        links,
        ["year"],
        solve,
        f"country string, {' double, '.join(_RESULT_COLUMNS)} double",
    )


def _solve_year(
    links: pa.Table, cost_factor: float, elasticity: float
) -> dict[str, np.ndarray]:
    countries, exporter, importer = factorize_labels(
        links["exporter"], links["importer"]
    )
    trade = np.zeros((len(countries), len(countries)))
    gdp = np.zeros(len(countries))
    trade[exporter, importer], gdp[exporter] = (
        links["trade_value"].to_numpy(),
        links["gdp_exporter"].to_numpy(),
    )
    eligible = gdp > trade.sum(axis=1)
    component = _largest_strong_component((trade > 0) & eligible & eligible[:, None])
    if len(component) < 2:
        return dict.fromkeys(["country", *_RESULT_COLUMNS], [])
    trade = trade[np.ix_(component, component)]
    wages, prices, new_trade = _solve_market_clearing(
        trade, gdp[component], cost_factor, elasticity
    )
    results = trade.sum(axis=1), new_trade.sum(axis=1), wages, prices, wages / prices
    return {"country": countries[component], **dict(zip(_RESULT_COLUMNS, results))}


def _largest_strong_component(adjacency: np.ndarray) -> np.ndarray:
    """Return the nodes of the largest strongly connected component, breaking ties by lowest node index."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = np.linalg.matrix_power(reachable.astype(np.float32), 2) > 0
    same_component = reachable & reachable.T
    return np.flatnonzero(same_component[same_component.sum(axis=1).argmax()])


def _solve_market_clearing(
    trade: np.ndarray, gdp: np.ndarray, cost_factor: float, elasticity: float
) -> tuple[np.ndarray, ...]:
    """Solve for log wages by Newton's method. Domestic sales cancel out, so they cannot mask small trade flows."""
    deficit = trade.sum(axis=0) - trade.sum(axis=1)
    spending = gdp + deficit
    foreign_mask = 1 - np.eye(len(gdp))
    wages = np.ones(len(gdp))
    weights = (
        trade * cost_factor**-elasticity + np.diag(gdp - trade.sum(axis=1))
    ) / spending
    for _ in range(_MAX_NEWTON_STEPS):
        raw_shares = weights * wages[:, None] ** -elasticity
        shares = raw_shares / raw_shares.sum(axis=0)
        flows = shares * wages * spending * foreign_mask
        exports = flows.sum(axis=1)
        imports = flows.sum(axis=0)
        world_deficit = wages @ deficit / (wages @ gdp)
        transfer = wages * (deficit - world_deficit * gdp)
        income_share = wages * gdp / (wages @ gdp)
        volume = (
            exports + imports + wages * np.abs(deficit) + income_share * exports.sum()
        )
        excess_demand = (exports - imports + transfer) / volume
        if np.abs(excess_demand).max() <= TOLERANCE:
            return (
                wages,
                raw_shares.sum(axis=0) ** (-1 / elasticity),
                flows / (1 + world_deficit),
            )
        price_effects = elasticity * (
            flows @ shares.T - np.diag(exports) + flows.T - imports[:, None] * shares.T
        )
        income_effects = (
            flows + np.diag(transfer - imports) - np.outer(income_share, transfer)
        )
        # Far from the solution, this damping makes each wage follow the excess demand for its goods.
        jacobian = (price_effects + income_effects) / volume[:, None] - np.diag(
            np.abs(excess_demand)
        ) / _MAX_LOG_STEP
        step = np.linalg.lstsq(jacobian, -excess_demand, rcond=1e-13)[0]
        wages = wages * np.exp(step / max(1.0, np.abs(step).max() / _MAX_LOG_STEP))
        wages /= np.average(wages, weights=gdp)
    raise ArithmeticError("No wages were found that clear all markets")
