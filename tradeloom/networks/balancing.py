"""Biproportional fitting: predict trade from pair weights, subject to each country's export and import totals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels, to_matrix
from tradeloom.networks.scaling import scale_to_totals
from tradeloom.plans.groups import apply_to_groups, groups_fit_in_task
from tradeloom.plans.workspace import materialize

# A task holds one year as dense matrices, which take 72 MB each at this limit.
MAX_COUNTRIES_PER_TASK = 3000

_FITTED_COLUMNS = ("exporter_factor", "importer_factor", "fitted_value")


def fit_distance_only_trade(
    pairs: DataFrame, *, max_countries: int = MAX_COUNTRIES_PER_TASK
) -> DataFrame:
    """Fit trade as ``exporter_factor * importer_factor / distance`` for pairs with a positive distance."""
    columns = ["year", "exporter", "importer", "trade_value", "distw_harmonic"]
    cells = materialize(
        pairs.filter("distw_harmonic > 0").selectExpr(
            *columns, "1 / distw_harmonic AS weight"
        )
    )
    validate_matrix_sizes(cells, max_countries)
    numeric_fields = ", ".join(
        f"{name} double" for name in (*columns[3:], *_FITTED_COLUMNS)
    )
    return apply_to_groups(
        cells,
        ["year"],
        _balance_year,
        f"exporter string, importer string, {numeric_fields}",
    )


def validate_matrix_sizes(cells: DataFrame, max_countries: int) -> None:
    """Raise ``ValueError`` if any year's matrix exceeds the per-task limit of ``max_countries`` countries."""
    countries = cells.select(
        "year", F.explode(F.array("exporter", "importer"))
    ).distinct()
    if not groups_fit_in_task(countries, ["year"], max_countries):
        raise ValueError(
            f"A year has over {max_countries:,} countries; check their codes, or raise max_countries"
        )


def _balance_year(cells: pa.Table) -> dict[str, np.ndarray]:
    (_, exporter_idx), (_, importer_idx) = factorize_labels(
        cells["exporter"]
    ), factorize_labels(cells["importer"])
    scaling = scale_to_totals(
        *(
            to_matrix(exporter_idx, importer_idx, cells[name])
            for name in ("weight", "trade_value")
        )
    )
    return {
        **{name: cells[name].to_numpy() for name in cells.column_names},
        "exporter_factor": scaling.row_factors[exporter_idx],
        "importer_factor": scaling.column_factors[importer_idx],
        "fitted_value": scaling.fitted[exporter_idx, importer_idx],
    }
