"""Absorption of high-dimensional fixed effects in a regression, without dummy variables.

By the Frisch-Waugh-Lovell theorem it is enough to regress every column on the effects and keep the residuals.
The normal equations of those regressions are sparse: they hold the co-occurrence count of each pair of groups.
They are solved on the executors by conjugate gradient, in a single task if they fit. Otherwise the highest-cardinality
effect is removed by demeaning, the rows are hash-partitioned into tiles, and the vectors of the other effects stay in
a DataFrame that is cogrouped with the tiles. Both give the same residuals, and an iteration collects only a few sums.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.arrays import factorize_labels
from tradeloom.models.linear import cross_products, symmetric_from_triangle
from tradeloom.networks import MAX_LINKS_PER_TASK
from tradeloom.plans.groups import apply_to_groups
from tradeloom.plans.sizing import BROADCAST_BYTES, get_partition_count
from tradeloom.plans.workspace import Materializer, materialize, scratch_tables

# The error in the residual cross products is only the square of this tolerance.
TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


class AbsorptionResult(NamedTuple):
    """Residualised columns, their ``gram`` matrix, and their sums of squares before absorption (``scale``)."""

    residuals: DataFrame
    n_obs: int
    gram: np.ndarray
    scale: np.ndarray


def absorb_fixed_effects(
    observations: DataFrame,
    effects: Sequence[Sequence[str]],
    columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    max_links: int = MAX_LINKS_PER_TASK,
) -> AbsorptionResult:
    """Partial out fixed effects, each defined by its key columns, from ``columns``. Keys and values must be non-null.

    ``keep`` lists additional columns to pass through to the residuals.
    """
    group_cols = [f"_group_{i}" for i in range(len(effects))]
    group_exprs = [
        F.concat_ws("|", F.lit(i), *keys).alias(group_cols[i])
        for i, keys in enumerate(effects)
    ]
    with scratch_tables(observations.sparkSession) as store:
        rows = store(observations.select(*group_exprs, *keep, *columns))
        distinct = [
            F.approx_count_distinct(F.xxhash64(*pair))
            for pair in combinations_with_replacement(group_cols, 2)
        ]
        n_obs, raw_products, counts = rows.agg(
            F.count("*"), cross_products(columns), F.array(*distinct)
        ).first()
        scale = np.diag(symmetric_from_triangle(raw_products))
        link_counts = symmetric_from_triangle(counts)
        if link_counts.sum() <= max_links:
            fitted = store(
                _solve_in_tasks(
                    _build_normal_equations(rows, group_cols, columns), len(columns)
                )
            )
            rows = _subtract_effects(rows, fitted, group_cols, columns)
        else:
            swept = group_cols.pop(np.diag(link_counts).argmax())
            if group_cols:
                tiled = rows.withColumn(
                    "_tile",
                    F.pmod(F.xxhash64(swept), F.lit(get_partition_count(rows, n_obs))),
                )
                fitted = _solve_in_tiles(
                    tiled, swept, group_cols, columns, TOLERANCE**2 * scale, store
                )
                rows = _subtract_effects(rows, fitted, group_cols, columns)
            rows = _demean_by_group(rows, swept, columns)
        residuals = materialize(rows)
    gram = symmetric_from_triangle(residuals.agg(cross_products(columns)).first()[0])
    return AbsorptionResult(residuals, n_obs, gram, scale)


def _subtract_effects(
    rows: DataFrame,
    fitted: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    strategy = (
        "broadcast"
        if fitted.count() * (200 + 32 * len(columns)) <= BROADCAST_BYTES
        else "merge"
    )
    residuals = {
        name: F.col(name) - F.col("_effect")[i] for i, name in enumerate(columns)
    }
    for key in group_cols:
        rows = (
            rows.join(fitted.toDF(key, "_effect").hint(strategy), key)
            .withColumns(residuals)
            .drop(key, "_effect")
        )
    return rows


def _demean_by_group(rows: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(label)
    return rows.withColumns(
        {name: F.col(name) - F.avg(name).over(window) for name in columns}
    ).drop(label)


def _build_normal_equations(
    rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count (``shared``) for each pair of groups, with column means (``gap``) on the diagonal."""
    pairs = F.array(
        *(
            F.struct(F.col(a).alias("label"), F.col(b).alias("other"))
            for a, b in product(group_cols, group_cols)
        )
    )
    means = F.when(F.col("label") == F.col("other"), F.array(*map(F.avg, columns)))
    grouped = rows.select(F.inline(pairs), *columns).groupBy("label", "other")
    return grouped.agg(F.count("*").alias("shared"), means.alias("gap"))


def _solve_in_tasks(equations: DataFrame, n_columns: int) -> DataFrame:
    """Solve the columns in parallel, returning each group's ``label`` and its ``effect`` on every column."""
    replicated = equations.withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(n_columns - 1)))
    )
    replicated = replicated.withColumn("gap", F.get("gap", "column"))
    solved = apply_to_groups(
        replicated, ["column"], _solve_conjugate_gradient, "label string, effect double"
    )
    sorted_effects = F.sort_array(F.collect_list(F.struct("column", "effect")))
    return solved.groupBy("label").agg(sorted_effects["effect"].alias("effect"))


def _solve_conjugate_gradient(equations: pa.Table) -> dict[str, np.ndarray]:
    labels, row_ids, col_ids = factorize_labels(equations["label"], equations["other"])
    counts = equations["shared"].to_numpy()
    is_diag = row_ids == col_ids
    sizes, residual, effect = np.zeros((3, len(labels)))
    sizes[row_ids[is_diag]], residual[row_ids[is_diag]] = (
        counts[is_diag],
        equations["gap"].to_numpy()[is_diag],
    )
    direction, error = residual, sizes @ residual**2
    threshold = TOLERANCE**2 * error
    for _ in range(_MAX_ITERATIONS):
        if error <= threshold:
            return {"label": labels, "effect": effect}
        matvec = np.bincount(row_ids, counts * direction[col_ids])
        step = error / (direction @ matvec)
        effect = effect + step * direction
        residual = residual - step * matvec / sizes
        prev_error, error = error, sizes @ residual**2
        direction = residual + error / prev_error * direction
    raise ArithmeticError(
        f"The fixed effects did not converge in {_MAX_ITERATIONS} iterations"
    )


def _solve_in_tiles(
    rows: DataFrame,
    swept: str,
    group_cols: Sequence[str],
    columns: Sequence[str],
    tol: np.ndarray,
    store: Materializer,
) -> DataFrame:
    """Solve for the effects of ``group_cols`` after absorbing ``swept``, whose groups must each lie in one ``_tile``.

    Uses Chronopoulos-Gear conjugate gradient, with one matrix-vector product per iteration. Vectors are normalised by
    group size, so ``gap`` is the group's mean residual. A column has converged when its error is within ``tol``.
    """
    indices = range(n_columns := len(columns))
    groups = rows.select("_tile", swept, *group_cols)
    tiles = store(
        apply_to_groups(
            groups, ["_tile"], _index_tile_groups, "swept array<int>, others array<int>"
        )
    )
    grouped = (
        _demean_by_group(rows, swept, columns)
        .withColumn("label", F.explode(F.array(*group_cols)))
        .groupBy("label")
    )
    means = F.array(*map(F.avg, columns))
    state = store(
        grouped.agg(
            F.count("*").alias("size"),
            F.collect_set("_tile").alias("tiles"),
            means.alias("gap"),
        )
    )
    state = state.withColumns(
        dict.fromkeys(["effect", "direction", "change"], F.lit([0.0] * n_columns))
    )

    def sum_elementwise(template: str) -> Column:
        return F.expr(
            f"array({', '.join(f'coalesce(sum({template.format(i)}), 0)' for i in indices)})"
        )

    prev_error = np.full(n_columns, np.inf)
    step = np.ones(n_columns)
    for _ in range(_MAX_ITERATIONS):
        residuals = state.selectExpr("explode(tiles) AS _tile", "label", "gap").groupBy(
            "_tile"
        )
        partials = (
            tiles.groupBy("_tile")
            .cogroup(residuals)
            .applyInArrow(_tile_product, "label string, image array<double>")
        )
        matvecs = partials.groupBy("label").agg(
            sum_elementwise("image[{}]").alias("image")
        )
        state = store(matvecs.join(state.hint("merge"), "label"))
        products = state.agg(
            sum_elementwise("size * gap[{0}] * gap[{0}]"),
            sum_elementwise("image[{0}] * gap[{0}]"),
        )
        error, curvature = np.array(products.first())
        if not (unconverged := error > tol).any():
            return state.select("label", "effect")
        with np.errstate(divide="ignore", invalid="ignore"):
            momentum = np.where(unconverged, error / prev_error, 0)
            step, prev_error = (
                np.where(unconverged, error / (curvature - momentum * error / step), 0),
                error,
            )
        matvec = F.transform("image", lambda total: total / F.col("size"))
        state = state.withColumns(
            {
                "direction": _add_scaled_vector(F.col("gap"), momentum, "direction"),
                "change": _add_scaled_vector(matvec, momentum, "change"),
            }
        )
        state = state.withColumns(
            {
                "effect": _add_scaled_vector(F.col("effect"), step, "direction"),
                "gap": _add_scaled_vector(F.col("gap"), -step, "change"),
            }
        ).drop("image")
    raise ArithmeticError(
        f"The fixed effects did not converge in {_MAX_ITERATIONS} iterations"
    )


def _index_tile_groups(tile: pa.Table) -> dict[str, list[np.ndarray]]:
    """Encode a tile as one row holding each observation's swept and other group indices, numbered in label order."""
    swept, *others = tile.columns
    indices = {
        "swept": factorize_labels(swept)[1],
        "others": np.concatenate(factorize_labels(*others)[1:]),
    }
    return {name: [values.astype(np.int32)] for name, values in indices.items()}


def _tile_product(tile: pa.Table, gaps: pa.Table) -> pa.Table:
    """Compute a tile's partial product of the normal matrix with the mean residuals (``gap``) of its groups."""
    swept, others = (
        tile[name][0].values.to_numpy().astype(np.intp) for name in ("swept", "others")
    )
    others, sizes, gaps = (
        others.reshape(-1, len(swept)),
        np.bincount(swept),
        gaps.sort_by("label"),
    )
    matvecs = []
    for residual in (
        gaps["gap"].combine_chunks().flatten().to_numpy().reshape(len(gaps), -1).T
    ):
        fitted = residual[others].sum(axis=0)
        demeaned = fitted - (np.bincount(swept, fitted) / sizes)[swept]
        matvecs.append(
            sum(np.bincount(groups, demeaned, len(gaps)) for groups in others)
        )
    return pa.table({"label": gaps["label"], "image": list(np.column_stack(matvecs))})


def _add_scaled_vector(vector: Column, factors: np.ndarray, other: str) -> Column:
    return F.transform(
        vector, lambda value, i: value + F.get(F.lit(factors), i) * F.get(other, i)
    )
