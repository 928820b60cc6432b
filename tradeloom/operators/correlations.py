"""Pairwise correlations of many columns in one pass.

Spark cannot compile hundreds of ``corr`` aggregates. Instead, each task uses matrix products to reduce its
partition to one row of partial moments per column pair, and Spark merges the partial results.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.names import alias_by_position
from tradeloom.plans.frames import literal_frame


class _Moments(NamedTuple):
    """Moment matrices, where element ``[a, b]`` describes column ``a`` over the rows where ``b`` is also finite."""

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    min: np.ndarray
    max: np.ndarray


_PER_VARIABLE_FIELDS = _Moments._fields[2:]
_SCHEMA = "pair long, n double, products double, " + ", ".join(
    f"{name}_{side} double" for name in _PER_VARIABLE_FIELDS for side in "ab"
)


def pairwise_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each variable pair over the ``n_obs`` rows where both are finite.

    The correlation is null if either variable is constant over those rows.
    """
    names = sorted(variables)
    values = alias_by_position(df, names).selectExpr(
        *(f"double(v{index})" for index in range(len(names)))
    )
    partials = values.mapInArrow(_aggregate_partition_moments, _SCHEMA).filter("n > 0")

    window = Window.partitionBy("pair")
    mean_shifts = {
        f"shift_{side}": F.col(f"mean_{side}")
        - F.sum(F.expr(f"n * mean_{side}")).over(window) / F.sum("n").over(window)
        for side in "ab"
    }
    pearson = F.try_divide(
        F.expr("sum(products + n * shift_a * shift_b)"),
        F.expr(
            "sqrt(sum(squares_a + n * shift_a * shift_a)) * sqrt(sum(squares_b + n * shift_b * shift_b))"
        ),
    )
    both_vary = F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    correlations = (
        partials.withColumns(mean_shifts)
        .groupBy("pair")
        .agg(
            F.sum("n").cast("long").alias("n_obs"),
            F.when(both_vary, pearson).alias("correlation"),
        )
    )
    pairs = literal_frame(
        df.sparkSession,
        ((index, *name_pair) for index, name_pair in enumerate(combinations(names, 2))),
        "pair long, variable_a string, variable_b string",
    )
    return pairs.join(correlations, "pair", "left").drop("pair").fillna(0, ["n_obs"])


def _aggregate_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            partial = _batch_moments(
                np.stack(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
            )
            total = (
                partial
                if total is None
                else _pool_moments(_Moments(*map(np.stack, zip(total, partial))))
            )
    if total is not None:
        a, b = np.triu_indices(len(total.n), 1)
        columns = {
            "pair": np.arange(len(a)),
            "n": total.n[a, b],
            "products": total.products[a, b],
        }
        for name in _PER_VARIABLE_FIELDS:
            matrix = getattr(total, name)
            columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(columns)


def _batch_moments(values: np.ndarray) -> _Moments:
    """Compute the moments of a variables-by-rows array, centring rows within each missing-value pattern."""
    finite_mask = np.isfinite(values)
    order = np.lexsort(np.packbits(finite_mask, axis=0))
    finite_mask, values = (
        finite_mask[:, order],
        np.where(finite_mask, values, 0.0)[:, order],
    )
    group_starts = np.flatnonzero(
        np.r_[True, (finite_mask[:, 1:] != finite_mask[:, :-1]).any(axis=0)]
    )
    group_sizes = np.diff(group_starts, append=values.shape[1])
    # Shift each variable by its value closest to zero to avoid losing precision when subtracting large means.
    origin = np.take_along_axis(
        values,
        np.where(finite_mask, np.abs(values), np.inf).argmin(axis=1)[:, None],
        axis=1,
    )
    offsets = (values - origin) * finite_mask
    group_means = np.add.reduceat(offsets, group_starts, axis=1) / group_sizes
    centred = offsets - np.repeat(group_means, group_sizes, axis=1)

    group_mask = finite_mask[:, group_starts].T
    pair_mask = group_mask[:, :, None] & group_mask[:, None, :]
    between_groups = _pool_moments(
        _Moments(
            n=pair_mask * group_sizes[:, None, None].astype(float),
            products=np.zeros(1),
            mean=group_means.T[:, :, None],
            squares=np.zeros(1),
            min=np.where(
                pair_mask,
                np.minimum.reduceat(values, group_starts, axis=1).T[:, :, None],
                np.inf,
            ),
            max=np.where(
                pair_mask,
                np.maximum.reduceat(values, group_starts, axis=1).T[:, :, None],
                -np.inf,
            ),
        )
    )
    return between_groups._replace(
        mean=between_groups.mean + origin,
        products=between_groups.products + centred @ centred.T,
        squares=between_groups.squares + centred**2 @ finite_mask.T,
    )


def _pool_moments(partials: _Moments) -> _Moments:
    """Merge partial moments stacked along the first axis."""
    n = partials.n.sum(axis=0)
    mean = (partials.n * partials.mean).sum(axis=0) / np.maximum(n, 1)
    shift = partials.mean - mean
    return _Moments(
        n=n,
        products=(partials.products + partials.n * shift * shift.swapaxes(1, 2)).sum(
            axis=0
        ),
        mean=mean,
        squares=(partials.squares + partials.n * shift * shift).sum(axis=0),
        min=partials.min.min(axis=0),
        max=partials.max.max(axis=0),
    )
