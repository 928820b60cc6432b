"""Numerically stable means and standard deviations computed from partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def partial_moments(column: Column | str) -> list[Column]:
    """Return the partial aggregate expressions ``count``, ``mean``, ``variance``, ``min`` and ``max``."""
    return [
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.var_pop(column).alias("variance"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    ]


def pool_moments(
    partials: DataFrame, keys: Sequence[str], *other_aggregates: Column
) -> DataFrame:
    """Merge a bounded number of partials per group into ``count``, ``mean``, sample ``std``, ``min`` and ``max``.

    The sum of squares is centred on the group mean to preserve precision for large values with a small variance.
    """
    window = Window.partitionBy(*keys)
    count = F.col("count")
    group_mean = F.try_divide(
        F.sum(count * F.col("mean")).over(window), F.sum(count).over(window)
    )
    sum_squares = F.expr("sum(count * (variance + (mean - centre) * (mean - centre)))")
    stddev = F.when(F.min("min") == F.max("max"), 0.0).otherwise(
        F.sqrt(F.try_divide(sum_squares, F.sum(count) - 1))
    )
    return (
        partials.withColumn("centre", group_mean)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("count"),
            F.max("centre").alias("mean"),
            F.when(F.sum(count) > 1, stddev).alias("std"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            *other_aggregates,
        )
    )
