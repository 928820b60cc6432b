"""Exact quantiles by iterative histogram refinement, for series that are too large to sort.

The first pass counts each series in logarithmic bins. The counts identify the bins containing the target ranks, and
each later pass splits only those bins, until each holds one distinct value. Every pass is a scan with map-side
aggregation, so a task holds only the bins of a series. A hundred billion values take three passes.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.operators.moments import partial_moments, pool_moments
from tradeloom.plans.frames import union_by_name
from tradeloom.plans.sizing import broadcast_if_small
from tradeloom.plans.workspace import materialize

BINS_PER_DOUBLING = 8
BINS_PER_SPLIT = 4096

# Doubles have binary exponents above -1075, so this offset prevents positive and negative values from sharing a bin.
_EXPONENT_OFFSET = 1100


def describe_series(
    values_df: DataFrame, probabilities: Mapping[str, float], sort_limit: int
) -> DataFrame:
    """Compute the moments of each ``series`` and an interpolated quantile for each named probability.

    Each row represents ``weight`` occurrences of its finite ``value``. A bin with at most ``sort_limit`` rows is split
    into its distinct values and needs no further refinement.
    """
    magnitude = (F.log2(F.abs("value")) + _EXPONENT_OFFSET) * BINS_PER_DOUBLING
    coarse_bin = F.coalesce(F.signum("value") * F.floor(magnitude), F.lit(0.0))
    # Spark's moment aggregates are unweighted, so compute them per distinct weight and pool them later.
    moments_df = values_df.groupBy("series", coarse_bin.alias("bin"), "weight").agg(
        *partial_moments("value")
    )
    moments_df = materialize(
        moments_df.withColumns(
            {"rows": F.col("count"), "count": F.col("count") * F.col("weight")}
        )
    )
    bins_df = moments_df.groupBy("series", "bin").agg(
        *_bin_summary("rows", "count", "min", "max")
    )

    # A quantile lies between the values at the ranks just below and above its position.
    positions = [(F.col("size") - 1) * p for p in probabilities.values()]
    ranks = F.array_distinct(F.array(*map(F.floor, positions), *map(F.ceil, positions)))
    sized_bins_df = bins_df.withColumn(
        "size", F.sum("count").over(Window.partitionBy("series"))
    )
    target_bins_df = _select_bins_by_rank(
        sized_bins_df.withColumns({"ranks": ranks, "before": F.lit(0)})
    )

    resolved_dfs = [target_bins_df.filter("min = max")]
    while not (unresolved_df := target_bins_df.filter("min < max")).isEmpty():
        target_bins_df = _select_bins_by_rank(
            _split(values_df, broadcast_if_small(unresolved_df), sort_limit)
        )
        resolved_dfs.append(target_bins_df.filter("min = max"))

    ranked_df = union_by_name(resolved_dfs).select(
        "series", F.explode("ranks").alias("rank"), "min"
    )
    rank_map_df = ranked_df.groupBy("series").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "min"))).alias("at")
    )
    quantiles = {
        name: interpolate_quantile(lambda rank: F.col("at")[rank], F.col("count"), p)
        for name, p in probabilities.items()
    }
    return (
        pool_moments(moments_df, ["series"])
        .join(rank_map_df, "series")
        .withColumns(quantiles)
        .drop("at")
    )


def interpolate_quantile(
    value_at: Callable[[Column], Column], count: Column, probability: float
) -> Column:
    """Linearly interpolate a quantile of ``count`` values between the two nearest zero-based ranks."""
    position = (count - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    weight = position % 1
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _bin_summary(rows: str, count: str, low: str, high: str) -> list[Column]:
    agg_exprs = (
        f"sum({rows}) AS rows",
        f"sum({count}) AS count",
        f"min({low}) AS min",
        f"max({high}) AS max",
    )
    return [F.expr(agg_expr) for agg_expr in agg_exprs]


def _select_bins_by_rank(bins_df: DataFrame) -> DataFrame:
    """Keep the bins containing a target rank, updating ``before`` from the parent's first rank to the bin's own."""
    parent_window = Window.partitionBy("series", "before").orderBy("min")
    offsets_df = bins_df.withColumn(
        "before", F.col("before") + F.sum("count").over(parent_window) - F.col("count")
    )
    ranks_in_bin = F.expr(
        "filter(ranks, rank -> rank >= before AND rank < before + count)"
    )
    candidates_df = offsets_df.select(
        "series", "before", "rows", "min", "max", ranks_in_bin.alias("ranks")
    )
    return materialize(candidates_df.filter("size(ranks) > 0"))


def _split(
    values_df: DataFrame, parent_bins_df: DataFrame, sort_limit: int
) -> DataFrame:
    """Split each parent bin into narrower bins and count their values. Its min and max never share a child bin."""
    value = F.col("value")
    low = F.col("min")
    high = F.col("max")
    equal_width_bin = F.floor((value - low) / (high - low) * BINS_PER_SPLIT)
    child_bin = F.when(F.col("rows") <= sort_limit, value).otherwise(equal_width_bin)
    in_range_df = values_df.join(parent_bins_df.drop("ranks"), "series").filter(
        value.between(low, high)
    )
    agg_exprs = _bin_summary(rows="1", count="weight", low="value", high="value")
    child_bins_df = in_range_df.groupBy("series", "before", child_bin.alias("bin")).agg(
        *agg_exprs
    )
    return child_bins_df.join(
        parent_bins_df.select("series", "before", "ranks"), ["series", "before"]
    )
