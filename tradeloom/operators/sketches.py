"""Single-pass approximate quartiles and distinct counts using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.names import quoted
from tradeloom.functions.numbers import finite_or_null
from tradeloom.operators.coverage import COMBINATION_KEY
from tradeloom.operators.statistics import QUARTILES


def approximate_quartiles(
    df: DataFrame, key: str, variables: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles for each key and variable.

    The rank error of each quartile is at most ``count / accuracy``.
    """
    indices = range(len(variables))
    values_df = df.dropna(subset=[key]).select(
        quoted(key), *(finite_or_null(name).cast("double") for name in variables)
    )
    probabilities_sql = ", ".join(map(str, QUARTILES.values()))
    stats_sql = ", ".join(
        f"struct(count(v{n}) AS count, min(v{n}) AS min, max(v{n}) AS max, "
        f"percentile_approx(v{n}, array({probabilities_sql}), {accuracy}) AS quartiles)"
        for n in indices
    )
    grouped = values_df.toDF(key, *(f"v{n}" for n in indices)).groupBy(quoted(key))
    stats_df = grouped.agg(F.expr(f"array({stats_sql}) AS all"))
    return stats_df.select("*", F.posexplode("all").alias("place", "one")).select(
        quoted(key),
        F.get(F.lit(list(variables)), "place").alias("variable"),
        "one.count",
        "one.min",
        *(
            F.get("one.quartiles", idx).alias(name)
            for idx, name in enumerate(QUARTILES)
        ),
        "one.max",
    )


def build_combination_sketches(df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Compute each year's row count and a HyperLogLog ``sketch`` of its reporter, partner and product combinations.

    At the default size, a sketch takes 64 KB and has a standard error of 0.4%.
    """
    # xxhash64 skips nulls, so include null flags to distinguish (null, A) from (A, null).
    combination_hash = F.xxhash64(*COMBINATION_KEY, *map(F.isnull, COMBINATION_KEY))
    return df.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(combination_hash, lg_config_k).alias("sketch"),
    )


def estimate_cumulative_combinations(sketches_df: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct combination counts from one sketch per year."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("year"))
    return sketches_df.select(
        "year",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("combos"),
        F.hll_sketch_estimate(cumulative_sketch).alias("combos_to_date"),
    )
