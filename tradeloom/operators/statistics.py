"""Descriptive statistics with exact quartiles, for groups of any size, computed in Spark SQL."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tradeloom.functions.names import as_column
from tradeloom.functions.numbers import finite_or_null
from tradeloom.operators.quantiles import describe_series, interpolate_quantile
from tradeloom.plans.frames import literal_array
from tradeloom.plans.sizing import BROADCAST_BYTES, TASK_ROWS, get_partition_count
from tradeloom.plans.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")

# Maximum group size, in rows, to sort in a single task.
SORT_LIMIT = 250_000

# Groups are keyed by a numeric ID, which Spark hashes and sorts much faster than a string label.
GROUP_KEY = ["group_id"]
_LABEL_COLUMNS = ["grouped_by", "group_value"]

ROW_IDENTIFIERS = ("row_id", "source_id", "record_no")


def numeric_variables(
    df: DataFrame, id_cols: Sequence[str] = ROW_IDENTIFIERS
) -> list[str]:
    """Return the numeric column names, including years and numeric codes but excluding row identifiers."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in id_cols]


def describe(df: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS`` over the finite values of each variable, grouping by each of ``keys`` separately.

    Returns one row per ``grouped_by`` (the key name), ``group_value`` (its non-null value as a string) and ``variable``.
    """
    return CountedGroups(df, keys).describe_rows(df, variables)


class CountedGroups:
    """The groups of a table under each grouping key, with their row counts.

    Groups of up to ``SORT_LIMIT`` rows are sorted in a single task. Larger groups stay distributed
    and get the same exact statistics from histograms.
    """

    def __init__(
        self, counts_df: DataFrame, keys: Sequence[str], rows: Column | int = 1
    ) -> None:
        sizes_df = (
            counts_df.select(explode_groups(keys), F.lit(rows).alias("rows"))
            .groupBy(*_LABEL_COLUMNS)
            .agg(F.sum("rows"))
        )
        sizes_df = sizes_df.toDF(*_LABEL_COLUMNS, "rows").filter(
            "group_value IS NOT NULL"
        )
        self._keys = keys
        self._groups = materialize(
            sizes_df.withColumn("group_id", F.monotonically_increasing_id())
        )
        is_large = F.col("rows") > SORT_LIMIT
        self._small_rows, large_key_indices, estimated_bytes = self._groups.agg(
            F.sum(F.when(~is_large, F.col("rows"))),
            F.collect_set(F.when(is_large, F.col("grouped_by"))),
            F.sum(48 + F.octet_length("group_value")),
        ).first()
        self._strategy = (
            "broadcast" if (estimated_bytes or 0) <= BROADCAST_BYTES else "merge"
        )
        self._small, self._large = self._groups.filter(~is_large), self._groups.filter(
            is_large
        )
        self._large_keys = {keys[idx] for idx in large_key_indices}

    def describe_rows(self, df: DataFrame, variables: Sequence[str]) -> DataFrame:
        """Compute ``describe`` from the table's unaggregated rows."""
        value_cols = weighted_value_columns(variables, 0, F.lit(1))
        small_df, large_df = self._split(
            lambda keys: df.select(explode_groups(self._keys, keys), *value_cols)
        )
        stats_df = _describe_lists(
            small_df, max(len(variables), 1), self._small_rows or 0
        )
        return self._labelled(stats_df, large_df, variables)

    def describe_tallies(
        self,
        counts_df: DataFrame,
        variables: Sequence[str],
        to_weighted_values: Callable[[DataFrame], DataFrame],
        rollup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Compute ``describe`` from pre-aggregated counts, where each row represents multiple table rows.

        ``to_weighted_values`` receives the counts with the ``GROUP_KEY`` columns and returns those columns plus
        ``weighted_value_columns``. For small groups it runs in the task that sorts them, so it can aggregate by group
        without another shuffle. ``rollup_df`` holds the same counts at a coarser grain and is used for the grouping
        keys it contains, in which case only its columns are passed on.
        """

        def explode_by_keys(keys: set[str]) -> DataFrame:
            if rollup_df is None or not (rollup_keys := keys & set(rollup_df.columns)):
                return counts_df.select(explode_groups(self._keys, keys), "*")
            exploded_df = rollup_df.select(explode_groups(self._keys, rollup_keys), "*")
            if remaining_keys := keys - rollup_keys:
                exploded_df = exploded_df.union(
                    counts_df.select(
                        explode_groups(self._keys, remaining_keys),
                        *map(as_column, rollup_df.columns),
                    )
                )
            return exploded_df

        small_df, large_df = self._split(explode_by_keys)
        stats_df = _describe_weighted(
            to_weighted_values(
                small_df.repartition(
                    get_partition_count(small_df, self._small_rows or 0), *GROUP_KEY
                )
            )
        )
        return self._labelled(
            stats_df,
            None if large_df is None else materialize(to_weighted_values(large_df)),
            variables,
        )

    def _split(
        self, explode_by_keys: Callable[[set[str]], DataFrame]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into those of small and large groups, replacing group labels with group IDs.

        ``explode_by_keys`` labels rows for the given keys. The large side uses only the keys that have large groups.
        """

        def join_group_ids(groups_df: DataFrame, keys: set[str]) -> DataFrame:
            return (
                explode_by_keys(keys)
                .join(groups_df.drop("rows").hint(self._strategy), _LABEL_COLUMNS)
                .drop(*_LABEL_COLUMNS)
            )

        return join_group_ids(self._small, set(self._keys)), (
            join_group_ids(self._large, self._large_keys) if self._large_keys else None
        )

    def _labelled(
        self, stats_df: DataFrame, large_df: DataFrame | None, variables: Sequence[str]
    ) -> DataFrame:
        """Union the small-group statistics with those computed from ``large_df``, and replace IDs with names."""
        if large_df is not None:
            stats_df = stats_df.unionByName(
                _describe_by_histograms(large_df, len(variables))
            )
        return _fill_missing_variables(self._groups, stats_df, len(variables)).select(
            F.get(literal_array(self._keys), "grouped_by").alias("grouped_by"),
            "group_value",
            F.get(literal_array(variables), "variable").alias("variable"),
            *STATISTICS,
        )


def explode_groups(
    keys: Sequence[str], subset: Collection[str] | None = None
) -> Column:
    """Return a generator column that emits one row per key, labelled with the key's index and value."""
    group_labels = [
        F.struct(
            F.lit(idx).alias("grouped_by"),
            as_column(key).cast("string").alias("group_value"),
        )
        for idx, key in enumerate(keys)
        if subset is None or key in subset
    ]
    return F.inline(F.array(*group_labels))


def weighted_value_columns(
    variables: Sequence[str], offset: int, weight: Column
) -> list[Column]:
    """Return columns for the finite ``values``, the index of the ``first`` variable and the frequency ``weight``."""
    values = F.array(
        *(finite_or_null(as_column(name).cast("double")) for name in variables)
    ).cast("array<double>")
    return [
        values.alias("values"),
        F.lit(offset).alias("first"),
        weight.cast("long").alias("weight"),
    ]


def pivot_statistics(
    stats_df: DataFrame, key: StructField, variables: Sequence[str]
) -> DataFrame:
    """Pivot the ``describe`` output for one key to one row per group, with ``<variable>_<statistic>`` columns."""
    stats_by_variable = F.map_from_entries(
        F.collect_list(F.struct("variable", F.struct(*STATISTICS)))
    )
    groups_df = (
        stats_df.filter(F.col("grouped_by") == key.name)
        .groupBy("group_value")
        .agg(stats_by_variable.alias("figures"))
    )
    ordered_stats = F.transform(
        literal_array(variables), lambda name: F.col("figures")[name]
    )
    arrays_df = groups_df.select(
        F.col("group_value").cast(key.dataType).alias("key"),
        ordered_stats.alias("figures"),
    )
    stat_exprs = [
        f"figures[{idx}].{statistic}"
        for idx in range(len(variables))
        for statistic in STATISTICS
    ]
    output_cols = [
        f"{name}_{statistic}" for name in variables for statistic in STATISTICS
    ]
    return arrays_df.selectExpr("key", *stat_exprs).toDF(key.name, *output_cols)


def _fill_missing_variables(
    groups_df: DataFrame, stats_df: DataFrame, num_variables: int
) -> DataFrame:
    """Add a zero-count row for each group and variable that has no values."""
    expected_df = groups_df.select(
        "*",
        F.explode(F.lit(list(range(num_variables))).cast("array<int>")).alias(
            "variable"
        ),
    )
    return expected_df.join(
        stats_df.hint("merge"), [*GROUP_KEY, "variable"], "left"
    ).fillna(0, ["count"])


def _explode_values(weighted_df: DataFrame) -> DataFrame:
    exploded_df = weighted_df.select(
        "*", F.posexplode("values").alias("place", "value")
    ).filter("value IS NOT NULL")
    return exploded_df.withColumn("variable", F.col("first") + F.col("place")).drop(
        "values", "first", "place"
    )


def _describe_lists(rows: DataFrame, num_variables: int, row_count: int) -> DataFrame:
    """Compute each group's statistics from its moments and collected value lists.

    This aggregation sorts all rows in a task. Unless the input fits in one task, it is first repartitioned by group
    into partitions of bounded size, since one split of a compressed file may contain millions of rows.
    """

    def aggregate_values(value: Column) -> Column:
        moments = F.avg(value).alias("mean"), F.stddev_samp(value).alias("std")
        return F.struct(F.sort_array(F.collect_list(value)).alias("sorted"), *moments)

    values_df = rows.select(
        *GROUP_KEY,
        *(F.get("values", idx).alias(f"v{idx}") for idx in range(num_variables)),
    )
    if row_count > TASK_ROWS:
        values_df = values_df.repartition(
            get_partition_count(values_df, row_count), *GROUP_KEY
        )
    variable_aggs = F.array(
        *(aggregate_values(F.col(f"v{idx}")) for idx in range(num_variables))
    )
    groups_df = values_df.groupBy(*GROUP_KEY).agg(variable_aggs.alias("variables"))
    series = groups_df.select(
        *GROUP_KEY, F.posexplode("variables").alias("variable", "series")
    )
    return _describe_sorted(series.select(*GROUP_KEY, "variable", "series.*"))


def _describe_sorted(series: DataFrame) -> DataFrame:
    """Compute statistics for each group and variable from its ``sorted`` values, ``mean`` and ``std``."""
    values = F.col("sorted")
    count = F.array_size("sorted").cast("long")
    low = F.get(values, 0)
    high = F.try_element_at(values, F.lit(-1))

    def value_at(rank: Column) -> Column:
        return F.get(values, rank.cast("int"))

    return series.select(
        *GROUP_KEY,
        "variable",
        count.alias("count"),
        F.when(low == high, low).otherwise(F.col("mean")).alias("mean"),
        F.when((low == high) & (count > 1), 0.0).otherwise(F.col("std")).alias("std"),
        low.alias("min"),
        *(
            interpolate_quantile(value_at, count, probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        high.alias("max"),
    )


def _describe_weighted(weighted_df: DataFrame) -> DataFrame:
    """Compute weighted statistics by collecting each group into one row and sorting each variable's values.

    Sums are accumulated in value order.
    """
    grouped = weighted_df.filter(F.array_max("values").isNotNull()).groupBy(
        *GROUP_KEY, "first"
    )
    collected_df = grouped.agg(
        F.expr("collect_list(struct(values, int(weight) AS weight)) AS tallies")
    )
    series = collected_df.selectExpr(
        "*", "explode(sequence(0, size(tallies[0].values) - 1)) AS place"
    )
    entries_sql = "transform(tallies, (tally, turn) -> struct(tally.values[place] AS value, turn, tally.weight AS weight))"

    def weighted_sum_sql(term: str) -> str:
        return f"aggregate(cells, 0d, (total, cell) -> total + cell.weight * {term})"

    sorted_sql = f"sort_array(filter({entries_sql}, cell -> cell.value IS NOT NULL))"
    series = series.selectExpr(
        *GROUP_KEY, "first + place AS variable", f"{sorted_sql} AS cells"
    )
    expanded_sql = (
        "flatten(transform(cells, cell -> array_repeat(cell.value, cell.weight)))"
    )
    series = series.selectExpr("*", f"{expanded_sql} AS sorted")
    series = series.selectExpr(
        "*", f"try_divide({weighted_sum_sql('cell.value')}, size(sorted)) AS mean"
    )
    variance_sql = (
        f"{weighted_sum_sql('pow(cell.value - mean, 2)')} / (size(sorted) - 1)"
    )
    return _describe_sorted(
        series.selectExpr(
            "*", f"if(size(sorted) > 1, sqrt({variance_sql}), NULL) AS std"
        )
    )


def _describe_by_histograms(weighted_df: DataFrame, num_variables: int) -> DataFrame:
    series_id = (F.col("group_id") * num_variables + F.col("variable")).alias("series")
    stats_df = describe_series(
        _explode_values(weighted_df).select(series_id, "value", "weight"),
        QUARTILES,
        SORT_LIMIT,
    )
    return stats_df.selectExpr(
        f"series DIV {num_variables} AS group_id",
        f"int(series % {num_variables}) AS variable",
        *STATISTICS,
    )
