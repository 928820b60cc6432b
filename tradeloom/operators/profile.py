"""Profile a trade panel without materializing it.

Most panel columns depend only on a year and one country, or on the country pair. Trade rows are therefore
pre-aggregated by those keys, and the indicators and pair variables are joined to the counts instead of the rows.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.names import as_column, alias_by_position
from tradeloom.functions.pairs import PAIR_COLUMNS
from tradeloom.operators.coverage import COMBINATION_KEY, NON_NULL_COLUMNS
from tradeloom.operators.indicators import INDICATOR_KEY
from tradeloom.operators.panel import REPORTING_ROLES, add_lookups, prepare_panel_rows
from tradeloom.operators.statistics import (
    GROUP_KEY,
    CountedGroups,
    numeric_variables,
    weighted_value_columns,
)
from tradeloom.plans.frames import union_by_name
from tradeloom.plans.parallel import run_concurrently
from tradeloom.plans.workspace import Materializer

_LOOKUP_KEYS = ("year", *REPORTING_ROLES.values())


class Lookups(NamedTuple):
    """Lookup tables that ``build_trade_panel`` joins to the trade rows."""

    indicators: DataFrame
    gravity: DataFrame | None = None

    def variables_by_key(self) -> dict[tuple[str, ...], list[str]]:
        """Map each join key to the numeric columns that its lookup adds to the panel."""
        indicator_cols = numeric_variables(self.indicators.drop(*INDICATOR_KEY))
        cols_by_key = {
            ("year", code): [f"{name}_{role}" for name in indicator_cols]
            for role, code in REPORTING_ROLES.items()
        }
        if self.gravity is not None:
            cols_by_key[tuple(REPORTING_ROLES.values())] = numeric_variables(
                self.gravity.drop(*PAIR_COLUMNS)
            )
        return cols_by_key


class PanelProfile:
    """Statistics and null counts for a panel, given as trade rows plus ``lookups`` or as a prebuilt panel alone.

    ``counts`` holds the number of ``rows`` per year, reporter, partner and product. The much smaller ``by_pair`` holds
    ``rows`` and ``products`` per year, reporter and partner. ``for_report`` also tracks nulls in every column, as
    required by ``missing_per_year``, and materializes the counts so that all tables share one scan. A profile remains
    valid only as long as the tables created by ``materializer`` do.
    """

    def __init__(
        self,
        trade_df: DataFrame,
        lookups: Lookups | None,
        materializer: Materializer,
        *,
        for_report: bool = False,
    ) -> None:
        self.rows = prepare_panel_rows(trade_df)
        self._nullable = [
            name
            for name in self.rows.columns
            if for_report and name not in ("year", *NON_NULL_COLUMNS)
        ]
        counted, *lookup_dfs = run_concurrently(
            trade_df.sparkSession,
            lambda: (
                materializer(self._count_rows()) if for_report else self._count_rows()
            ),
            *(
                partial(materializer, table)
                for table in lookups or ()
                if table is not None
            ),
        )
        self.counts = _exclude_missingness_counts(counted)
        self._pairs_and_gaps = (
            materializer(self._sum_over_products(counted)) if for_report else None
        )
        self.by_pair = (
            _exclude_missingness_counts(self._pairs_and_gaps) if for_report else None
        )
        self._sized = (self.counts, F.col("rows")) if for_report else (self.rows, 1)
        self._lookups = Lookups(*lookup_dfs) if lookups else None
        self._attached = (
            [name for names in lookups.variables_by_key().values() for name in names]
            if lookups
            else []
        )
        self.variables = numeric_variables(self.rows) + self._attached

    def statistics(
        self, keys: Sequence[str], *, only_attached: bool = False
    ) -> DataFrame:
        """Compute ``describe`` for all numeric columns, or only for the lookup columns, which needs no extra scan."""
        groups = CountedGroups(self._sized[0], keys, rows=self._sized[1])
        jobs = (
            []
            if only_attached
            else [
                partial(groups.describe_rows, self.rows, numeric_variables(self.rows))
            ]
        )
        if self._attached:
            rollup_df = (
                None
                if self.by_pair is None
                else self.by_pair.select(*_LOOKUP_KEYS, "rows")
            )
            jobs.append(
                partial(
                    groups.describe_tallies,
                    self.counts,
                    self._attached,
                    self._attached_tallies,
                    rollup_df,
                )
            )
        return union_by_name(run_concurrently(self.rows.sparkSession, *jobs))

    def missing_per_year(self) -> DataFrame:
        """Count missing values per year in each of the other panel columns, keeping the column names."""
        counts_df = self._pairs_and_gaps.filter("year IS NOT NULL").drop("products")
        joined_df = (
            add_lookups(counts_df, *self._lookups) if self._lookups else counts_df
        )
        lookup_cols = joined_df.columns[len(counts_df.columns) :]
        aliased_df = alias_by_position(
            joined_df, ["year", "rows", "_gaps", *lookup_cols]
        )
        year_col, rows_col, null_mask_col, *lookup_aliases = aliased_df.columns
        trade_null_exprs = [
            f"{null_mask_col}[{idx}]" for idx in range(len(self._nullable))
        ]
        lookup_null_exprs = [
            f"{null_mask_col} IS NULL AND {alias} IS NULL" for alias in lookup_aliases
        ]
        if not trade_null_exprs + lookup_null_exprs:
            return counts_df.select("year")
        yearly_df = aliased_df.groupBy(year_col).agg(
            *(
                F.expr(f"sum(if({is_null}, {rows_col}, 0))")
                for is_null in trade_null_exprs + lookup_null_exprs
            )
        )
        return yearly_df.toDF("year", *self._nullable, *lookup_cols)

    def _count_rows(self) -> DataFrame:
        """Count ``rows`` by year and combination, and separately by year and null mask (``_gaps``).

        There are almost as many combinations as rows, so per-column null counters for each would exhaust task memory.
        """
        keys = [
            name for name in ("year", *COMBINATION_KEY) if name in self.rows.columns
        ]
        if not self._nullable:
            counts_df = self.rows.groupBy(*keys).agg(F.count("*").alias("rows"))
            return counts_df.withColumn("_gaps", F.lit(None).cast("array<boolean>"))
        null_mask = F.array(*(as_column(name).isNull() for name in self._nullable))
        flagged_df = self.rows.select(*keys, null_mask.alias("_gaps"))
        null_mask_keys = ["year", "_gaps"] if "year" in keys else ["_gaps"]
        return flagged_df.groupingSets([keys, null_mask_keys], *keys, "_gaps").agg(
            F.count("*").alias("rows")
        )

    def _sum_over_products(self, counted: DataFrame) -> DataFrame:
        """Roll the counts up to year and country pair, which is enough for tables without a product breakdown."""
        keys = [name for name in _LOOKUP_KEYS if name in self.rows.columns]
        return counted.groupBy(*keys, "_gaps").agg(
            F.sum("rows").alias("rows"), F.count("*").alias("products")
        )

    def _attached_tallies(self, counts_df: DataFrame) -> DataFrame:
        """Return each group's matching lookup values, weighted by the number of trade rows they join to."""

        def mask_unused_keys(join_keys: Sequence[str]) -> list[Column]:
            return [
                F.when(F.lit(key in join_keys), F.col(key)).alias(key)
                for key in _LOOKUP_KEYS
            ]

        cols_by_key = self._lookups.variables_by_key()
        key_structs = [
            F.struct(F.lit(idx).alias("lookup"), *mask_unused_keys(join_keys))
            for idx, join_keys in enumerate(cols_by_key)
        ]
        by_lookup = counts_df.select(
            *GROUP_KEY, "rows", F.inline(F.array(*key_structs))
        ).groupBy(*GROUP_KEY, "lookup", *_LOOKUP_KEYS)
        joined_df = add_lookups(
            by_lookup.agg(F.sum("rows").alias("rows")), *self._lookups
        )
        weighted_values, offset = F.lit(None), 0
        for idx, names in enumerate(cols_by_key.values()):
            weighted_values = F.when(
                F.col("lookup") == idx,
                F.struct(*weighted_value_columns(names, offset, F.col("rows"))),
            ).otherwise(weighted_values)
            offset += len(names)
        return joined_df.select(*GROUP_KEY, F.inline(F.array(weighted_values)))


def _exclude_missingness_counts(counted: DataFrame) -> DataFrame:
    """Filter out the (year, ``_gaps``) grouping set so that each trade row is counted once."""
    return counted.filter("_gaps IS NULL").drop("_gaps")
