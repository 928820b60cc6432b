"""Access to a data folder's input tables and the standard views used by most jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradeloom.config import ALL, DEFAULT_GRAVITY_VARIABLES, DEFAULT_SERIES
from tradeloom.functions.names import require_columns
from tradeloom.operators.countries import merge_country_codes, select_reporters
from tradeloom.operators.flows import select_import_lines
from tradeloom.operators.gravity import collapse_gravity
from tradeloom.operators.indicators import build_safe_column_names, pivot_indicators
from tradeloom.operators.panel import build_pair_panel, densify_pairs, build_trade_panel
from tradeloom.operators.profile import Lookups
from tradeloom.plans.sizing import repartition_small_source
from tradeloom.sources.standard_codes import build_standard_codes_table
from tradeloom.sources.tables import (
    OptionalTable,
    table_or_none,
    read_as_stored,
    read_optional,
    read_table,
)


class DataFolder:
    """Lazily loads the tables in a data folder.

    A table passed by keyword, as in ``DataFolder(spark, path, trade_flows=df)``, overrides that table's files.
    Set ``split_csv`` only if no CSV field contains a line break; it lets Spark split large files across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        split_csv: bool = False,
        **tables: DataFrame,
    ) -> None:
        self.spark = spark
        self.path = path
        self._split_csv = split_csv
        self._tables: dict[str, OptionalTable] = dict(tables)

    def table(self, name: str) -> DataFrame:
        """Return a required table with its declared schema."""
        if name in self._tables:
            return self._tables[name]
        return read_table(self.spark, self.path, name, split_csv=self._split_csv)

    def stored_trade(self, *, numbered: bool = False) -> DataFrame:
        """Return the trade rows with all stored columns. If ``numbered``, add ``row_id`` when the files lack it."""
        if "trade_flows" in self._tables:
            return self._tables["trade_flows"]
        return read_as_stored(
            self.spark,
            self.path,
            "trade_flows",
            split_csv=self._split_csv,
            numbered=numbered,
        )

    def optional(self, name: str) -> OptionalTable:
        """Return an optional table, or an ``Unavailable`` value if it is missing or unreadable."""
        if name not in self._tables:
            self._tables[name] = read_optional(
                self.spark, self.path, name, split_csv=self._split_csv
            )
        return self._tables[name]

    @cached_property
    def trade(self) -> DataFrame:
        return self.table("trade_flows")

    @cached_property
    def spread_trade(self) -> DataFrame:
        """The trade rows, repartitioned if the source is small, for jobs with expensive per-row processing."""
        return repartition_small_source(self.trade, "row_id")

    @cached_property
    def imports(self) -> DataFrame:
        return select_import_lines(self.trade)

    @cached_property
    def indicator_values(self) -> DataFrame:
        return self.table("indicator_values")

    @cached_property
    def catalog(self) -> DataFrame | None:
        return table_or_none(self.optional("indicator_catalog"))

    @cached_property
    def builtin_codes(self) -> DataFrame:
        stored = table_or_none(self.optional("builtin_countries"))
        return build_standard_codes_table(self.spark) if stored is None else stored

    @cached_property
    def codes(self) -> DataFrame:
        """The built-in country codes merged with the manually maintained mapping. Built-in codes take precedence."""
        return merge_country_codes(
            self.builtin_codes, table_or_none(self.optional("country_mapping"))
        )

    @cached_property
    def all_reporters(self) -> DataFrame:
        return select_reporters(self.codes, ALL)

    @cached_property
    def raw_gravity(self) -> DataFrame:
        """The raw gravity data. Raises ``FileNotFoundError`` if it is missing or unreadable."""
        raw = self.optional("gravity_raw")
        if not isinstance(raw, DataFrame):
            raise FileNotFoundError(
                f"This job needs gravity_raw, which is {raw.value} in {self.path}"
            )
        return raw

    def gravity(
        self, variables: Sequence[str] = DEFAULT_GRAVITY_VARIABLES
    ) -> DataFrame:
        """Return the collapsed gravity data, requiring all ``variables`` to be present."""
        require_columns(self.raw_gravity, variables, "gravity_raw")
        return collapse_gravity(self.raw_gravity, variables)

    def gravity_if_available(
        self, variables: Sequence[str] = DEFAULT_GRAVITY_VARIABLES
    ) -> DataFrame | None:
        """Return the collapsed gravity data for the available ``variables``, or ``None`` if there are none."""
        return collapse_gravity(table_or_none(self.optional("gravity_raw")), variables)

    def indicators(self, series: Sequence[str] = DEFAULT_SERIES) -> DataFrame:
        """Pivot the given series for all countries and years, using sanitised column names."""
        return pivot_indicators(self.indicator_values, build_safe_column_names(series))

    def panel(
        self,
        trade: DataFrame | None = None,
        series: Sequence[str] = DEFAULT_SERIES,
        variables: Sequence[str] = DEFAULT_GRAVITY_VARIABLES,
    ) -> DataFrame:
        """Enrich ``trade`` (all trade rows by default) with both countries' indicators and the gravity variables."""
        df = self.trade if trade is None else trade
        return build_trade_panel(
            df, self.indicators(series), self.gravity_if_available(variables)
        )

    def lookups(self) -> Lookups:
        """Return the indicator and gravity lookup tables for the default panel."""
        return Lookups(self.indicators(), self.gravity_if_available())

    def square_panel(self) -> DataFrame:
        """Build a yearly country-pair panel, including zero flows, with both GDPs and the default gravity variables."""
        return build_pair_panel(
            densify_pairs(self.imports), self.indicator_values, self.gravity()
        )
