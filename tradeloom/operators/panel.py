"""Build panels by enriching trade rows with both countries' indicators and their gravity variables.

Every enrichment is a left join to a lookup table with unique keys, so no trade row is dropped or duplicated.
Trade rows are not shuffled as long as the lookup tables are small enough to broadcast.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.config import GDP, POPULATION, TradeSlice
from tradeloom.functions.names import quoted
from tradeloom.functions.numbers import finite_or_null, is_finite
from tradeloom.functions.pairs import PAIR_COLUMNS, unordered_pair
from tradeloom.operators.as_of import as_of_join, with_validity
from tradeloom.operators.gravity import yearly_gravity
from tradeloom.operators.indicators import (
    FOUR_DIGIT_YEAR,
    INDICATOR_KEY,
    pivot_indicators,
)
from tradeloom.operators.trade import select_slice, with_year
from tradeloom.plans.sizing import lookup
from tradeloom.plans.workspace import materialize

# Map each role, used as the indicator column suffix, to its country code column.
REPORTING_ROLES = {"reporter": "reporter_iso", "partner": "partner_iso"}
TRADING_ROLES = {"exporter": "exporter", "importer": "importer"}

YEARLY_VARIABLES = (
    "distw_harmonic",
    "contig",
    "comlang_off",
    "diplo_disagreement",
    "heg_o",
)


def build_trade_panel(
    trade: DataFrame, indicators: DataFrame, gravity: DataFrame | None
) -> DataFrame:
    """Enrich each trade row with the output of ``pivot_indicators`` and, if available, ``collapse_gravity``.

    ``year`` replaces ``ref_period``, non-finite measures become null, and all other trade columns
    pass through. ``trade`` may be a streaming DataFrame.
    """
    return add_lookups(prepare_panel_rows(trade), indicators, gravity)


def prepare_panel_rows(trade: DataFrame) -> DataFrame:
    """Replace ``ref_period`` with ``year`` and set non-finite measures to null."""
    names = list(
        dict.fromkeys(
            "year" if name == "ref_period" else name for name in trade.columns
        )
    )
    measures = {
        name: finite_or_null(name)
        for name, dtype in trade.dtypes
        if dtype in ("double", "float")
    }
    cleaned = trade.withColumns(measures)
    return (with_year(cleaned) if "year" in names else cleaned).select(
        *map(quoted, names)
    )


def add_lookups(
    df: DataFrame, indicators: DataFrame, gravity: DataFrame | None
) -> DataFrame:
    """Join indicators and optional gravity variables to any DataFrame with year, reporter and partner columns."""
    panel = add_indicators(df, indicators, REPORTING_ROLES)
    return (
        panel
        if gravity is None
        else add_gravity(panel, gravity, *REPORTING_ROLES.values())
    )


def add_indicators(
    df: DataFrame, indicators: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Add each role's indicators for the row's year, as ``<indicator>_<role>``."""
    names = [name for name in indicators.columns if name not in INDICATOR_KEY]
    lookup_df = lookup(
        indicators.select(*INDICATOR_KEY, *map(quoted, names)), INDICATOR_KEY
    )
    for role, country in roles.items():
        df = _join_lookup(
            df,
            lookup_df.toDF(country, "year", *(f"{name}_{role}" for name in names)),
            [country, "year"],
        )
    return df


def rename_indicators(
    panel: DataFrame, old_names: Iterable[str], new_names: Iterable[str]
) -> DataFrame:
    """Rename the reporter and partner indicator columns of a trade panel."""
    renames = {
        f"{old}_{role}": f"{new}_{role}"
        for old, new in zip(old_names, new_names)
        for role in REPORTING_ROLES
    }
    return panel.toDF(*(renames.get(name, name) for name in panel.columns))


def add_gravity(
    df: DataFrame,
    gravity: DataFrame,
    country_a: str = "exporter",
    country_b: str = "importer",
) -> DataFrame:
    """Join gravity variables on the unordered pair formed by two country columns."""
    return _join_lookup(
        df.withColumns(unordered_pair(country_a, country_b)),
        lookup(gravity, PAIR_COLUMNS),
        PAIR_COLUMNS,
    ).drop(*PAIR_COLUMNS)


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    new_columns = [name for name in lookup_df.columns if name not in join_keys]
    existing_columns = {name.lower() for name in df.columns}
    if collisions := [name for name in new_columns if name.lower() in existing_columns]:
        raise ValueError(f"The rows already have columns named {', '.join(collisions)}")
    return df.join(lookup_df, list(join_keys), "left").select(
        *map(quoted, df.columns + new_columns)
    )


def densify_pairs(imports: DataFrame) -> DataFrame:
    """Pair each year's reporting importers with every other known exporter, zero-filling pairs with no trade.

    Years in which an importer did not report are omitted, because missing data does not imply zero trade.
    """
    keys = ["year", "exporter", "importer"]
    pair_totals = materialize(
        imports.groupBy(*keys).agg(
            F.sum("primary_value").alias("trade_value"),
            F.count_distinct("cmd_code").alias("product_count"),
        )
    )
    # Exporters are three-letter codes, so this array has at most 26 ** 3 elements.
    exporters = pair_totals.agg(F.collect_set("exporter")).scalar()
    importer_years = (
        pair_totals.select("year", "importer")
        .distinct()
        .withColumn("exporters", exporters)
    )
    pairs = importer_years.select(
        "year", F.explode("exporters").alias("exporter"), "importer"
    )
    return (
        pairs.filter("exporter != importer")
        .join(pair_totals, keys, "left")
        .fillna(0, ["trade_value", "product_count"])
    )


def build_pair_panel(
    pairs: DataFrame, raw_indicators: DataFrame, gravity: DataFrame
) -> DataFrame:
    """Enrich (``year``, ``exporter``, ``importer``) rows with both countries' GDP and their gravity variables."""
    return add_gravity(
        add_indicators(
            pairs, pivot_indicators(raw_indicators, {GDP: "gdp"}), TRADING_ROLES
        ),
        gravity,
    )


def add_yearly_gravity(
    trade: DataFrame,
    raw_gravity: DataFrame,
    variables: Sequence[str] = YEARLY_VARIABLES,
) -> DataFrame:
    """As-of join gravity variables on origin and destination, using the latest year at or before the row's year."""
    directed = with_year(trade).withColumns(
        {
            "origin": F.expr("if(flow_code IN ('X', 'RX'), reporter_iso, partner_iso)"),
            "destination": F.expr(
                "if(flow_code IN ('X', 'RX'), partner_iso, reporter_iso)"
            ),
        }
    )
    join_keys = ["origin", "destination"]
    periods = with_validity(
        yearly_gravity(raw_gravity, variables), join_keys, "gravity_year"
    )
    return as_of_join(directed, lookup(periods), join_keys)


def add_last_known_indicators(
    trade: DataFrame,
    raw_indicators: DataFrame,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add forward-filled indicators as ``<name>_<role>`` and their observation years as ``<name>_<role>_year``."""
    columns = columns or {GDP: "gdp", POPULATION: "pop"}
    country_window = Window.partitionBy("country_iso").orderBy("year")
    forward_filled = {}
    for name in columns.values():
        value = F.col(quoted(name))
        forward_filled[name] = F.last(value, ignorenulls=True).over(country_window)
        forward_filled[f"{name}_year"] = F.max(
            F.when(value.isNotNull(), F.col("year"))
        ).over(country_window)
    history = pivot_indicators(raw_indicators, columns, FOUR_DIGIT_YEAR).select(
        *INDICATOR_KEY, *(column.alias(name) for name, column in forward_filled.items())
    )
    periods = lookup(with_validity(history, ["country_iso"], "year").drop("year"))

    panel = with_year(trade)
    for role, country in REPORTING_ROLES.items():
        names = [
            f"{name}_{role}{suffix}"
            for name in columns.values()
            for suffix in ("", "_year")
        ]
        panel = as_of_join(
            panel, periods.toDF(country, *names, "valid_from", "valid_until"), [country]
        )
    return panel


def aggregate_monthly_to_annual(
    trade: DataFrame, raw_indicators: DataFrame
) -> DataFrame:
    """Aggregate monthly records to annual totals, adding the distinct month count and both countries' GDP."""
    keys = ["reporter_iso", "partner_iso", "flow_code", "cmd_code"]
    monthly = select_slice(
        trade, TradeSlice(cmd_level=None, flow_code=None, freq_code="M")
    ).filter(
        F.col("ref_period").rlike(r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z")
        & is_finite("primary_value")
    )
    annual = (
        monthly.dropna(subset=keys)
        .groupBy(F.expr("int(left(ref_period, 4)) AS year"), *keys)
        .agg(
            F.sum("primary_value").alias("trade_value"),
            # Count distinct months with a bitmask to avoid the extra shuffle of count_distinct.
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(1, int(right(ref_period, 2)))))) AS month_count"
            ),
        )
    )
    annual = annual.withColumn("is_complete", F.col("month_count") == 12)
    return add_indicators(
        annual, pivot_indicators(raw_indicators, {GDP: "gdp"}), REPORTING_ROLES
    )


def sample_pairs(trade: DataFrame, one_in_n: int = 10, seed: int = 0) -> DataFrame:
    """Sample ``1 / one_in_n`` of each reporter's partners and add an inverse-probability ``sample_weight``.

    All rows of a sampled pair are kept. Pairs are ranked by hash, so row order and pair size do not affect the sample.
    """
    keys = ["reporter_iso", "partner_iso"]
    reporter_window = Window.partitionBy("reporter_iso")
    hash_window = reporter_window.orderBy(F.xxhash64(F.lit(seed), *keys), "partner_iso")
    pairs = trade.select(*keys).dropna().distinct()
    ranked = pairs.withColumns(
        {
            "draw": F.row_number().over(hash_window),
            "partners": F.count("*").over(reporter_window),
        }
    )
    sample_size = F.ceil(F.col("partners") / one_in_n)
    sampled = ranked.filter(F.col("draw") <= sample_size).select(
        *keys, (F.col("partners") / sample_size).alias("sample_weight")
    )
    return trade.join(lookup(sampled), keys).select(
        *map(quoted, trade.columns), "sample_weight"
    )
