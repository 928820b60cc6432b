"""Apply a table of study configurations, selecting the data for all studies in a single pass.

Configuration lists are entered manually. Reporters are upper-cased but not trimmed, partners are compared
verbatim, and only the exact list ``["all"]`` is a wildcard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.config import ALL, TradeSlice
from tradeloom.functions.names import quoted
from tradeloom.functions.text import zero_pad
from tradeloom.operators.gravity import (
    CATALOG_VARIABLES,
    resolve_variables,
    count_pairs_with_value,
    variable_columns,
)
from tradeloom.operators.indicators import parse_observations, get_series_labels
from tradeloom.operators.trade import LEVEL_PATTERN, select_requested, select_slice
from tradeloom.plans.sizing import lookup, broadcast_if_small
from tradeloom.sources.tables import OptionalTable, Unavailable

# Placeholder legend descriptions for indicator columns that are named by series code.
CODE_USED = "(Default Code Used)"
CATALOG_FAILED = "(Mapping Failed/Code Used)"


def resolve_reporter_codes(studies: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each study's distinct ``reporter_code`` values, with their ``position`` in sorted order."""
    entries = studies.select(
        "study_id", F.explode(_normalise_selectors("reporters")).alias("selector")
    )
    matched = entries.join(_build_selector_lookup(codes), "selector")
    return _with_position(
        matched.select(
            "study_id", F.col("country_code").alias("reporter_code")
        ).distinct(),
        "reporter_code",
    )


def find_unmatched_reporters(studies: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each study's reporter entries that match no country, verbatim and with their ``position``."""
    entries = studies.filter(~_is_wildcard("reporters")).select(
        "study_id", F.posexplode("reporters").alias("position", "reporter")
    )
    unmatched = entries.dropna().join(
        codes, F.upper("reporter") == F.col("iso3"), "left_anti"
    )
    return unmatched.withColumn("position", F.col("position") + 1)


def resolve_economies(studies: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the countries each study needs indicators for: its reporters and partners, including unknown codes."""
    selectors = F.concat(
        _normalise_selectors("reporters"), _normalise_selectors("partners")
    )
    entries = studies.select("study_id", F.explode(selectors).alias("selector"))
    economies = entries.join(_build_selector_lookup(codes), "selector", "left").select(
        "study_id", F.coalesce("iso3", "selector").alias("economy")
    )
    return _with_position(
        economies.filter("economy NOT IN ('ALL', 'all')").distinct(), "economy"
    )


def select_study_indicators(
    studies: DataFrame, values: DataFrame, codes: DataFrame, catalog: DataFrame | None
) -> DataFrame:
    """Return one labelled value per study and requested country, year and series."""
    requested = studies.select(
        "study_id",
        "use_codes",
        "year_list",
        F.explode(F.array_distinct("series_list")).alias("series"),
    ).select(
        "study_id",
        "use_codes",
        "series",
        F.explode(F.array_distinct("year_list")).alias("year"),
    )
    countries = resolve_economies(studies, codes).select(
        "study_id", F.col("economy").alias("country_iso")
    )
    max_values = (
        parse_observations(values)
        .groupBy("country_iso", "year", "series")
        .agg(F.max("obs_value").alias("obs_value"))
    )
    df = max_values.join(requested, ["series", "year"]).join(
        countries, ["study_id", "country_iso"], "left_semi"
    )
    label = F.col("series")
    if catalog is not None:
        df = df.join(get_series_labels(catalog), "series", "left")
        label = F.coalesce(F.when(~F.col("use_codes"), F.col("description")), label)
    return df.select(
        "study_id", "country_iso", "year", "series", label.alias("label"), "obs_value"
    )


def load_study_trade(
    studies: DataFrame, trade: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return each study's trade rows before partner filtering, with ``year`` and ``study_id`` added."""
    digits = F.regexp_extract("cmd_level", rf"\A{LEVEL_PATTERN}\z", 1).try_cast("int")
    requested = studies.join(resolve_reporter_codes(studies, codes), "study_id").select(
        "study_id",
        "flow_code",
        F.col("reporter_code").alias("_code"),
        F.col("cmd_level").alias("_level"),
        digits.alias("_digits"),
        F.explode(F.array_distinct("year_list")).alias("year"),
    )
    requested = broadcast_if_small(requested)
    years, reporters, flows = requested.agg(
        *map(F.collect_set, ("year", "_code", "flow_code"))
    ).first()
    filtered = select_requested(
        select_slice(trade, TradeSlice(cmd_level=None, flow_code=flows)),
        years,
        reporters,
    )
    matched = filtered.withColumn("_code", zero_pad("reporter_code")).join(
        requested, ["year", "_code", "flow_code"]
    )
    product = F.col("cmd_code")
    is_at_level = F.when(
        F.col("_digits").isNull(), product == F.col("_level")
    ).otherwise((F.length(product) == F.col("_digits")) & product.rlike(r"\A[0-9]*\z"))
    return matched.filter(is_at_level).select(
        *map(quoted, filtered.columns), "study_id"
    )


def filter_study_partners(study_trade: DataFrame, studies: DataFrame) -> DataFrame:
    """Apply each study's partner filter to the output of ``load_study_trade``."""
    filters = lookup(studies.select(F.col("study_id").alias("_study"), "partners"))
    matches_partner = _is_wildcard("partners") | F.array_contains(
        "partners", F.col("partner_iso")
    )
    return study_trade.join(
        filters, (F.col("study_id") == F.col("_study")) & matches_partner, "left_semi"
    )


def select_study_variables(studies: DataFrame, raw_gravity: DataFrame) -> DataFrame:
    """Return each study's gravity variables with their position and the number of pairs that have a value."""
    variables = F.when(
        _is_wildcard("gravity_list"), F.lit(resolve_variables(raw_gravity, ALL))
    ).otherwise(F.array_intersect("gravity_list", F.lit(variable_columns(raw_gravity))))
    selected = studies.select(
        "study_id", F.posexplode(variables).alias("position", "variable")
    )
    return selected.join(
        count_pairs_with_value(raw_gravity), "variable", "left"
    ).select(
        "study_id",
        "variable",
        (F.col("position") + 1).alias("position"),
        F.col("variable").isin(*CATALOG_VARIABLES).alias("is_numeric"),
        F.coalesce("pairs_with_value", F.lit(0)).alias("pairs_with_value"),
    )


def build_legends(studies: DataFrame, catalog: OptionalTable) -> DataFrame:
    """Return each study's ``series`` with the catalog ``description``, or a placeholder saying why codes are used."""
    entries = studies.select(
        "study_id",
        "use_codes",
        F.posexplode(F.array_compact("series_list")).alias("line_no", "series"),
    )
    placeholder = CATALOG_FAILED if catalog is Unavailable.UNREADABLE else CODE_USED
    legends = entries.withColumn(
        "description", F.when(F.col("use_codes"), CODE_USED).otherwise(placeholder)
    )
    if not isinstance(catalog, Unavailable):
        series_to_label = entries.filter("NOT use_codes").drop("line_no").distinct()
        labelled = series_to_label.join(
            catalog.select("line_no", "series", "description"), "series"
        )
        legends = legends.filter("use_codes").unionByName(labelled)
    return _with_position(legends, "line_no").select(
        "study_id", "position", "series", "description"
    )


def _is_wildcard(column: str) -> Column:
    return F.col(column) == F.lit(list(ALL))


def _normalise_selectors(column: str) -> Column:
    """Upper-case an array column's entries. The wildcard stays ``all``, so no upper-cased entry can collide with it."""
    return F.when(_is_wildcard(column), F.col(column)).otherwise(
        F.transform(column, lambda entry: F.upper(entry))
    )


def _build_selector_lookup(codes: DataFrame) -> DataFrame:
    """Key each country by both its ISO3 code and ``all``, so one equi-join handles explicit lists and wildcards."""
    return codes.select(
        F.explode(F.array("iso3", F.lit("all"))).alias("selector"),
        "iso3",
        "country_code",
    )


def _with_position(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn(
        "position", F.row_number().over(Window.partitionBy("study_id").orderBy(order))
    )
