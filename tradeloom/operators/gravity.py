"""Country-pair variables such as distance, borders and language, parsed from a file of string columns."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.config import DEFAULT_GRAVITY_VARIABLES, deduplicate_entries, is_wildcard
from tradeloom.functions.names import as_column, quoted
from tradeloom.functions.numbers import decimal_number, whole_number
from tradeloom.functions.pairs import PAIR_COLUMNS, pair_key, unordered_pair
from tradeloom.functions.text import is_present

log = logging.getLogger(__name__)

# Standard gravity variables, in source column order. All are parsed as numeric.
CATALOG_VARIABLES = (
    "distw_harmonic",
    "distw_arithmetic",
    "distw_harmonic_jh",
    "distw_arithmetic_jh",
    "dist",
    "main_city_source_o",
    "main_city_source_d",
    "distcap",
    "contig",
    "diplo_disagreement",
    "scaled_sci_2021",
    "comlang_off",
    "comlang_ethno",
    "comcol",
    "col45",
    "legal_old_o",
    "legal_old_d",
    "legal_new_o",
    "legal_new_d",
    "comleg_pretrans",
    "comleg_posttrans",
    "transition_legalchange",
    "comrelig",
    "heg_o",
    "heg_d",
    "col_dep_ever",
    "col_dep",
    "col_dep_end_year",
    "col_dep_end_conflict",
    "empire",
    "sibling_ever",
    "sibling",
    "sever_year",
    "sib_conflict",
)

_LINE_COLUMNS = ("line_no", "iso3_o", "iso3_d")


def variable_columns(raw: DataFrame) -> list[str]:
    """Return all column names except the line number and the two country codes."""
    return [name for name in raw.columns if name not in _LINE_COLUMNS]


def resolve_variables(raw: DataFrame, requested: Sequence[str]) -> list[str]:
    """Return the requested variables that exist, in request order. A wildcard expands to the catalog variables."""
    available = variable_columns(raw)
    candidates = (
        CATALOG_VARIABLES if is_wildcard(requested) else deduplicate_entries(requested)
    )
    return [name for name in candidates if name in available]


def select_pair_lines(raw: DataFrame) -> DataFrame:
    """Select rows with both country codes and add the unordered pair columns and ``pair_key``."""
    valid_rows = raw.filter(is_present("iso3_o") & is_present("iso3_d"))
    return valid_rows.withColumns(unordered_pair("iso3_o", "iso3_d")).withColumn(
        "pair_key", pair_key()
    )


def collapse_gravity(
    raw: DataFrame | None,
    requested: Sequence[str] = DEFAULT_GRAVITY_VARIABLES,
    *,
    by: Sequence[str] = PAIR_COLUMNS,
    numeric: Collection[str] = CATALOG_VARIABLES,
) -> DataFrame | None:
    """Aggregate to one row per unordered pair, taking each variable's first valid value in file order.

    Direction and year are ignored, so ``_o`` and ``_d`` variables are not swapped and later changes are lost;
    ``yearly_gravity`` preserves both. Pairs are keyed by two columns, or by one with ``by=["pair_key"]``.

    Returns ``None`` if there is no table, if it lacks a key column, or if no requested variable exists.
    """
    if raw is None:
        return None
    variables = resolve_variables(raw, requested)
    if not variables or not set(_LINE_COLUMNS) <= set(raw.columns):
        log.warning(
            "Gravity is unavailable: it needs %s and one of %s",
            _LINE_COLUMNS,
            list(requested),
        )
        return None
    parsed_columns = [
        (
            decimal_number(name)
            if name in numeric
            else F.when(is_present(name), as_column(name))
        )
        for name in variables
    ]
    parsed = (
        select_pair_lines(raw)
        .select(*by, "line_no", *parsed_columns)
        .toDF(*by, "line_no", *variables)
    )
    first_value_aggs = [
        F.expr(f"min_by({name}, if({name} IS NULL, NULL, line_no)) AS {name}")
        for name in map(quoted, variables)
    ]
    return parsed.groupBy(*by).agg(*first_value_aggs)


def expand_pair_directions(gravity: DataFrame) -> DataFrame:
    """Expand each unordered pair into both (``origin``, ``destination``) directions, excluding self-pairs."""
    stack_expr = (
        "stack(2, country_a, country_b, country_b, country_a) AS (origin, destination)"
    )
    return (
        gravity.filter("country_a != country_b")
        .selectExpr(stack_expr, "*")
        .drop(*PAIR_COLUMNS)
    )


def yearly_gravity(raw: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Parse variables as numeric, keeping the first row per ``origin``, ``destination`` and ``gravity_year``."""
    parsed = select_pair_lines(raw).select(
        "iso3_o",
        "iso3_d",
        whole_number("ref_year"),
        "line_no",
        *map(decimal_number, variables),
    )
    keys = ["origin", "destination", "gravity_year"]
    valid = parsed.toDF(*keys, "line_no", *variables).filter("gravity_year IS NOT NULL")
    return valid.groupBy(*keys).agg(
        *(
            F.expr(f"min_by({name}, line_no) AS {name}")
            for name in map(quoted, variables)
        )
    )


def unpivot_gravity(raw: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot to long format: ``pair_key``, ``line_no``, ``variable`` and the unparsed ``cell`` value."""
    return select_pair_lines(raw).unpivot(
        ["pair_key", "line_no"], list(map(quoted, variables)), "variable", "cell"
    )


def count_pairs_with_value(raw: DataFrame) -> DataFrame:
    """Count the distinct pairs with a valid value for each ``variable``, omitting variables that have none."""
    is_numeric = F.col("variable").isin(*CATALOG_VARIABLES)
    is_valid = F.when(is_numeric, decimal_number("cell").isNotNull()).otherwise(
        is_present("cell")
    )
    valid_values = unpivot_gravity(raw, variable_columns(raw)).filter(is_valid)
    return valid_values.groupBy("variable").agg(
        F.count_distinct("pair_key").alias("pairs_with_value")
    )


def find_conflicting_values(raw: DataFrame) -> DataFrame:
    """Find conflicts per pair and catalog variable, with their range and the value ``collapse_gravity`` keeps."""
    unpivoted = unpivot_gravity(raw, resolve_variables(raw, CATALOG_VARIABLES))
    parsed = unpivoted.withColumn("value", decimal_number("cell")).filter(
        "value IS NOT NULL"
    )
    summary = parsed.groupBy("pair_key", "variable").agg(
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min_by("value", "line_no").alias("kept_value"),
    )
    return summary.filter("distinct_values > 1")
