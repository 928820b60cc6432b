"""Pivot long-format indicator extracts to one row per country and year, and generate their column names."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.config import deduplicate_entries
from tradeloom.functions.names import deduplicate_column_names
from tradeloom.functions.numbers import finite_or_null
from tradeloom.plans.sizing import lookup

INDICATOR_KEY = ("country_iso", "year")

# Patterns for annual time codes. Quarterly codes such as YR2015Q1 match neither.
ANY_YEAR = r"\AYR(?:0|-?[1-9][0-9]*)\z"
FOUR_DIGIT_YEAR = r"\AYR[0-9]{4}\z"


def parse_observations(
    raw_indicators: DataFrame, year_pattern: str = ANY_YEAR
) -> DataFrame:
    """Select rows with a country and a year, parsing ``YR2015`` as 2015 and replacing non-finite values with null."""
    parsed = raw_indicators.filter(F.col("time_code").rlike(year_pattern)).select(
        F.col("economy").alias("country_iso"),
        F.expr("try_cast(substr(time_code, 3) AS INT) AS year"),
        "series",
        finite_or_null("obs_value").alias("obs_value"),
    )
    return parsed.filter("country_iso IS NOT NULL AND year IS NOT NULL")


def select_values(
    raw_indicators: DataFrame, years: Sequence[int], economies: DataFrame
) -> DataFrame:
    """Filter raw rows to the given years and the countries in the ``economy`` column of ``economies``."""
    filtered = raw_indicators.filter(
        F.col("time_code").isin([f"YR{year}" for year in deduplicate_entries(years)])
    )
    return filtered.join(lookup(economies.select("economy")), "economy", "left_semi")


def pivot_indicators(
    raw_indicators: DataFrame, columns: Mapping[str, str], year_pattern: str = ANY_YEAR
) -> DataFrame:
    """Pivot to one row per country and year, using ``columns`` to map series codes to column names.

    Duplicate keys resolve to the maximum value, so joins to this table do not fan out.
    """
    observations = parse_observations(
        raw_indicators.filter(F.col("series").isin(list(columns))), year_pattern
    )
    if not columns:
        return observations.select(*INDICATOR_KEY)
    series = F.col("series")
    value = F.col("obs_value")
    max_aggs = [F.max(F.when(series == code, value)) for code in columns]
    return (
        observations.groupBy(*INDICATOR_KEY)
        .agg(*max_aggs)
        .toDF(*INDICATOR_KEY, *columns.values())
    )


def build_safe_column_names(series: Sequence[str]) -> dict[str, str]:
    """Map series codes to column names that need no quoting: ``NY.GDP.MKTP.CD`` becomes ``ny_gdp_mktp_cd``."""
    codes = deduplicate_entries(series)
    return dict(
        zip(
            codes,
            deduplicate_column_names(
                (code.lower().replace(".", "_") for code in codes), INDICATOR_KEY
            ),
        )
    )


def get_series_labels(catalog: DataFrame) -> DataFrame:
    """Return the ``description`` from the last catalog row of each ``series``, even if it is null."""
    return catalog.groupBy("series").agg(
        F.max_by("description", "line_no").alias("description")
    )


def build_labelled_column_names(
    series: Sequence[str], catalog: DataFrame | None
) -> dict[str, str]:
    """Map series codes to readable column names, falling back to the code if a label is missing or collides."""
    names = {code: code for code in deduplicate_entries(series)}
    if catalog is not None:
        labels = get_series_labels(catalog.filter(F.col("series").isin(list(names))))
        names |= {code: label for code, label in labels.collect() if label}
    while True:
        name_counts = Counter(
            name.lower() for name in (*INDICATOR_KEY, *names.values())
        )
        fallbacks = {
            code: code
            for code, name in names.items()
            if name != code and name_counts[name.lower()] > 1
        }
        if not fallbacks:
            return dict(
                zip(names, deduplicate_column_names(names.values(), INDICATOR_KEY))
            )
        names |= fallbacks
