"""Panel coverage and completeness metrics. Rows with a null grouping key are excluded from every table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.config import DEFAULT_GRAVITY_VARIABLES, DEFAULT_YEARS
from tradeloom.functions.names import alias_by_position, quoted
from tradeloom.plans.workspace import materialize

COMBINATION_KEY = ("reporter_iso", "partner_iso", "cmd_code")
NON_NULL_COLUMNS = ("row_id", "fetched_at")


def reporters_per_year(panel: DataFrame) -> DataFrame:
    """Return the exact number of distinct reporters per year."""
    return (
        _drop_null_years(panel)
        .groupBy("year")
        .agg(F.count_distinct("reporter_iso").alias("unique_reporters"))
    )


def reporter_year_matrix(panel: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Pivot row counts, weighted by ``weight``, to one row per reporter and one column per observed year."""
    reported = _drop_null_years(panel).filter("reporter_iso IS NOT NULL")
    counts = materialize(
        reported.groupBy("reporter_iso", "year").agg(
            F.sum(F.lit(weight)).alias("count")
        )
    )
    pivoted = counts.groupBy("reporter_iso").pivot("year").sum("count")
    years = map(quoted, pivoted.columns[1:])
    return pivoted.selectExpr(
        "reporter_iso", *(f"coalesce({year}, 0) AS {year}" for year in years)
    )


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a ``reporter_year_matrix`` to one row per reporter and year."""
    years = matrix.columns[1:]
    map_entries = ", ".join(f"{year}, {quoted(year)}" for year in years)
    return matrix.selectExpr(
        "reporter_iso",
        f"explode(CAST(map({map_entries}) AS MAP<INT, BIGINT>)) AS (year, obs_count)",
    )


def missing_per_year(
    panel: DataFrame, non_null_columns: Sequence[str] = NON_NULL_COLUMNS
) -> DataFrame:
    """Count nulls and NaNs per year in each column except ``non_null_columns``, keeping the column names."""
    dtypes = {
        name: dtype
        for name, dtype in panel.dtypes
        if name not in ("year", *non_null_columns)
    }
    if not dtypes:
        return _drop_null_years(panel).select("year").distinct()
    counts = [
        F.expr(
            f"count_if(v{i} IS NULL OR isnan(v{i}))"
            if dtype in ("double", "float")
            else f"count_if(v{i} IS NULL)"
        )
        for i, dtype in enumerate(dtypes.values(), 1)
    ]
    return (
        alias_by_position(_drop_null_years(panel), ["year", *dtypes])
        .groupBy("v0")
        .agg(*counts)
        .toDF("year", *dtypes)
    )


def rows_per_product(panel: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count rows per year and product, including duplicates, weighted by ``weight``."""
    products = _drop_null_years(panel).filter("cmd_code IS NOT NULL")
    return products.groupBy("year", "cmd_code").agg(
        F.sum(F.lit(weight)).alias("obs_count")
    )


def combinations_per_year(
    panel: DataFrame, *, counted: Column | None = None
) -> DataFrame:
    """Return the exact number of distinct (reporter, partner, product) keys per year, treating null as a value.

    Pass precomputed per-row counts as ``counted`` to avoid the deduplication shuffle. Rows must cover disjoint keys.
    """
    if counted is not None:
        return (
            _drop_null_years(panel)
            .groupBy("year")
            .agg(F.sum(counted).alias("unique_combos"))
        )
    combinations = _drop_null_years(panel).select("year", *COMBINATION_KEY).distinct()
    return combinations.groupBy("year").agg(F.count("*").alias("unique_combos"))


def model_coverage(
    panel: DataFrame,
    gdp_prefix: str = "ny_gdp_mktp_cd",
    variables: Sequence[str] = DEFAULT_GRAVITY_VARIABLES,
) -> DataFrame:
    """Summarise the row count and trade value with complete gravity model inputs, by year and reporter."""
    flagged = (
        _drop_null_years(panel)
        .filter("reporter_iso IS NOT NULL")
        .withColumns(
            {
                "has_reporter": F.col(quoted(f"{gdp_prefix}_reporter")).isNotNull(),
                "has_partner": F.col(quoted(f"{gdp_prefix}_partner")).isNotNull(),
                "has_gravity": F.expr(
                    " AND ".join(f"{quoted(name)} IS NOT NULL" for name in variables)
                ),
            }
        )
    )
    complete_value = F.expr(
        "if(has_reporter AND has_partner AND has_gravity, primary_value, NULL)"
    )
    totals = flagged.groupBy("year", "reporter_iso").agg(
        F.count("*").alias("row_count"),
        F.count_if("has_reporter").alias("with_reporter_gdp"),
        F.count_if("has_partner").alias("with_partner_gdp"),
        F.count_if("has_gravity").alias("with_gravity"),
        F.count(complete_value).alias("complete_rows"),
        F.sum("primary_value").alias("total_value"),
        F.sum(complete_value).alias("complete_value"),
    )
    return totals.fillna(0.0, ["total_value", "complete_value"])


def find_reporting_gaps(
    annual: DataFrame,
    first_year: int = DEFAULT_YEARS[0],
    last_year: int = DEFAULT_YEARS[-1],
) -> DataFrame:
    """Find each reporter's runs of years with no imports, or no exports, from ``first_year`` to ``last_year``."""
    reported = annual.filter(F.col("year").between(first_year, last_year)).filter(
        "flow_code IN ('M', 'X') AND reporter_iso IS NOT NULL"
    )
    years_by_flow = reported.groupBy("reporter_iso").agg(
        *(
            F.collect_set(F.when(F.col("flow_code") == flow, F.col("year"))).alias(flow)
            for flow in "MX"
        )
    )
    # Add a sentinel year at each end so that every gap falls between adjacent elements of the sorted array.
    padded_years = F.sort_array(
        F.concat("years", F.lit([first_year - 1, last_year + 1]))
    )
    years = years_by_flow.unpivot(
        "reporter_iso", ["M", "X"], "flow_code", "years"
    ).withColumn("years", padded_years)
    gaps = years.select("*", F.posexplode("years").alias("place", "year")).selectExpr(
        "reporter_iso",
        "flow_code",
        "year + 1 AS first_year",
        "get(years, place + 1) - 1 AS last_year",
    )
    return gaps.withColumn("gap_years", F.expr("last_year - first_year + 1")).filter(
        "gap_years > 0"
    )


def _drop_null_years(panel: DataFrame) -> DataFrame:
    return panel.filter("year IS NOT NULL")
