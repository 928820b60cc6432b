"""Filter downloaded trade rows by period, slice, reporter and partner."""

import operator
import re
from collections.abc import Collection, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.config import TradeSlice, deduplicate_entries, is_wildcard
from tradeloom.functions.numbers import decimal_number, is_mostly_numeric, whole_number
from tradeloom.functions.text import is_digits, zero_pad
from tradeloom.operators.ranking import add_row_numbers
from tradeloom.sources.download_records import RECORD_COLUMNS
from tradeloom.sources.schemas import API_COLUMN_MAPPING

# Product aggregation level, e.g. AG2 selects all two-digit codes.
LEVEL_PATTERN = r"AG([0-9]{1,4})"

# Maximum number of records the trade API returns per year and reporter.
MAX_RECORDS = 500_000


def with_year(trade: DataFrame) -> DataFrame:
    """Add ``year``: the period parsed as an integer, or null. Monthly periods such as 201501 are not truncated."""
    period_column = "ref_period" if "ref_period" in trade.columns else "year"
    return trade.withColumn("year", whole_number(F.col(period_column).cast("string")))


def select_annual_rows(trade: DataFrame) -> DataFrame:
    """Return the annual-frequency rows with a non-null year."""
    return with_year(trade.filter("freq_code = 'A'")).filter("year IS NOT NULL")


def select_slice(trade: DataFrame, trade_slice: TradeSlice) -> DataFrame:
    """Filter to one slice. An extract that lacks a slice column is assumed to be already filtered on it."""
    filters = {
        column: [value] if isinstance(value, str) else list(value)
        for column, value in asdict(trade_slice).items()
        if value is not None
    }
    levels = filters.pop("cmd_level", None)
    conditions = [
        F.col(column).isin(codes)
        for column, codes in filters.items()
        if column in trade.columns
    ]
    if levels is not None and "cmd_code" in trade.columns:
        conditions.append(reduce(operator.or_, map(_is_at_level, levels), F.lit(False)))
    return trade.filter(reduce(operator.and_, conditions, F.lit(True)))


def _is_at_level(level: str) -> Column:
    level_match = re.fullmatch(LEVEL_PATTERN, level)
    return (
        is_digits("cmd_code", int(level_match[1]))
        if level_match
        else F.col("cmd_code") == level
    )


def load_trade(
    trade: DataFrame,
    years: Sequence[int],
    reporters: DataFrame,
    trade_slice: TradeSlice = TradeSlice(),
) -> DataFrame:
    """Filter by slice, years and the codes in ``reporters.reporter_code``, keeping all partners."""
    codes = {code for (code,) in reporters.select("reporter_code").dropna().collect()}
    return select_requested(
        select_slice(trade, trade_slice), deduplicate_entries(years), codes
    )


def select_requested(
    trade: DataFrame, years: Collection[int], codes: Collection[str]
) -> DataFrame:
    """Filter by years and zero-padded reporter codes using pushdown-friendly predicates, and add ``year``.

    A stored ``year`` column, as in trade partitioned by year, lets the scan prune other years, but the period
    remains authoritative. Each code also matches its variants with leading zeros removed.
    """
    if dict(trade.dtypes).get("year") in ("smallint", "int", "bigint"):
        calendar_years = {*years, *(month // 100 for month in years if month > 9999)}
        trade = trade.filter(
            F.col("year").isin(sorted(calendar_years)) | F.col("year").isNull()
        )
    variants = {
        code[i:]
        for code in codes
        for i in range(len(code) + 1)
        if code[i:].rjust(3, "0") == code
    }
    return with_year(
        trade.filter(F.col("reporter_code").isin(sorted(variants)))
    ).filter(F.col("year").isin(*years))


def cast_extra_measures(trade: DataFrame) -> DataFrame:
    """Cast string columns outside the known schema to numbers if their values are mostly numeric."""
    known_columns = {*API_COLUMN_MAPPING.values(), *RECORD_COLUMNS}
    candidates = [
        name
        for name, dtype in trade.dtypes
        if dtype == "string" and name not in known_columns
    ]
    flags = trade.agg(*map(is_mostly_numeric, candidates)).first() if candidates else ()
    return trade.withColumns(
        {
            name: decimal_number(name)
            for name, is_numeric in zip(candidates, flags)
            if is_numeric
        }
    )


def filter_partners(trade: DataFrame, partners: Sequence[str]) -> DataFrame:
    """Keep rows whose partner exactly matches a listed value. The wildcard also keeps world totals and nulls."""
    if is_wildcard(partners) or "partner_iso" not in trade.columns:
        return trade
    return trade.filter(F.col("partner_iso").isin(deduplicate_entries(partners)))


def build_requests(years: Sequence[int], reporters: DataFrame) -> DataFrame:
    """Build one download request per distinct ``year`` and ``reporter_code``."""
    exploded_year = F.explode(F.lit(deduplicate_entries(years)).cast("array<int>"))
    return (
        reporters.select("reporter_code")
        .distinct()
        .select(exploded_year.alias("year"), "reporter_code")
    )


def count_loaded(loaded: DataFrame, requested: DataFrame) -> DataFrame:
    """Count loaded rows per request, including zeros. Yearly subtotals have ``reporter_code`` set to ``total``."""
    counts = loaded.groupBy(
        "year", zero_pad("reporter_code").alias("reporter_code")
    ).count()
    all_counts = counts.unionByName(requested.withColumn("count", F.lit(0)))
    grouped = all_counts.groupingSets(
        [["year", "reporter_code"], ["year"]], "year", "reporter_code"
    )
    totals = grouped.agg(F.sum("count").alias("row_count")).fillna(
        "total", ["reporter_code"]
    )
    return totals.withColumn("is_empty", F.col("row_count") == 0)


def cap_slices(trade: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Keep the first ``max_records`` rows, ordered by ``row_id``, per year and zero-padded reporter code.

    Adds ``slice_code`` (the padded code), ``position``, ``slice_rows`` (the row count before truncation) and
    ``truncated``. Rows with a null year or reporter code belong to no slice and are dropped.
    """
    keyed = with_year(trade).withColumn("slice_code", zero_pad("reporter_code"))
    key = ["year", "slice_code"]
    ranked = add_row_numbers(keyed.dropna(subset=key), key, "row_id", limit=max_records)
    capped = ranked.withColumnRenamed("group_rows", "slice_rows")
    return capped.withColumn("truncated", F.col("slice_rows") > max_records)
