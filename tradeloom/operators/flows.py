"""Cleaned bilateral product flows, the input to all measures and models.

The trade table records the same trade at several product levels, in breakdowns, by month and from both sides.
To avoid double counting, these views keep only annual six-digit goods trade between two distinct, valid countries.
Key cardinality is bounded by 26 ** 3 country codes and 10 ** 6 product codes, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.config import TradeSlice
from tradeloom.functions.numbers import is_positive
from tradeloom.functions.text import extract_chapter, is_country
from tradeloom.operators.trade import select_slice, with_year

FLOW_KEY = ("exporter", "importer", "cmd_code")


def select_product_lines(
    trade: DataFrame, flow_codes: Sequence[str] = ("M", "X")
) -> DataFrame:
    """Select product lines with a positive value and add ``year``, ``exporter``, ``importer`` and ``chapter``."""
    lines = select_slice(
        trade, TradeSlice(cmd_level="AG6", flow_code=flow_codes)
    ).filter(
        is_positive("primary_value")
        & (F.col("reporter_iso") != F.col("partner_iso"))
        & is_country("reporter_iso")
        & is_country("partner_iso")
    )
    derived_columns = {
        "exporter": F.expr("if(flow_code = 'M', partner_iso, reporter_iso)"),
        "importer": F.expr("if(flow_code = 'M', reporter_iso, partner_iso)"),
        "chapter": extract_chapter("cmd_code"),
    }
    return with_year(lines).filter("year IS NOT NULL").withColumns(derived_columns)


def select_import_lines(trade: DataFrame) -> DataFrame:
    """Select importer-reported product lines, which customs record more accurately than exports."""
    return select_product_lines(trade, ["M"])


def sum_trade_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum ``primary_value`` as ``trade_value``."""
    return lines.groupBy(*keys).agg(F.sum("primary_value").alias("trade_value"))


def sum_imports_and_exports_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum each group's M and X lines as ``import_value`` and ``export_value``; each is null if no lines match."""
    return lines.groupBy(*keys).agg(
        F.expr("sum(primary_value) FILTER (WHERE flow_code = 'M') AS import_value"),
        F.expr("sum(primary_value) FILTER (WHERE flow_code = 'X') AS export_value"),
    )
