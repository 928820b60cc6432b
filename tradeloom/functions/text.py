"""Cleaning and validation of codes, which are stored as strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.names import as_column

# Missing-value markers that spreadsheets and statistics packages write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(as_column(text), r"(?U)\A\s+|\s+\z", "")


def zero_pad(code: Column | str, width: int = 3) -> Column:
    """Left-pad a code with zeros. Unlike ``lpad``, this does not truncate longer codes."""
    code = as_column(code)
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def is_digits(code: Column | str, *lengths: int) -> Column:
    """Check whether a code contains only the digits 0-9 and has one of the given lengths."""
    alternatives = "|".join(f"[0-9]{{{length}}}" for length in lengths)
    return as_column(code).rlike(rf"\A(?:{alternatives})\z")


def is_country(code: Column | str) -> Column:
    """Check whether a code is three letters A-Z, which excludes world totals, unspecified areas and malformed codes."""
    return as_column(code).rlike(r"\A[A-Z]{3}\z")


def is_present(text: Column | str) -> Column:
    """Check that a value is not one of ``MISSING_TOKENS``. Null input yields null."""
    return ~as_column(text).isin(*MISSING_TOKENS)


def extract_chapter(cmd_code: Column | str) -> Column:
    """Extract the two-digit chapter prefix from a product code."""
    return F.substring(as_column(cmd_code), 1, 2)
