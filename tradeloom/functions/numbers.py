"""Strict numeric parsing. Invalid input becomes null and never raises, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.names import as_column

# Spark's cast also accepts "1d", "0x1p3", "NaN" and "Infinity", so strings must match this pattern first.
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# Fast path: nearly every integer in the data is one of these, and a set lookup is three times as fast as the regex.
_COMMON_YEARS = [str(year) for year in range(1995, 2035)]


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(as_column(value)) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and positive, using two comparisons that support Parquet predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(is_finite(value), value)


def decimal_number(text: Column | str) -> Column:
    """Parse text such as ``" 4100 "`` or ``"8.25e3"`` as a finite double; return null for ``"1,250"`` or ``"1d"``."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def is_mostly_numeric(text: Column | str) -> Column:
    """Return an aggregate that checks whether over half of the non-null values parse with ``decimal_number``."""
    return 2 * F.count(decimal_number(text)) > F.count(as_column(text))


def whole_number(text: Column | str) -> Column:
    """Parse text such as ``"2015"``, ``" 2015 "`` or ``"2015.0"`` as a 32-bit integer; return null for ``"2015.5"``."""
    text = as_column(text)
    number = text.try_cast("double")
    # A failed cast throws internally, which is expensive, so each cast is guarded.
    return F.when(text.isin(_COMMON_YEARS), text.try_cast("int")).when(
        text.rlike(DECIMAL_PATTERN) & (number % 1 == 0), number.try_cast("int")
    )


def bounded_exp(exponent: Column) -> Column:
    """Exponentiate a log-scale prediction, clamping the exponent to keep the result finite and positive."""
    return F.exp(F.greatest(F.least(exponent, F.lit(700.0)), F.lit(-700.0)))
