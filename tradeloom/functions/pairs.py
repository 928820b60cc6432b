"""Order-independent join keys for country pairs, so that symmetric matches can use an equi-join."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.functions.names import as_column

PAIR_COLUMNS = ("country_a", "country_b")


def unordered_pair(first: Column | str, second: Column | str) -> dict[str, Column]:
    """Return expressions for ``PAIR_COLUMNS``: the smaller and the larger code, in code point order.

    Null codes are preserved. ``least`` and ``greatest`` would skip a null and produce a self-pair.
    """
    first = as_column(first)
    second = as_column(second)
    is_ordered = first <= second
    return {
        "country_a": F.when(is_ordered, first).otherwise(second),
        "country_b": F.when(is_ordered, second).otherwise(first),
    }


def pair_key() -> Column:
    """Concatenate ``PAIR_COLUMNS`` into a single key, such as ``THA-USA``."""
    return F.concat("country_a", F.lit("-"), "country_b")
