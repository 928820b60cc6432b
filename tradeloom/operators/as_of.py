"""As-of joins: match each row to the latest history record from the same year or earlier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.names import quoted


def with_validity(history: DataFrame, keys: Sequence[str], start_col: str) -> DataFrame:
    """Add ``valid_from`` and ``valid_until`` to a history table with one row per key and year.

    ``valid_until`` is exclusive: it is the year of the key's next record, or null for the latest record.
    """
    next_start = F.lead(start_col).over(Window.partitionBy(*keys).orderBy(start_col))
    return history.withColumns(
        {"valid_from": F.col(start_col), "valid_until": next_start}
    )


def as_of_join(
    facts: DataFrame, periods: DataFrame, keys: Sequence[str], year_col: str = "year"
) -> DataFrame:
    """Left-join each fact row to the record in ``periods`` (from ``with_validity``) that is valid in its year.

    A key's periods do not overlap, so this is a hash join on ``keys`` with at most one match per row. The fact
    side needs no window or aggregation, so it is not shuffled if ``periods`` is broadcast.
    """
    fact_year = F.col(f"fact.{quoted(year_col)}")
    valid_until = F.col("period.valid_until")
    condition = [
        *(
            F.col(f"fact.{quoted(key)}") == F.col(f"period.{quoted(key)}")
            for key in keys
        ),
        fact_year >= F.col("period.valid_from"),
        valid_until.isNull() | (fact_year < valid_until),
    ]
    value_columns = [
        name
        for name in periods.columns
        if name not in (*keys, "valid_from", "valid_until")
    ]
    joined = facts.alias("fact").join(periods.alias("period"), condition, "left")
    return joined.select(
        "fact.*", *(f"period.{quoted(name)}" for name in value_columns)
    )
