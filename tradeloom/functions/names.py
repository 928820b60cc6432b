"""Helpers for column names derived from data, such as dotted series codes and free-text labels."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def alias_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns as ``v0``, ``v1``, etc. for use in SQL, where Spark substitutes ``${name}`` even when quoted."""
    return df.select(*map(quoted, names)).toDF(
        *(f"v{index}" for index in range(len(names)))
    )


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Add a numeric suffix to empty, duplicate or reserved names, comparing case-insensitively as Spark does."""
    used_names = {"", *(name.lower() for name in reserved)}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``ValueError`` listing every required column missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")
