"""Strict JSON parsing on top of Spark's lenient parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Parse JSON, rejecting the single quotes and bare ``NaN`` that ``from_json`` accepts by default."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own hash appended as a sentinel, which parses as the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    values = parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    return F.slice(values, 2, 2).eqNullSafe(F.array(sentinel))


def get_string_field(text: Column, field_name: str) -> Column:
    """Extract a top-level string field from a JSON object, returning null for any other type."""
    field = parse_json(text, f"`{field_name}` variant")[field_name]
    is_object = text.rlike(r"\A\s*\{")
    return F.when(
        is_object & (F.schema_of_variant(field) == "STRING"), field.cast("string")
    )
