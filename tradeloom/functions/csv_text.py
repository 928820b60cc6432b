"""Column expressions for parsing CSV text.

``from_csv`` requires one schema for all rows and cannot count a line's fields, so files with differing headers
are parsed with these expressions. A quote opens a quoted field only at the start of the field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into non-empty lines, stripping the byte-order mark and preserving quoted line breaks."""
    body = F.regexp_replace(text, r"\A\x{FEFF}", "")
    return F.array_remove(F.regexp_extract_all(body, F.lit(_LINE_PATTERN), 1), "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
