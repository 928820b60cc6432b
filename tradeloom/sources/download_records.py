"""Combine records from JSON responses and CSV files into one trade table, preserving undeclared fields."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradeloom.functions.names import deduplicate_column_names
from tradeloom.functions.numbers import is_mostly_numeric, whole_number
from tradeloom.plans.frames import union_by_name
from tradeloom.plans.workspace import Materializer
from tradeloom.sources.chunks import (
    CHUNK_FIELDS,
    parse_chunk_lines,
    extract_chunk_records,
)
from tradeloom.sources.response_fields import flatten_fields, parse_object_fields
from tradeloom.sources.responses import (
    RECORD_FIELDS,
    parse_body_records,
    flatten_records,
    parse_responses,
)

RECORD_COLUMNS = (
    "source",
    "source_id",
    "record_no",
    "type_code",
    "freq_code",
    "year",
    "reporter_code",
    "reporter_iso",
    "flow_code",
    "partner_iso",
    "cmd_code",
    "cmd_desc",
    "qty",
    "net_wgt",
    "primary_value",
    "quantity_amount",
    "quantity_unit_code",
    "quantity_unit_abbr",
    "estimate_flag",
    "is_reported",
)


def download_records(
    responses: DataFrame, chunks: DataFrame, store: Materializer
) -> DataFrame:
    """Materialize the records of distinct responses and CSV chunks, with ``RECORD_COLUMNS`` and all ``fields``."""
    parsed = parse_responses(responses).withColumn(
        "texts", parse_body_records(StringType())
    )
    response_records = flatten_records(
        parsed, more=[parse_object_fields(F.get("texts", "place")).alias("fields")]
    ).withColumns(
        {
            "source": F.lit("trade_responses"),
            "source_id": F.col("response_id"),
            "year": whole_number("ref_period"),
        }
    )
    chunk_records = extract_chunk_records(
        parse_chunk_lines(chunks, all_fields=True)
    ).withColumns({"source": F.lit("trade_chunks"), "source_id": F.col("chunk_id")})
    return flatten_fields(
        union_by_name([response_records, chunk_records]).select(
            *RECORD_COLUMNS, "fields"
        ),
        store,
    )


def with_extra_fields(
    records: DataFrame, reserved_names: Iterable[str] = ()
) -> DataFrame:
    """Select ``RECORD_COLUMNS`` plus a string column per undeclared field, named by path and numbered on collision."""
    path = F.col("path")
    is_response_field = path.isin([field.path for field in RECORD_FIELDS])
    is_chunk_field = path.isin(*CHUNK_FIELDS)
    is_declared = F.when(
        F.col("source") == "trade_responses", is_response_field
    ).otherwise(is_chunk_field)
    paths = sorted(
        row.path
        for row in _explode_field_values(records)
        .filter(~is_declared)
        .select("path")
        .distinct()
        .collect()
    )
    names = deduplicate_column_names(paths, [*RECORD_COLUMNS, *reserved_names])
    return records.select(
        *RECORD_COLUMNS,
        *(get_field_text(path).alias(name) for path, name in zip(paths, names))
    )


def find_numeric_fields(records: DataFrame) -> list[str]:
    """Return the sorted paths of mostly numeric fields, excluding the product code and period."""
    measures = _explode_field_values(records).filter(
        ~F.col("path").isin("cmdCode", "period", "year")
    )
    numeric_fields = (
        measures.groupBy("path")
        .agg(is_mostly_numeric("value").alias("is_numeric"))
        .filter("is_numeric")
    )
    return sorted(row.path for row in numeric_fields.collect())


def get_field_text(path: str) -> Column:
    """Return the string value of the field at ``path``, or null if it is missing."""
    return F.get(F.filter("fields", lambda field: field["path"] == path), 0)["value"]


def _explode_field_values(records: DataFrame) -> DataFrame:
    return records.select("source", F.inline("fields")).filter(
        "value IS NOT NULL AND kind != 'object'"
    )
