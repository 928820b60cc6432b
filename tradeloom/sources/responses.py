"""Validate raw JSON responses from the trade API and flatten their records.

A body is valid if it is an array of objects, or an object whose ``dataset`` field is such an array.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from tradeloom.functions.json_text import is_json, parse_json, get_string_field
from tradeloom.functions.names import quoted
from tradeloom.functions.numbers import decimal_number
from tradeloom.plans.frames import with_expensive_columns


class Field(NamedTuple):
    """A record field's dotted JSON path, output column and kind (``"text"``, ``"number"`` or ``"flag"``)."""

    path: str
    column: str
    kind: str = "text"


RECORD_FIELDS = (
    Field("typeCode", "type_code"),
    Field("freqCode", "freq_code"),
    Field("period", "ref_period"),
    Field("reporterCode", "reporter_code"),
    Field("reporterISO", "reporter_iso"),
    Field("flowCode", "flow_code"),
    Field("partnerISO", "partner_iso"),
    Field("cmdCode", "cmd_code"),
    Field("cmdDesc", "cmd_desc"),
    Field("primaryValue", "primary_value", "number"),
    Field("netWgt", "net_wgt", "number"),
    Field("quantity.amount", "quantity_amount", "number"),
    Field("quantity.unit.code", "quantity_unit_code"),
    Field("quantity.unit.abbr", "quantity_unit_abbr"),
    Field("estimate.flag", "estimate_flag"),
    Field("isReported", "is_reported", "flag"),
)

# Request metadata retained on each flattened record.
REQUEST_COLUMNS = ("request_reporter_code", "fetched_at", "request_year")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per ``response_id``. Rows that share an ID are duplicates of the same response."""
    return responses.dropDuplicates(["response_id"])


def parse_responses(
    responses: DataFrame, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Call ``parse_bodies`` with a record schema built from ``fields``. Other fields are not parsed."""
    return parse_bodies(responses, _build_record_schema(fields))


def parse_bodies(responses: DataFrame, record_type: DataType) -> DataFrame:
    """Parse each response body and add the ``records`` and ``outcome`` columns.

    The outcome is ``ok`` for a valid body with records and ``empty`` for one without. Invalid bodies have null
    records and are ``no_body``, ``malformed`` (not JSON) or ``unrecognised`` (JSON with an unexpected structure).
    """
    body, records = F.col("body"), F.col("records")
    parsed = with_expensive_columns(
        responses, is_json=is_json(body), records=parse_body_records(record_type)
    )
    is_valid = F.col("is_json") & F.forall(records, lambda record: record.isNotNull())
    outcome = (
        F.when(is_valid, F.when(F.size(records) > 0, "ok").otherwise("empty"))
        .when(F.col("is_json"), "unrecognised")
        .when(body.rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("no_body")
    )
    return parsed.withColumns(
        {"outcome": outcome, "records": F.when(is_valid, records)}
    ).drop("is_json")


def parse_body_records(record_type: DataType) -> Column:
    """Parse the top-level or ``dataset`` array in ``body``. A string ``record_type`` yields each record's JSON text."""
    body = F.col("body")
    wrapped_body = F.when(
        body.rlike(r"\A\s*\["), F.concat(F.lit('{"dataset":'), body, F.lit("}"))
    ).otherwise(body)
    return parse_json(
        wrapped_body, StructType().add("dataset", ArrayType(record_type))
    )["dataset"]


def get_response_outcomes(responses: DataFrame) -> DataFrame:
    """Return distinct responses with ``outcome`` and ``record_count``. Bodies are dropped before the shuffle."""
    parsed = parse_responses(responses, fields=())
    with_counts = parsed.withColumn(
        "record_count", F.coalesce(F.array_size("records"), F.lit(0))
    )
    return deduplicate_responses(with_counts.drop("body", "records"))


def flatten_records(
    parsed: DataFrame,
    fields: Sequence[Field] = RECORD_FIELDS,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Explode parsed responses into one row per record, numbered from 1 per response, with any ``more`` columns."""
    records = parsed.select("*", F.posexplode("records").alias("place", "record"))
    return records.select(
        "response_id",
        (F.col("place") + 1).alias("record_no"),
        *(_extract_field_value(field).alias(field.column) for field in fields),
        F.col("reporter_code").alias("request_reporter_code"),
        "fetched_at",
        "request_year",
        *more,
    )


def build_flat_schema(fields: Sequence[Field] = RECORD_FIELDS) -> StructType:
    """Build the output schema of ``flatten_records``, for reading saved records."""
    sql_types = {"text": "string", "number": "double", "flag": "boolean"}
    fields_ddl = ", ".join(
        f"{quoted(field.column)} {sql_types[field.kind]}" for field in fields
    )
    request_ddl = "request_reporter_code string, fetched_at timestamp, request_year int"
    return StructType.fromDDL(
        f"response_id bigint, record_no int, {fields_ddl}, {request_ddl}"
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that yielded no records, with the reason, API error message and raw body."""
    is_valid_json = F.col("outcome").isin("empty", "unrecognised")
    return parsed.filter(F.col("outcome") != "ok").select(
        "response_id",
        "request_year",
        "reporter_code",
        F.col("outcome").alias("reason"),
        F.when(is_valid_json, get_string_field(F.col("body"), "error")).alias(
            "error_text"
        ),
        "fetched_at",
        "body",
    )


def _build_record_schema(fields: Sequence[Field]) -> StructType:
    """Build the nested record schema. Numeric fields are read as strings because the API returns either type."""
    schema = StructType()
    for field in fields:
        *parents, leaf = field.path.split(".")
        current_struct = schema
        for parent in parents:
            if parent not in current_struct.names:
                current_struct.add(parent, StructType())
            current_struct = current_struct[parent].dataType
        current_struct.add(
            leaf, BooleanType() if field.kind == "flag" else StringType()
        )
    return schema


def _extract_field_value(field: Field) -> Column:
    value = F.col(".".join(map(quoted, ["record", *field.path.split(".")])))
    return decimal_number(value) if field.kind == "number" else value
