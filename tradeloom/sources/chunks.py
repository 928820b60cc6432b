"""Parse chunks downloaded as whole CSV files, each with its own schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.csv_text import csv_fields, split_csv_lines
from tradeloom.functions.numbers import decimal_number, whole_number
from tradeloom.plans.frames import with_expensive_columns

# CSV headers that map to dedicated columns in the parsed records.
CHUNK_FIELDS = (
    "typeCode",
    "freqCode",
    "period",
    "year",
    "reporterCode",
    "reporterISO",
    "flowCode",
    "partnerISO",
    "cmdCode",
    "cmdDesc",
    "qty",
    "netWgt",
    "primaryValue",
    "isReported",
)

_DIAGNOSTIC_COLUMNS = ("file_name", "expected_fields", "found_fields", "line")


def parse_chunk_lines(chunks: DataFrame, *, all_fields: bool = False) -> DataFrame:
    """Parse each ``csv_text`` using its own header, returning one row per data line, numbered from 1.

    Columns missing from a file are null. ``line`` holds the raw text only for lines with the wrong field count.
    With ``all_fields``, ``fields`` lists every cell as a struct of ``path`` (the header), ``kind`` and ``value``.
    """
    files = with_expensive_columns(chunks, lines=split_csv_lines(F.col("csv_text")))
    with_header = with_expensive_columns(files, header=csv_fields(F.get("lines", 0)))
    lines = with_header.select(
        "chunk_id",
        "file_name",
        "header",
        F.posexplode("lines").alias("record_no", "line"),
    )
    with_fields = with_expensive_columns(
        lines.filter(F.col("record_no") > 0), fields=csv_fields(F.col("line"))
    )
    raw_records = with_fields.withColumns(
        {
            "period": F.when(
                F.array_contains("header", "period"), _get_cell_value("period")
            ).otherwise(_get_cell_value("year")),
            **{
                name: _get_cell_value(name)
                for name in ("qty", "netWgt", "primaryValue", "isReported")
            },
        }
    )
    is_reported = F.col("isReported")
    return raw_records.select(
        "chunk_id",
        "record_no",
        _get_cell_value("typeCode").alias("type_code"),
        _get_cell_value("freqCode").alias("freq_code"),
        whole_number("period").alias("year"),
        _get_cell_value("reporterCode").alias("reporter_code"),
        _get_cell_value("reporterISO").alias("reporter_iso"),
        _get_cell_value("flowCode").alias("flow_code"),
        _get_cell_value("partnerISO").alias("partner_iso"),
        _get_cell_value("cmdCode").alias("cmd_code"),
        _get_cell_value("cmdDesc").alias("cmd_desc"),
        decimal_number("qty").alias("qty"),
        decimal_number("netWgt").alias("net_wgt"),
        decimal_number("primaryValue").alias("primary_value"),
        F.when(
            is_reported.rlike(r"(?i)\A(?:true|false)\z"),
            is_reported.try_cast("boolean"),
        ).alias("is_reported"),
        "file_name",
        F.size("header").alias("expected_fields"),
        F.size("fields").alias("found_fields"),
        F.when(F.size("fields") != F.size("header"), F.col("line")).alias("line"),
        *(
            [F.zip_with("header", "fields", _build_field_struct).alias("fields")]
            if all_fields
            else []
        ),
    )


def extract_chunk_records(lines: DataFrame) -> DataFrame:
    """Return the ``parse_chunk_lines`` rows whose field count matches their header, in a common schema."""
    return lines.filter("found_fields = expected_fields").drop(*_DIAGNOSTIC_COLUMNS)


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Return the ``parse_chunk_lines`` rows whose field count differs from their header, with their raw text."""
    return lines.filter("found_fields != expected_fields").select(
        "chunk_id", "record_no", *_DIAGNOSTIC_COLUMNS
    )


def _get_cell_value(name: str) -> Column:
    index = F.array_position("header", name).cast("int") - 1
    return F.nullif(F.get("fields", index), F.lit(""))


def _build_field_struct(header: Column, cell: Column) -> Column:
    return F.struct(
        header.alias("path"),
        F.lit("text").alias("kind"),
        F.when(cell != "", cell).alias("value"),
    )
