"""Profile the fields present in API records to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradeloom.functions.json_text import parse_json
from tradeloom.plans.sizing import has_rows
from tradeloom.plans.workspace import Materializer, materialize, scratch_tables
from tradeloom.sources.responses import (
    RECORD_FIELDS,
    parse_body_records,
    parse_responses,
)

# Nesting levels flattened per pass. Passes repeat until no nested objects remain.
LEVELS_PER_PASS = 3

_JSON_TYPE_TO_KIND = {
    "VOID": "null",
    "STRING": "text",
    "BOOLEAN": "flag",
    "ARRAY": "list",
    "OBJECT": "object",
}


def count_fields(responses: DataFrame) -> DataFrame:
    """Count ``records`` by dotted ``path`` and value ``kind``, flagging declared paths with ``is_declared``."""
    valid_responses = parse_responses(responses, fields=()).filter("outcome = 'ok'")
    records = valid_responses.select(
        F.explode(parse_body_records(StringType())).alias("record")
    )
    with scratch_tables(responses.sparkSession) as store:
        flattened = flatten_fields(
            records.select(parse_object_fields(F.col("record")).alias("fields")), store
        )
        counts = materialize(
            flattened.select(F.inline("fields"))
            .groupBy("path", "kind")
            .agg(F.count("*").alias("records"))
        )
    declared_paths = {
        field.path.rsplit(".", levels)[0]
        for field in RECORD_FIELDS
        for levels in range(field.path.count(".") + 1)
    }
    return counts.withColumn("is_declared", F.col("path").isin(sorted(declared_paths)))


def parse_object_fields(json_text: Column, parent_path: Column | None = None) -> Column:
    """Parse a JSON object into an array of structs with each field's ``path``, ``kind`` and string ``value``."""

    def build_field_struct(entry: Column) -> Column:
        kind = F.lit("number")
        schema = F.coalesce(F.schema_of_variant(entry["value"]), F.lit("VOID"))
        for type_name, label in _JSON_TYPE_TO_KIND.items():
            kind = F.when(schema.startswith(type_name), label).otherwise(kind)
        path = (
            entry["key"]
            if parent_path is None
            else F.concat_ws(".", parent_path, entry["key"])
        )
        return F.struct(
            path.alias("path"),
            kind.alias("kind"),
            entry["value"].cast("string").alias("value"),
        )

    return F.transform(
        F.map_entries(parse_json(json_text, "map<string, variant>")), build_field_struct
    )


def flatten_fields(records: DataFrame, store: Materializer) -> DataFrame:
    """Flatten the nested objects in ``fields`` to any depth and materialize the result."""

    def is_non_empty_object(field: Column) -> Column:
        return (field["kind"] == "object") & (field["value"] != "{}")

    def expand_field(field: Column) -> Column:
        return F.when(
            is_non_empty_object(field),
            parse_object_fields(field["value"], field["path"]),
        ).otherwise(F.array(field))

    fields = F.col("fields")
    for _ in range(LEVELS_PER_PASS):
        fields = F.flatten(F.transform(fields, expand_field))
    while True:
        records = store(records.withColumn("fields", fields))
        if not has_rows(records.filter(F.exists("fields", is_non_empty_object))):
            return records
