"""Readers for input tables, each stored as a ``<name>.parquet`` or ``<name>.csv`` file or directory."""

import logging
from collections.abc import Mapping
from enum import Enum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from tradeloom.functions.names import as_column, require_columns
from tradeloom.functions.numbers import decimal_number
from tradeloom.sources.csv_files import (
    add_file_order_column,
    read_ordered_csv,
    read_text_csv,
)
from tradeloom.sources.filesystem import Location
from tradeloom.sources.schemas import (
    OPTIONAL_TABLES,
    API_COLUMN_MAPPING,
    SHEET_COLUMN_MAPPINGS,
    TABLE_SCHEMAS,
    TRADE_SCHEMA,
    TRADE_KEYS,
)

log = logging.getLogger(__name__)


class Unavailable(Enum):
    """The reason an optional table is unavailable. Reports distinguish between the two cases."""

    ABSENT = "absent"
    UNREADABLE = "unreadable"


OptionalTable = DataFrame | Unavailable


def table_or_none(table: OptionalTable) -> DataFrame | None:
    """Return the table, or ``None`` if it is unavailable for any reason."""
    return None if isinstance(table, Unavailable) else table


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's Parquet path, or its CSV path if only the CSV exists."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    return (
        csv_path
        if not Location(spark, parquet_path).exists()
        and Location(spark, csv_path).exists()
        else parquet_path
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, split_csv: bool = False
) -> DataFrame:
    """Read a table with ``read_as_stored`` and select its declared columns in schema order."""
    return _select_declared_columns(
        read_as_stored(spark, data_dir, name, split_csv=split_csv), name
    )


def read_as_stored(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    split_csv: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read a required table, merging its file schemas. Known columns get their declared names and types.

    A missing key column raises an error. With ``numbered``, a ``row_id`` is assigned in file order if absent.
    """
    path = resolve_table_path(spark, data_dir, name)
    raw_df = (
        _read_parquet(spark, path)
        if path.endswith(".parquet")
        else read_text_csv(spark, path, split=split_csv)
    )
    if numbered and "row_id" not in raw_df.columns:
        raw_df = add_file_order_column(raw_df, "row_id")
    return _standardise_table(raw_df, name)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path, mergeSchema=True)


def _standardise_table(raw_df: DataFrame, name: str) -> DataFrame:
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    table = _rename_and_cast_columns(
        raw_df,
        API_COLUMN_MAPPING,
        {field.name: field.dataType for field in declared_schema},
    )
    required_columns = (
        TRADE_KEYS if TABLE_SCHEMAS[name] == TRADE_SCHEMA else declared_schema.names
    )
    require_columns(
        table,
        (
            column
            for column in required_columns
            if column != "ref_period" or "year" not in table.columns
        ),
        name,
    )
    return table


def _rename_and_cast_columns(
    raw_df: DataFrame, column_mapping: Mapping[str, str], types: Mapping[str, DataType]
) -> DataFrame:
    """Rename and cast columns, coalescing source columns that map to the same target name."""
    types_match = all(
        types.get(field.name, field.dataType) == field.dataType
        for field in raw_df.schema
    )
    if types_match and column_mapping.keys().isdisjoint(raw_df.columns):
        return raw_df
    columns_by_name: dict[str, list[Column]] = {}
    for field in raw_df.schema:
        name = column_mapping.get(field.name, field.name)
        columns_by_name.setdefault(name, []).append(
            _cast_column(field, types.get(name, field.dataType))
        )
    return raw_df.select(
        *(F.coalesce(*columns).alias(name) for name, columns in columns_by_name.items())
    )


def _cast_column(field: StructField, target_type: DataType) -> Column:
    column = as_column(field.name)
    if field.dataType.typeName() == target_type.typeName():
        return column.cast(target_type)
    text = column.cast("string")
    return (
        decimal_number(text)
        if isinstance(target_type, DoubleType)
        else column.try_cast(target_type)
    )


def _select_declared_columns(table: DataFrame, name: str) -> DataFrame:
    if TABLE_SCHEMAS[name] == TRADE_SCHEMA and "ref_period" not in table.columns:
        table = table.withColumn("ref_period", F.col("year").cast("string"))
    return table.select(
        *(
            column
            for column in StructType.fromDDL(TABLE_SCHEMAS[name]).names
            if column in table.columns
        )
    )


def read_optional(
    spark: SparkSession, data_dir: str, name: str, *, split_csv: bool = False
) -> OptionalTable:
    """Read an optional table, or return the reason it is unavailable."""
    return read_optional_file(
        spark, resolve_table_path(spark, data_dir, name), name, split_csv=split_csv
    )


def read_optional_file(
    spark: SparkSession, path: str, name: str, *, split_csv: bool = False
) -> OptionalTable:
    """Read an optional table from a path. Non-``.parquet`` paths are read as CSV, with rows numbered in file order."""
    if not Location(spark, path).exists():
        log.warning("Going on without %s: there is no %s", name, path)
        return Unavailable.ABSENT
    try:
        is_parquet = path.endswith(".parquet")
        raw_df = (
            _read_parquet(spark, path)
            if is_parquet
            else read_ordered_csv(spark, path, split=split_csv)
        )
        table = _rename_and_cast_columns(
            raw_df, SHEET_COLUMN_MAPPINGS.get(name, {}), {}
        )
        require_columns(table, OPTIONAL_TABLES[name], path)
    except (ValueError, PySparkException, Py4JJavaError) as error:
        log.warning("Going on without %s, which cannot be read: %s", name, error)
        return Unavailable.UNREADABLE
    return table


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    max_bytes_per_batch: int = 256 << 30,
) -> DataFrame:
    """Read a Parquet table as a file stream with its declared schema.

    Files present at startup are validated as in a batch read. Any file may use the API's column names.
    """
    location = Location(spark, f"{data_dir}/{name}.parquet")
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    if not location.exists():
        raise FileNotFoundError(f"{data_dir} holds no {name}.parquet")
    types = {field.name: field.dataType for field in declared_schema}
    types |= {
        api_name: types[column]
        for api_name, column in API_COLUMN_MAPPING.items()
        if column in types
    }
    if spark.read.schema(declared_schema).parquet(location.path).inputFiles():
        existing_df = _read_parquet(spark, location.path)
        _standardise_table(existing_df, name)
        types |= {field.name: field.dataType for field in existing_df.schema}
        if "year" in existing_df.columns and not {"period", "ref_period"} & set(
            existing_df.columns
        ):
            types = {
                column: data_type
                for column, data_type in types.items()
                if column not in ("period", "ref_period")
            }
    reader = spark.readStream.schema(
        StructType([StructField(*column) for column in types.items()])
    )
    # The file source accepts a directory or glob but not a file path, so match a single file with a glob.
    path = location.path if location.is_folder() else f"{data_dir}/{{{name}}}.parquet"
    stream = reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)
    return _select_declared_columns(_standardise_table(stream, name), name)
