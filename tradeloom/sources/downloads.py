"""Read downloaded files into the ``trade_responses`` and ``trade_chunks`` tables, with one row per file."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.text import zero_pad


def read_downloads(spark: SparkSession, download_dir: str) -> dict[str, DataFrame]:
    """Recursively read a directory's ``.json`` files as responses and its ``.csv`` files as chunks."""
    return {
        "trade_responses": read_response_files(spark, download_dir),
        "trade_chunks": read_chunk_files(spark, download_dir),
    }


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read JSON responses, using the hash of each file path as ``response_id``.

    Request columns are parsed from ``request_year=<year>/reporter_code=<code>`` in the path, and are null if absent.
    """
    files = spark.read.text(
        path,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.[jJ][sS][oO][nN]",
    )
    responses = files.selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "try_cast(regexp_substr(_metadata.file_path, '(?<=/request_year=)[^/]+') AS INT) AS request_year",
        "regexp_substr(_metadata.file_path, '(?<=/reporter_code=)[^/]+') AS reporter_code",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )
    return responses.withColumn("reporter_code", zero_pad("reporter_code"))


def read_chunk_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read CSV downloads of any schema as text, using the hash of each file path as ``chunk_id``."""
    files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS chunk_id",
        "_metadata.file_name",
        "value AS csv_text",
    )
