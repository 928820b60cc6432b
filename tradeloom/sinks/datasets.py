"""Save DataFrames as Parquet or standard CSV, overwriting either the whole dataset or individual year partitions."""

from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.functions.names import quoted
from tradeloom.plans.frames import literal_frame
from tradeloom.sinks.partitions import unsorted_partitions
from tradeloom.sources.filesystem import Location

# Spark's defaults escape quotes with backslashes, trim whitespace and drop microseconds.
_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "lineSep": "\n",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": {**_CSV, "emptyValue": ""}}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": "true", "mode": "FAILFAST"},
}

# Multiline CSV is not splittable, so one task has to read each file. This limit keeps files to about 30 MB.
MAX_CELLS_PER_CSV_FILE = 4_000_000


@dataclass(frozen=True)
class WriteResult:
    """The result of a write, including the row count and, when saved by year, the years written."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str
    rows: int
    years: tuple[int, ...] = ()
    year_column: str = "year"

    def read(self) -> DataFrame:
        """Read the full dataset at ``path``, including years written by earlier runs."""
        return read_dataset(self.spark, self.path, self.schema, self.file_format)

    def read_written(self) -> DataFrame:
        """Read only the partitions produced by this write. Applies to datasets saved by year."""
        return self.read().filter(F.col(self.year_column).isin(*self.years))


def read_dataset(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a dataset using the types and column order of ``schema``. A missing path gives an empty DataFrame."""
    if not Location(spark, path).exists():
        return literal_frame(spark, [], schema)
    df = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(path, format=file_format)
    )
    return df.select(*map(quoted, schema.names))


def save(
    frame: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Iterable[str] = (),
) -> WriteResult:
    """Overwrite the dataset at ``path``, counting rows as they are written."""
    observation = Observation()
    partition_columns = list(partition_by)
    with (
        unsorted_partitions(frame) if partition_columns else nullcontext(frame)
    ) as output_df:
        _writer(
            output_df.observe(observation, F.count("*").alias("rows")), file_format
        ).partitionBy(*partition_columns).save(path)
        return WriteResult(
            frame.sparkSession, path, frame.schema, file_format, observation.get["rows"]
        )


def save_by_year(
    frame: DataFrame, path: str, file_format: str = "parquet", *, year: str = "year"
) -> WriteResult:
    """Save a DataFrame partitioned by year, overwriting only the years it contains."""
    observation = Observation()
    with unsorted_partitions(frame) as output_df:
        observed = output_df.observe(
            observation, F.count("*").alias("rows"), F.collect_set(year).alias("years")
        )
        _overwrite_partitions(observed, path, [year], file_format)
        years = tuple(sorted(observation.get["years"]))
    return WriteResult(
        frame.sparkSession,
        path,
        frame.schema,
        file_format,
        observation.get["rows"],
        years,
        year,
    )


def save_many_by_year(
    frame: DataFrame, path: str, key_column: str, keys: Iterable[int]
) -> dict[int, WriteResult]:
    """Like ``save_by_year``, but save one dataset per key to ``<path>/<key_column>=<key>`` in a single write."""
    spark = frame.sparkSession
    partition_columns = [key_column, "year"]
    observation = Observation()
    years_by_key: dict[int, list[int]] = {key: [] for key in keys}
    row_counts = [
        F.count_if(F.col(key_column) == key).alias(f"rows_{key}")
        for key in years_by_key
    ]
    written_partitions = F.collect_set(F.struct(*partition_columns)).alias("datasets")
    # Rebalancing keeps the file count per partition low and lets AQE split large partitions.
    observed = frame.hint("rebalance", *partition_columns).observe(
        observation, written_partitions, *row_counts
    )
    _overwrite_partitions(observed, path, partition_columns, "parquet")

    metrics = observation.get
    schema = frame.drop(key_column).schema
    for key, year in sorted(metrics["datasets"]):
        years_by_key[key].append(year)
    return {
        key: WriteResult(
            spark,
            f"{path}/{key_column}={key}",
            schema,
            "parquet",
            metrics[f"rows_{key}"],
            tuple(years_by_key[key]),
        )
        for key in years_by_key
    }


def _overwrite_partitions(
    frame: DataFrame, path: str, by: Iterable[str], file_format: str
) -> None:
    """Dynamically overwrite the partitions present in ``frame``, committing only after all tasks succeed."""
    _writer(frame, file_format).option("partitionOverwriteMode", "dynamic").partitionBy(
        *by
    ).save(path)


def _writer(frame: DataFrame, file_format: str) -> DataFrameWriter:
    writer = (
        frame.write.mode("overwrite")
        .format(file_format)
        .options(**_WRITE_OPTIONS[file_format])
    )
    return (
        writer.option("maxRecordsPerFile", _max_records_per_csv_file(frame))
        if file_format == "csv"
        else writer
    )


def _max_records_per_csv_file(frame: DataFrame) -> int:
    """Return the maximum number of rows per CSV file, using the session's limit if it is lower."""
    max_rows = max(MAX_CELLS_PER_CSV_FILE // len(frame.columns), 1)
    session_limit = int(
        frame.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    return session_limit if 0 < session_limit < max_rows else max_rows
