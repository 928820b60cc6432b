"""Read CSV files with headers as string columns, tracking the original row order."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.names import quoted
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.sizing import lookup

_URI_SCHEME = r"^[A-Za-z0-9+.-]+:/+"

# A line number packs the split's index across all files into its high bits and the task's row index into its low bits.
_LINES_PER_TASK = 1 << 33
_MAX_SPLITS_PER_FILE = 1 << 30


def read_text_csv(spark: SparkSession, path: str, *, split: bool = False) -> DataFrame:
    """Read CSV with all columns as strings. Mismatched headers raise an error instead of being matched by position.

    Fields may contain newlines, so each file is read by one task. If none do, set ``split`` to make files splittable.
    """
    return spark.read.csv(
        path, header=True, escape='"', multiLine=not split, enforceSchema=False
    )


def read_ordered_csv(
    spark: SparkSession, path: str, *, split: bool = False
) -> DataFrame:
    """Read a file, or a directory of files with the same header, using ``read_text_csv`` and prepend ``line_no``."""
    return add_file_order_column(read_text_csv(spark, path, split=split), "line_no")


def add_file_order_column(df: DataFrame, order_column: str) -> DataFrame:
    """Prepend ``order_column`` to a file scan. Its values increase in file order but are not consecutive.

    Files are ordered by name. Spark does not read splits in file order, so the value is derived from each
    split's file and offset, which requires neither a shuffle nor a second pass.
    """
    spark = df.sparkSession
    files = sorted(re.sub(_URI_SCHEME, "", uri) for uri in df.inputFiles())
    indices_per_file = _MAX_SPLITS_PER_FILE // max(len(files), 1)
    file_start_indices = literal_frame(
        spark,
        ((name, rank * indices_per_file) for rank, name in enumerate(files)),
        "_file string, _first long",
    )
    with_metadata = df.select(
        "*",
        F.regexp_replace("_metadata.file_path", _URI_SCHEME, "").alias("_file"),
        (F.col("_metadata.file_block_start") / F.col("_metadata.file_size")).alias(
            "_share"
        ),
        (F.monotonically_increasing_id() % _LINES_PER_TASK).alias("_line"),
    )
    split_index = F.col("_first") + F.floor(F.col("_share") * indices_per_file)
    line_no = (split_index * _LINES_PER_TASK + F.col("_line")).alias(order_column)
    data_columns = [quoted(name) for name in df.columns if name != order_column]
    return with_metadata.join(lookup(file_start_indices), "_file", "left").select(
        line_no, *data_columns
    )
