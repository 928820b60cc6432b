"""Size checks for choosing between a fast path for small data and a general plan for larger data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tradeloom.functions.names import alias_by_position, quoted
from tradeloom.plans.workspace import materialize

MEBIBYTE = 1 << 20

# Maximum measured size of a broadcast table.
BROADCAST_BYTES = 128 * MEBIBYTE

# A Parquet file up to this size is usually a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * MEBIBYTE
SPREAD_TASK_BYTES = MEBIBYTE // 8
SPREAD_RUN_ROWS = 512

# Target row count for tasks that must hold nearly all of their rows in memory.
TASK_ROWS = 250_000


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a job."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_rows(frame: DataFrame) -> bool:
    """Return whether ``frame`` is non-empty. Stops at the first row, whereas ``isEmpty`` starts a task per split."""
    return bool(frame.select().take(1))


def get_partition_count(frame: DataFrame, rows: int) -> int:
    """Return a partition count that gives about ``TASK_ROWS`` rows each, with at least one partition per core."""
    return max(
        frame.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS)
    )


def lookup(table: DataFrame, unique_by: Sequence[str] = ()) -> DataFrame:
    """Prepare a lookup table for a broadcast join to avoid shuffling the large side.

    Spark estimates an aggregate's size from its input, so it would shuffle the whole trade table to join
    a few thousand country pairs. Tables estimated above the auto-broadcast threshold are therefore measured.
    """
    if estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold():
        return table
    return broadcast_if_small(table, unique_by=unique_by)


def broadcast_if_small(
    table: DataFrame, limit: int = BROADCAST_BYTES, *, unique_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is at most ``limit`` bytes.

    Larger tables use a sort-merge join, where AQE splits skewed partitions. Passing the table's unique key as
    ``unique_by`` lets Spark eliminate a left join to it in queries that use none of its columns.
    """
    table = materialize(table)
    if estimate_size_bytes(table) > limit:
        return table.hint("merge")
    return F.broadcast(table.dropDuplicates(list(unique_by)) if unique_by else table)


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size with a full scan."""
    aliased = alias_by_position(table, table.columns)
    row_size_sql = " + ".join(
        [
            "16L",
            *(_value_size_sql(field.name, field.dataType) for field in aliased.schema),
        ]
    )
    return aliased.agg(F.sum(F.expr(row_size_sql))).first()[0] or 0


def _value_size_sql(name: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(kind, AtomicType):
        return "8"
    if isinstance(kind, StructType) and all(
        isinstance(field.dataType, NumericType) for field in kind
    ):
        return str(16 + 8 * len(kind))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"24 + 8 * coalesce(array_size({name}), 0)"
    return f"16 + 4 * coalesce(octet_length(CAST({name} AS STRING)), 0)"


def repartition_small_source(
    source: DataFrame, row_number_column: str | None = None, *, size: int | None = None
) -> DataFrame:
    """Repartition a small source evenly across cores before expensive per-row work, such as parsing or encoding.

    Rows are distributed round-robin or, if a unique ``row_number_column`` exists, in blocks of adjacent rows.
    A source larger than one row group is already read in parallel and is returned without a shuffle.
    Streaming DataFrames have no size estimate, so pass the ``size`` of their input files.
    """
    size = estimated_bytes(source) if size is None else size
    num_partitions = min(
        source.sparkSession.sparkContext.defaultParallelism, size // SPREAD_TASK_BYTES
    )
    if num_partitions <= 1 or size > ROW_GROUP_BYTES:
        return source
    partition_exprs = (
        [F.expr(f"{quoted(row_number_column)} DIV {SPREAD_RUN_ROWS}")]
        if row_number_column in source.columns
        else []
    )
    return source.repartition(num_partitions, *partition_exprs)
