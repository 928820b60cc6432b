"""Partitioned writes that use concurrent output writers to avoid a sort in every task."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tradeloom.plans.sizing import MEBIBYTE, estimated_bytes

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32

# Writes up to this estimated size are cheap to sort in memory.
SORTED_WRITE_BYTES = 32 * MEBIBYTE


@contextmanager
def unsorted_partitions(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield ``frame`` configured for a partitioned write in which each task keeps one file open per partition.

    By default, each task sorts its rows by partition and spills to disk. The setting that avoids this is
    session-wide and other threads may share the session, so the DataFrame is rebound to a copy of the session.
    """
    spark = frame.sparkSession
    if (
        int(spark.conf.get(OPEN_FILES_SETTING))
        or estimated_bytes(frame) <= SORTED_WRITE_BYTES
    ):
        yield frame
        return
    write_session = spark.newSession()
    view_name = f"tradeloom_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, and already apply to every session.
        with suppress(AnalysisException):
            write_session.conf.set(key, value)
    write_session.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    frame.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
