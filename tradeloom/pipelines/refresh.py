"""Incrementally refresh saved trade data and panels after a partial re-download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.records import SLICE_KEY, merge_download, record_partition_expr
from tradeloom.plans.sizing import estimated_bytes, lookup
from tradeloom.plans.workspace import materialize
from tradeloom.sinks.datasets import WriteResult, read_dataset, save_by_year
from tradeloom.sinks.snapshots import SnapshotTable


def upsert_download(path: str, download: DataFrame) -> SnapshotTable:
    """Upsert a download into a table that holds the latest version of each record.

    Only partitions with rows in the download are rewritten, and the merge is idempotent.
    """
    table = SnapshotTable(download.sparkSession, path)
    table.create(download.schema, record_partition_expr(estimated_bytes(download)))
    table.merge(download, merge_download)
    return table


def overwrite_slices(path: str, updates: DataFrame) -> WriteResult:
    """Overwrite each (year, reporter) slice present in ``updates`` in a dataset partitioned by year.

    Only the affected year partitions are read and rewritten. Updates with a null slice key are ignored.
    """
    updates = materialize(updates.dropna(subset=SLICE_KEY))
    slices = updates.select(*SLICE_KEY).distinct()
    years = [year for (year,) in slices.select("year").distinct().collect()]
    existing = read_dataset(updates.sparkSession, path, updates.schema).filter(
        F.col("year").isin(years)
    )
    return save_by_year(
        updates.unionByName(existing.join(lookup(slices), SLICE_KEY, "left_anti")), path
    )
