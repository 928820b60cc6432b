"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tradeloom.plans.workspace import materialize
from tradeloom.sinks.snapshots import Combine, SnapshotTable


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Await termination and return the output. The query is stopped even if the wait is interrupted."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def build_stream_writer(
    stream: DataFrame, output_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints under ``output_dir``.

    With a ``trigger_interval`` such as ``"5 minutes"``, it runs until stopped. Otherwise it uses ``availableNow``.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).trigger(**trigger)


def start_merge_stream(
    changes: DataFrame,
    output_dir: str,
    trigger_interval: str | None,
    *,
    mode: str,
    combine: Combine,
    partition_by: str = "0",
    schema: StructType | None = None,
) -> RunningStream:
    """Merge each batch exactly once into the ``SnapshotTable`` at ``<output_dir>/table``.

    Pass the target table's ``schema`` if ``combine`` does not preserve the columns of ``changes``.
    """
    table = SnapshotTable(changes.sparkSession, f"{output_dir}/table")
    table.create(schema or changes.schema, partition_by)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluating an aggregation's output updates the state store, so it must be evaluated exactly once.
        table.merge(
            batch if mode == "append" else materialize(batch), combine, batch_id
        )

    query = (
        build_stream_writer(changes, output_dir, trigger_interval)
        .outputMode(mode)
        .foreachBatch(merge_batch)
        .start()
    )
    return RunningStream(query, table.read)
