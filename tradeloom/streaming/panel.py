"""Build a panel incrementally from streaming trade rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tradeloom.operators.panel import build_trade_panel
from tradeloom.plans.workspace import materialize
from tradeloom.sinks.datasets import read_dataset
from tradeloom.streaming.queries import RunningStream, build_stream_writer


def start_panel(
    trade: DataFrame,
    indicators: DataFrame,
    gravity: DataFrame | None,
    output_dir: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> RunningStream:
    """Append enriched rows to ``<output_dir>/panel``. The file sink's metadata log ensures exactly-once output.

    Lookup tables are materialized once at startup rather than per batch. ``partition_by`` lists the columns that
    readers can use for partition pruning, and must not change when the stream resumes.
    """
    spark = trade.sparkSession
    path = f"{output_dir}/panel"
    panel = build_trade_panel(
        trade,
        materialize(indicators),
        None if gravity is None else materialize(gravity),
    )
    query = build_stream_writer(panel, output_dir, trigger_interval).start(
        path, "parquet", partitionBy=list(partition_by) or None
    )
    return RunningStream(query, partial(read_dataset, spark, path, panel.schema))
