"""Streaming ingestion and health monitoring of trade API responses.

A response may be redelivered at any time, so all IDs must be retained. They are stored as Parquet because state store
deduplication would shuffle every copy of a heavily duplicated response, including its body, to a single task.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.pipelines.ingestion import save_responses
from tradeloom.plans.sizing import broadcast_if_small
from tradeloom.plans.workspace import materialize
from tradeloom.sinks.datasets import read_dataset, save
from tradeloom.sinks.snapshots import SnapshotTable
from tradeloom.sources.responses import (
    deduplicate_responses,
    build_flat_schema,
    get_response_outcomes,
)
from tradeloom.streaming.queries import RunningStream, build_stream_writer

_HEALTH_COUNT_EXPRS = {
    "ok_responses": "count_if(outcome = 'ok')",
    "empty_responses": "count_if(outcome = 'empty')",
    "failed_responses": "count_if(outcome NOT IN ('ok', 'empty'))",
    "records": "sum(record_count)",
}
_THIRTY_DAY_PARTITION_EXPR = "unix_seconds(hour_start) DIV (30 * 24 * 3600)"


def start_ingestion(
    responses: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> RunningStream:
    """Append parsed records to ``<output_dir>/records`` and rejected responses to ``<output_dir>/rejected``.

    Each batch overwrites its own partition in both outputs, so replays are idempotent.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_responses = deduplicate_responses(
            _deduplicate_across_batches(batch, batch_id, output_dir)
        )
        save_responses(
            new_responses,
            f"{output_dir}/records/batch_id={batch_id}",
            f"{output_dir}/rejected/batch_id={batch_id}",
        )

    query = (
        build_stream_writer(responses, output_dir, trigger_interval)
        .foreachBatch(write_batch)
        .start()
    )
    return RunningStream(
        query,
        partial(
            read_dataset,
            responses.sparkSession,
            f"{output_dir}/records",
            build_flat_schema(),
        ),
    )


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Count successful, empty and failed responses and total records per UTC hour."""
    hourly_groups = get_response_outcomes(responses).groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("hour_start")
    )
    return hourly_groups.agg(
        *(
            F.expr(count_expr).alias(name)
            for name, count_expr in _HEALTH_COUNT_EXPRS.items()
        )
    )


def start_health(
    responses: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> RunningStream:
    """Incrementally maintain the ``aggregate_hourly_health`` of all responses in ``<output_dir>/table``."""
    table = SnapshotTable(responses.sparkSession, f"{output_dir}/table")
    table.create(aggregate_hourly_health(responses).schema, _THIRTY_DAY_PARTITION_EXPR)

    def merge_counts(existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _HEALTH_COUNT_EXPRS)
        return existing_counts.unionByName(new_counts).groupBy("hour_start").agg(*sums)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            materialize(
                aggregate_hourly_health(
                    _deduplicate_across_batches(batch, batch_id, output_dir)
                )
            ),
            merge_counts,
            batch_id,
        )

    return RunningStream(
        build_stream_writer(responses, output_dir, trigger_interval)
        .foreachBatch(merge_batch)
        .start(),
        table.read,
    )


def _deduplicate_across_batches(
    batch: DataFrame, batch_id: int, output_dir: str
) -> DataFrame:
    """Save the batch's response IDs to ``<output_dir>/seen`` and drop rows whose ID appeared in an earlier batch."""
    response_ids = save(
        batch.select("response_id").distinct(), f"{output_dir}/seen/batch_id={batch_id}"
    ).read()
    if batch_id == 0:
        return batch
    seen_ids = read_dataset(
        batch.sparkSession,
        f"{output_dir}/seen",
        StructType.fromDDL("response_id long, batch_id long"),
    )
    # IDs mostly increase over time, so filtering on the batch's ID range lets the scan skip most earlier files.
    min_id, max_id = response_ids.agg(
        F.min("response_id"), F.max("response_id")
    ).first()
    previous_ids = seen_ids.filter(
        (F.col("batch_id") < batch_id) & F.col("response_id").between(min_id, max_id)
    )
    return batch.join(
        broadcast_if_small(previous_ids.join(response_ids, "response_id", "left_semi")),
        "response_id",
        "left_anti",
    )
