"""Distributed row numbering for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.plans.sizing import lookup
from tradeloom.plans.workspace import materialize


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    limit: int | None = None,
    block_bits: int = 21
) -> DataFrame:
    """Add the one-based row number within each group as ``position`` and the group size as ``group_rows``.

    ``keys`` must be non-null, and ``order`` must be an integer column that is unique within a group. Rows are numbered
    within blocks of ``2 ** block_bits`` consecutive values, then offset by a two-level prefix sum of the block
    counts. With 21 bits, no window partition exceeds 2 ** 22 rows for any 64-bit values.

    If ``limit`` is set, rows beyond it are dropped, and blocks that start beyond it are never shuffled.
    """
    bucketed_df = df.withColumn(
        "_block", F.shiftright(F.col(order).cast("long"), block_bits)
    )
    blocks_df = materialize(bucketed_df.groupBy(*keys, "_block").count()).withColumn(
        "_span", F.shiftright("_block", block_bits)
    )
    spans_df = blocks_df.groupBy(*keys, "_span").agg(F.sum("count").alias("count"))

    group_window = Window.partitionBy(*keys)
    count = F.col("count")
    span_offsets_df = spans_df.select(
        *keys,
        "_span",
        (F.sum(count).over(group_window.orderBy("_span")) - count).alias("_offset"),
        F.sum(count).over(group_window).alias("group_rows"),
    )
    offset_in_span = (
        F.sum(count).over(Window.partitionBy(*keys, "_span").orderBy("_block")) - count
    )
    offsets_df = blocks_df.join(span_offsets_df, [*keys, "_span"]).select(
        *keys,
        "_block",
        (F.col("_offset") + offset_in_span).alias("_offset"),
        "group_rows",
    )
    if limit is not None:
        offsets_df = offsets_df.filter(F.col("_offset") < limit)

    position_in_block = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    numbered_df = bucketed_df.join(lookup(offsets_df), [*keys, "_block"])
    numbered_df = numbered_df.withColumn(
        "position", F.col("_offset") + position_in_block
    ).drop("_block", "_offset")
    return (
        numbered_df if limit is None else numbered_df.filter(F.col("position") <= limit)
    )
