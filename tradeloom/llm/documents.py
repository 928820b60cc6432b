"""Helpers for joining results back to documents without modifying or colliding with the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.names import quoted
from tradeloom.plans.sizing import MEBIBYTE, estimate_size_bytes

# Result tables grow with the corpus, so they are broadcast only up to this estimated size.
BROADCAST_BYTES = 32 * MEBIBYTE

MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a join key that sorts by ``doc_id`` and distinguishes documents even if their ids are null or duplicated."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(rank.alias("rank"), F.xxhash64("doc_id", "text").alias("digest"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized DataFrame is small enough, and a sort-merge join otherwise."""
    return (
        F.broadcast(df)
        if estimate_size_bytes(df) <= BROADCAST_BYTES
        else df.hint("merge")
    )


def pack_rows(rows: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key``, avoiding name collisions with intermediate columns."""
    return rows.select(
        F.struct(*map(quoted, rows.columns)).alias("row"), key.alias("key")
    )


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. Each new column replaces the one with the same name, or is appended."""
    names = df.schema["row"].dataType.names
    row_columns = [
        (
            new_columns[name.lower()].alias(name.lower())
            if name.lower() in new_columns
            else F.col("row")[name].alias(name)
        )
        for name in names
    ]
    existing_names = {name.lower() for name in names}
    return df.select(
        *row_columns,
        *(
            column.alias(name)
            for name, column in new_columns.items()
            if name not in existing_names
        )
    )
