"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998)."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeloom.functions.names import as_column, alias_by_position

Shards = int | Sequence[float] | Mapping[int, float]


def shard_for_key(key: Column | str, shards: Shards, seed: int = 0) -> Column:
    """Return the highest-scoring shard for a key. ``shards`` is a count, a list of weights, or weights by shard ID.

    The score is ``weight / -ln(u)``, where ``u`` is a uniform hash of the key and the shard, so shards receive keys
    in proportion to their weights. Scores are independent across shards: adding, removing or reweighting a shard only
    moves records into or out of that shard. Keys are hashed as strings, so widening their type does not change the
    assignment. All null keys map to the same shard, and ties go to the higher shard ID.
    """
    key_hash = F.xxhash64(F.lit(seed), as_column(key).cast("string"))

    def score_shard(shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard["number"]), 12) + 0.5
        ) / 2**52
        return F.struct(
            (shard["weight"] / -F.log(uniform)).alias("bid"),
            shard["number"].alias("number"),
        )

    shard_structs = [
        F.struct(F.lit(shard_id).alias("number"), F.lit(float(weight)).alias("weight"))
        for shard_id, weight in _parse_shard_weights(shards).items()
    ]
    return F.array_max(F.transform(F.array(*shard_structs), score_shard))["number"]


def _parse_shard_weights(shards: Shards) -> dict[int, float]:
    raw_weights = [1.0] * shards if isinstance(shards, int) else shards
    weights = dict(
        raw_weights if isinstance(raw_weights, Mapping) else enumerate(raw_weights)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Shards need finite weights of 0 or more, at least one of them positive"
        )
    return weights


def assign_shards(
    df: DataFrame, shards: Shards, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within that shard.

    Slots are ordered by row hash, giving each shard a deterministic pseudo-random order. Duplicate rows get distinct
    slots. To avoid processing a whole shard in one task, identical rows are aggregated into counts, numbered within
    hash blocks, and offset by the cumulative size of the preceding blocks. Rows must be orderable, so map columns
    are not supported.
    """
    num_blocks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    column_names = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    aliased_df = alias_by_position(
        df.withColumn("shard", shard_for_key(key, shards, seed)),
        [*column_names, "shard"],
    )
    *value_cols, shard_col = aliased_df.columns
    distinct_df = aliased_df.groupBy(F.col(shard_col).alias("shard"), *value_cols).agg(
        F.count("*").alias("copies")
    )
    distinct_df = distinct_df.withColumn(
        "order", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *value_cols), 32)
    )
    distinct_df = distinct_df.withColumn(
        "block", F.shiftright(F.col("order") * num_blocks, 32)
    )

    def sum_preceding(count_col: str, window: WindowSpec) -> Column:
        return F.sum(count_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(count_col)

    block_sizes_df = distinct_df.groupBy("shard", "block").agg(
        F.sum("copies").alias("size")
    )
    block_starts_df = block_sizes_df.withColumn(
        "start", sum_preceding("size", Window.partitionBy("shard").orderBy("block"))
    )
    offset_in_block = sum_preceding(
        "copies", Window.partitionBy("shard", "block").orderBy("order", *value_cols)
    )
    offsets_df = distinct_df.withColumn("offset", offset_in_block).join(
        block_starts_df, ["shard", "block"]
    )
    slot = F.col("start") + F.col("offset") + F.col("copy")
    return (
        _explode_copies(offsets_df)
        .select(*value_cols, "shard", slot)
        .toDF(*column_names, "shard", "slot")
    )


def _explode_copies(df: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``. Exploding in two stages keeps the arrays small."""
    last_index = F.col("copies") - 1
    chunks_df = df.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    return chunks_df.withColumn(
        "copy",
        F.explode(
            F.sequence("run", F.least(F.col("run") + chunk_size - 1, last_index))
        ),
    )


def find_moved_records(
    df: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return rows whose shard differs between two layouts, with ``from_shard`` and ``to_shard``. Needs no shuffle."""
    assigned_df = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_shards, seed),
            "to_shard": shard_for_key(key, new_shards, seed),
        }
    )
    return assigned_df.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(
    df: DataFrame, path: str, shards: Shards, key: str = "doc_id", seed: int = 0
) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are split across multiple tasks."""
    df.withColumn("shard", shard_for_key(key, shards, seed)).hint(
        "rebalance", "shard"
    ).write.parquet(path, partitionBy="shard")
