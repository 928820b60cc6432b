"""Find duplicates among mostly unique hashes without shuffling one row per hash."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of hashes to sort in a single array.
BLOCK_HASHES = 250_000

# Each block is split into this many chunks per hash range. Only chunks that cross a range boundary are replicated.
CHUNKS_PER_RANGE = 4


def find_duplicate_hashes(
    rows: DataFrame, hashes_col: str, hashes_per_row: int
) -> DataFrame:
    """Return each ``hash`` that occurs more than once in an array column of a materialized table.

    Each array must hold ``hashes_per_row`` uniformly distributed longs. Hashes are sorted per block of rows and split
    into chunks, which are shuffled to every hash range they overlap. Each range is then sorted so that duplicates are
    adjacent. A block emits only a few chunks for any frequent hash, which limits skew.
    """
    num_ranges = max(math.ceil(rows.count() * hashes_per_row / BLOCK_HASHES), 1)
    chunk_size = max(BLOCK_HASHES // (CHUNKS_PER_RANGE * num_ranges), 1)

    def get_range_id(hash_value: Column) -> Column:
        return F.shiftright(F.shiftright(hash_value, 32) * num_ranges, 32)

    block_id = F.floor(
        F.monotonically_increasing_id() / max(BLOCK_HASHES // hashes_per_row, 1)
    )
    # Spark only sorts unboxed longs when the element type is non-nullable, and materialized tables are always nullable.
    hashes = F.array(
        *(
            F.coalesce(F.col(hashes_col)[index], F.lit(0))
            for index in range(hashes_per_row)
        )
    )
    blocks_df = _collect_sorted_hashes(
        rows.select(block_id.alias("block"), hashes.alias("hashes")), "block"
    )
    chunk_starts = F.sequence(F.lit(1), F.array_size("hashes"), F.lit(chunk_size))
    chunk_starts_df = blocks_df.select(
        "hashes", F.explode_outer(chunk_starts).alias("start")
    )
    chunks_df = chunk_starts_df.select(
        F.slice("hashes", "start", chunk_size).alias("hashes"),
        F.get("hashes", F.col("start") - 3).alias("two_before"),
    )
    min_hash = F.element_at("hashes", 1)
    max_hash = F.element_at("hashes", -1)
    chunks_df = chunks_df.filter(~max_hash.eqNullSafe(F.col("two_before")))
    range_chunks_df = chunks_df.select(
        "hashes",
        F.explode(F.sequence(get_range_id(min_hash), get_range_id(max_hash))).alias(
            "range"
        ),
    )

    sorted_hashes_df = _collect_sorted_hashes(range_chunks_df, "range").select(
        "*", F.posexplode_outer("hashes").alias("place", "hash")
    )
    is_duplicate = F.col("hash") == F.get("hashes", F.col("place") - 1)
    return (
        sorted_hashes_df.filter(
            is_duplicate & (get_range_id(F.col("hash")) == F.col("range"))
        )
        .select("hash")
        .distinct()
    )


def _collect_sorted_hashes(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sort_array(F.flatten(F.collect_list("hashes"))).alias("hashes")
    )
