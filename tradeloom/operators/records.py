"""Deduplicate, upsert and diff trade records across downloads."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tradeloom.functions.names import quoted
from tradeloom.functions.numbers import finite_or_null
from tradeloom.operators.trade import with_year
from tradeloom.plans.sizing import lookup
from tradeloom.plans.workspace import materialize
from tradeloom.sources.schemas import RECORD_KEY

# Identifies a slice of data that a download replaces in full.
SLICE_KEY = ["year", "reporter_iso"]

# Target size of a reporter bucket. The bucket count is capped at roughly one per country.
BYTES_PER_REPORTER_BUCKET = 32 << 30
MAX_REPORTER_BUCKETS = 256

# Maximum size of the record Bloom filter in 64-bit words, regardless of table size.
FILTER_WORDS = 1 << 20


def record_partition_expr(table_bytes: int = 0) -> str:
    """Return a SQL expression that partitions by calendar year and reporter bucket, given the expected table size.

    Downloads arrive by year and reporter, so a merge rewrites little more than the re-downloaded data.
    """
    num_buckets = min(
        1 + table_bytes // BYTES_PER_REPORTER_BUCKET, MAX_REPORTER_BUCKETS
    )
    year_sql = "coalesce(try_cast(nullif(regexp_extract(ref_period, '[0-9]{4}', 0), '') AS INT), 0)"
    return f"{year_sql} + 10000 * pmod(hash(reporter_iso), {num_buckets})"


def with_source(rows: DataFrame, source: str) -> DataFrame:
    """Prepend a ``source`` column, since ``row_id`` is unique only within a download."""
    return rows.select(F.lit(source).alias("source"), "*")


def newest_records(
    rows: DataFrame,
    order: Sequence[Column | str] = ("fetched_at", "row_id"),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest full row per record key by ``order``. ``aggregates`` columns are computed over all versions.

    Uses an aggregation instead of a window so that duplicates of a hot key are combined before the shuffle.
    """
    value_cols = [
        quoted(name) for name in rows.columns if name not in (*RECORD_KEY, *aggregates)
    ]
    latest_df = _group_by_record_key(rows).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_newest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest_df.select(*RECORD_KEY, "_newest.*", *aggregates).select(
        *map(quoted, rows.columns)
    )


def reduce_repeats(
    rows: DataFrame, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate ``rows`` with ``reduce``, which must return one row per record key and leave unique rows unchanged.

    Most records are unique, so possible duplicates are found by counting key hashes and only their rows are
    shuffled. ``rows`` is scanned three times.
    """
    duplicate_hashes_df = rows.groupBy(_record_hash()).count().filter("count > 1")
    candidates_df, unique_df = _split_by_hash(rows, duplicate_hashes_df)
    return unique_df.unionByName(reduce(candidates_df))


def merge_download(saved: DataFrame, download: DataFrame) -> DataFrame:
    """Upsert ``download`` into ``saved``, preferring the latest fetch, then ``download``, then the highest ``row_id``."""
    combined_df = saved.withColumn("_is_new", F.lit(False)).unionByName(
        download.withColumn("_is_new", F.lit(True))
    )
    return reduce_repeats(
        combined_df, partial(newest_records, order=["fetched_at", "_is_new", "row_id"])
    ).drop("_is_new")


def diff_records(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the records ``added``, ``removed`` or ``revised`` in ``new_df``, limited to the slices it covers."""
    new_df = with_year(new_df).dropna(subset=SLICE_KEY)
    old_df = with_year(old_df).join(
        lookup(new_df.select(*SLICE_KEY).distinct()), SLICE_KEY, "left_semi"
    )
    combined_df = old_df.withColumn("side", F.lit("old")).unionByName(
        new_df.withColumn("side", F.lit("new"))
    )
    version = F.struct(
        "fetched_at", "row_id", finite_or_null("primary_value").alias("value")
    )
    versions_df = _group_by_record_key(combined_df, "year").agg(
        *(
            F.max(F.when(F.col("side") == side, version)).alias(side)
            for side in ("old", "new")
        )
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.value").eqNullSafe(F.col("new.value")), "revised")
    )
    changes_df = versions_df.select(
        change_type.alias("change"),
        F.coalesce("new.row_id", "old.row_id").alias("row_id"),
        *SLICE_KEY,
        "partner_iso",
        "flow_code",
        "cmd_code",
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
    )
    return changes_df.filter("change IS NOT NULL")


def _group_by_record_key(rows: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by the record key, prefixed with its hash.

    Spark uses sort-based aggregation for structs, and the hash resolves most comparisons without the eleven keys.
    """
    return rows.select("*", _record_hash()).groupBy("_hash", *RECORD_KEY, *extra_keys)


def _record_hash() -> Column:
    return F.xxhash64(*RECORD_KEY).alias("_hash")


def _split_by_hash(
    rows: DataFrame, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, using a Bloom filter built from ``hashes_df``.

    Rows with the same record key always stay together. A saturated filter only adds false positives to the matches.
    """
    word_idx = F.expr(f"pmod(shiftright(_hash, 18), {FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = F.broadcast(
        materialize(
            hashes_df.groupBy(word_idx.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
    )
    might_contain = (word_idx == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    hashed_df = rows.select("*", _record_hash())
    return tuple(
        hashed_df.join(bloom_filter_df, might_contain, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )
