"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.batches import map_slices, to_utf8_bytes
from tradeloom.llm.documents import (
    broadcast_if_small,
    document_key,
    pack_rows,
    unpack_rows,
)
from tradeloom.llm.hamming import find_hamming_edges
from tradeloom.llm.union_find import Forest
from tradeloom.plans.sizing import has_rows
from tradeloom.plans.workspace import materialize, scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def add_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, whose bits are those set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words is a single shingle, and null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(
                    _compute_simhash(text, shingle_words)
                    for text in to_utf8_bytes(texts)
                ),
                np.int64,
            )
        ]

    return map_slices(docs, "text", compute_fingerprints, "fingerprint long", keep_cols)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all blank documents
    share a group. ``component_id`` is null only if every ``doc_id`` in the group is null.
    """
    groups_df = _groups(docs, shingle_words, max_distance)
    return groups_df.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep a single copy of the row with the smallest ID in each group from ``find_near_duplicate_groups``."""
    groups_df = _groups(docs, shingle_words, max_distance)
    is_leader = F.col("key") == F.col("leader.key")
    duplicate_keys_df = (
        groups_df.filter(is_leader)
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    leaders_df = pack_rows(docs, document_key()).join(
        broadcast_if_small(groups_df.filter(~is_leader).select("key")), "key", "anti"
    )
    if has_rows(duplicate_keys_df):
        duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(F.to_json("row"))
        )
        deduplicated_df = (
            leaders_df.join(duplicate_keys_df, "key", "semi")
            .withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
        leaders_df = leaders_df.join(duplicate_keys_df, "key", "anti").unionByName(
            deduplicated_df
        )
    return unpack_rows(leaders_df)


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and ``leader``. Searches distinct fingerprints only."""
    keyed_df = docs.select(document_key().alias("key"), "doc_id", "text")
    with scratch_tables(docs.sparkSession) as store:
        fingerprints_df = store(
            add_fingerprints(keyed_df, shingle_words, ["key", "doc_id"])
        )
        edges = find_hamming_edges(
            store(fingerprints_df.select("fingerprint").distinct()), max_distance, store
        )
        forest = Forest().union(edges, store)
        components_df = forest.find(fingerprints_df, "fingerprint", "root")
        leaders_df = components_df.groupBy("root").agg(
            F.min(F.struct("key", "doc_id")).alias("leader")
        )
        return materialize(components_df.join(store(leaders_df), "root"))
