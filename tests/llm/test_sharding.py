"""Test rendezvous hashing against a reference implementation, and check shard and slot invariants."""

import math
import zlib
from collections import Counter

import pytest
import xxhash

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tradeloom.llm.jobs import shard_documents
from tradeloom.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)


def reference_rendezvous_shard(key: int, num_shards: int) -> int:
    digest = xxhash.xxh64_intdigest(
        str(key).encode(), xxhash.xxh64_intdigest(bytes(4), 42)
    )
    seed = xxhash.xxh64_intdigest(digest.to_bytes(8, "little"), 42)
    return max(
        range(num_shards),
        key=lambda shard: xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed),
    )


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_sample_manifest_matches_reference(spark, sample_dir):
    actual = collect_sorted_rows(shard_documents(spark, sample_dir))
    texts = {
        doc_id: text.encode()
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    }
    assert [(*row[:5], row[6]) for row in actual] == [
        (
            doc_id,
            len(text) + 8,
            zlib.crc32(text),
            "key",
            reference_rendezvous_shard(doc_id, 24),
            reference_rendezvous_shard(doc_id, 25),
        )
        for doc_id, text in texts.items()
    ]
    assert_contiguous_slots([row[4:6] for row in actual])


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        collect_sorted_rows(
            spark.range(40_000)
            .groupBy(shard_for_key("id", {2: 1, 5: 0, 7: 3, 9: 4}).alias("shard"))
            .count()
        )
    )
    assert sizes == pytest.approx({2: 5000, 7: 15_000, 9: 20_000}, rel=0.04)


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (5, "to_shard", 4, 1 / 5),
        ([1, 0, 1, 1], "from_shard", 1, 1 / 4),
        ([1, 1, 3, 1], "to_shard", 2, 1 / 4),
    ],
)
def test_resharding_only_moves_records_to_or_from_changed_shard(
    spark, after, side, shard, share
):
    moved_df = find_moved_records(spark.range(20_000), 4, after, key="id")
    assert collect_sorted_rows(moved_df.groupBy(side).count()) == [
        (shard, pytest.approx(20_000 * share, rel=0.05))
    ]


def test_slot_assignment_is_deterministic_with_null_and_skewed_keys(spark):
    rows = [
        (None, None),
        (None, "a"),
        *[(1, "same")] * 70_000,
        *((2, str(n)) for n in range(99)),
        *enumerate("abcdef"),
    ]
    docs = make_documents_df(spark, rows)
    actual = collect_sorted_rows(assign_shards(docs, 3))
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert len({(row[0], row[2]) for row in actual}) == 7
    assert_contiguous_slots([row[2:] for row in actual])
    assert collect_sorted_rows(assign_shards(docs.repartition(5), 3)) == actual


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate("abcdefghijkl")), "shard"
    )
    assigned = assign_shards(docs, 3).collect()
    assert_conflicting_columns_unchanged(assigned)
    write_shards(docs, f"{tmp_path}/shards", 3)
    written = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard"
    )
    assert written == sorted((row.doc_id, row.shard) for row in assigned)


@pytest.mark.parametrize("shards", [0, [0, 0], [1, -1], [math.inf], [math.nan]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key("id", shards)
