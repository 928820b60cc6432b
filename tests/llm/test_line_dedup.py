"""Test line deduplication and its MinHash LSH steps against brute-force pairwise comparison."""

import random
import struct
import zlib
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tradeloom.llm import minhash
from tradeloom.llm.line_dedup import WHITESPACE_CHARS, dedup_lines
from tradeloom.llm.minhash import MinHashConfig, cluster_similar_lines, with_lsh_buckets
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.workspace import scratch_tables


def find_similar_pairs(lines: dict) -> list[tuple]:
    shingles = {
        key: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for key, line in lines.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 9 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]


def test_keeps_one_line_per_connected_component(spark):
    base = generate_text(1, 160)
    long_line = generate_text(2, 30_000)
    # Adjacent lines in this chain are similar, but the first and last are not.
    chain = [base[start : start + 700] for start in range(0, 250, 25)]
    rows = [
        (7, "\n".join([chain[0], "", "Menu", generate_text(3), "Menu"])),
        (3, "\n".join([generate_text(4), f"  {chain[-1]}\r", " \t", "ab", ""])),
        *[(5, "\n".join(chain[1:-1]))] * 2,
        (None, "\n".join(["ab", "abc", generate_text(5), "\U0001f30d" * 9])),
        (8, f"{long_line}\n{'🌍' * 20}"),
        (9, f"{long_line} and a little more\n{generate_text(3)[:200]}"),
        *[(10, f"{generate_text(6)}\n Menu")] * 2,
        (10, generate_text(7)),
        (11, None),
        (12, ""),
        (13, "\x01\n\t\x01\n\f\n" + "la " * 40 + "\n" + "la " * 9),
    ]
    lines_by_doc = {
        (99 if doc_id is None else doc_id, text): text.split("\n")
        for doc_id, text in rows
        if text is not None
    }
    lines = {
        (*key, n): line.strip(WHITESPACE_CHARS)
        for key, doc_lines in lines_by_doc.items()
        for n, line in enumerate(doc_lines)
    }
    lines = {line_key: line for line_key, line in lines.items() if line}
    duplicate_keys = {
        line_key
        for line_key, root in reference_connected_components(
            lines, find_similar_pairs(lines)
        ).items()
        if line_key != root
    }

    actual = dedup_lines(
        with_conflicting_columns(
            make_documents_df(spark, rows), "kept", "n_removed"
        ).repartition(3)
    ).collect()
    assert len(actual) == len(rows)
    assert_conflicting_columns_unchanged(actual, "kept")
    expected = set()
    for key, doc_lines in lines_by_doc.items():
        deduped_lines = [
            line for n, line in enumerate(doc_lines) if (*key, n) not in duplicate_keys
        ]
        expected.add(
            (key[0], "\n".join(deduped_lines), len(doc_lines) - len(deduped_lines))
        )
    assert {(row.doc_id or 99, row.text, row.n_removed) for row in actual} == {
        *expected,
        (11, None, 0),
    }
    assert {
        row.doc_id: (row.n_lines, row.n_removed)
        for row in actual
        if row.doc_id in (3, 5, 7, 11, 12)
    } == {
        3: (3, 0),
        5: (8, 8),
        7: (4, 2),
        11: (0, 0),
        12: (0, 0),
    }


def test_clustering_within_bucket_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "PROBE_GROWTH", 12)
    monkeypatch.setattr(minhash, "SLICE_LINES", 16)
    rng = random.Random(1)
    lines = {0: generate_text(0)}
    for line_id in range(1, 130):
        words = (
            lines[rng.randrange(1, line_id)] if line_id > 3 else generate_text(line_id)
        ).split()
        for _ in range(rng.randint(1, 5)):
            words[rng.randrange(len(words))] = generate_text(rng.getrandbits(30), 1)
        lines[line_id] = " ".join(words)
    # These two lines share 4 of 5 shingles, which is exactly the Jaccard threshold.
    lines |= {130: "abcdefghijk", 131: "abcdefghijkl"}
    expected = reference_connected_components(lines, find_similar_pairs(lines))
    assert 10 < len(set(expected.values())) < 100 and expected[131] == 130

    lines_df = literal_frame(spark, lines.items(), "line_id long, line string")
    members_df = lines_df.selectExpr(
        "line_id", "1L AS bucket", "0L AS pivot", f"{len(lines)}L AS size"
    )
    with scratch_tables(spark) as store:
        forest = cluster_similar_lines(members_df, lines_df, MinHashConfig(), store)
        assert (
            dict(
                collect_sorted_rows(
                    forest.find(lines_df, "line_id", "root"), "line_id", "root"
                )
            )
            == expected
        )


def test_clusters_lines_that_do_not_match_first_pivot(spark):
    lines = {
        0: generate_text(0),
        1: generate_text(1),
        2: generate_text(2),
        3: generate_text(3),
        4: generate_text(1) + " and",
        5: generate_text(3) + " or",
    }
    buckets = [(0, 2, 4), (1, 2, 4), (0, 5), (3, 5)]
    rows = [
        (line_id, bucket_id, min(ids), len(ids))
        for bucket_id, ids in enumerate(buckets)
        for line_id in ids
    ]
    members_df = literal_frame(
        spark, rows, "line_id long, bucket long, pivot long, size long"
    )
    lines_df = literal_frame(spark, lines.items(), "line_id long, line string")
    with scratch_tables(spark) as store:
        roots_df = cluster_similar_lines(
            members_df, lines_df, MinHashConfig(), store
        ).find(lines_df, "line_id", "root")
        assert dict(collect_sorted_rows(roots_df, "line_id", "root")) == {
            0: 0,
            1: 1,
            2: 2,
            3: 3,
            4: 1,
            5: 3,
        }


def test_lsh_banding_has_high_recall_at_threshold_without_false_positives(spark):
    rows = []
    for pair_id in range(2000):
        num_shingles = [5, 20, 60, 400][pair_id % 4]
        line = generate_text(pair_id, 100)[: num_shingles + 7]
        rows += [(pair_id, 0, line), (pair_id, 1, line[: num_shingles * 4 // 5 + 7])]
    hashed_df = with_lsh_buckets(
        literal_frame(spark, rows, "pair int, side int, line string"), MinHashConfig()
    )
    by_bucket = hashed_df.select("pair", F.explode("buckets").alias("bucket")).groupBy(
        "bucket"
    )
    collisions = [
        pair_ids
        for (pair_ids,) in by_bucket.agg(F.collect_list("pair"))
        .drop("bucket")
        .collect()
        if len(pair_ids) > 1
    ]
    assert all(len(set(pair_ids)) == 1 for pair_ids in collisions)
    for length_index in range(4):
        assert (
            len(
                {
                    pair_ids[0]
                    for pair_ids in collisions
                    if pair_ids[0] % 4 == length_index
                }
            )
            >= 0.96 * 500
        )


def reference_lsh_buckets(line: str, config: MinHashConfig) -> list[int]:
    def to_int64(value: int) -> int:
        return (value + 2**63) % 2**64 - 2**63

    shingles = {
        line[i : i + 8].encode("utf-32-be") for i in range(max(len(line) - 7, 1))
    }
    hashes = [
        xxhash.xxh64_intdigest(struct.pack("<q", zlib.crc32(shingle)), 42)
        for shingle in shingles
    ]
    buckets = []
    for band in range(config.bands):
        bucket = xxhash.xxh64_intdigest(struct.pack("<i", band), 42)
        for row in range(config.rows):
            shift, mask = minhash._permutation_params(band, row, config)
            bucket = xxhash.xxh64_intdigest(
                struct.pack("<q", min(to_int64(h << shift) ^ mask for h in hashes)),
                bucket,
            )
        buckets.append(to_int64(bucket))
    return buckets


def test_signatures_cover_every_shingle_without_overflow_checked_addition(
    spark, capsys
):
    lines = {
        length: ("é🌍" + generate_text(length, 100))[:length]
        for length in range(1, 140)
    }
    hashed_df = with_lsh_buckets(
        literal_frame(spark, lines.items(), "length int, line string"), MinHashConfig()
    )
    assert dict(hashed_df.collect()) == {
        length: reference_lsh_buckets(line, MinHashConfig())
        for length, line in lines.items()
    }
    hashed_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "crc32" in plan and " + " not in plan


@pytest.mark.parametrize(
    "settings",
    [{"threshold": 0}, {"threshold": 1.1}, {"bands": 0}, {"shingle_chars": 0}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MinHashConfig(**settings)
