"""Test SimHash fingerprints, Hamming ball hashing and union-find against reference implementations."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    load_sample_texts,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, write_rows
from tradeloom.llm import hamming, union_find
from tradeloom.llm.jobs import group_near_duplicates
from tradeloom.llm.simhash import drop_near_duplicates, add_fingerprints
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.workspace import scratch_tables


def plain_fingerprint(text: str | None) -> int:
    normalised = "".join(
        " " if c in "\t\n\v\f\r" else c.lower() if "A" <= c <= "Z" else c
        for c in text or ""
    )
    words = [word for word in normalised.split(" ") if word]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << (63 - bit)
        for bit, votes in enumerate(zip(*hashes))
        if 2 * votes.count("1") > len(votes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_sample_clusters_match_brute_force(spark, sample_dir, tmp_path):
    texts = load_sample_texts(sample_dir)
    texts |= {
        -1 - doc_id: f"{text} and more"
        for doc_id, text in texts.items()
        if doc_id < 200
    }
    write_rows(
        tmp_path / "documents.parquet", texts.items(), "doc_id long, text string"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(group_near_duplicates(spark, str(tmp_path))) == sorted(
        expected
    )


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \v\n",
        "One",
        "one\u00a0TWO  É",
        "a b c d",
        "a\x1cb c\x85d e f",
        "so " * 99,
        generate_text(1, 50_000),
    ]
    actual = collect_sorted_rows(
        add_fingerprints(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "fingerprint",
    )
    assert [value % 2**64 for _, value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("radius", range(6))
def test_hamming_edges_give_same_components_as_brute_force(spark, monkeypatch, radius):
    monkeypatch.setattr(hamming, "VARIANTS_PER_CELL", 60_000)
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        flip_masks = [
            sum(1 << bit for bit in rng.sample(range(64), num_bits))
            for num_bits in (0, radius, radius + 1, radius // 2)
        ]
        fingerprints |= {
            (centre ^ mask) - ((centre ^ mask) >> 63 << 64) for mask in flip_masks
        }
    with scratch_tables(spark) as store:
        edges = collect_sorted_rows(
            hamming.find_hamming_edges(
                literal_frame(spark, zip(fingerprints), "fingerprint long"),
                radius,
                store,
            )
        )
    reference_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= radius
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


@pytest.mark.parametrize("small_rows", [10**6, 100], ids=["broadcast", "shuffled"])
def test_union_find_merges_long_chains_and_large_star_graphs(
    spark, monkeypatch, small_rows
):
    monkeypatch.setattr(union_find, "SMALL_ROWS", small_rows)
    shuffled_nodes = random.Random(2).sample(range(100, 130), 30)
    initial_edges = [
        *pairwise(range(-20, 20)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    extra_edges = [(19, 650), (19, 650), (801, 802)]
    with scratch_tables(spark) as store:
        forest = union_find.Forest()
        for edges in (initial_edges, extra_edges):
            forest = forest.union(literal_frame(spark, edges, "a long, b long"), store)
        actual = dict(
            collect_sorted_rows(forest.find(spark.range(-20, 1000), "id", "root"))
        )
    assert actual == reference_connected_components(
        range(-20, 1000), initial_edges + extra_edges
    )


def test_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 5000)
    rows = [
        (4, long_text),
        (2, f"{long_text} more"),
        (None, long_text),
        (None, generate_text(2)),
        (8, None),
        (9, " "),
    ]
    rows += [
        (5, generate_text(3)),
        (5, generate_text(3)),
        (5, generate_text(4)),
        (6, generate_text(3).replace(" ", "\n")),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "leader"
        )
    ).collect()
    assert len(actual) == 5
    assert {row[:2] for row in actual} == {
        rows[1],
        rows[3],
        (8, None),
        (5, generate_text(3)),
        (5, generate_text(4)),
    }
    assert_conflicting_columns_unchanged(actual, "fingerprint", "leader")
