"""Test duplicate hash detection against in-memory counts."""

import random
from collections import Counter

import pytest

from tradeloom.llm import repeats
from tradeloom.llm.repeats import find_duplicate_hashes


def collect_repeated_hashes(spark, hashes: list[int]) -> list[int]:
    df = spark.createDataFrame(
        [(hashes[i : i + 4],) for i in range(0, len(hashes), 4)], "some array<long>"
    )
    return sorted(
        row.hash for row in find_duplicate_hashes(df.coalesce(3), "some", 4).collect()
    )


@pytest.mark.parametrize("block", [3, 100, 200, 700, 250_000])
def test_finds_exactly_the_duplicate_hashes(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_HASHES", block)
    rng = random.Random(block)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(2400)]
    hashes += (
        hashes[:300]
        + hashes[:40]
        + [hashes[0]] * 1000
        + [-(2**63), -1, 0, 2**63 - 1] * 2
        + [1, 2, 3, -2]
    )
    rng.shuffle(hashes)
    assert collect_repeated_hashes(spark, hashes) == sorted(
        value for value, count in Counter(hashes).items() if count > 1
    )


@pytest.mark.parametrize(
    ("hashes", "expected"),
    [([], []), ([4, 3, 2, 1], []), ([7, 1, 7, 2], [7]), ([5] * 4, [5])],
)
def test_finds_duplicates_with_single_hash_chunks(spark, monkeypatch, hashes, expected):
    monkeypatch.setattr(repeats, "BLOCK_HASHES", 4)
    assert collect_repeated_hashes(spark, hashes) == expected
