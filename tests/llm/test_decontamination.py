"""Test the q-gram filter against brute-force edit distance. The perturbed passages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tradeloom.llm import qgrams
from tradeloom.llm.decontamination import drop_contaminated, flag_contaminated
from tradeloom.llm.jobs import find_benchmark_leaks
from tradeloom.llm.qgrams import MatchRules, PassageIndex
from tradeloom.plans.frames import literal_frame


def reference_min_edit_distance(item: str, text: str, rules: MatchRules) -> int | None:
    """Return the minimum edit distance among passages that match within their edit budget, or None.

    Computes a full dynamic programming table for each start offset in the item.
    """
    item_codes, text_codes = (
        np.array([ord(character) for character in value], int) for value in (item, text)
    )
    positions = np.arange(len(text) + 1)
    distances = []
    min_length = max(
        min(len(item), rules.excerpt_chars, rules.passage_chars), rules.min_chars
    )
    dp = np.zeros((len(item), len(positions)), int)
    for length in range(1, min(len(item), rules.passage_chars) + 1):
        dp = dp[: len(item) - length + 1]
        substitution_costs = dp[:, :-1] + (text_codes != item_codes[length - 1 :, None])
        dp = np.minimum(dp + 1, np.hstack([dp[:, :1] + 1, substitution_costs]))
        dp = np.minimum.accumulate(dp - positions, axis=1) + positions
        if length >= min_length and dp.min() <= rules.edit_budget(length):
            distances.append(dp.min())
    return min(distances, default=None)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", text[position] + "y"])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "rules",
    [MatchRules(), MatchRules(q=3, error_rate=0.25, passage_chars=40, min_chars=12)],
)
@pytest.mark.parametrize("hits_per_step", [50, 1 << 21])
def test_filter_finds_all_matches_within_edit_budget(monkeypatch, rules, hits_per_step):
    monkeypatch.setattr(qgrams, "HITS_PER_STEP", hits_per_step)
    monkeypatch.setattr(
        qgrams, "CHARS_PER_STEP", min(10 * hits_per_step, qgrams.CHARS_PER_STEP)
    )
    rng = random.Random(3)

    def generate_letters(count: int) -> str:
        return "".join(rng.choices("abcé", k=count))

    items = [*map(generate_letters, (11, 20, 33, 60, 120, 200)), "ab" * 25]
    texts = [
        apply_random_edits(item, rng.randint(0, len(item) // 4), rng)
        for item in items * 10
    ]
    texts = [
        generate_letters(rng.choice([0, 40]))
        + text
        + generate_letters(rng.choice([0, 9]))
        for text in texts
    ]
    actual = (
        PassageIndex(pa.array(range(len(items))), pa.array(items), rules)
        .search(pa.array(texts))
        .to_pylist()
    )
    for text, matches in zip(texts, actual):
        distances = [reference_min_edit_distance(item, text, rules) for item in items]
        expected = {
            item_id: distance
            for item_id, distance in enumerate(distances)
            if distance is not None
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected
    assert 15 < sum(map(bool, actual)) < len(texts)


@pytest.mark.parametrize("length", [80, 100, 120, 140])
def test_finds_verbatim_excerpt_at_every_offset(length):
    item = generate_text(6, 60).replace(" ", "-")
    texts = [
        f"0123456789{item[start : start + length]}0123456789"
        for start in range(len(item) - length + 1)
    ]
    actual = (
        PassageIndex(pa.array([7]), pa.array([item]), MatchRules())
        .search(pa.array(texts))
        .to_pylist()
    )
    assert actual == [
        [{"item_id": 7, "edits": 0, "start": 10, "end": 10 + min(length, 120)}]
    ] * len(texts)


@pytest.mark.parametrize("length", [80, 100, 120])
def test_excerpt_edited_in_middle_matches_only_within_budget(length):
    item = generate_text(6, 60).replace(" ", "-")
    budget = length // 10
    index = PassageIndex(pa.array([7]), pa.array([item]), MatchRules())
    excerpts = [item[start : start + length] for start in range(len(item) - length + 1)]
    for num_edits, expected in [(budget, [budget]), (budget + 1, [])]:
        texts = [
            text[: length // 2] + "#" * num_edits + text[length // 2 + num_edits :]
            for text in excerpts
        ]
        actual = index.search(pa.array(texts)).to_pylist()
        assert [[match["edits"] for match in matches] for matches in actual] == [
            expected
        ] * len(texts)


def test_leak_offsets_refer_to_original_text(spark):
    short_item = generate_text(1, 15)
    long_item = generate_text(2, 200)
    unnormalised = short_item.upper().replace(" ", " \n\u00a0")
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, generate_text(3, 12)),
    ]
    benchmark_df = literal_frame(spark, items, "item_id long, text string")
    contaminated_rows = [
        (0, f"İ\U0001f30d   {unnormalised}!"),
        (1, generate_text(4, 100_000) + long_item[300:550]),
        (None, generate_text(3, 12)),
    ]
    clean_rows = [
        (2, None),
        (3, ""),
        (4, short_item[:50]),
        (5, short_item[50:]),
        (0, "too short"),
        (None, generate_text(5)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*contaminated_rows, contaminated_rows[0], *clean_rows]
        ),
        "leaks",
    ).coalesce(1)

    actual = flag_contaminated(docs, benchmark_df).collect()
    assert_conflicting_columns_unchanged(actual)
    assert [row.contaminated for row in actual] == [True] * 4 + [False] * 6
    assert actual[0].leaks == actual[3].leaks == [(1, 0, 5, 5 + len(unnormalised))]
    ((item_id, num_edits, start, end),) = actual[1].leaks
    assert (item_id, num_edits, end - start) == (2, 0, 120) and actual[1].text[
        start:end
    ] in long_item

    decontaminated_rows = drop_contaminated(
        docs, benchmark_df, block_chars=600
    ).collect()
    assert [row[:2] for row in decontaminated_rows] == clean_rows
    assert_conflicting_columns_unchanged(decontaminated_rows, "leaks")
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 10


def test_flags_exactly_the_contaminated_sample_documents(spark, sample_dir):
    items = [
        " ".join(item.casefold().split())
        for item in load_sample_texts(sample_dir, "benchmark").values()
    ]
    texts = {
        doc_id: " ".join(text.casefold().split())
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            find_benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        MatchRules(q=10, error_rate=0.1)
