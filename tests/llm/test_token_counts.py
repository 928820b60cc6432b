"""Check incremental token totals against a full recount, including after replayed and interrupted commits."""

import json
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, write_rows
from tradeloom.llm.bpe import read_tokenizer_config
from tradeloom.llm.jobs import TOKENIZER_FILE
from tradeloom.llm.token_counts import (
    TokenRollup,
    build_delete_changes,
    count_document_tokens,
    build_insert_changes,
    build_update_changes,
    with_subtotals,
)
from tradeloom.plans.frames import literal_frame
from tradeloom.sources.filesystem import Location

TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long"
)


def counts(spark, *rows):
    return with_conflicting_columns(
        literal_frame(spark, rows, TOKEN_COUNTS_SCHEMA), "n_documents"
    )


def test_totals_match_recount_regardless_of_batch_order(spark, tmp_path):
    rng, active_rows, batches = random.Random(6), [], []
    for _ in range(3):
        rng.shuffle(active_rows)
        deleted, updated, active_rows = (
            active_rows[:20],
            [(*row[:3], rng.randrange(99), row[3]) for row in active_rows[20:40]],
            active_rows[40:],
        )
        column_choices = (
            ["web", "books", None],
            ["en", None],
            ["v1", "v2"],
            [None, 0, 7, 2**40],
        )
        inserted = [tuple(map(rng.choice, column_choices)) for _ in range(60)]
        active_rows += [*inserted, *(row[:4] for row in updated)]
        updates_df = build_update_changes(
            literal_frame(
                spark, updated, f"{TOKEN_COUNTS_SCHEMA}, previous_tokens long"
            )
        )
        batches.append(
            build_insert_changes(counts(spark, *inserted))
            .union(build_delete_changes(counts(spark, *deleted)))
            .union(updates_df)
        )

    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().isEmpty()
    assert [rollup.commit(batches[n], f"day/{n}") for n in (2, 0, 2, 1, 0)] == [
        True,
        True,
        False,
        True,
        False,
    ]
    group_sizes = Counter(row[:3] for row in active_rows)
    expected = {
        (*key, size, sum(row[3] or 0 for row in active_rows if row[:3] == key))
        for key, size in group_sizes.items()
    }
    assert (
        set(collect_sorted_rows(TokenRollup(spark, str(tmp_path)).totals())) == expected
    )


def test_interrupted_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    rollup = TokenRollup(spark, str(tmp_path))
    web = ("web", "en", "v1", 5)
    books = ("books", "en", "v1", 3)
    rollup.commit(build_insert_changes(counts(spark, web, books)), 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish", raise_interrupted)
        rollup.commit(build_delete_changes(counts(spark, web)), 2)
    assert rollup.totals().count() == 2
    assert rollup.commit(build_delete_changes(counts(spark, web)), 2) and rollup.commit(
        build_insert_changes(counts(spark)), 3
    )
    assert collect_sorted_rows(rollup.totals()) == [("books", "en", "v1", 1, 3)]


def test_streaming_query_commits_each_micro_batch(spark, tmp_path):
    for file_index in range(2):
        write_rows(
            tmp_path / "landing" / f"{file_index}.parquet",
            [("web", "en", "v1", 10 + file_index)],
            TOKEN_COUNTS_SCHEMA,
        )
    rollup = TokenRollup(spark, f"{tmp_path}/rollup")
    changes_df = build_insert_changes(
        spark.readStream.schema(TOKEN_COUNTS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/landing")
    )
    writer = changes_df.writeStream.foreachBatch(rollup.commit).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", 2, 21)]


def test_subtotal_rows_are_distinguished_from_null_keys(spark):
    totals_df = build_insert_changes(
        counts(
            spark,
            ("web", "en", "v1", 1),
            ("web", None, "v1", 2),
            ("web", "en", "v2", 4),
        )
    )
    assert collect_sorted_rows(
        with_subtotals(totals_df).filter("tokenizer_version = 'v1'"),
        "level",
        "source",
        "lang",
        "n_tokens",
    ) == [
        ("corpus", None, None, 3),
        ("lang", None, "en", 1),
        ("lang", None, None, 2),
        ("source", "web", None, 3),
        ("source_and_lang", "web", "en", 1),
        ("source_and_lang", "web", None, 2),
    ]


def test_document_token_counts_match_reference_tokenizer(spark):
    texts = [None, "", "Two words", generate_text(1, 20_000)]
    reference_tokenizer = Tokenizer.from_str(
        json.dumps(read_tokenizer_config(TOKENIZER_FILE))
    )
    schema = "doc_id long, source string, lang string, text string"
    actual_df = count_document_tokens(
        literal_frame(spark, [(None, None, "en", text) for text in texts], schema),
        TOKENIZER_FILE,
    )
    expected = [
        ("word_bpe_49k", len(reference_tokenizer.encode(text or ""))) for text in texts
    ]
    assert collect_sorted_rows(actual_df, "tokenizer_version", "n_tokens") == expected
