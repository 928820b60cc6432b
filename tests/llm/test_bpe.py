"""Test BPE encoding and decoding against the tokenizers library, and the encoder against rank-order merging."""

import hashlib
import json
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tradeloom.llm import bpe
from tradeloom.llm.backtracking import BacktrackingEncoder
from tradeloom.llm.jobs import TOKENIZER_FILE, encode_documents
from tradeloom.plans.frames import literal_frame

BYTE_TOKENIZER = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    "",
    "  two  spaces \t\n\n and a tail  ",
    "It's THEY'RE 'll x'd'd 12345 3.14 ½ Ⅷ",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301 ﬁ µª Ёж",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "no\u00a0break\u2003em\x1cseparator\x85next\u180e\u200b\ufeff\x00 x\vy\fz",
    "漢字かな交じり文。\U0001f468\u200d\U0001f469 word</w> ?!...",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, BYTE_TOKENIZER])
def codec(request):
    config = bpe.read_tokenizer_config(request.param)
    return (
        bpe.TextEncoder(config),
        bpe.TextDecoder(config),
        Tokenizer.from_str(json.dumps(config)),
    )


def assert_matches_reference_tokenizer(codec, texts):
    encoder, decoder, reference = codec
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decoder.decode(ids) == [
        reference.decode(tokens, skip_special_tokens=False)
        for tokens in ids.to_pylist()
    ]


def test_edge_cases_and_long_words_match_reference(codec):
    long_words = [
        "a" * 100_001,
        "ab" * 20_000,
        "!" * 5000,
        generate_text(1, 20_000).replace(" ", ""),
    ]
    assert_matches_reference_tokenizer(
        codec,
        [
            *EDGE_CASE_TEXTS,
            *long_words,
            " ".join(f"a{chr(code_point)}B." for code_point in range(0x3100)),
        ],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "\n", "'s", "The", "ing", ".", "<|endoftext|>"])
    ).map("".join)
)
def test_arbitrary_text_matches_reference(codec, text):
    assert_matches_reference_tokenizer(codec, [text])


def test_decoding_random_ids_matches_reference(codec):
    _, decoder, reference = codec
    id_lists = [
        random.Random(seed).choices(range(51_000), k=40) + [127, 220, 158]
        for seed in range(200)
    ]
    assert decoder.decode(pa.array(id_lists)) == [
        reference.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_backtracking_matches_rank_order_merging():
    for seed in range(300):
        rng, tokens, merges = random.Random(seed), list("abc"), []
        for _ in range(25):
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        encoder = BacktrackingEncoder("abc", merges)
        for _ in range(20):
            parts = list(word := "".join(rng.choices(tokens, k=4)))
            while candidates := [
                (merges.index(pair), i)
                for i, pair in enumerate(pairwise(parts))
                if pair in merges
            ]:
                i = min(candidates)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            assert [encoder.spellings[token] for token in encoder.encode(word)] == parts


def test_byte_level_encoding_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1], None, generate_text(2, 150_000)]
    encoded_df = bpe.encode(
        with_conflicting_columns(make_corpus_df(spark, texts), "Token_Ids"),
        BYTE_TOKENIZER,
    )
    actual = bpe.decode(encoded_df, BYTE_TOKENIZER).collect()
    assert [(row.text, row.decoded) for row in actual] == [
        (text, text or "") for text in texts
    ]
    assert_conflicting_columns_unchanged(actual)


def test_null_and_unknown_ids_are_skipped(spark):
    token_ids_df = literal_frame(
        spark,
        [(None,), ([],), ([64, None, -5, 2**31 - 1, 65],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded for row in bpe.decode(token_ids_df, BYTE_TOKENIZER).collect()
    ] == ["", "", "ab"]


def test_sample_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_str(
        json.dumps(bpe.read_tokenizer_config(TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert collect_sorted_rows(encode_documents(spark, sample_dir)) == expected


def test_rejects_unsupported_tokenizer_options():
    config = bpe.read_tokenizer_config(BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="dropout"):
        bpe.TextEncoder({**config, "model": {**config["model"], "dropout": 0.1}})
