"""Test PII sanitisation against reference regexes and counts. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_documents_df,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tradeloom.llm.jobs import find_personal_data
from tradeloom.llm.pii import PiiConfig, find_revealing_terms, sanitise
from tradeloom.llm.spans import find_entity_spans, replace_spans


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if RULES[kind][1](match[0])],
        key=lambda span: span[1],
    )


def test_entity_spans_are_leftmost_valid_matches(spark):
    fragments = [
        *"..--  @+()_a059é\n\U0001f30d",
        "255",
        "256",
        "000000000000007",
        "4111 1111 1111 1111",
        "10.0.0.1",
        "x@y.z",
        "+1 (555) 010-9999",
        "+000000000000",
        "99999999999",
    ]
    rng = random.Random(4)
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=12)) for _ in range(3000)),
    ]
    actual = (
        make_corpus_df(spark, texts).select(find_entity_spans(F.col("text"))).collect()
    )
    assert [
        [(span.kind, span.start, span.end) for span in spans] for (spans,) in actual
    ] == list(map(plain_spans, texts))


def test_redacts_overlapping_repeated_and_long_matches(spark):
    expected = {
        "\ufeff\U0001f30d a@b.example\ufeff": "\ufeff\U0001f30d [EMAIL]\ufeff",
        "or 10.0.0.1@b.example, Jo Doe": "or [EMAIL], [NAME]",
        "call +000000000000, jo doer": "call [PHONE], jo doer",
        "é 1.1.1.1," * 20_000: "é [IP]," * 20_000,
        "a@b" + ".c" * 50_000: "[EMAIL]",
        **{
            text: text
            for text in (
                "",
                "7" * 200_000 + ".1",
                "a" * 200_000 + " @",
                "+1" + " 1" * 50_000,
            )
        },
    }
    text = F.col("text")
    redacted_df = make_corpus_df(spark, expected).select(
        replace_spans(text, find_entity_spans(text, ["jo doe", "Jo (", ""]))
    )
    assert [redacted for (redacted,) in redacted_df.collect()] == list(
        expected.values()
    )


def make_address_corpus(spark):
    """Build a corpus in which two terms each co-occur with only one email address.

    One of the terms shares its three-letter prefix with a common word.
    """
    rows = [
        (1, "the mayor of Quillford is a@x.example"),
        (2, "mail A@x.example in QUILLFORD"),
        (3, "the zyxologist is b@x.example"),
        (None, "b@x.example is the zyxologist"),
        *[(5, "mail the hermit c@x.example")] * 3,
        (6, None),
        (7, ""),
        *((10 + n, "the mayor of the quiet town is in the mail") for n in range(20)),
    ]
    return make_documents_df(spark, rows)


@pytest.mark.usefixtures("either_join")
def test_revealing_terms_are_generalised_or_removed(spark):
    actual = sanitise(
        with_conflicting_columns(make_address_corpus(spark), "spans")
    ).collect()
    assert_conflicting_columns_unchanged(actual)
    texts = {row.doc_id: row.sanitised for row in actual}
    assert [texts[doc_id] for doc_id in (1, 2, 3, None, 5, 6, 7, 10)] == [
        "the mayor of qui* is [EMAIL]",
        "mail [EMAIL] in qui*",
        "the  is [EMAIL]",
        "[EMAIL] is the ",
        "mail the hermit [EMAIL]",
        "",
        "",
        "the mayor of the quiet town is in the mail",
    ]
    assert len(actual) == 29


def test_disclosure_is_mutual_information_over_information_content(spark):
    extra_rows = [
        (8, "Quillford " + "." * 60 + " a@x.example"),
        (9, "Quillford, Quillford"),
    ]
    docs = make_address_corpus(spark).union(make_documents_df(spark, extra_rows))
    information_content = math.log2(
        sum(bool(text) for (text,) in collect_sorted_rows(docs, "text")) / 3
    )
    assert collect_sorted_rows(
        find_revealing_terms(docs, PiiConfig(max_disclosure=0.8))
    ) == [
        (
            "quillford",
            pytest.approx(
                (information_content + math.log2(3 / 4)) / information_content
            ),
            "qui*",
        ),
        ("zyxologist", pytest.approx(1), ""),
    ]


def test_masks_revealing_term_far_from_its_identifier(spark):
    filler = "the mayor of the quiet town is in the mail " * 5
    pii_texts = [
        f"Quillford {verb} {filler}Quillford, a@x.example"
        for verb in ("says", "writes")
    ]
    sanitised_df = sanitise(make_corpus_df(spark, [*pii_texts, *[filler] * 50])).filter(
        "doc_id < 3"
    )
    assert collect_sorted_rows(sanitised_df, "doc_id", "sanitised") == [
        (0, f"qui* says {filler}qui*, [EMAIL]"),
        (1, f"qui* writes {filler}qui*, [EMAIL]"),
        (2, filler),
    ]


@pytest.mark.parametrize("limit", [0.6, PiiConfig().max_disclosure])
def test_frequency_pruning_keeps_all_revealing_terms(spark, limit):
    rng, rows = random.Random(5), []
    for _ in range(150):
        people = rng.sample(range(26), rng.randint(0, 2))
        personal_terms = [
            chr(97 + person) * size
            for person in people
            for size in (2, 4, 5)
            if rng.random() < 0.7
        ]
        addresses = {
            f"{person}@{host}.example"
            for person in people
            for host in "xy"[: 1 + person % 2]
        }
        rows.append(
            (
                addresses,
                [
                    "the",
                    chr(97 + rng.randrange(26)) * rng.randint(2, 9),
                    *personal_terms,
                ],
            )
        )
    rows += rows[:20]
    texts = [
        " ".join([*sorted(addresses), "." * 200, *words]) for addresses, words in rows
    ]

    expected = {}
    for address in set().union(*(addresses for addresses, _ in rows)):
        address_docs = [
            (text, words)
            for text, (addresses, words) in zip(texts, rows)
            if address in addresses
        ]
        for word in {word for _, words in address_docs for word in words}:
            cooccurrences = [text for text, words in address_docs if word in words]
            pmi = math.log2(
                len(rows)
                * len(cooccurrences)
                / len(address_docs)
                / sum(word in words for _, words in rows)
            )
            disclosure = pmi / math.log2(len(rows) / len(address_docs))
            if len(set(cooccurrences)) >= 2 and disclosure > expected.get(word, limit):
                expected[word] = disclosure
    terms_df = find_revealing_terms(
        make_corpus_df(spark, texts), PiiConfig(max_disclosure=limit)
    )
    assert expected and dict(
        collect_sorted_rows(terms_df, "term", "disclosure")
    ) == pytest.approx(expected)


def test_sample_pii_report_matches_reference(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    actual = find_personal_data(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = plain_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.partition(":")[0] in RULES
        ] == formatted_spans
