"""Spark SQL expressions for locating identifiers in text and replacing spans.

A span is a struct of ``start`` and exclusive ``end`` offsets in code points, a ``kind``, that kind's ``rank``, the
matched ``value`` and its ``replacement``. Span arrays sort by start offset, then by rank.
"""

import re
from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeloom.llm.arrays import (
    BYTES_PER_CHAR,
    utf32_substring,
    encode_utf32,
    let,
    prefix_scan,
)

SPANS_SCHEMA = "array<struct<start: int, rank: int, end: int, kind: string, value: string, replacement: string>>"

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
KINDS = (*IDENTIFIER_KINDS, "name", "term")

LETTER = r"[\p{L}\p{M}]"


class IdentifierRule(NamedTuple):
    """A regex pattern, a cheap text prefilter with no false negatives, and a validator for each match."""

    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def has_valid_length_and_checksum(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), compute_luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(extract_digits(value), has_valid_length_and_checksum)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows. They do not change the matches.
IDENTIFIERS = {
    "email": IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: F.lit(True),
    ),
    "ip": IdentifierRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda text: text.rlike(r"\.[0-9]"),
        _is_ip_address,
    ),
    "card": IdentifierRule(
        r"[0-9](?:[ -]?[0-9])++", lambda text: F.lit(True), _is_card_number
    ),
    "phone": IdentifierRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
}


def find_entity_spans(text: Column, names: Sequence[str] = ()) -> Column:
    """Return sorted spans for all valid identifiers and case-insensitive matches of ``names`` in non-null text.

    Each kind uses its leftmost non-overlapping matches. Matches that fail validation are dropped without rescanning.
    """

    def find_valid_spans(kind: str, rule: IdentifierRule) -> Column:
        valid_spans = F.filter(
            find_pattern_spans(text, F.lit(rule.pattern), kind),
            lambda span: rule.is_valid(span["value"]),
        )
        return F.when(rule.may_occur(text), valid_spans).otherwise(empty_spans())

    span_arrays = [find_valid_spans(kind, rule) for kind, rule in IDENTIFIERS.items()]
    if names := sorted(filter(None, names), key=len, reverse=True):
        span_arrays.append(
            find_pattern_spans(
                text,
                whole_word_pattern(F.lit("(?iu)" + "|".join(map(re.escape, names)))),
                "name",
            )
        )
    return F.sort_array(F.concat(*span_arrays))


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def whole_word_pattern(pattern: Column) -> Column:
    """Wrap a pattern so that it matches only when not preceded or followed by a letter."""
    return F.concat(F.lit(f"(?<!{LETTER})(?:"), pattern, F.lit(f")(?!{LETTER})"))


def find_pattern_spans(
    text: Column,
    pattern: Column,
    kind: str,
    replace_fn: Callable[[Column], Column] | None = None,
) -> Column:
    """Return a span for each regex match. Its replacement is ``replace_fn(value)``, or a ``[KIND]`` label by default.

    Spark SQL does not return the offsets of all matches, so they are computed as a prefix sum of match and gap lengths.
    """

    def build_span(value: Column, end: Column) -> Column:
        replacement = replace_fn(value) if replace_fn else F.lit(f"[{kind.upper()}]")
        return F.struct(
            end - F.length(value),
            F.lit(KINDS.index(kind)),
            end,
            F.lit(kind),
            value,
            replacement,
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.array_size(matches))
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        spans = F.zip_with(
            matches, F.slice(end_offsets, 2, F.array_size(matches)), build_span
        ).cast(SPANS_SCHEMA)
        return F.when(F.array_size(matches) > 0, spans).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in the text, skipping any that are fully covered by earlier spans."""

    def apply_replacements(utf32_text: Column, covered_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.get(covered_ends, index)
            prefix = utf32_substring(
                utf32_text, prev_end, F.greatest(span["start"] - prev_end, F.lit(0))
            )
            return F.when(span["end"] > prev_end, F.concat(prefix, span["replacement"]))

        last_end = F.element_at(covered_ends, -1)
        suffix = utf32_substring(
            utf32_text,
            last_end,
            (F.length(utf32_text) / BYTES_PER_CHAR).cast("int") - last_end,
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    replaced_text = let(
        encode_utf32(text),
        lambda utf32_text: let(
            running_max_ends,
            lambda covered_ends: apply_replacements(utf32_text, covered_ends),
        ),
    )
    return F.when(F.array_size(spans) > 0, replaced_text).otherwise(text)
