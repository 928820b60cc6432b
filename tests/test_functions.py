"""Example-based and property-based tests for the scalar expressions."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeloom.functions.csv_text import csv_fields, split_csv_lines
from tradeloom.functions.json_text import is_json
from tradeloom.functions.names import deduplicate_column_names
from tradeloom.functions.numbers import decimal_number, whole_number
from tradeloom.functions.pairs import unordered_pair
from tradeloom.functions.text import is_country, is_digits, strip, zero_pad
from tradeloom.plans.frames import literal_frame

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_list_strategy(pieces, max_pieces):
    return st.lists(
        st.lists(st.sampled_from(pieces), max_size=max_pieces).map("".join), min_size=60
    )


def evaluate_expression(spark, expression, texts):
    df = literal_frame(spark, ([text] for text in texts), "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_decimal_number_parses_strictly(any_mode):
    valid_cases = {
        " 4100 ": 4100.0,
        "8.25e3": 8250.0,
        "-.5": -0.5,
        "+5.": 5.0,
        "\t1\r\n": 1.0,
    }
    invalid_inputs = [
        "1,250",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        ".",
        "",
        "1 2",
        "\x001",
        "\xa01",
        "٣",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate_expression(any_mode, decimal_number, expected) == expected


def test_whole_number_accepts_only_32_bit_integers(any_mode):
    valid_cases = {
        "2015": 2015,
        " 2015.0 ": 2015,
        "2.015e3": 2015,
        "007": 7,
        "201501": 201501,
        "-2147483648": -(2**31),
    }
    expected = valid_cases | dict.fromkeys(
        ["2015.5", "2015d", "FY2015", "2147483648", "1e999", "2015\x00", "", None]
    )
    assert evaluate_expression(any_mode, whole_number, expected) == expected


def test_zero_pad_does_not_truncate_long_codes(spark):
    expected = {"7": "007", "": "000", "129": "129", "1234": "1234", None: None}
    assert evaluate_expression(spark, zero_pad, expected) == expected


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t a b\xa0\n": "a b", "\u2003": ""}
    assert evaluate_expression(spark, strip, expected) == expected


def test_code_validators_reject_trailing_newline(spark):
    digit_cases = {
        "01": True,
        "010101": True,
        "0101": False,
        "01\n": False,
        "٠١": False,
    }
    assert (
        evaluate_expression(spark, lambda code: is_digits(code, 2, 6), digit_cases)
        == digit_cases
    )
    country_cases = {"ABC": True, "abc": False, "ABC\n": False, "W00": False}
    assert evaluate_expression(spark, is_country, country_cases) == country_cases


def test_null_code_does_not_produce_self_pair(spark):
    codes_df = literal_frame(
        spark, [("B", "A"), ("A", "B"), ("a", "B"), ("A", None)], "x string, y string"
    )
    pairs = (
        codes_df.withColumns(unordered_pair("x", "y"))
        .select("country_a", "country_b")
        .collect()
    )
    assert pairs == [("A", "B"), ("A", "B"), ("B", "a"), (None, "A")]


def test_column_names_are_deduplicated_case_insensitively():
    assert deduplicate_column_names(["gdp", "GDP", "Year", ""], ["year"]) == [
        "gdp",
        "GDP_2",
        "Year_2",
        "_2",
    ]


@hypothesis_settings
@given(
    text_list_strategy(
        ["a", " ", ",", '"', '""', "\n", "\r\n", "\\", "$1"], max_pieces=9
    )
)
def test_csv_parsing_matches_standard_library(spark, texts):
    def parse(text):
        try:
            return [
                row
                for row in csv.reader(io.StringIO(text, newline=""), strict=True)
                if row
            ]
        except csv.Error:
            return None

    expected = {text: rows for text in texts if (rows := parse(text)) is not None}
    actual = evaluate_expression(
        spark, lambda text: F.transform(split_csv_lines(text), csv_fields), expected
    )
    assert actual == expected


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    line = '"' + 'a"",\n' * 100_000 + '",b'
    assert evaluate_expression(
        spark, lambda text: csv_fields(split_csv_lines(text)[0]), [line]
    ) == {line: ['a",\n' * 100_000, "b"]}


@hypothesis_settings
@given(
    text_list_strategy(
        ["[", "]", "{", "}", ",", '"a":', '"a"', "1", " ", "null", "[]", "{}"],
        max_pieces=5,
    )
)
def test_json_validation_matches_standard_library(spark, texts):
    def is_valid(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    expected = {text: is_valid(text) for text in texts}
    assert evaluate_expression(spark, is_json, expected) == expected
