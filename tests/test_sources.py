"""Tests for reading tables, ordered CSV, JSON responses and CSV chunks. The corrupt inputs are synthetic."""

import csv
import io

import pyarrow.parquet as pq
import pytest

from tests.support import START_TIME, collect_sorted_rows, write_rows
from tradeloom.jobs.collection import collapse_gravity_file, load_country_codes
from tradeloom.jobs.ingestion import union_trade_chunks
from tradeloom.plans.frames import literal_frame, union_by_name
from tradeloom.plans.workspace import scratch_tables
from tradeloom.sources.chunks import (
    parse_chunk_lines,
    extract_chunk_records,
    ragged_lines,
)
from tradeloom.sources.csv_files import read_ordered_csv
from tradeloom.sources.download_records import download_records, with_extra_fields
from tradeloom.sources.downloads import read_chunk_files, read_response_files
from tradeloom.sources.response_fields import count_fields
from tradeloom.sources.responses import (
    Field,
    flatten_records,
    build_flat_schema,
    parse_responses,
    get_rejected_responses,
)
from tradeloom.sources.schemas import TABLE_SCHEMAS
from tradeloom.sources.tables import (
    Unavailable,
    read_as_stored,
    read_optional,
    read_table,
    stream_table,
)


def make_responses_df(spark, bodies):
    rows = [
        (response_id, 2015, "001", START_TIME, body)
        for response_id, body in enumerate(bodies)
    ]
    return literal_frame(spark, rows, TABLE_SCHEMAS["trade_responses"])


@pytest.mark.parametrize(
    "fields",
    [(), (Field("period", "ref_period"),)],
    ids=["verdict_only", "with_fields"],
)
def test_invalid_bodies_get_expected_rejection_reason(spark, fields):
    expected = {
        None: ("no_body", None),
        " \t\r\n": ("no_body", None),
        '{"dataset": [{"period": 1}': ("malformed", None),
        '[{"period": 1}] trailing': ("malformed", None),
        '[{"period": 1}], "more": 1': ("malformed", None),
        "[{'period': 1}]": ("malformed", None),
        '[{"period": NaN}]': ("malformed", None),
        '{"error": "cut off"': ("malformed", None),
        "<html></html>": ("malformed", None),
        " []": ("empty", None),
        '{"dataset": [], "error": ""}': ("empty", ""),
        '{"error": "quota"}': ("unrecognised", "quota"),
        '{"error": "429"}': ("unrecognised", "429"),
        '{"error": 429}': ("unrecognised", None),
        '{"error": {"dataset": [{"period": 1}]}}': ("unrecognised", None),
        '{"dataset": {"period": 1}}': ("unrecognised", None),
        '{"dataset": "[{}]"}': ("unrecognised", None),
        '{"dataset": ""}': ("unrecognised", None),
        '{"Dataset": [{}]}': ("unrecognised", None),
        '[{"error": "x"}, 5]': ("unrecognised", None),
        '[{"period": 1}, null]': ("unrecognised", None),
        '[[{"period": 1}]]': ("unrecognised", None),
        "null": ("unrecognised", None),
        '"text"': ("unrecognised", None),
    }
    parsed_df = parse_responses(make_responses_df(spark, expected), fields)
    assert {
        row.body: (row.reason, row.error_text)
        for row in get_rejected_responses(parsed_df).collect()
    } == expected
    assert flatten_records(parsed_df, fields).isEmpty()


def test_type_mismatch_does_not_affect_other_fields(spark):
    body = """
        {"count": 3, "dataset": [
          {"quantity": {"unit": {"code": 8}, "amount": " 2.5 "}, "period": 2015, "primaryValue": 1e3,
           "isReported": true},
          {"isReported": "true", "quantity": [1], "primaryValue": "n/a", "period": {"y": [2015, "a"]}},
          {}]}
    """
    records_df = flatten_records(parse_responses(make_responses_df(spark, [body])))
    columns = (
        "record_no",
        "ref_period",
        "primary_value",
        "quantity_amount",
        "quantity_unit_code",
        "is_reported",
    )
    assert collect_sorted_rows(records_df, *columns) == [
        (1, "2015", 1000.0, 2.5, "8", True),
        (2, '{"y":[2015,"a"]}', None, None, None, None),
        (3, None, None, None, None, None),
    ]
    assert records_df.schema.simpleString() == build_flat_schema().simpleString()


def test_undeclared_fields_are_counted_and_can_be_kept(spark):
    bodies = [
        '[{"period": 2015, "cif": {"value": 2}, "tags": [1]}, {"period": "2015", "cif": 7, "quantity": null}]',
        '{"dataset": [{"cif": {"value": 2.5}, "tags": "a"}]}',
        '{"error": "quota"}',
    ]
    responses_df = make_responses_df(spark, bodies)
    assert collect_sorted_rows(count_fields(responses_df)) == [
        ("cif", "number", 1, False),
        ("cif.value", "number", 2, False),
        ("period", "number", 1, True),
        ("period", "text", 1, True),
        ("quantity", "null", 1, True),
        ("tags", "list", 1, False),
        ("tags", "text", 1, False),
    ]
    with scratch_tables(spark) as materialize:
        records_df = download_records(
            responses_df,
            literal_frame(spark, [], TABLE_SCHEMAS["trade_chunks"]),
            materialize,
        )
        actual = collect_sorted_rows(
            with_extra_fields(records_df), "tags", "`cif.value`", "cif"
        )
    assert actual == [("[1]", "2", None), ("a", "2.5", None), (None, None, "7")]


def test_count_fields_traverses_deeply_nested_objects(spark):
    body = '[{"a": {"b": {"c": {"d": {"e": {"f": 1, "g": {}}, "h": "{\\"x\\": 1}"}}}}}]'
    assert collect_sorted_rows(
        count_fields(make_responses_df(spark, [body])), "path", "kind"
    ) == [
        ("a.b.c.d.e.f", "number"),
        ("a.b.c.d.e.g", "object"),
        ("a.b.c.d.h", "text"),
    ]


def test_each_chunk_is_parsed_with_its_own_header(spark):
    csv_texts = [
        '\ufeffcmdCode,period,cmdDesc,year\r\n01, 2015.0 ,"a, ""b""\nc",1999\r\n\r\n02,2016\r\n03,,"",2000',
        "\nisReported,year,qty,PERIOD\nTRUE,2017,n/a,1\nyes,x,1e2,1\nfalse,1,1,1,1\n",
        "period\n",
        None,
    ]
    lines_df = parse_chunk_lines(
        literal_frame(
            spark,
            [(chunk_id, "f", text) for chunk_id, text in enumerate(csv_texts)],
            TABLE_SCHEMAS["trade_chunks"],
        )
    )
    columns = (
        "chunk_id",
        "record_no",
        "year",
        "cmd_code",
        "cmd_desc",
        "qty",
        "is_reported",
    )
    assert collect_sorted_rows(extract_chunk_records(lines_df), *columns) == [
        (0, 1, 2015, "01", 'a, "b"\nc', None, None),
        (0, 3, None, "03", None, None, None),
        (1, 1, 2017, None, None, None, True),
        (1, 2, None, None, None, 100.0, None),
    ]
    assert collect_sorted_rows(
        ragged_lines(lines_df), "chunk_id", "record_no", "line"
    ) == [(0, 2, "02,2016"), (1, 3, "false,1,1,1,1")]


def test_sample_chunks_match_stdlib_csv_reader(spark, sample_dir, tmp_path):
    expected_records, expected_malformed = [], []
    for chunk in (
        pq.read_table(f"{sample_dir}/trade_chunks.parquet")
        .sort_by("chunk_id")
        .to_pylist()
    ):
        text = (chunk["csv_text"] or "").removeprefix("\ufeff")
        lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
        for record_no, line in enumerate(lines[1:], 1):
            record = dict(zip(lines[0], line))
            string_values = (
                record.get(name) or None
                for name in ("reporterISO", "partnerISO", "cmdCode", "cmdDesc")
            )
            value = record.get("primaryValue", "")
            if len(line) == len(lines[0]):
                expected_records.append(
                    (
                        chunk["chunk_id"],
                        record_no,
                        *string_values,
                        float(value) if value[:1].isdigit() else None,
                    )
                )
            else:
                expected_malformed.append((chunk["chunk_id"], record_no))
    result_df = union_trade_chunks(spark, sample_dir, str(tmp_path))
    columns = (
        "chunk_id",
        "record_no",
        "reporter_iso",
        "partner_iso",
        "cmd_code",
        "cmd_desc",
        "primary_value",
    )
    assert collect_sorted_rows(result_df, *columns) == expected_records
    assert (
        expected_malformed
        and collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/ragged_lines"), "chunk_id", "record_no"
        )
        == expected_malformed
    )


def test_union_by_name_fills_missing_columns_with_nulls(spark):
    first_df = literal_frame(spark, [(1, "01")] * 2, "a int, b string")
    dfs = [first_df, literal_frame(spark, [(3, "02")], "c int, b string")]
    assert collect_sorted_rows(union_by_name(dfs)) == [
        (1, "01", None),
        (1, "01", None),
        (None, "02", 3),
    ]


def test_line_numbers_follow_file_order_across_files_and_splits(spark, tmp_path):
    input_dir = tmp_path / "pair data é"
    input_dir.mkdir()
    for name, positions in {
        "a": range(40),
        "b": range(40, 3000),
        "c": range(3000, 3700),
    }.items():
        (input_dir / f"{name}.csv").write_text(
            "place\n" + "".join(f"{position}\n" for position in positions)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines_df = read_ordered_csv(session, str(input_dir), split=True)
    assert lines_df.rdd.getNumPartitions() > 10
    assert [int(position) for _, position in collect_sorted_rows(lines_df)] == list(
        range(3700)
    )


def test_gravity_file_is_collapsed_in_file_order(spark, tmp_path):
    path = tmp_path / "pairs.csv"
    path.write_text(
        'iso3_o,iso3_d,dist,empire,note\nB,A,NA,GBR,"two\nlines"\nA,B," 7\n",,x\nA,B,8,,x\nNA,B,1,,x\n'
    )
    assert collect_sorted_rows(collapse_gravity_file(spark, str(path))) == [
        ("A-B", 7.0, None)
    ]
    assert collapse_gravity_file(spark, str(tmp_path / "absent.csv")).isEmpty()


def test_read_optional_distinguishes_absent_from_unreadable(spark, tmp_path):
    (tmp_path / "gravity_raw.parquet").write_text("not a Parquet file")
    (tmp_path / "country_mapping.csv").write_text("wrong,columns\n1,2\n")
    assert (
        read_optional(spark, str(tmp_path), "indicator_catalog") is Unavailable.ABSENT
    )
    assert read_optional(spark, str(tmp_path), "gravity_raw") is Unavailable.UNREADABLE
    assert (
        read_optional(spark, str(tmp_path), "country_mapping") is Unavailable.UNREADABLE
    )


def test_builtin_country_codes_override_csv_mapping(spark, tmp_path):
    assert load_country_codes(spark, str(tmp_path)).count() == 173
    (tmp_path / "country_mapping.csv").write_text(
        "iso3,country_code\n tha , 764\nUSA,840\nxaa,7\nXAA, 9 \nXBB,1234\n"
    )
    codes = dict(
        collect_sorted_rows(
            load_country_codes(spark, str(tmp_path)), "iso3", "country_code"
        )
    )
    assert len(codes) == 175
    assert [codes[iso] for iso in ("THA", "USA", "XAA", "XBB")] == [
        "764",
        "842",
        "009",
        "1234",
    ]


def test_trade_csv_accepts_api_column_names_and_extra_columns(spark, tmp_path):
    text = "cmdCode,primaryValue,remark,year,reporterISO,partnerISO\n01,1.5,007,2015,A,B\n02,1d,,2016,A,B\n"
    (tmp_path / "trade_flows.csv").write_text(text)
    trade_df = read_as_stored(spark, str(tmp_path), "trade_flows")
    assert trade_df.columns == [
        "cmd_code",
        "primary_value",
        "remark",
        "year",
        "reporter_iso",
        "partner_iso",
    ]
    assert collect_sorted_rows(trade_df, *trade_df.columns[:3]) == [
        ("01", 1.5, "007"),
        ("02", None, None),
    ]
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "trade_flows"), "ref_period"
    ) == [("2015",), ("2016",)]


@pytest.mark.parametrize("read", [read_table, read_as_stored, stream_table])
def test_missing_key_column_raises(spark, tmp_path, read):
    write_rows(
        tmp_path / "trade_flows.parquet",
        [(2015, "A")],
        "period int, reporterISO string",
    )
    with pytest.raises(ValueError, match="partner_iso"):
        read(spark, str(tmp_path), "trade_flows")


def test_reads_downloaded_files_as_responses_and_chunks(spark, tmp_path):
    partition_dir = tmp_path / "answers" / "request_year=2015" / "reporter_code=004"
    partition_dir.mkdir(parents=True)
    (partition_dir / "first.json").write_text('{"dataset":\n[{"cmdCode": "01"}]}')
    (partition_dir / "second.json").write_text('[{"cmdCode": "02"}]')
    records_df = flatten_records(
        parse_responses(read_response_files(spark, f"{tmp_path}/answers"))
    )
    assert collect_sorted_rows(
        records_df, "request_year", "request_reporter_code", "cmd_code"
    ) == [
        (2015, "004", "01"),
        (2015, "004", "02"),
    ]
    (tmp_path / "a.csv").write_text("period,cmdCode\n2015,01\n")
    (tmp_path / "b.csv").write_text("cmdCode,year\n02,2016\n")
    lines_df = parse_chunk_lines(read_chunk_files(spark, f"{tmp_path}/*.csv"))
    assert collect_sorted_rows(extract_chunk_records(lines_df), "year", "cmd_code") == [
        (2015, "01"),
        (2016, "02"),
    ]
