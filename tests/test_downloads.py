"""Test studies and statistics built directly from downloads. All responses and files, valid or malformed, are synthetic."""

import csv
import io
import json
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.support import assert_tables_equal, collect_sorted_rows
from tradeloom.cli import main
from tradeloom.config import GDP
from tradeloom.jobs.collection import collect_indicators
from tradeloom.jobs.ingestion import (
    describe_download_measures,
    ingest_trade_responses,
    union_trade_chunks,
)
from tradeloom.jobs.studies import run_study_from_downloads
from tradeloom.operators.panel import prepare_panel_rows, build_trade_panel
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.plans.frames import union_by_name


def test_panel_includes_records_from_responses_and_chunks(spark, sample_dir):
    response_records_df = prepare_panel_rows(ingest_trade_responses(spark, sample_dir))
    records_df = union_by_name(
        [
            response_records_df.selectExpr(
                "*", "'trade_responses' AS source", "response_id AS source_id"
            ),
            union_trade_chunks(spark, sample_dir).selectExpr(
                "*", "'trade_chunks' AS source", "chunk_id AS source_id"
            ),
        ]
    )
    expected_df = build_trade_panel(
        records_df,
        collect_indicators(spark, sample_dir),
        DataFolder(spark, sample_dir).gravity(),
    )
    actual_df = run_study_from_downloads(spark, sample_dir)
    assert len(actual_df.columns) == 41
    assert_tables_equal(actual_df, expected_df.select(actual_df.columns))


def load_sample_records(data_dir: str) -> pd.DataFrame:
    records = []
    for body in (
        pd.read_parquet(f"{data_dir}/trade_responses.parquet")
        .drop_duplicates("response_id")
        .body.dropna()
    ):
        try:
            payload = json.loads(body)
        except ValueError:
            continue
        dataset = payload.get("dataset") if isinstance(payload, dict) else payload
        records += dataset if isinstance(dataset, list) else []
    for text in (
        pq.read_table(f"{data_dir}/trade_chunks.parquet")["csv_text"]
        .drop_null()
        .to_pylist()
    ):
        lines = [
            line
            for line in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            if line
        ]
        valid_lines = [line for line in lines[1:] if len(line) == len(lines[0])]
        records += [
            {name: value or None for name, value in zip(lines[0], line)}
            for line in valid_lines
        ]
    return pd.json_normalize(
        [
            {**record, "year": record.get("period", record.get("year"))}
            for record in records
        ]
    )


def test_computes_statistics_for_every_numeric_field(spark, sample_dir):
    records_pdf = load_sample_records(sample_dir).drop(columns="period")
    is_number = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*").fullmatch
    numeric_pdf = records_pdf.map(
        lambda value: float(value) if is_number(str(value)) else np.nan
    )
    numeric_pdf["year"] = numeric_pdf.year.where(numeric_pdf.year % 1 == 0)
    numeric_pdf = numeric_pdf.loc[
        :, 2 * numeric_pdf.count() > records_pdf.count()
    ].drop(columns="cmdCode")
    group_keys = {
        "reporter_iso": records_pdf.reporterISO,
        "year": numeric_pdf.year.astype("Int64"),
        "cmd_code": records_pdf.cmdCode,
    }
    expected = {
        (name, str(group_value), variable): group_pdf[variable].describe().to_numpy()
        for name, key in group_keys.items()
        for group_value, group_pdf in numeric_pdf.groupby(key)
        for variable in numeric_pdf
    }
    actual = {
        tuple(row[:3]): row[3:]
        for row in describe_download_measures(spark, sample_dir).collect()
    }
    assert actual.keys() == expected.keys() and "quantity.unit.code" in numeric_pdf
    actual_stats = np.array([actual[stats_key] for stats_key in expected], float)
    np.testing.assert_allclose(actual_stats, list(expected.values()), atol=1e-9)


def test_cli_builds_report_from_downloads_directory(spark, tmp_path):
    data_dir = tmp_path / "data"
    downloads_dir = tmp_path / "downloads" / "june"
    output_dir = tmp_path / "output"
    downloads_dir.mkdir(parents=True)
    data_dir.mkdir()
    (data_dir / "indicator_values.csv").write_text(
        f"economy,time_code,series,obs_value\nTHA,YR2015,{GDP},4\n"
    )
    record = {
        "period": 2015,
        "reporterISO": "THA",
        "partnerISO": "USA",
        "cmdCode": "01",
    }
    records = [
        {**record, "cost": {"freight": 3}, "Source": "x"},
        {**record, "cost": {"freight": "5"}},
        {"period": "?"},
    ]
    (downloads_dir / "answer.json").write_text(json.dumps({"dataset": records}))
    (downloads_dir / "failed.json").write_text('{"error": "quota"}')
    (downloads_dir / "table.csv").write_text(
        "year,reporterISO,partnerISO,cifvalue\n2015,THA,USA,8\n2015,THA\n"
    )
    (tmp_path / "study.json").write_text(json.dumps({"series": [GDP]}))

    path_args = [
        "--data",
        str(data_dir),
        "--downloads",
        str(downloads_dir.parent),
        "--output",
        str(output_dir),
    ]
    main(["study", f"{tmp_path}/study.json", *path_args])

    def read_output_rows(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(f"{output_dir}/{name}"), *columns)

    panel_rows = read_output_rows("panel", "year", f"`{GDP}_reporter`", "Source_2")
    assert panel_rows == [
        (2015, 4, "x"),
        (2015, 4, None),
        (2015, 4, None),
        (None, None, None),
    ]
    assert read_output_rows(
        "report/Stats_by_Year", "year", "`cost.freight_mean`", "cifvalue_max"
    ) == [(2015, 4, 8)]
    assert read_output_rows("rejected", "reason", "error_text") == [
        ("unrecognised", "quota")
    ]
    assert read_output_rows("ragged_lines", "line", "reason") == [
        ("2015,THA", "wrong_field_count")
    ]
