"""Tests for the on-disk output of study and load pipelines, including reruns and interruptions."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    START_TIME,
    assert_tables_equal,
    get_data_file_mtimes,
    hours_after_start,
    collect_sorted_rows,
    make_trade_df,
    make_trade_rows,
    write_rows,
)
from tradeloom import Study, TradeSlice
from tradeloom.cli import main
from tradeloom.config import GDP, POPULATION
from tradeloom.jobs.quality import validate_trade
from tradeloom.jobs.streams import stream_panel
from tradeloom.jobs.studies import run_trade_study
from tradeloom.operators.records import with_source
from tradeloom.operators.studies import CATALOG_FAILED, CODE_USED
from tradeloom.operators.trade import with_year
from tradeloom.pipelines.ingestion import YearlyRecordStore
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.refresh import overwrite_slices, upsert_download
from tradeloom.pipelines.report import SHEETS
from tradeloom.pipelines.study import build_legend, run_study
from tradeloom.plans.frames import literal_frame
from tradeloom.sinks import datasets, partitions
from tradeloom.sinks.datasets import save, save_by_year
from tradeloom.sources.filesystem import Location
from tradeloom.sources.schemas import TABLE_SCHEMAS, TRADE_SCHEMA

STUDY = Study(
    years=[2015, 2016, 2031],
    reporters=["aaa", "ZZZ"],
    partners=["BBB"],
    series=[GDP, POPULATION],
)


@pytest.fixture
def data_dir(tmp_path):
    input_dir = tmp_path / "data"
    row_overrides = [
        {},
        {"partner_iso": "W00"},
        {"ref_period": "2016.0", "reporter_code": "1"},
        {"reporter_code": "002"},
    ]
    write_rows(
        input_dir / "trade_flows.parquet",
        make_trade_rows(
            *({"cmd_code": "01", **overrides} for overrides in row_overrides)
        ),
        TRADE_SCHEMA,
    )
    indicator_csv = (
        f"economy,time_code,series,obs_value\nAAA,YR2015,{GDP},4\nBBB,YR2015,{GDP},9\n"
    )
    (input_dir / "indicator_values.csv").write_text(indicator_csv)
    (input_dir / "indicator_catalog.csv").write_text(
        f'series,description\n{GDP},"Output, in $"\n'
    )
    (input_dir / "builtin_countries.csv").write_text(
        "iso3,country_code\nAAA,001\nBBB,002\n"
    )
    (input_dir / "gravity_raw.csv").write_text("iso3_o,iso3_d,contig\nBBB,AAA,1\n")
    return input_dir


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def run(spark, data_dir, output, **overrides):
    return run_study(
        DataFolder(spark, str(data_dir)), Study(**vars(STUDY) | overrides), str(output)
    )


def list_subdirectories(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir() if path.is_dir()}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_study_writes_all_outputs_and_is_idempotent(
    spark, data_dir, output, caplog, file_format
):
    for _ in range(2):
        result = run(spark, data_dir, output, file_format=file_format)
        assert list_subdirectories(output) == {
            "indicators",
            "trade_AG2_by_year",
            "trade_AG2_merged",
            "panel",
            "report",
        }
        assert list_subdirectories(output / "trade_AG2_by_year") == {
            "year=2015",
            "year=2016",
        }
        assert list_subdirectories(output / "report") == {*SHEETS, "contents"}
        assert result.indicators.read().columns == [
            "country_iso",
            "year",
            "Output, in $",
            POPULATION,
        ]
        assert collect_sorted_rows(result.yearly_trade.read(), "row_id") == [
            (1,),
            (2,),
            (3,),
        ]
        panel_rows = collect_sorted_rows(
            result.panel.read(),
            "row_id",
            "year",
            "Output, in $_reporter",
            "Output, in $_partner",
            "contig",
        )
        assert panel_rows == [(1, 2015, 4.0, 9.0, 1.0), (3, 2016, None, None, 1.0)]
        assert result.report["WB_Variable_Map"].read().collect() == [
            (GDP, "Output, in $")
        ]
    assert "ZZZ" in caplog.text


@pytest.mark.parametrize(
    ("changes", "merged_rows"),
    [
        ({"merge_data": False}, 2),
        ({"partners": ["bbb"]}, 0),
        ({"reporters": ["ZZZ"]}, None),
        ({"years": []}, None),
    ],
)
def test_skips_panel_when_merge_is_disabled_or_trade_is_empty(
    spark, data_dir, output, changes, merged_rows
):
    result = run(spark, data_dir, output, **changes)
    assert not {"panel", "report"} & list_subdirectories(output)
    assert (result.merged_trade and result.merged_trade.read().count()) == merged_rows
    assert (output / "trade_AG2_merged").exists() == (merged_rows is not None)


def test_large_panel_is_partitioned_by_year_without_sorting(
    spark, data_dir, output, monkeypatch
):
    original_writer = datasets._writer
    open_file_limits = []

    def spy_writer(df, file_format):
        if {"row_id", "contig"} <= set(df.columns):
            open_file_limits.append(
                int(df.sparkSession.conf.get(partitions.OPEN_FILES_SETTING))
            )
        return original_writer(df, file_format)

    monkeypatch.setattr(datasets, "_writer", spy_writer)
    monkeypatch.setattr(partitions, "SORTED_WRITE_BYTES", 0)
    panel = run(spark, data_dir, output).panel
    assert open_file_limits == [partitions.MAX_OPEN_FILES]
    assert (panel.rows, panel.spark, list_subdirectories(output / "panel")) == (
        2,
        spark,
        {"year=2015", "year=2016"},
    )
    assert collect_sorted_rows(
        panel.read(), "row_id", "year", "Output, in $_partner"
    ) == [(1, 2015, 9.0), (3, 2016, None)]


def test_year_partitions_from_previous_run_are_preserved_but_not_merged(
    spark, data_dir, output
):
    run(spark, data_dir, output, merge_data=False)
    mtimes_before = get_data_file_mtimes(output / "trade_AG2_by_year" / "year=2016")
    result = run(spark, data_dir, output, merge_data=False, years=[2015], max_records=1)
    assert (
        get_data_file_mtimes(output / "trade_AG2_by_year" / "year=2016")
        == mtimes_before
    )
    assert collect_sorted_rows(result.yearly_trade.read(), "row_id") == [(1,), (3,)]
    assert collect_sorted_rows(result.merged_trade.read(), "row_id") == [(1,)]


def test_study_tolerates_unavailable_optional_tables(spark, data_dir, output):
    # Synthetic, deliberately corrupt files.
    for table_name in ("gravity_raw", "indicator_catalog", "country_mapping"):
        (data_dir / f"{table_name}.parquet").write_text("not a Parquet file")
    panel_df = run_trade_study(spark, str(data_dir), str(output), STUDY)
    assert panel_df.columns[-2:] == ["ny_gdp_mktp_cd_partner", "sp_pop_totl_partner"]
    assert spark.read.parquet(f"{output}/indicators").columns[2:] == [GDP, POPULATION]
    assert spark.read.parquet(f"{output}/report/WB_Variable_Map").first() == (
        GDP,
        CATALOG_FAILED,
    )
    assert build_legend(DataFolder(spark, str(output)), STUDY).collect() == [
        (GDP, CODE_USED),
        (POPULATION, CODE_USED),
    ]


def test_max_records_applies_to_unmerged_trade_without_row_ids(spark, data_dir, output):
    (data_dir / "trade_flows.parquet").unlink()
    lines = "".join(f"2015,1,AAA,BBB,{value}\n" for value in (5, 9, 1))
    (data_dir / "trade_flows.csv").write_text(
        f"period,reporterCode,reporterISO,partnerISO,primaryValue\n{lines}"
    )
    for limit, expected in ((None, [(1.0,), (5.0,), (9.0,)]), (2, [(5.0,), (9.0,)])):
        assert run_trade_study(
            spark,
            str(data_dir),
            str(output),
            Study(merge_data=False, max_records=limit),
        ).isEmpty()
        assert (
            collect_sorted_rows(
                spark.read.parquet(f"{output}/trade_AG2_merged"), "primary_value"
            )
            == expected
        )


def test_rerun_reports_extra_measures_and_clears_stale_sheets(spark, data_dir, output):
    def get_non_empty_sheets():
        return {
            name
            for name in SHEETS
            if spark.read.parquet(f"{output}/report/{name}").count()
        }

    run(spark, data_dir, output)
    (data_dir / "trade_flows.parquet").unlink()
    (data_dir / "trade_flows.csv").write_text(
        "period,reporterCode,reporterISO,partnerISO,cif\n2015,1,AAA,BBB,2.5\n"
    )
    report = run(spark, data_dir, output).report
    assert collect_sorted_rows(report["Stats_by_Year"].read(), "cif_mean") == [(2.5,)]
    assert (
        get_non_empty_sheets()
        == set(report)
        == set(SHEETS) - {"ProductSummary", "Unique_Combos_Year", "Stats_by_Product"}
    )
    run(spark, data_dir, output, years=[1999])
    assert not get_non_empty_sheets()


def test_cli_runs_studies_and_jobs(spark, data_dir, output, tmp_path, capsys):
    config_path = tmp_path / "study.json"
    dir_args = ["--data", str(data_dir), "--output", str(output)]
    config_path.write_text(
        json.dumps(
            {
                "years": [2015],
                "trade_slice": {"flow_code": ["M", "X"]},
                "merge_data": False,
            }
        )
    )
    main(["study", str(config_path), *dir_args])
    main(["job", "yearly_reporters", "--format", "csv", *dir_args])
    main(["list"])
    stdout = capsys.readouterr().out
    assert f" 3 rows in {output}/trade_AG2_merged" in stdout
    assert f" 2 rows in {output}/results/yearly_reporters" in stdout
    assert "gravity_ppml" in stdout


@pytest.mark.parametrize(
    "settings",
    [
        {"reporters": "all"},
        {"years": 2015},
        {"file_format": "xlsx"},
        {"max_records": 0},
    ],
)
def test_rejects_invalid_study_settings(settings):
    with pytest.raises(ValueError):
        Study.from_dict(settings)
    assert Study.from_dict({}).trade_slice == TradeSlice()


def test_csv_uses_standard_dialect_and_round_trips(spark, output):
    rows = [
        (text, 0.1 + 0.2, START_TIME.replace(microsecond=123456), text)
        for text in [*EDGE_CASE_TEXTS, "007", "é\x00\U0001f30d"]
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    df = literal_frame(
        session, rows, 'first string, `a, "b" ` double, at timestamp, last string'
    )
    assert_tables_equal(
        save(df.coalesce(1), str(output), "csv").read(), df.replace("", None)
    )
    (path,) = get_data_file_mtimes(output)
    with open(path, newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file)
    assert header == df.columns
    assert [line[-1] for line in lines] == [row[0] or "" for row in rows]


def test_large_csv_export_is_split_into_files_with_headers(spark, output):
    df = spark.range(0, 250_000, numPartitions=1).selectExpr(
        "id", "'two\\nlines' AS note", *(f"{index} AS c{index}" for index in range(38))
    )
    reloaded_df = save(df, str(output), "csv").read()
    assert collect_sorted_rows(
        reloaded_df.groupBy(F.input_file_name()).count(), "count"
    ) == [(50_000,), (100_000,), (100_000,)]
    assert all(
        Path(path).read_text().startswith("id,note,c0,")
        for path in get_data_file_mtimes(output)
    )
    assert_tables_equal(reloaded_df, df)


def test_every_row_is_either_accepted_or_quarantined(spark, odd_dir, output):
    violations_df = validate_trade(spark, odd_dir, str(output))
    accepted_df = spark.read.parquet(f"{output}/validated/status=accepted")
    quarantined_df = spark.read.parquet(f"{output}/validated/status=set_aside")
    assert_tables_equal(
        accepted_df.union(quarantined_df).drop("reasons"),
        DataFolder(spark, odd_dir).trade,
    )
    assert accepted_df.join(violations_df, "row_id").isEmpty()


def test_restart_skips_completed_years_and_reloads_partial_year(
    spark, output, monkeypatch
):
    bodies = {2014: "[]", 2015: "[{}, {}]", 2016: "[{}]", 2017: "[{}]"}
    response_rows = [
        (year, year, "001", START_TIME, body) for year, body in bodies.items()
    ] * 2
    responses_df = literal_frame(spark, response_rows, TABLE_SCHEMAS["trade_responses"])
    store = YearlyRecordStore(responses_df, str(output))
    assert store.load(max_years=2) == [2016, 2017]
    mtimes_before = get_data_file_mtimes(output / "request_year=2015")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish", stop)
        store.load(max_years=1)
    # Simulate a file truncated by the interruption.
    (output / "request_year=2016" / "part-cut-off.parquet").write_text("PAR1")
    assert collect_sorted_rows(store.read(), "request_year") == [(2015,), (2015,)]

    assert YearlyRecordStore(responses_df, str(output)).load() == []
    assert collect_sorted_rows(store.read(), "request_year") == [
        (2015,),
        (2015,),
        (2016,),
        (2017,),
    ]
    assert get_data_file_mtimes(output / "request_year=2015") == mtimes_before


def stop(*_):
    raise InterruptedError


def test_upsert_is_atomic_and_idempotent(spark, output, monkeypatch):
    existing_rows = [
        {"ref_period": "2014"},
        {"fetched_at": hours_after_start(5)},
        {"partner_iso": None},
    ]
    existing_df = with_source(make_trade_df(spark, *existing_rows), "old")
    updates_df = with_source(
        make_trade_df(spark, {"partner_iso": None}, {}, {"ref_period": None}), "new"
    )
    table = upsert_download(str(output), existing_df)
    snapshot_df = table.read()

    with pytest.raises(PySparkException):
        upsert_download(
            str(output),
            updates_df.withColumn(
                "qty", F.expr("if(row_id = 3, raise_error('lost'), qty)")
            ),
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish", stop)
        upsert_download(str(output), updates_df)
    assert_tables_equal(table.read(), existing_df)

    for _ in range(2):
        upsert_download(str(output), updates_df)
        assert collect_sorted_rows(table.read(), "source", "row_id") == [
            ("new", 1),
            ("new", 3),
            ("old", 1),
            ("old", 2),
        ]
    assert_tables_equal(snapshot_df, existing_df)
    current_files = table.read().inputFiles()
    assert {
        path.split("/")[-2]
        for path in set(current_files) & set(snapshot_df.inputFiles())
    } == {"part=2014"}
    assert table.superseded() and not any(
        directory in path for directory in table.superseded() for path in current_files
    )


def test_upsert_into_large_table_rewrites_only_affected_reporter_buckets(
    spark, output, monkeypatch
):
    monkeypatch.setattr("tradeloom.operators.records.BYTES_PER_REPORTER_BUCKET", 1)
    monkeypatch.setattr("tradeloom.sinks.snapshots.REBALANCE_BYTES", 0)
    rows = [
        {"reporter_iso": iso, "cmd_code": str(code)}
        for iso in ("AAA", "CCC", None)
        for code in range(20)
    ]
    files_before = set(
        upsert_download(str(output), make_trade_df(spark, *rows)).read().inputFiles()
    )
    upserted_df = upsert_download(
        str(output), make_trade_df(spark, {"cmd_code": "7"}, {"cmd_code": "new"})
    ).read()
    assert (
        len(files_before),
        len(files_before & set(upserted_df.inputFiles())),
        upserted_df.count(),
    ) == (3, 2, 61)


def test_overwrite_slices_rewrites_only_affected_year_partitions(spark, output):
    row_overrides = [
        {"ref_period": "2014"},
        {},
        {"cmd_code": "02"},
        {"reporter_iso": "CCC"},
        {"reporter_iso": None},
    ]
    existing_df = make_trade_df(spark, *row_overrides)
    updates_df = make_trade_df(
        spark,
        {"row_id": 11},
        {"row_id": 12, "ref_period": "2014", "reporter_iso": None},
    )
    save_by_year(with_year(existing_df), str(output))
    mtimes_before = get_data_file_mtimes(output / "year=2014")
    for _ in range(2):
        assert collect_sorted_rows(
            overwrite_slices(str(output), with_year(updates_df)).read(), "row_id"
        ) == [(1,), (4,), (5,), (11,)]
    assert get_data_file_mtimes(output / "year=2014") == mtimes_before
