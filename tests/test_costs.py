"""Test table scan counts and per-task data volume, along with correctness on edge-case rows."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, collect_sorted_rows, make_trade_df
from tradeloom.operators import statistics
from tradeloom.operators.profile import Lookups, PanelProfile
from tradeloom.operators.statistics import (
    GROUP_KEY,
    CountedGroups,
    describe,
    weighted_value_columns,
)
from tradeloom.operators.trade import with_year
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.pipelines.refresh import overwrite_slices
from tradeloom.pipelines.report import write_report
from tradeloom.pipelines.stored_studies import run_stored_studies
from tradeloom.plans import sizing
from tradeloom.plans.frames import literal_frame
from tradeloom.sinks import datasets, partitions
from tradeloom.sources.schemas import TABLE_SCHEMAS


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that increments each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    @F.arrow_udf("boolean")
    def count_rows(batch: pa.Array) -> pa.Array:
        rows_read.add(len(batch))
        return pa.repeat(True, len(batch))

    return df.filter(count_rows.asNondeterministic()(df.columns[0])), rows_read


def test_stored_studies_scan_indicators_once(spark, tmp_path):
    rows = [
        ("AAA", "YR2015", "A", 1.0),
        ("AAA", "YR2015", "A", 2.0),
        ("AAA", "YR2016", "B", None),
    ]
    rows += [
        ("BBB", "YR2015", "A", 3.0),
        ("BBB", "YR2016", "B", 4.0),
        ("BBB", "YR2015", "C", 5.0),
    ]
    rows += [
        (None, "YR2015", "A", 6.0),
        ("AAA", None, "A", 7.0),
        ("AAA", "YR2015", None, 8.0),
    ]
    indicators_df, rows_read = with_read_counter(
        literal_frame(spark, rows, TABLE_SCHEMAS["indicator_values"])
    )
    configs = [
        (
            1,
            [2015, 2016],
            ["aaa"],
            ["AAA"],
            ["A", "A", None],
            [],
            "AG6",
            "M",
            True,
            False,
        ),
        (2, [2016, None], ["AAA"], ["BBB"], ["A", "B"], [], "AG6", "M", True, False),
        (3, [], [], [], [], [], "AG6", "M", True, True),
    ]
    tables = {
        "study_configs": literal_frame(spark, configs, TABLE_SCHEMAS["study_configs"]),
        "indicator_values": indicators_df,
    }
    data = DataFolder(
        spark, str(tmp_path), trade_flows=make_trade_df(spark, {}), **tables
    )
    (tmp_path / "builtin_countries.csv").write_text(
        "iso3,country_code\nAAA,001\nBBB,002\n"
    )
    outputs_by_study = run_stored_studies(data, f"{tmp_path}/output")
    assert collect_sorted_rows(outputs_by_study[1].indicators.read()) == [
        ("AAA", 2015, 2.0)
    ]
    assert collect_sorted_rows(outputs_by_study[2].indicators.read()) == [
        ("AAA", 2016, None, None),
        ("BBB", 2016, None, 4.0),
    ]
    assert [
        (outputs.indicators.rows, outputs.yearly_trade.rows)
        for outputs in outputs_by_study.values()
    ] == [(1, 1), (2, 0), (0, 0)]
    assert rows_read.value == len(rows)


def test_save_many_by_year_counts_rows_without_reading_output(
    spark, tmp_path, monkeypatch
):
    def save(*rows):
        df = literal_frame(spark, rows, "owner long, year int, note string")
        saved_datasets = datasets.save_many_by_year(
            df, str(tmp_path), "owner", [-1, 2, 3]
        )
        return [(dataset.rows, dataset.years) for dataset in saved_datasets.values()]

    monkeypatch.delattr(datasets, "read_dataset")
    rows = [(-1, 2016, "a"), (-1, 2016, "a"), (-1, 999, None), (2, 2015, "")]
    assert save(*rows) == [(3, (999, 2016)), (1, (2015,)), (0, ())]
    assert save((2, 2016, "b")) == [(0, ()), (1, (2016,)), (0, ())]
    assert save() == [(0, ())] * 3


def test_large_groups_use_coarse_counts_without_rescanning_fine_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(statistics, "SORT_LIMIT", 3)
    rows = [(2015, "01", 1.0, 2), (2015, "02", 1.0, 1), (2015, None, 5.0, 1)]
    counts_df = literal_frame(
        spark, rows, "year int, cmd_code string, x double, copies long"
    )
    yearly_counts_df = counts_df.groupBy("year", "x").agg(
        F.sum("copies").alias("copies")
    )
    instrumented_df, rows_read = with_read_counter(counts_df)
    columns = [*GROUP_KEY, *weighted_value_columns(["x"], 0, F.col("copies"))]
    groups = CountedGroups(counts_df, ["year", "cmd_code"], F.col("copies"))
    stats_df = groups.describe_tallies(
        instrumented_df, ["x"], lambda df: df.select(columns), yearly_counts_df
    )
    assert collect_sorted_rows(stats_df, "group_value", "count", "p75") == [
        ("01", 2, 1.0),
        ("02", 1, 1.0),
        ("2015", 4, 2.0),
    ]
    assert rows_read.value == len(rows)


def test_report_counts_duplicate_rows_and_null_keys(spark, tmp_path):
    null_keys = {"reporter_iso": None, "partner_iso": None, "cmd_code": None}
    overrides = [
        {"qty": 1.0},
        {"row_id": 1},
        {"cmd_code": "", "qty": float("nan")},
        {"cmd_code": None},
        null_keys,
        null_keys,
    ]
    trade_df = make_trade_df(
        spark, *overrides, {"ref_period": "2016", **null_keys}, {"ref_period": None}
    )
    lookups = Lookups(
        literal_frame(
            spark, [("AAA", 2015, 4.0)], "country_iso string, year int, gdp double"
        )
    )
    legend_df = literal_frame(spark, [], "series string, description string")
    report = {
        name: dataset.read()
        for name, dataset in write_report(
            trade_df, legend_df, str(tmp_path), lookups=lookups
        ).items()
    }
    assert collect_sorted_rows(report["Yearly_Reporters"]) == [(2015, 1), (2016, 0)]
    assert collect_sorted_rows(report["CountryYearMatrix"]) == [("AAA", 4)]
    assert collect_sorted_rows(report["ProductSummary"]) == [
        (2015, "", 1),
        (2015, "010101", 2),
    ]
    assert collect_sorted_rows(report["Unique_Combos_Year"]) == [(2015, 4), (2016, 1)]
    missing_counts = collect_sorted_rows(
        report["MissingData"],
        "year",
        "cmd_code",
        "qty",
        "primary_value",
        "gdp_reporter",
        "gdp_partner",
    )
    assert missing_counts == [(2015, 3, 5, 0, 2, 6), (2016, 1, 1, 0, 1, 1)]
    yearly_stats = collect_sorted_rows(
        report["Stats_by_Year"], "year", "primary_value_count", "gdp_reporter_count"
    )
    assert yearly_stats == [(2015, 6, 4), (2016, 1, 0)]


def test_missing_value_counts_keep_intermediate_tables_narrow(spark):
    column_counts = []

    def record_column_count(df):
        column_counts.append(len(df.columns))
        return df

    trade_df = make_trade_df(spark, {}, {}, {"cmd_code": None, "qty": 1.0})
    for panel_df in (
        trade_df.select("ref_period", "reporter_iso", "partner_iso", "cmd_code", "qty"),
        trade_df,
    ):
        profile = PanelProfile(panel_df, None, record_column_count, for_report=True)
        assert collect_sorted_rows(
            profile.missing_per_year(), "year", "cmd_code", "qty"
        ) == [(2015, 1, 2)]
        assert collect_sorted_rows(profile.counts, "cmd_code", "rows") == [
            ("010101", 2),
            (None, 1),
        ]
    assert max(column_counts) <= 6
    year_only_profile = PanelProfile(
        trade_df.select("ref_period"), None, record_column_count, for_report=True
    )
    assert collect_sorted_rows(year_only_profile.missing_per_year()) == [(2015,)]
    assert PanelProfile(
        trade_df.limit(0), None, record_column_count, for_report=True
    ).counts.isEmpty()


@pytest.mark.parametrize("row_count", [2000, 4000])
def test_collect_list_partition_count_scales_with_row_count(
    spark, monkeypatch, capsys, row_count
):
    df = spark.range(row_count).selectExpr(
        "id % 200 AS key", "nullif(id % 7, 0) * 0.1d AS x", "double('nan') AS y"
    )
    df = df.union(df.limit(3).withColumn("key", F.lit(None)))
    expected = describe(df, ["key"], ["x", "y"]).toArrow()
    for module in (sizing, statistics):
        monkeypatch.setattr(module, "TASK_ROWS", 100, raising=False)
    stats_df = describe(df, ["key"], ["x", "y"])
    stats_df.explain()
    upstream_plan = capsys.readouterr().out.partition("partial_collect_list")[2]
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(group_id#\d+L, (\d+)\)", upstream_plan
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) >= row_count // 100
    assert_tables_equal(stats_df, expected, tolerance=1e-12)


@pytest.mark.parametrize("year_count", [2, partitions.MAX_OPEN_FILES + 2])
def test_large_dataset_save_and_refresh_use_concurrent_partition_writers(
    spark, tmp_path, monkeypatch, year_count
):
    original_writer = datasets._writer
    open_file_limits = []

    def spy_writer(df, file_format):
        open_file_limits.append(
            int(df.sparkSession.conf.get(partitions.OPEN_FILES_SETTING))
        )
        return original_writer(df, file_format)

    monkeypatch.setattr(datasets, "_writer", spy_writer)
    monkeypatch.setattr(partitions, "SORTED_WRITE_BYTES", 0)
    years = tuple(range(2015, 2015 + year_count))
    retained_rows = [
        {"row_id": 1, "ref_period": str(year), "reporter_iso": iso}
        for iso in ("CCC", "", None)
        for year in years
    ]
    replacement_rows = [{"row_id": 2}, {"row_id": 2}]
    initial = datasets.save_by_year(
        with_year(make_trade_df(spark, *retained_rows, {})).coalesce(1), str(tmp_path)
    )
    refreshed = overwrite_slices(
        str(tmp_path),
        with_year(make_trade_df(spark, *replacement_rows, {"reporter_iso": None})),
    )
    assert (initial.rows, initial.years, refreshed.rows, refreshed.years) == (
        len(retained_rows) + 1,
        years,
        5,
        (2015,),
    )
    assert open_file_limits == [partitions.MAX_OPEN_FILES] * 2
    assert spark.conf.get(partitions.OPEN_FILES_SETTING) == "0"
    unchanged = overwrite_slices(
        str(tmp_path), with_year(make_trade_df(spark, {"ref_period": None}))
    )
    assert (unchanged.rows, unchanged.years) == (0, ())
    assert_tables_equal(
        unchanged.read(),
        with_year(make_trade_df(spark, *retained_rows, *replacement_rows)),
    )
