"""Test an eight-row trade panel and its report against hand-calculated values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, make_trade_df
from tradeloom.config import ALL, GDP, POPULATION, TradeSlice
from tradeloom.operators.gravity import collapse_gravity
from tradeloom.operators.indicators import build_labelled_column_names, pivot_indicators
from tradeloom.operators.panel import build_trade_panel
from tradeloom.operators.profile import Lookups
from tradeloom.operators.trade import filter_partners, select_slice
from tradeloom.pipelines.report import SHEETS, write_report
from tradeloom.plans.frames import literal_frame

LABEL = 'GDP, "now" (`$`.) ${unit}'


@pytest.fixture(scope="module")
def raw_gravity(spark):
    rows = [
        (1, "USA", "THA", "NA", "0", None, "1", "GBR", "x"),
        (2, "THA", "USA", "13000", "1", "x", "0", None, "y"),
        (3, "THA", "USA", "14000", "1", "0", "0", None, None),
        (4, "THA", "THA", "200", "0", "1", "0", None, "NA"),
        (5, None, "USA", "5", "1", "1", "0", None, None),
        (6, "MYS", "THA", None, "1", None, "0", None, None),
    ]
    columns = (
        "iso3_o",
        "iso3_d",
        "distw_harmonic",
        "contig",
        "comlang_off",
        "heg_o",
        "empire",
        "note",
    )
    return literal_frame(
        spark,
        rows,
        "line_no long, " + ", ".join(f"{column} string" for column in columns),
    )


@pytest.fixture(scope="module")
def indicators(spark):
    rows = [
        ("THA", "YR2015", 400.0),
        ("USA", "YR2015", 18000.0),
        ("THA", "YR2016", 410.0),
        ("USA", "YR2016", None),
    ]
    df = literal_frame(
        spark, rows, "economy string, time_code string, obs_value double"
    )
    return pivot_indicators(df.withColumn("series", F.lit(GDP)), {GDP: LABEL})


@pytest.fixture(scope="module")
def trade(spark):
    rows = [
        (1, "2015", "THA", "USA", "01", 10.0),
        (2, "2015", "THA", "USA", "01", 20.0),
        (3, "2015", "THA", "THA", "02", 30.0),
        (4, "2016", "THA", "MYS", "01", 40.0),
        (5, "2015", "USA", "THA", "02", math.nan),
        (6, "2016", "USA", None, "02", 60.0),
        (7, "bad", "USA", "THA", "01", 70.0),
        (8, "2015", "MYS", "USA", "03", 80.0),
    ]
    key_schema = "row_id long, ref_period string, reporter_iso string, partner_iso string, cmd_code string"
    return literal_frame(spark, rows, f"{key_schema}, primary_value double")


@pytest.fixture(scope="module")
def panel(trade, indicators, raw_gravity):
    return build_trade_panel(
        trade, indicators, collapse_gravity(raw_gravity, ["distw_harmonic", "contig"])
    )


@pytest.fixture(scope="module")
def legend(spark):
    return literal_frame(spark, [(GDP, LABEL)], "series string, description string")


@pytest.fixture(scope="module", params=["finished_panel", "trade_and_lookups"])
def report(request, panel, trade, indicators, raw_gravity, legend, tmp_path_factory):
    lookups = Lookups(
        indicators, collapse_gravity(raw_gravity, ["distw_harmonic", "contig"])
    )
    input_df, lookups = (
        (panel, None) if request.param == "finished_panel" else (trade, lookups)
    )
    saved_tables = write_report(
        input_df, legend, str(tmp_path_factory.mktemp("report")), lookups=lookups
    )
    return {name: table.read() for name, table in saved_tables.items()}


def test_collapse_gravity_takes_first_numeric_value_per_variable(raw_gravity):
    expected = [
        ("MYS-THA", None, 1.0, None, 0.0, None),
        ("THA-THA", 200.0, 0.0, 1.0, 0.0, None),
        ("THA-USA", 13000.0, 0.0, 0.0, 1.0, None),
    ]
    assert (
        collect_sorted_rows(collapse_gravity(raw_gravity, ALL, by=["pair_key"]))
        == expected
    )
    swapped_df = raw_gravity.withColumns(
        {"iso3_o": F.col("iso3_d"), "iso3_d": F.col("iso3_o")}
    )
    assert (
        collect_sorted_rows(
            collapse_gravity(
                swapped_df.orderBy(F.desc("line_no")), ALL, by=["pair_key"]
            )
        )
        == expected
    )


def test_variables_not_in_catalog_remain_strings(raw_gravity):
    collapsed_df = collapse_gravity(raw_gravity, ["note", "nope", "empire"], numeric=())
    assert collect_sorted_rows(collapsed_df) == [
        ("MYS", "THA", None, None),
        ("THA", "THA", None, None),
        ("THA", "USA", "x", "GBR"),
    ]


def test_gravity_is_skipped_when_required_columns_are_missing(
    trade, indicators, raw_gravity
):
    assert collapse_gravity(raw_gravity, ["nope"]) is None
    assert collapse_gravity(raw_gravity.drop("iso3_d")) is None
    assert build_trade_panel(trade, indicators, None).columns[-1] == f"{LABEL}_partner"


def test_panel_preserves_all_trade_rows(panel):
    assert collect_sorted_rows(
        panel.drop("reporter_iso", "partner_iso", "cmd_code")
    ) == [
        (1, 2015, 10.0, 400.0, 18000.0, 13000.0, 0.0),
        (2, 2015, 20.0, 400.0, 18000.0, 13000.0, 0.0),
        (3, 2015, 30.0, 400.0, 400.0, 200.0, 0.0),
        (4, 2016, 40.0, 410.0, None, None, 1.0),
        (5, 2015, None, 18000.0, 400.0, 13000.0, 0.0),
        (6, 2016, 60.0, None, None, None, None),
        (7, None, 70.0, None, None, 13000.0, 0.0),
        (8, 2015, 80.0, None, 18000.0, None, None),
    ]


def test_column_name_collision_raises_error(trade, indicators, raw_gravity):
    with pytest.raises(ValueError, match="contig"):
        build_trade_panel(
            trade.withColumn("Contig", F.lit(1)),
            indicators,
            collapse_gravity(raw_gravity),
        )


def test_coverage_tables(report):
    assert tuple(report) == SHEETS
    assert report["Yearly_Reporters"].collect() == [(2015, 3), (2016, 2)]
    assert report["CountryYearMatrix"].columns == ["reporter_iso", "2015", "2016"]
    assert report["CountryYearMatrix"].collect() == [
        ("MYS", 1, 0),
        ("THA", 3, 1),
        ("USA", 1, 1),
    ]
    assert report["MissingData"].collect() == [
        (2015, 0, 0, 0, 1, 1, 0, 1, 1),
        (2016, 0, 1, 0, 0, 1, 2, 2, 1),
    ]
    assert report["Unique_Combos_Year"].collect() == [(2015, 4), (2016, 2)]
    products = [
        (2015, "01", 2),
        (2015, "02", 2),
        (2015, "03", 1),
        (2016, "01", 1),
        (2016, "02", 1),
    ]
    assert report["ProductSummary"].collect() == products


@pytest.mark.parametrize(
    ("sheet", "group", "expected"),
    [
        ("Stats_by_Reporter", "MYS", (1, 80, None, 80, 80, 80, 80, 80)),
        ("Stats_by_Reporter", "THA", (4, 25, 12.909944, 10, 17.5, 25, 32.5, 40)),
        ("Stats_by_Year", 2015, (4, 35, 31.091264, 10, 17.5, 25, 42.5, 80)),
        ("Stats_by_Product", "01", (4, 35, 26.457513, 10, 17.5, 30, 47.5, 70)),
        ("Stats_by_Product", "02", (2, 45, 21.213203, 30, 37.5, 45, 52.5, 60)),
    ],
)
def test_statistics_tables(report, sheet, group, expected):
    (row,) = [row.asDict() for row in report[sheet].collect() if row[0] == group]
    assert [
        value for name, value in row.items() if name.startswith("primary_value_")
    ] == pytest.approx(expected)


def test_report_skips_tables_with_missing_columns(panel, legend, tmp_path):
    saved_tables = write_report(panel.drop("year", "cmd_code"), legend, str(tmp_path))
    assert list(saved_tables) == ["WB_Variable_Map", "Stats_by_Reporter"]


def test_empty_panel_writes_no_report(panel, legend, tmp_path):
    assert write_report(panel.filter("row_id < 0"), legend, str(tmp_path)) == {}
    assert not list(tmp_path.iterdir())


def test_conflicting_labels_fall_back_to_series_code(spark):
    rows = [(GDP, "Old"), (GDP, "Output"), (POPULATION, "People"), (POPULATION, None)]
    rows += [("A", "Same"), ("B", "same"), ("C", "Year"), ("D", "A")]
    schema = "line_no long, series string, description string"
    catalog_df = literal_frame(
        spark, [(line_no, *row) for line_no, row in enumerate(rows)], schema
    )
    column_names = build_labelled_column_names(
        [GDP, POPULATION, "A", "B", "C", "D", "E"], catalog_df
    )
    assert list(column_names.values()) == [
        "Output",
        POPULATION,
        "A",
        "B",
        "C",
        "D",
        "E",
    ]


def test_partner_filter_uses_exact_match(trade):
    expected = {("USA",): 3, ("usa",): 0, ALL: 8, ("all", "USA"): 3, (): 0}
    assert {
        partners: filter_partners(trade, partners).count() for partners in expected
    } == expected
    assert filter_partners(trade.drop("partner_iso"), ["USA"]).count() == 8


def test_slice_accepts_multiple_codes_or_none(spark):
    overrides = [
        {"cmd_code": "01"},
        {"cmd_code": "TOTAL", "flow_code": "X"},
        {},
        {"cmd_code": "01", "mot_code": "9"},
    ]
    trade_df = make_trade_df(spark, *overrides)
    assert collect_sorted_rows(
        select_slice(trade_df, TradeSlice(["AG2", "TOTAL"], None)), "row_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        select_slice(trade_df.drop("mot_code"), TradeSlice()), "row_id"
    ) == [(1,), (4,)]
