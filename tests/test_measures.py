"""Test trade measures and reconciliation on small inputs whose results can be verified by hand."""

import math

import pytest

from tests.support import make_imports_df, collect_sorted_rows, make_trade_df
from tradeloom.operators.coverage import find_reporting_gaps
from tradeloom.operators.dynamics import product_margins, find_trade_spells
from tradeloom.operators.flows import select_import_lines, select_product_lines
from tradeloom.operators.prices import decompose_price_and_volume, find_price_outliers
from tradeloom.operators.reconciliation import reconciled_flows
from tradeloom.operators.structure import largest_suppliers, supplier_concentration
from tradeloom.operators.trade import select_annual_rows

MAX_YEAR = 2**31 - 1


def test_supplier_ties_are_broken_by_ascending_code(spark):
    value_by_exporter = {"DDD": 2.0, "BBB": 1.0, "CCC": 2.0}
    imports_df = make_imports_df(
        spark,
        [
            (2015, exporter, "AAA", "010101", value)
            for exporter, value in value_by_exporter.items()
        ],
    )
    assert collect_sorted_rows(
        largest_suppliers(imports_df, top=2), "position", "exporter", "share"
    ) == [
        (1, "CCC", 0.4),
        (2, "DDD", 0.4),
    ]
    assert collect_sorted_rows(
        supplier_concentration(imports_df), "hhi", "top_exporter"
    ) == [(pytest.approx(0.36), "CCC")]


def test_unreported_year_censors_spells_and_does_not_count_as_product_exit(spark):
    years_by_product = {
        "010101": [2012, 2013, 2015, MAX_YEAR],
        "020202": [2012],
        "030303": [2013],
    }
    imports_df = make_imports_df(
        spark,
        [
            (year, "BBB", "AAA", code, 1.0)
            for code in years_by_product
            for year in years_by_product[code]
        ],
    )
    assert collect_sorted_rows(
        find_trade_spells(imports_df),
        "cmd_code",
        "first_year",
        "spell_years",
        "is_censored",
    ) == [
        ("010101", 2012, 2, True),
        ("010101", 2015, 1, True),
        ("010101", MAX_YEAR, 1, True),
        ("020202", 2012, 1, False),
        ("030303", 2013, 1, True),
    ]
    assert collect_sorted_rows(product_margins(imports_df)) == [
        (2013, "AAA", "BBB", 1, 1, 1, 1.0, 1.0, 1.0, 1.0)
    ]


def test_reporting_gaps_include_start_and_end_of_period(spark):
    trade_df = make_trade_df(
        spark,
        *(
            {"ref_period": period}
            for period in ("2011", "2013", "2014.0", "2020", "junk")
        ),
    )
    assert collect_sorted_rows(
        find_reporting_gaps(select_annual_rows(trade_df)).drop("reporter_iso")
    ) == [
        ("M", 2012, 2012, 1),
        ("M", 2015, 2019, 5),
        ("M", 2021, 2023, 3),
        ("X", 2012, 2023, 12),
    ]


def test_price_exactly_at_threshold_is_not_an_outlier(spark):
    lines = [
        {"primary_value": value, "net_wgt": 1.0}
        for value in (0.5, 1.0, 8.0, 12.0, 100.0, 101.0)
    ]
    lines += [
        {"primary_value": 1e9, "net_wgt": weight} for weight in (0.0, math.nan, None)
    ]
    outliers_df = find_price_outliers(select_import_lines(make_trade_df(spark, *lines)))
    assert collect_sorted_rows(outliers_df, "unit_value", "median_unit_value") == [
        (0.5, 10.0),
        (101.0, 10.0),
    ]


def test_weight_in_wrong_unit_does_not_affect_price_index(spark):
    columns = ("ref_period", "cmd_code", "primary_value", "net_wgt")
    lines = [("2015", "010101", 10.0, 10.0), ("2016", "010101", 60.0, 30.0)]
    lines += [("2015", "020202", 20.0, 1000.0), ("2016", "020202", 20.0, 1.0)]
    imports_df = select_import_lines(
        make_trade_df(spark, *(dict(zip(columns, line)) for line in lines))
    )
    (row,) = decompose_price_and_volume(imports_df).collect()
    assert row == pytest.approx((2016, "AAA", 1, 0.75, 6.0, 2.0, 3.0))


def test_reconciliation_downweights_unreliable_reporters(spark):
    def generate_mirror_reports(exporter, importer, product, import_value):
        base_row = {"cmd_code": f"{product:06}"}
        yield base_row | {
            "reporter_iso": importer,
            "partner_iso": exporter,
            "primary_value": import_value,
        }
        yield base_row | {
            "reporter_iso": exporter,
            "partner_iso": importer,
            "primary_value": 100.0,
            "flow_code": "X",
        }

    # Every flow is worth 100 before a 10% markup. ZZZ reports double or half the marked-up value.
    lines = [
        line
        for importer in ("BBB", "CCC", "DDD", "ZZZ")
        for product in range(40)
        for line in generate_mirror_reports(
            "AAA",
            importer,
            product,
            110 * (2.0 ** (-1) ** product if importer == "ZZZ" else 1),
        )
    ]
    lines.append({"reporter_iso": "EEE", "primary_value": 110.0})
    flows = reconciled_flows(
        select_product_lines(make_trade_df(spark, *lines))
    ).collect()
    assert all(flow.markup == pytest.approx(1.1) for flow in flows)
    assert all(
        flow.reconciled_value == pytest.approx(100)
        for flow in flows
        if flow.importer != "ZZZ"
    )
    unreliable_flows = [flow for flow in flows if flow.importer == "ZZZ"]
    assert all(
        flow.importer_weight < 0.25 and 80 < flow.reconciled_value < 120
        for flow in unreliable_flows
    )
