"""Tests that compare exact statistics (sort- and histogram-based), correlations and sketches with pandas."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, query_to_pandas, query_to_arrow
from tradeloom.jobs import reports_sql
from tradeloom.jobs.panels_sql import PANEL_SQL
from tradeloom.jobs.reports import (
    approx_quartiles,
    approx_unique_combos,
    summary_report,
)
from tradeloom.operators import statistics
from tradeloom.operators.correlations import pairwise_correlations
from tradeloom.operators.coverage import COMBINATION_KEY
from tradeloom.operators.statistics import (
    GROUP_KEY,
    QUARTILES,
    STATISTICS,
    CountedGroups,
    describe,
    weighted_value_columns,
)
from tradeloom.pipelines.inputs import DataFolder

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def values():
    """Return edge-case distributions with a skewed key that holds half of all rows."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "key": rng.choice(["hot"] * 6 + ["a", "b", "c", "", "A", None], NUM_ROWS),
            "year": np.r_[1999, rng.integers(2000, 2003, NUM_ROWS - 1)],
            "wide": rng.lognormal(0, 20, NUM_ROWS) * rng.choice([-1, 0, 1], NUM_ROWS),
            "narrow": 1e6 + rng.random(NUM_ROWS),
            "ulps": 1 + rng.integers(0, 500, NUM_ROWS) * 2.0**-40,
            "ties": rng.choice([-0.0, 0.0, 1.0, 2.0, np.nan, np.inf], NUM_ROWS),
            "constant": 0.1,
            "missing": np.nan,
            "single": np.r_[np.full(NUM_ROWS - 1, np.nan), 5.0],
        }
    )


@pytest.mark.parametrize(
    "sort_limit", [NUM_ROWS, 400, 0], ids=["sorted", "mixed", "histograms"]
)
@pytest.mark.parametrize("tallied", [False, True], ids=["rows", "tallies"])
def test_statistics_are_exact_for_any_group_size(
    spark, values, monkeypatch, sort_limit, tallied
):
    monkeypatch.setattr(statistics, "SORT_LIMIT", sort_limit)
    keys = ["key", "year"]
    variables = list(values.columns[2:])
    weights = 1 + np.arange(NUM_ROWS) % 7 // 5 * 2 * tallied
    df = spark.createDataFrame(pa.table(values.assign(copies=weights))).repartition(5)
    if tallied:
        columns = [*GROUP_KEY, *weighted_value_columns(variables, 0, F.col("copies"))]
        groups = CountedGroups(df, keys)
        stats_rows = groups.describe_tallies(
            df, variables, lambda counts_df: counts_df.select(columns)
        ).collect()
    else:
        stats_rows = describe(df, keys, variables).collect()
    actual = {tuple(row[:3]): row[3:] for row in stats_rows}
    expected = {
        (key, str(group), variable): group_pdf[variable].describe().to_numpy()
        for key in keys
        for group, group_pdf in values.loc[values.index.repeat(weights)]
        .replace(np.inf, np.nan)
        .groupby(key)
        for variable in variables
    }
    assert actual.keys() == expected.keys() and len(stats_rows) == len(expected)
    for series_key, expected_stats in expected.items():
        assert [value is None for value in actual[series_key]] == list(
            np.isnan(expected_stats)
        ), series_key
        np.testing.assert_allclose(
            np.array(actual[series_key], float),
            expected_stats,
            rtol=1e-9,
            atol=1e-15,
            err_msg=str(series_key),
        )
        np.testing.assert_allclose(
            np.array(actual[series_key][3:], float),
            expected_stats[3:],
            rtol=1e-14,
            err_msg=str(series_key),
        )
    assert actual["key", "hot", "constant"][STATISTICS.index("std")] == 0


def test_weighted_statistics_avoid_window_sort(spark, capsys):
    counts_df = spark.createDataFrame(
        pa.table({"key": ["a"] * 3, "x": [4.0, None, 1.0], "copies": [3, 5, 1]})
    )
    columns = [*GROUP_KEY, *weighted_value_columns(["x"], 0, F.col("copies"))]
    groups = CountedGroups(counts_df, ["key"], F.col("copies"))
    stats_df = groups.describe_tallies(counts_df, ["x"], lambda df: df.select(columns))
    stats_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert stats_df.collect() == [
        ("key", "a", "x", 4, 3.25, 1.5, 1.0, 3.25, 4.0, 4.0, 4.0)
    ]


def test_report_with_large_groups_is_exact_and_scans_trade_at_most_five_times(
    spark, tiny_dir, tmp_path, monkeypatch
):
    trade_df = DataFolder(spark, tiny_dir).trade
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("boolean")
    def count_rows_read(ids: pa.Array) -> pa.Array:
        rows_read.add(len(ids))
        return ids.is_valid()

    monkeypatch.setattr(statistics, "SORT_LIMIT", 150)
    monkeypatch.setattr(
        DataFolder,
        "trade",
        trade_df.where(count_rows_read.asNondeterministic()("row_id")),
    )
    summary_report(spark, tiny_dir, str(tmp_path))
    assert 3 * trade_df.count() < rows_read.value <= 5 * trade_df.count()
    reference_queries = {
        "Yearly_Reporters": reports_sql.REPORTERS_PER_YEAR_SQL,
        "MissingData": reports_sql.MISSING_DATA_SQL,
        "ProductSummary": reports_sql.PRODUCT_SUMMARY_SQL,
        "Unique_Combos_Year": reports_sql.COMBINATIONS_PER_YEAR_SQL,
        "Stats_by_Reporter": reports_sql.STATS_BY_REPORTER_SQL,
        "Stats_by_Year": reports_sql.STATS_BY_YEAR_SQL,
        "Stats_by_Product": reports_sql.STATS_BY_PRODUCT_SQL,
    }
    for sheet, query in reference_queries.items():
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/report/{sheet}"),
            query_to_arrow(query, tiny_dir),
        )


def test_correlations_use_pairwise_complete_observations(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=25_000)
    is_missing = rng.random(25_000) < 0.5
    pdf = pd.DataFrame(
        {
            "a": 1e9 + base,
            "b": np.where(is_missing, np.nan, base + rng.normal(size=len(base))),
            "far_outside_b": np.where(is_missing, 1e15, -base),
            "flat_inside_b": np.where(is_missing, base, 0.1),
            "missing": np.nan,
        }
    )
    actual = pairwise_correlations(
        spark.createDataFrame(pa.table(pdf)).repartition(2), list(pdf)
    ).collect()
    assert len(actual) == 10
    for a, b, n_obs, correlation in actual:
        complete_pdf = pdf[[a, b]].dropna()
        expected = (
            np.corrcoef(complete_pdf.T)[0, 1]
            if complete_pdf.nunique().min() > 1
            else None
        )
        assert (n_obs, correlation) == (
            len(complete_pdf),
            pytest.approx(expected, abs=1e-8),
        ), (a, b)


def test_approx_quartiles_are_within_rank_error_bound(spark, sample_dir):
    panel_by_year = dict(list(query_to_pandas(PANEL_SQL, sample_dir).groupby("year")))
    actual = approx_quartiles(spark, sample_dir).collect()
    assert len(actual) == 26 * len(panel_by_year)
    for row in actual:
        observations = panel_by_year[row.year][row.variable].dropna().to_numpy()
        assert row["count"] == len(observations)
        if not len(observations):
            assert set(row[3:]) == {None}
            continue
        assert (
            observations.min()
            == row["min"]
            <= row.p25
            <= row.p50
            <= row.p75
            <= row["max"]
            == observations.max()
        )
        for name, quantile in QUARTILES.items():
            assert (observations < row[name]).sum() <= (quantile + 0.001) * len(
                observations
            ) + 1
            assert (observations <= row[name]).sum() >= (quantile - 0.001) * len(
                observations
            ) - 1


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_unique_combos_are_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    annual_pdf = (
        query_to_pandas(PANEL_SQL, data_dir)
        .query("freq_code == 'A'")
        .dropna(subset="year")
    )
    actual = approx_unique_combos(spark, data_dir).collect()
    assert {
        row.year: row.row_count for row in actual
    } == annual_pdf.year.value_counts().to_dict()
    for row in actual:
        for estimate, mask in (
            (row.combos, annual_pdf.year == row.year),
            (row.combos_to_date, annual_pdf.year <= row.year),
        ):
            assert estimate == pytest.approx(
                len(annual_pdf[mask].drop_duplicates(list(COMBINATION_KEY))),
                rel=0.03,
                abs=2,
            )
