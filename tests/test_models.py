"""Test models against dense dummy-variable reference fits and held-out years."""

import itertools
from contextlib import nullcontext

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    make_imports_df,
    collect_sorted_rows,
    query_to_pandas,
)
from tradeloom.jobs import models
from tradeloom.jobs.panels_sql import SQUARE_PANEL_SQL
from tradeloom.jobs.shared_sql import build_query
from tradeloom.models import absorption
from tradeloom.models.absorption import absorb_fixed_effects
from tradeloom.models.clustering import importer_types
from tradeloom.models.design import CLASSIC_TERMS, COST_TERMS, COUNTRY_YEAR_EFFECTS
from tradeloom.models.equilibrium import simulate_cost_scenario
from tradeloom.models.forecasting import forecast_flows
from tradeloom.models.likelihood import fit_poisson, predict_link_probabilities
from tradeloom.models.log_linear import (
    bootstrap_term,
    fit_classic,
    fit_per_product,
    fit_with_effects,
)
from tradeloom.models.pacts import estimate_agreement_effects
from tradeloom.models.structural import fit_structural
from tradeloom.models.weights import estimate_weights
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.workspace import scratch_tables

COUNTRIES = [letter * 3 for letter in "ABCDEFGHIJKL"]
LINKS_WITH_GDP_SCHEMA = "year int, exporter string, importer string, trade_value double, gdp_exporter double"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def pairs(spark):
    """Build a two-year square panel in which about a third of the country pairs have zero trade."""
    rng = np.random.default_rng(6)
    keys = [
        (year, *pair)
        for year in (2022, 2023)
        for pair in itertools.permutations(COUNTRIES, 2)
    ]
    pdf = pd.DataFrame(keys, columns=["year", "exporter", "importer"]).assign(
        cmd_code="010101"
    )
    for column in ("gdp_exporter", "gdp_importer", "distw_harmonic"):
        pdf[column] = rng.lognormal(5, 0.5, len(pdf))
    for column in ("contig", "comlang_off"):
        pdf[column] = 1.0 * (rng.random(len(pdf)) < 0.3)
    pdf["trade_value"] = rng.lognormal(8, 0.5, len(pdf)) * (rng.random(len(pdf)) < 0.67)
    return spark.createDataFrame(pa.table(pdf))


def with_regression_terms(pdf, *, gdp):
    log_columns = ["distw_harmonic", *(["gdp_exporter", "gdp_importer"] if gdp else [])]
    valid_pdf = pdf[(pdf[log_columns] > 0).all(axis=1)].dropna(
        subset=["contig", "comlang_off"]
    )
    log_terms = {f"ln_{column}": np.log(valid_pdf[column]) for column in log_columns}
    return valid_pdf.assign(intercept=1.0, **log_terms).rename(
        columns={"ln_distw_harmonic": "ln_distance"}
    )


def build_design_matrix(pdf, effects):
    dummies = [pd.get_dummies(pdf.groupby(list(keys)).ngroup()) for keys in effects]
    return np.column_stack([pdf[list(COST_TERMS)], *dummies]).astype(float)


def fit_reference_poisson(design, outcome):
    linear_predictor = np.log((outcome + outcome.mean()) / 2)
    for _ in range(25):
        mean = np.exp(linear_predictor)
        weighted = design.T * mean
        scale = np.sqrt((weighted * design.T).sum(axis=1))
        inverse = np.linalg.pinv(
            weighted @ design / np.outer(scale, scale), 1e-13, hermitian=True
        )
        coefficients = (
            inverse
            @ (weighted @ (linear_predictor + outcome / mean - 1) / scale)
            / scale
        )
        linear_predictor = design @ coefficients
    return coefficients


def index_by_term(result_df, terms):
    return result_df.toPandas().set_index("term").loc[list(terms)]


def test_ols_coefficients_and_clustered_errors_match_reference(spark, data_dir):
    pdf = with_regression_terms(
        query_to_pandas(SQUARE_PANEL_SQL, data_dir), gdp=True
    ).query("trade_value > 0")
    design = pdf[list(CLASSIC_TERMS)]
    outcome = np.log(pdf.trade_value)
    coefficients = np.linalg.lstsq(design, outcome)[0]
    residual = outcome - design @ coefficients
    scores = design.mul(residual, axis=0).groupby([pdf.exporter, pdf.importer]).sum()
    influence = scores @ np.linalg.inv(design.T @ design)

    result = index_by_term(models.gravity_ols(spark, data_dir), CLASSIC_TERMS)
    np.testing.assert_allclose(result.coefficient, coefficients, rtol=1e-8)
    np.testing.assert_allclose(
        result.std_error, np.linalg.norm(influence, axis=0), rtol=1e-8
    )
    np.testing.assert_allclose(
        result.r_squared, 1 - residual.var() / outcome.var(), rtol=1e-8
    )
    assert set(result.n_obs) == {len(pdf)}


def test_bootstrap_is_consistent_with_clustered_standard_error(spark, sample_dir):
    fit = index_by_term(models.gravity_ols(spark, sample_dir), CLASSIC_TERMS).loc[
        "ln_distance"
    ]
    (result,) = models.bootstrap_distance_effect(spark, sample_dir).collect()
    assert result[:3] == ("ln_distance", 200, pytest.approx(fit.coefficient))
    assert 0.8 < result.std_error / fit.std_error < 1.25
    assert 1.4 < (fit.coefficient - result.ci_low) / fit.std_error < 2.6
    assert 1.4 < (result.ci_high - fit.coefficient) / fit.std_error < 2.6


def test_bootstrap_is_deterministic_and_handles_sparse_term(pairs):
    sparse_df = pairs.withColumn(
        "contig", F.expr("double(exporter = 'AAA' AND importer IN ('BBB', 'CCC'))")
    )
    result = bootstrap_term(sparse_df)
    assert result.first().std_error > 0
    assert_tables_equal(
        bootstrap_term(sparse_df.repartition(5)), result, tolerance=1e-7
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "odd_dir"])
def test_three_way_effects_match_dummy_variables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    join_condition = "origin = exporter AND destination = importer"
    flows_sql = build_query(
        f"SELECT * FROM product_flows JOIN directed_gravity ON {join_condition}"
    )
    pdf = with_regression_terms(query_to_pandas(flows_sql, data_dir), gdp=False)
    design = build_design_matrix(pdf, [*COUNTRY_YEAR_EFFECTS, ["cmd_code"]])
    coefficients, _, rank, _ = np.linalg.lstsq(design, np.log(pdf.trade_value))
    expected = [
        (term, pytest.approx(value, rel=1e-8), len(pdf))
        for term, value in zip(COST_TERMS, coefficients)
    ]
    is_identified = rank == np.linalg.matrix_rank(design[:, 3:]) + 3
    assert models.gravity_fixed_effects(spark, data_dir).collect() == (
        expected if is_identified else []
    )


@pytest.mark.parametrize("max_links", [10**6, 0], ids=["in_tasks", "joins"])
def test_absorption_collects_only_aggregates_to_driver(pairs, monkeypatch, max_links):
    pdf = pairs.toPandas().assign(ln_distance=0.0)
    original_collect = type(pairs).collect
    row_counts = []

    def collect_spy(df):
        row_counts.append(len(rows := original_collect(df)))
        return rows

    effects = [("exporter", "importer"), *COUNTRY_YEAR_EFFECTS]
    columns = ["contig", "trade_value"]
    with monkeypatch.context() as patch:
        patch.setattr(type(pairs), "collect", collect_spy)
        patch.setattr(type(pairs), "toArrow", None)
        absorbed = absorb_fixed_effects(pairs, effects, columns, max_links=max_links)
    assert max(row_counts) == 1
    dummies = build_design_matrix(pdf, effects)[:, len(COST_TERMS) :]
    residuals = pdf[columns] - dummies @ np.linalg.lstsq(dummies, pdf[columns])[0]
    np.testing.assert_allclose(absorbed.gram, residuals.T @ residuals, rtol=1e-9)


@pytest.mark.parametrize(
    "others", [COUNTRY_YEAR_EFFECTS, ()], ids=["three_way", "one_way"]
)
def test_join_based_absorption_steps_do_not_broadcast(
    spark, monkeypatch, capsys, others
):
    keys = itertools.product(COUNTRIES[:4], COUNTRIES[4:9], range(2000, 2003))
    pdf = (
        pd.DataFrame(keys, columns=["exporter", "importer", "year"])
        .iloc[1:]
        .reset_index(drop=True)
    )
    pdf = pdf.assign(
        **dict.fromkeys(COST_TERMS, 0.1),
        value=np.random.default_rng(3).normal(size=len(pdf)),
    )
    effects = [("exporter", "importer"), *others]
    columns = ["contig", "value"]
    with scratch_tables(spark) as materialize:

        def explain_and_materialize(df):
            df.explain()
            return materialize(df)

        monkeypatch.setattr(
            absorption, "scratch_tables", lambda _: nullcontext(explain_and_materialize)
        )
        absorbed = absorb_fixed_effects(
            spark.createDataFrame(pa.table(pdf)), effects, columns, max_links=0
        )
    assert "Broadcast" not in capsys.readouterr().out
    dummies = build_design_matrix(pdf, effects)[:, len(COST_TERMS) :]
    residuals = pdf[columns] - dummies @ np.linalg.lstsq(dummies, pdf[columns])[0]
    np.testing.assert_allclose(
        absorbed.gram, residuals.T @ residuals, rtol=1e-9, atol=1e-12
    )


def test_poisson_coefficients(spark, data_dir):
    pdf = with_regression_terms(query_to_pandas(SQUARE_PANEL_SQL, data_dir), gdp=True)
    design = pdf[list(CLASSIC_TERMS)].to_numpy()
    result = index_by_term(models.gravity_ppml(spark, data_dir), CLASSIC_TERMS)
    np.testing.assert_allclose(
        result.coefficient,
        fit_reference_poisson(design, pdf.trade_value.to_numpy()),
        rtol=1e-7,
    )
    assert np.exp(design @ result.coefficient).sum() == pytest.approx(
        pdf.trade_value.sum(), rel=1e-9
    )
    assert set(result.n_obs) == {len(pdf)}


def test_poisson_converges_with_outliers_in_zero_trade_rows(pairs):
    outlier_df = pairs.withColumn(
        "contig", F.expr("if(trade_value = 0 AND exporter = 'AAA', 5000, contig)")
    )
    outlier_df = outlier_df.withColumn(
        "trade_value", F.expr("trade_value * (1 + contig)")
    )
    pdf = with_regression_terms(outlier_df.toPandas(), gdp=True)
    expected = fit_reference_poisson(
        pdf[list(CLASSIC_TERMS)].to_numpy(), pdf.trade_value.to_numpy()
    )
    np.testing.assert_allclose(
        index_by_term(fit_poisson(outlier_df), CLASSIC_TERMS).coefficient,
        expected,
        rtol=1e-6,
    )


def test_structural_coefficients_match_dummy_variables(spark, odd_dir):
    pdf = with_regression_terms(query_to_pandas(SQUARE_PANEL_SQL, odd_dir), gdp=False)
    has_exports, has_imports = (
        pdf.groupby(list(keys)).trade_value.transform("sum") > 0
        for keys in COUNTRY_YEAR_EFFECTS
    )
    pdf = pdf[has_exports & has_imports]
    expected = fit_reference_poisson(
        build_design_matrix(pdf, COUNTRY_YEAR_EFFECTS), pdf.trade_value.to_numpy()
    )
    result = index_by_term(models.structural_gravity(spark, odd_dir), COST_TERMS)
    np.testing.assert_allclose(result.coefficient, expected[:3], rtol=1e-6)
    assert set(result.n_obs) == {len(pdf)}


@pytest.mark.parametrize(
    "fit", [fit_classic, bootstrap_term, fit_with_effects, fit_poisson, fit_structural]
)
@pytest.mark.parametrize("contig", ["0d", "1d", "1 - comlang_off"])
def test_collinear_terms_return_no_rows(pairs, fit, contig):
    assert fit(pairs.withColumn("contig", F.expr(contig))).isEmpty()


@pytest.mark.parametrize("fit", [fit_with_effects, fit_structural])
def test_term_collinear_with_fixed_effects_returns_no_rows(pairs, fit):
    assert fit(pairs).count() == 3
    assert fit(
        pairs.withColumn(
            "contig", F.expr("double(exporter = 'AAA') + double(importer = 'BBB')")
        )
    ).isEmpty()


@pytest.mark.parametrize(
    "fit",
    [fit_poisson, fit_structural, lambda df: predict_link_probabilities(df, 2023)],
)
@pytest.mark.parametrize("trades_if", ["contig = 0", "contig = 1"])
def test_quasi_complete_separation_returns_no_rows(pairs, fit, trades_if):
    assert fit(
        pairs.withColumn("trade_value", F.expr(f"if({trades_if}, trade_value, 0)"))
    ).isEmpty()


def test_per_product_fit_requires_independent_variation_in_every_term(pairs):
    assert (
        fit_per_product(pairs.withColumn("trade_value", F.lit(7.0))).first().r_squared
        is None
    )
    for gdp in ("3d", "gdp_importer * distw_harmonic"):
        assert fit_per_product(
            pairs.where("trade_value > 0").withColumn("gdp_exporter", F.expr(gdp))
        ).isEmpty()


def test_link_model_is_trained_on_prior_years(spark, data_dir):
    pdf = with_regression_terms(
        query_to_pandas(SQUARE_PANEL_SQL, data_dir), gdp=True
    ).sort_values(["exporter", "importer"])
    train_pdf = pdf.query("year < 2023")
    holdout_pdf = pdf.query("year == 2023")
    design = train_pdf[list(CLASSIC_TERMS)].to_numpy()
    coefficients = np.zeros(len(CLASSIC_TERMS))
    for _ in range(25):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * probability * (1 - probability) @ design
        coefficients += np.linalg.solve(
            hessian, design.T @ ((train_pdf.trade_value > 0) - probability)
        )
    result = (
        models.trade_link_model(spark, data_dir)
        .toPandas()
        .sort_values(["exporter", "importer"])
    )
    expected = 1 / (1 + np.exp(-holdout_pdf[list(CLASSIC_TERMS)] @ coefficients))
    np.testing.assert_allclose(result.probability, expected, rtol=1e-8)
    assert list(result.trades) == list(holdout_pdf.trade_value > 0)


def test_recovers_simulated_agreement_effect(spark):
    rng = np.random.default_rng(8)
    years = range(2000, 2020)
    offsets = {
        key: rng.normal() for key in itertools.product(COUNTRIES, [*COUNTRIES, *years])
    }
    flows, agreements = [], []
    for a, b in itertools.combinations(COUNTRIES, 2):
        start_year = rng.choice([2003, 2007, 2012, 9999, 9999])
        agreements += [
            (a, b, str(year), "free trade" if year >= start_year else "no pact")
            for year in years
        ]
        agreements += [
            (b, a, "2001", "unknown"),
            (a, b, "2001", "1d"),
            (a, b, "n/a", "free trade"),
        ]
        for year, (exporter, importer) in itertools.product(years, [(a, b), (b, a)]):
            effect = 0.1 * sum(year - start_year >= lag for lag in (0, 3, 6, 10))
            # Pairs that sign have higher baseline trade, which must not be attributed to the agreement.
            base = (
                offsets[exporter, importer]
                + offsets[exporter, year]
                - offsets[importer, year]
                + (start_year < 9999)
            )
            flows.append(
                (
                    year,
                    exporter,
                    importer,
                    "010101",
                    np.exp(base + effect + rng.normal(0, 0.02)),
                )
            )
    schema = "iso3_o string, iso3_d string, ref_year string, pact_type string"
    result = (
        estimate_agreement_effects(
            make_imports_df(spark, flows), literal_frame(spark, agreements, schema)
        )
        .orderBy("position")
        .collect()
    )
    assert [row.coefficient for row in result] == pytest.approx(
        [0, None, 0.1, 0.2, 0.3, 0.4, None], abs=0.01
    )
    assert all(
        row.change_low < row.trade_change < row.change_high < row.change_low + 0.03
        for row in result[2:6]
    )


def test_cost_scenario_satisfies_market_clearing(spark, data_dir):
    result = (
        models.trade_cost_scenario(spark, data_dir).toPandas().sort_values("country")
    )
    assert len(result) and (result[["wage_factor", "price_factor"]] > 0).all(axis=None)
    np.testing.assert_allclose(
        result.real_wage_factor, result.wage_factor / result.price_factor
    )
    panel_pdf = query_to_pandas(SQUARE_PANEL_SQL, data_dir)
    for year, year_pdf in result.groupby("year"):
        links = panel_pdf[panel_pdf.year == year]
        sales = links.pivot(index="exporter", columns="importer", values="trade_value")
        sales = (
            sales.reindex(index=year_pdf.country, columns=year_pdf.country)
            .fillna(0)
            .to_numpy()
        )
        gdp = (
            links.groupby("exporter").gdp_exporter.first()[year_pdf.country].to_numpy()
        )
        np.testing.assert_allclose(year_pdf.exports, sales.sum(axis=1))
        sales = sales + np.diag(gdp - sales.sum(axis=1))
        wages = year_pdf.wage_factor.to_numpy()
        prices = year_pdf.price_factor.to_numpy()
        export_mask = 1 - np.eye(len(gdp))
        costs = wages[:, None] * (1 + 0.1 * export_mask)
        new_sales = sales * (costs / prices) ** -4 * wages
        new_sales *= gdp.sum() / new_sales.sum()
        np.testing.assert_allclose(
            prices**-4, np.average(costs**-4, axis=0, weights=sales), rtol=1e-12
        )
        np.testing.assert_allclose(new_sales.sum(axis=1), wages * gdp, rtol=1e-11)
        np.testing.assert_allclose(
            year_pdf.new_exports, (new_sales * export_mask).sum(axis=1), rtol=1e-10
        )


def test_cost_scenario_converges_on_skewed_networks(spark):
    rng, rows = np.random.default_rng(11), []
    for year in range(60):
        links = {
            *itertools.pairwise([*COUNTRIES, "AAA"]),
            *itertools.pairwise(rng.permutation(COUNTRIES).tolist()),
        }
        values = dict(zip(sorted(links), rng.lognormal(0, 4, len(links))))
        exports = {
            country: sum(value for link, value in values.items() if link[0] == country)
            for country in COUNTRIES
        }
        gdp = {
            country: total_exports * (1 + rng.lognormal(3, 2))
            for country, total_exports in exports.items()
        }
        rows += [(year, *link, value, gdp[link[0]]) for link, value in values.items()]
    result = simulate_cost_scenario(literal_frame(spark, rows, LINKS_WITH_GDP_SCHEMA))
    assert result.where("wage_factor > 0 AND new_exports > 0").count() == 60 * len(
        COUNTRIES
    )


def test_cost_scenario_uses_largest_strongly_connected_component_with_gdp_above_exports(
    spark,
):
    links = [
        ("CCC", "DDD"),
        ("DDD", "CCC"),
        ("AAA", "BBB"),
        ("BBB", "AAA"),
        ("BBB", "CCC"),
        ("CCC", "EEE"),
    ]
    rows = [(2015, *link, 1.0, 9.0) for link in links]
    rows += [(2015, "EEE", "DDD", 9.0, 9.0), (2016, "AAA", "BBB", 1.0, 9.0)]
    result = simulate_cost_scenario(literal_frame(spark, rows, LINKS_WITH_GDP_SCHEMA))
    assert collect_sorted_rows(result, "year", "country", "wage_factor") == [
        (2015, "AAA", 1.0),
        (2015, "BBB", 1.0),
    ]


def test_imputed_weights_halve_median_price_baseline_error(spark, data_dir):
    lines = query_to_pandas(build_query("SELECT * FROM import_lines"), data_dir)
    is_training = (
        np.isfinite(lines.net_wgt) & (lines.net_wgt > 0) & (lines.year != 2023)
    )
    result = models.impute_net_weight(spark, data_dir).toPandas()
    assert sorted(result.row_id) == sorted(lines.row_id[~is_training])
    assert (np.isfinite(result.predicted_wgt) & (result.predicted_wgt > 0)).all()
    baseline = (
        result.primary_value
        / (lines.primary_value / lines.net_wgt)[is_training].median()
    )
    errors = [
        np.log(estimate / result.known_wgt).abs().median()
        for estimate in (result.predicted_wgt, baseline)
    ]
    assert errors[0] <= errors[1] / 2


def test_unseen_product_falls_back_to_nearest_parent_category_price(spark):
    prices = {"010101": 2.0, "020101": 8.0, "030101": 32.0}
    train_rows = [(2020, "AAA", "BBB", code, price) for code, price in prices.items()]
    holdout_rows = [
        (2023, "CCC", "BBB", code, 64.0) for code in ("010199", "039999", "999999")
    ]
    imports_df = make_imports_df(spark, train_rows + holdout_rows).withColumn(
        "net_wgt", F.lit(1.0)
    )
    weights = dict(
        collect_sorted_rows(
            estimate_weights(imports_df, 2023), "cmd_code", "predicted_wgt"
        )
    )
    assert weights == pytest.approx({"010199": 32, "039999": 2, "999999": 8})


def test_forecasts_outperform_last_value_baseline(spark, data_dir):
    flows = query_to_pandas(
        build_query("SELECT * FROM product_flows ORDER BY year"), data_dir
    )
    keys = ["exporter", "importer", "cmd_code"]
    result = (
        models.forecast_trade(spark, data_dir).toPandas().set_index(keys).sort_index()
    )
    np.testing.assert_allclose(
        result.last_value, flows.query("year < 2023").groupby(keys).trade_value.last()
    )
    actual = flows.query("year == 2023").set_index(keys).trade_value
    np.testing.assert_allclose(result.actual_value, actual.reindex(result.index))
    assert (np.isfinite(result.forecast_value) & (result.forecast_value > 0)).all()
    log_errors = [
        np.log(result[column] / result.actual_value)
        for column in ("forecast_value", "last_value")
    ]
    rmse = [np.sqrt((log_error**2).mean()) for log_error in log_errors]
    assert rmse[0] <= 0.98 * rmse[1]


def test_forecast_outperforms_baseline_with_short_history(spark):
    values = {2020: 100.0, 2021: 100.0, 2022: 300.0, 2023: 100.0}
    imports_df = make_imports_df(
        spark, [(year, "AAA", "BBB", "010101", value) for year, value in values.items()]
    )
    (result,) = forecast_flows(imports_df, 2023).collect()
    assert abs(np.log(result.forecast_value / 100)) < 0.98 * np.log(
        result.last_value / 100
    )


def test_forecasts_do_not_leak_target_year_data(spark, tiny_dir):
    imports_df = DataFolder(spark, tiny_dir).imports
    history_only, full = (
        forecast_flows(df, 2020).drop("actual_value")
        for df in (imports_df.where("year < 2020"), imports_df)
    )
    assert_tables_equal(history_only, full)


def test_importers_are_assigned_to_nearest_centroid(spark, data_dir):
    lines = query_to_pandas(build_query("SELECT * FROM import_lines"), data_dir)
    values = lines.pivot_table(
        "primary_value", ["year", "importer"], "chapter", "sum", fill_value=0
    )
    profiles = values.div(values.sum(axis=1), axis=0)
    result = (
        models.cluster_importers(spark, data_dir)
        .toPandas()
        .set_index(["year", "importer"])
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(result.trade_value, values.sum(axis=1))
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_distinct_profiles_get_separate_clusters_up_to_limit(spark, distinct):
    flows = [
        (2000 + n, "AAA", "BBB", f"{n % distinct:02}0101", 1.0 + n) for n in range(40)
    ]
    result = importer_types(make_imports_df(spark, flows)).collect()
    assert {row.cluster for row in result} == set(range(min(distinct, 8)))
    assert len({(row.year % distinct, row.cluster) for row in result}) == distinct
