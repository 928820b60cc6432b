"""Test in-task and join-based network analyses against direct reference solutions."""

import itertools

import numpy as np
import pytest

from tests.support import (
    assert_tables_equal,
    make_imports_df,
    collect_sorted_rows,
    query_to_pandas,
)
from tradeloom.jobs import networks
from tradeloom.jobs.panels_sql import SQUARE_PANEL_SQL
from tradeloom.jobs.shared_sql import build_query
from tradeloom.networks.balancing import fit_distance_only_trade
from tradeloom.networks.borders import count_border_crossings
from tradeloom.networks.centrality import supplier_centrality
from tradeloom.networks.communities import build_community_history
from tradeloom.networks.complexity import exporter_complexity
from tradeloom.networks.components import find_supply_blocs
from tradeloom.networks.scaling import scale_to_totals
from tradeloom.operators import relatedness
from tradeloom.operators.relatedness import compute_product_density
from tradeloom.operators.similarity import product_mix_similarity
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.groups import apply_to_groups, groups_fit_in_task

CODES = ["".join(letters) for letters in itertools.product("ABCDEF", repeat=3)]


def test_centrality_matches_linear_system_solution(spark, odd_dir):
    scores = (
        networks.trade_centrality(spark, odd_dir)
        .toPandas()
        .set_index(["year", "country"])
        .score.sort_index()
    )
    for year, links in query_to_pandas(
        build_query("SELECT * FROM pair_flows"), odd_dir
    ).groupby("year"):
        countries = sorted({*links.exporter, *links.importer})
        adjacency = links.pivot(
            index="exporter", columns="importer", values="trade_value"
        )
        adjacency = adjacency.reindex(index=countries, columns=countries).fillna(0)
        size = len(countries)
        transition_matrix = (adjacency / adjacency.sum()).fillna(1 / size)
        expected = np.linalg.solve(
            np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
        )
        assert list(scores[year].index) == countries
        np.testing.assert_allclose(scores[year], expected, rtol=1e-10)


def test_join_based_centrality_matches_in_task_result(spark):
    links = [
        (2015, "AAA", "BBB", 3.0),
        (2015, "CCC", "BBB", 1.0),
        (2015, "BBB", "CCC", 2.0),
        (2016, "AAA", "DDD", 1.0),
    ]
    imports_df = make_imports_df(
        spark, [(*link, "010101", value) for *link, value in links]
    )
    assert_tables_equal(
        supplier_centrality(imports_df, 0.3, max_links=0),
        supplier_centrality(imports_df, 0.3),
    )


def test_long_supplier_chain_forms_single_bloc(spark):
    chain = np.random.default_rng(3).permutation(CODES[2:]).tolist()
    flows = [
        (2015, exporter, importer, "010101", 2.0)
        for importer, exporter in itertools.pairwise(chain)
    ]
    flows += [
        (2015, *link, "010101", 1.0)
        for link in [("AAA", "AAB"), ("AAB", "AAA"), ("FFF", "AAA")]
    ]
    blocs_df = find_supply_blocs(make_imports_df(spark, flows))
    assert collect_sorted_rows(blocs_df.groupBy("bloc", "bloc_size").count()) == [
        ("AAA", 2, 2),
        ("AAC", len(chain), len(chain)),
    ]


@pytest.mark.parametrize("size", [9, 24])
def test_border_crossings_use_shortest_path_in_ring_graph(spark, size):
    ring = CODES[:size]
    pairs = [(*sorted(pair), 1.0) for pair in itertools.pairwise([*ring, ring[0]])]
    pairs += [("x", "y", 1.0), ("x", "x", 1.0), ("AAA", "x", 0.0), ("AAA", "y", None)]
    gravity_df = literal_frame(
        spark, pairs, "country_a string, country_b string, contig double"
    )
    index_pairs = itertools.permutations(range(size), 2)
    expected = [
        (ring[a], ring[b], min(abs(a - b), size - abs(a - b))) for a, b in index_pairs
    ]
    assert collect_sorted_rows(count_border_crossings(gravity_df)) == [
        *expected,
        ("x", "y", 1),
        ("y", "x", 1),
    ]


def test_join_based_complexity_matches_in_task_result(spark, tiny_dir):
    imports_df = DataFolder(spark, tiny_dir).imports
    assert_tables_equal(
        exporter_complexity(imports_df, max_links=0), exporter_complexity(imports_df)
    )


def test_density_is_independent_of_block_size(spark, tiny_dir):
    imports_df = DataFolder(spark, tiny_dir).imports
    assert_tables_equal(
        compute_product_density(imports_df, pairs_per_block=200),
        compute_product_density(imports_df),
    )


def test_density_task_receives_at_most_two_product_blocks(spark, monkeypatch):
    flows = [
        (2020, CODES[(n + offset) % 7], "XXX", f"{100 + n:06}", 1.0 + n)
        for n in range(60)
        for offset in (0, 1)
    ]
    imports_df = make_imports_df(spark, flows)
    expected = compute_product_density(imports_df).toArrow()
    assert expected.num_rows == 7 * 60

    def apply_with_size_check(df, keys, *args):
        assert groups_fit_in_task(df.select(*keys, "cmd_code").distinct(), keys, 30)
        return apply_to_groups(df, keys, *args)

    monkeypatch.setattr(relatedness, "apply_to_groups", apply_with_size_check)
    assert_tables_equal(
        compute_product_density(imports_df, pairs_per_block=36), expected
    )


def test_similarity_is_independent_of_block_size(spark, tiny_dir):
    imports_df = DataFolder(spark, tiny_dir).imports
    assert_tables_equal(
        product_mix_similarity(imports_df, block_size=5),
        product_mix_similarity(imports_df),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_balanced_trade_matches_marginal_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = networks.balance_trade_matrix(spark, data_dir).toPandas()
    assert len(result) == len(
        query_to_pandas(SQUARE_PANEL_SQL, data_dir).query("distw_harmonic > 0")
    )
    expected = result.exporter_factor * result.importer_factor / result.distw_harmonic
    np.testing.assert_allclose(result.fitted_value, expected, rtol=1e-12, atol=1e-12)
    for side in ("exporter", "importer"):
        grouped = result.groupby(["year", side])
        np.testing.assert_allclose(
            grouped.fitted_value.sum(), grouped.trade_value.sum(), rtol=1e-10
        )
        assert (grouped[f"{side}_factor"].nunique() == 1).all()
        assert (
            np.sign(grouped[f"{side}_factor"].first())
            == np.sign(grouped.trade_value.sum())
        ).all()


def test_factors_reproduce_fitted_values_when_marginals_force_zero_cells(spark):
    rng = np.random.default_rng(4)
    links = itertools.permutations(CODES[:7], 2)
    rows = [
        (2015, a, b, rng.random() * (a != "AAA"), 1 + rng.random()) for a, b in links
    ]
    # In 2016, the marginal totals force the non-trading pair's fitted value to zero.
    rows += [
        (2016, "AAA", "BBB", 5.0, 1.0),
        (2016, "AAA", "DDD", 0.0, 1.0),
        (2016, "CCC", "DDD", 3.0, 2.0),
    ]
    # In 2017, they force it close to zero.
    near_degenerate_flows = zip(
        itertools.permutations(CODES[:3], 2), [5.0, 3.0, 4.0, 1e-7, 2.0, 0.0]
    )
    rows += [(2017, *link, value, 1.0) for link, value in near_degenerate_flows]
    schema = "year int, exporter string, importer string, trade_value double, distw_harmonic double"
    pairs_df = literal_frame(spark, rows, schema)
    result = fit_distance_only_trade(pairs_df).toPandas()
    expected = result.exporter_factor * result.importer_factor / result.distw_harmonic
    np.testing.assert_allclose(result.fitted_value, expected, rtol=1e-12, atol=1e-20)
    for side in ("exporter", "importer"):
        grouped = result.groupby(["year", side])
        np.testing.assert_allclose(
            grouped.fitted_value.sum(), grouped.trade_value.sum(), rtol=1e-10
        )
    with pytest.raises(ValueError, match="max_countries"):
        fit_distance_only_trade(pairs_df, max_countries=6)


@pytest.mark.parametrize("slack", [0.0, 1e-7])
def test_scaling_matches_marginals_that_force_near_zero_cells(slack):
    observed = np.array([[0, 5, 3], [4, 0, slack], [2, 0, 0]])
    weights = 1 - np.eye(3)
    row_factors, column_factors, fitted = scale_to_totals(weights, observed)
    np.testing.assert_allclose(fitted.sum(axis=0), observed.sum(axis=0), rtol=1e-10)
    np.testing.assert_allclose(fitted.sum(axis=1), observed.sum(axis=1), rtol=1e-10)
    np.testing.assert_allclose(
        fitted, np.outer(row_factors, column_factors) * weights, atol=1e-20
    )
    assert fitted[1, 2] + fitted[2, 1] == pytest.approx(slack, rel=1e-2, abs=0)


def test_scaling_converges_on_sparse_skewed_matrices():
    rng = np.random.default_rng(5)
    for _ in range(300):
        shape = rng.integers(1, 12, 2)
        weights = rng.lognormal(0, 2, shape) * (rng.random(shape) < rng.random())
        observed = (
            rng.lognormal(0, 4, shape) * (weights > 0) * (rng.random(shape) < 0.4)
        )
        fitted = scale_to_totals(weights, observed).fitted
        for axis in (0, 1):
            np.testing.assert_allclose(fitted.sum(axis), observed.sum(axis), rtol=1e-10)


def test_community_history_tracks_merges_and_splits(spark):
    north = CODES[:4]
    south = CODES[4:7]
    east = CODES[7:12]
    history = {
        2015: [north, south, east],
        2016: [north + south, east],
        2017: [north, south, east],
    }
    flows = [
        (
            year,
            a,
            b,
            "010101",
            100.0 if any(a in group and b in group for group in groups) else 1.0,
        )
        for year, groups in history.items()
        for a, b in itertools.permutations(CODES[:12], 2)
    ]
    with pytest.raises(ValueError, match="max_links"):
        build_community_history(make_imports_df(spark, flows), max_links=50)
    result = build_community_history(make_imports_df(spark, flows))
    north_id, south_id, east_id = (f"2015-{group[0]}" for group in history[2015])
    assert collect_sorted_rows(
        result.groupBy(
            "year", "community", "previous_community", "event", "community_size"
        ).count()
    ) == [
        (2015, north_id, None, "new", 4, 4),
        (2015, south_id, None, "new", 3, 3),
        (2015, east_id, None, "new", 5, 5),
        (2016, north_id, north_id, "merged", 7, 4),
        (2016, north_id, south_id, "merged", 7, 3),
        (2016, east_id, east_id, "continued", 5, 5),
        (2017, north_id, north_id, "split", 4, 4),
        (2017, east_id, east_id, "continued", 5, 5),
        (2017, f"2017-{south[0]}", north_id, "split", 3, 3),
    ]


def test_sample_communities_exceed_expected_internal_trade_share(spark, sample_dir):
    communities_df = networks.trade_communities(spark, sample_dir)
    centrality_df = networks.trade_centrality(spark, sample_dir)
    assert collect_sorted_rows(
        communities_df, "year", "country"
    ) == collect_sorted_rows(centrality_df, "year", "country")
    assert communities_df.where(
        "community_size > 1 AND internal_share <= expected_share"
    ).isEmpty()
