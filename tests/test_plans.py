"""Tests for query plan properties that matter only at scale."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, collect_sorted_rows, make_trade_df
from tradeloom import TradeSlice
from tradeloom.jobs.collection import cap_slice_rows
from tradeloom.jobs.measures import top_partners
from tradeloom.jobs.studies import study_trade
from tradeloom.operators.countries import select_reporters
from tradeloom.operators.ranking import add_row_numbers
from tradeloom.operators.reconciliation import (
    reconcile_chapter_totals,
    reconcile_world_totals,
)
from tradeloom.operators.studies import load_study_trade
from tradeloom.operators.trade import load_trade, with_year
from tradeloom.operators.validation import with_validation_errors
from tradeloom.pipelines.inputs import DataFolder
from tradeloom.plans import sizing
from tradeloom.plans.frames import literal_frame
from tradeloom.plans.groups import apply_to_groups
from tradeloom.plans.workspace import (
    CHECKPOINT_SETTING,
    resolve_output_dir,
    scratch_tables,
    get_checkpoint_dir,
)
from tradeloom.sinks.datasets import save_by_year
from tradeloom.sources.filesystem import Location
from tradeloom.sources.responses import flatten_records, parse_responses
from tradeloom.sources.schemas import TABLE_SCHEMAS


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_inputs(spark, monkeypatch):
    """Return a session in which no table is estimated to be small enough to broadcast or repartition."""
    monkeypatch.setattr(sizing, "estimated_bytes", lambda _: 100 << 40)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


def build_full_panel(spark, data_dir):
    return DataFolder(spark, data_dir).panel()


def test_lookup_is_broadcast_only_within_size_limit(large_inputs, plan_of):
    fact_df = large_inputs.range(1000)
    lookup_df = large_inputs.range(100).withColumn("${a}", F.repeat(F.lit("x"), 1000))
    assert "BroadcastHashJoin" in plan_of(
        fact_df.join(sizing.broadcast_if_small(lookup_df, 200_000), "id", "left")
    )
    assert "Broadcast" not in plan_of(
        fact_df.join(sizing.broadcast_if_small(lookup_df, 100_000), "id", "left")
    )


def test_query_on_trade_columns_eliminates_lookup_joins(
    large_inputs, tiny_dir, plan_of
):
    assert "Join" not in plan_of(
        build_full_panel(large_inputs, tiny_dir).groupBy("year", "cmd_code").count()
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_apply_to_groups_handles_groups_spanning_arrow_batches(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    df = session.range(300).selectExpr(
        "string(int(sqrt(id))) AS a", "id % 2 AS b", "id"
    )
    totals_df = apply_to_groups(
        df,
        ["a", "b"],
        lambda group: {"total": [group["id"].to_numpy().sum()]},
        "total long",
    )
    assert_tables_equal(totals_df, df.groupBy("a", "b").agg(F.sum("id").alias("total")))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(top_partners(spark, tiny_dir))
    pushed_filters, read_schema = (
        re.search(f"{name}: (.*)", plan)[1] for name in ("PushedFilters", "ReadSchema")
    )
    assert (
        "EqualTo(flow_code,M)" in pushed_filters
        and "GreaterThan(primary_value,0.0)" in pushed_filters
    )
    assert "cmd_desc" not in read_schema and "fetched_at" not in read_schema


@pytest.mark.parametrize("stored_studies", [False, True])
def test_study_prunes_year_partitions_and_pushes_down_filters(
    spark, tmp_path, plan_of, stored_studies
):
    row_overrides = [
        {},
        {"ref_period": " 2015 ", "reporter_code": "1"},
        {"ref_period": "2015.0", "reporter_code": "01"},
    ]
    row_overrides += [
        {"ref_period": "2016"},
        {"reporter_code": "0001"},
        {"reporter_code": "002"},
        {"flow_code": "X"},
    ]
    save_by_year(
        with_year(make_trade_df(spark, *row_overrides)),
        f"{tmp_path}/trade_flows.parquet",
    )
    trade_df = DataFolder(spark, str(tmp_path)).stored_trade()
    codes_df = literal_frame(
        spark, [("AAA", "001"), ("BBB", "002")], "iso3 string, country_code string"
    )
    if stored_studies:
        config = (1, [2015], ["aaa"], ["all"], [], [], "AG6", "M", False, True)
        loaded_df = load_study_trade(
            literal_frame(spark, [config], TABLE_SCHEMAS["study_configs"]),
            trade_df,
            codes_df,
        )
    else:
        loaded_df = load_trade(
            trade_df,
            [2015],
            select_reporters(codes_df, ["aaa"]),
            TradeSlice(cmd_level="AG6"),
        )
    plan = plan_of(loaded_df)
    partition_filters, pushed_filters = (
        re.search(f"{name}: (.*)", plan)[1]
        for name in ("PartitionFilters", "PushedFilters")
    )
    assert "2015" in partition_filters
    assert (
        "In(reporter_code, [001,01,1])" in pushed_filters
        and "EqualTo(flow_code,M)" in pushed_filters
    )
    assert collect_sorted_rows(loaded_df, "row_id") == [(1,), (2,), (3,)]


def test_validation_shuffles_only_candidate_duplicates(large_inputs, tiny_dir, capsys):
    data = DataFolder(large_inputs, tiny_dir)
    with_validation_errors(data.trade, data.codes).explain()
    branches = capsys.readouterr().out.split("FileScan parquet [row_id")[:-1]
    assert len(branches) == 3
    assert all(
        "LeftSemi" in branch.rpartition("Exchange hash")[2]
        for branch in branches
        if "Exchange hash" in branch
    )


@pytest.mark.parametrize("products", [200, 600])
def test_world_total_reconciliation_scales_partitions_with_input_size(
    spark, monkeypatch, plan_of, products
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    partners = ("W00", "BBB", "BBB", "CCC", None)
    rows = [
        {"cmd_code": str(code), "partner_iso": partner}
        for code in range(products)
        for partner in partners
    ]
    reconciled_df = reconcile_world_totals(make_trade_df(spark, *rows))
    assert plan_of(reconciled_df).count(") Exchange") == 1
    assert reconciled_df.rdd.getNumPartitions() >= len(rows) // 50
    assert (
        collect_sorted_rows(
            reconciled_df, "world_value", "partner_value", "partner_count"
        )
        == [(1.0, 4.0, 2)] * products
    )


@pytest.mark.parametrize("partners", [200, 600])
def test_chapter_reconciliation_scales_partitions_with_input_size(
    spark, monkeypatch, plan_of, partners
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    codes = ("01", "010101", "010101", "010102")
    rows = [
        {"cmd_code": code, "partner_iso": str(partner)}
        for partner in range(partners)
        for code in codes
    ]
    reconciled_df = reconcile_chapter_totals(make_trade_df(spark, *rows))
    assert plan_of(reconciled_df).count(") Exchange") == 1
    assert reconciled_df.rdd.getNumPartitions() >= len(rows) // 50
    assert (
        collect_sorted_rows(reconciled_df, "chapter_value", "line_value", "line_count")
        == [(1.0, 3.0, 2)] * partners
    )


def test_scratch_tables_clean_up_on_exit_and_preserve_session_conf(spark):
    original_conf = spark.conf.getAll
    with scratch_tables(spark) as materialize:
        (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Location(spark, path).exists()
    assert not Location(spark, path).exists()
    assert spark.conf.getAll == original_conf


def test_response_body_is_not_reparsed_per_reference(spark, tiny_dir, plan_of):
    plan = plan_of(
        flatten_records(
            parse_responses(DataFolder(spark, tiny_dir).table("trade_responses"))
        )
    )
    assert plan.count("from_json") + plan.count("JsonToStructsEvaluator") == 2


@pytest.mark.parametrize("block_bits", [2, 21])
def test_add_row_numbers_matches_window_row_number(spark, block_bits):
    rng = np.random.default_rng(9)
    ids = [
        -(2**63),
        2**63 - 1,
        *rng.choice(np.arange(-600, 600), 500, replace=False),
        *rng.integers(2**62, size=50),
    ]
    df = literal_frame(
        spark,
        zip(rng.choice(["hot", "hot", "a", "b"], len(ids)), ids),
        "key string, id long",
    )
    window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "group_rows": F.count("*").over(window),
            "position": F.row_number().over(window.orderBy("id")).cast("long"),
        }
    )
    assert_tables_equal(
        add_row_numbers(df, ["key"], "id", block_bits=block_bits), expected_df
    )
    assert_tables_equal(
        add_row_numbers(df, ["key"], "id", block_bits=block_bits, limit=150),
        expected_df.filter("position <= 150"),
    )


def test_cap_truncates_only_slices_over_max_records(spark, odd_dir):
    uncapped_df = cap_slice_rows(spark, odd_dir).withColumn(
        "truncated", F.col("slice_rows") > 20
    )
    assert_tables_equal(
        cap_slice_rows(spark, odd_dir, max_records=20),
        uncapped_df.filter("position <= 20"),
    )


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
