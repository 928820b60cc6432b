"""Tests that upserts shuffle only rows with duplicate keys and write the rest without a shuffle or sort."""

import pytest

from tests.support import (
    assert_tables_equal,
    hours_after_start,
    collect_sorted_rows,
    make_trade_df,
)
from tradeloom.operators import records
from tradeloom.operators.records import newest_records, with_source
from tradeloom.pipelines.refresh import upsert_download
from tradeloom.sinks import partitions


@pytest.mark.parametrize(
    ("words", "shuffled"), [(1 << 20, [2, 400]), (1, None)], ids=["roomy", "overfull"]
)
def test_upsert_shuffles_only_duplicate_keys_and_is_exact_for_any_filter_size(
    spark, tmp_path, monkeypatch, words, shuffled
):
    shuffled_counts = []

    def spy_newest_records(df, **kwargs):
        shuffled_counts.append(df.count())
        return newest_records(df, **kwargs)

    monkeypatch.setattr(records, "newest_records", spy_newest_records)
    monkeypatch.setattr(records, "FILTER_WORDS", words)
    monkeypatch.setattr(partitions, "SORTED_WRITE_BYTES", 0)
    existing_rows = [
        {"cmd_code": str(code), "partner_iso": None} for code in [*range(1000), 999]
    ]
    update_rows = [
        {**existing_rows[code], "fetched_at": hours_after_start(-(code % 2))}
        for code in range(200)
    ] + [{"cmd_code": "new"}]
    upsert_download(
        str(tmp_path), with_source(make_trade_df(spark, *existing_rows), "old")
    )
    table = upsert_download(
        str(tmp_path), with_source(make_trade_df(spark, *update_rows), "new")
    )
    new_ids = range(1, 202, 2)
    old_ids = [*range(2, 201, 2), *range(201, 1000), 1001]
    assert collect_sorted_rows(table.read(), "source", "row_id") == [
        ("new", row_id) for row_id in new_ids
    ] + [("old", row_id) for row_id in old_ids]
    assert shuffled_counts == shuffled if shuffled else shuffled_counts[1] > 1000


def test_large_partitioned_write_inherits_conf_without_modifying_session(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "SORTED_WRITE_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    original_conf = session.conf.getAll
    df = (
        session.range(500)
        .coalesce(1)
        .selectExpr("id", f"int(id % {partitions.MAX_OPEN_FILES + 3}) AS part")
    )
    with partitions.unsorted_partitions(df) as output_df:
        assert (
            output_df.sparkSession.conf.get("spark.sql.session.timeZone")
            == "Asia/Kathmandu"
        )
        assert (
            int(output_df.sparkSession.conf.get(partitions.OPEN_FILES_SETTING))
            == partitions.MAX_OPEN_FILES
        )
        assert session.conf.getAll == original_conf
        output_df.write.partitionBy("part").parquet(f"{tmp_path}/table")
    assert_tables_equal(session.read.parquet(f"{tmp_path}/table"), df)
    assert not session.catalog.listTables("global_temp")
