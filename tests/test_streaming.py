"""Tests that streaming results are unaffected by arrival order, batching and failures before a commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    hours_after_start,
    collect_sorted_rows,
    make_trade_rows,
    write_rows,
)
from tradeloom.jobs import streams
from tradeloom.operators.records import newest_records
from tradeloom.sources.schemas import TRADE_SCHEMA
from tradeloom.sources.tables import stream_table
from tradeloom.streaming.records import start_mirror_alerts

STREAMED_TABLES = {
    streams.stream_ingest_responses: "trade_responses",
    streams.stream_download_health: "trade_responses",
    streams.stream_panel: "trade_flows",
    streams.stream_latest_records: "trade_flows",
    streams.stream_coverage_report: "trade_flows",
    streams.stream_mirror_alerts: "trade_flows",
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a failure between writing and committing a batch."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_small_late_batch_does_not_rewrite_large_files(spark, tmp_path):
    def ingest_batch(batch_id: int, row_overrides: list[dict]):
        rows = make_trade_rows(
            *(
                {"row_id": batch_id * 10**6 + index, **overrides}
                for index, overrides in enumerate(row_overrides)
            )
        )
        write_rows(
            tmp_path / "trade_flows.parquet" / f"{batch_id}.parquet", rows, TRADE_SCHEMA
        )
        return streams.stream_latest_records(spark, str(tmp_path), f"{tmp_path}/output")

    records = [
        {"cmd_code": str(code), "primary_value": code / 7} for code in range(5000)
    ]
    large_files = set(ingest_batch(0, records + records[:1] * 2500).inputFiles())
    latest_df = ingest_batch(
        1,
        [{"cmd_code": "0", "primary_value": 9.0, "fetched_at": hours_after_start(-1)}],
    )
    assert large_files < set(latest_df.inputFiles())
    hot_key_rows = collect_sorted_rows(
        latest_df.filter("cmd_code = '0'"),
        "primary_value",
        "versions",
        "first_fetched_at",
    )
    assert hot_key_rows == [(0, 2502, hours_after_start(-1))]
    latest_df = ingest_batch(2, records)
    assert not large_files & set(latest_df.inputFiles())
    assert collect_sorted_rows(latest_df.groupBy("versions").count()) == [
        (2, 4999),
        (2503, 1),
    ]


def test_batch_shuffles_only_duplicate_keys(spark, tmp_path, monkeypatch):
    shuffled_counts = []

    def spy_newest_records(df, **aggregates):
        shuffled_counts.append(df.count())
        return newest_records(df, **aggregates)

    monkeypatch.setattr(
        "tradeloom.streaming.records.newest_records", spy_newest_records
    )
    monkeypatch.setattr("tradeloom.sinks.partitions.SORTED_WRITE_BYTES", 0)
    row_overrides = [{"cmd_code": str(code)} for code in range(1000)] + [
        {"cmd_code": "0", "fetched_at": hours_after_start(-1)}
    ]
    write_rows(
        tmp_path / "trade_flows.parquet" / "0.parquet",
        make_trade_rows(*row_overrides),
        TRADE_SCHEMA,
    )
    latest_df = streams.stream_latest_records(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    expected = [
        (1, 2, hours_after_start(-1)),
        *((row_id, 1, hours_after_start(0)) for row_id in range(2, 1001)),
    ]
    assert (
        collect_sorted_rows(latest_df, "row_id", "versions", "first_fetched_at")
        == expected
    )
    assert shuffled_counts == [2]


def test_newer_revision_resolves_alert_but_late_stale_version_does_not(spark, tmp_path):
    landing_dir = tmp_path / "trade_flows.parquet"
    landing_dir.mkdir()
    steps = [
        ({"primary_value": 10.0, "fetched_at": hours_after_start(2)}, []),
        (
            {
                "primary_value": 21.0,
                "flow_code": "X",
                "reporter_iso": "BBB",
                "partner_iso": "AAA",
            },
            [(10.0, 21.0)],
        ),
        ({"primary_value": 20.0, "fetched_at": hours_after_start(1)}, [(10.0, 21.0)]),
        ({"primary_value": 10.5, "fetched_at": hours_after_start(9000)}, []),
    ]
    trade_df = stream_table(spark, str(tmp_path), "trade_flows")
    alert_stream = start_mirror_alerts(
        trade_df, f"{tmp_path}/alerts", "50 milliseconds"
    )
    try:
        for batch_id, (row, expected) in enumerate(steps):
            write_rows(
                tmp_path / "arriving",
                make_trade_rows({"row_id": batch_id, **row}),
                TRADE_SCHEMA,
            )
            (tmp_path / "arriving").rename(landing_dir / f"{batch_id}.parquet")
            alert_stream.query.processAllAvailable()
            assert (
                collect_sorted_rows(alert_stream.read(), "import_value", "export_value")
                == expected
            )
    finally:
        alert_stream.query.stop()
