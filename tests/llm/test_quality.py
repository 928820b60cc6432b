"""Test quality rules against SQL and hand-computed values, and host filtering against known failure rates."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_sorted_rows
from tradeloom.llm.jobs import judge_quality
from tradeloom.llm.jobs_sql import QUALITY_VERDICTS_SQL
from tradeloom.llm.quality import (
    PRIOR_STRENGTH_RANGE,
    estimate_beta_prior,
    check_rules,
    evaluate_document_quality,
)
from tradeloom.plans.frames import literal_frame

HOST_STATS_SCHEMA = "documents long, failures long"


def test_sample_results_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        assert_tables_equal(
            judge_quality(spark, sample_dir),
            pa.table(connection.sql(QUALITY_VERDICTS_SQL)),
        )


def test_quality_metrics_for_edge_case_texts(spark):
    boundary_text = " ".join(["so"] * 25 + [f"w{i:02}" for i in range(25)])
    expected = {
        None: (0, 0, 0, 0, 0, True, True),
        " \n \n": (0, 0, 0, 0, 0, True, True),
        "é\u00a0\U0001f30d\v<b>\n\nx\nx \nx\n": (5, 9, 2, 1, 0, True, True),
        "a b c d a b\nc a a a a": (11, 11, 0, 0, 10, True, True),
        boundary_text: (50, 125, 0, 0, 25, False, False),
        f"so {boundary_text}": (51, 127, 0, 0, 26, True, True),
        f"{boundary_text}#*$%&|": (50, 131, 6, 0, 25, False, True),
        "again\n" * 200_000: (200_000, 1_000_000, 0, 199_999, 200_000, True, True),
    }
    actual = check_rules(
        with_conflicting_columns(make_corpus_df(spark, expected), "n_words")
    ).collect()
    assert {row.text: row[-7:] for row in actual} == expected
    assert_conflicting_columns_unchanged(actual)


def test_rejects_low_quality_host_only_with_enough_documents(spark):
    host_stats = {
        "spam": (40, 30),
        "tiny": (3, 2),
        None: (10, 9),
        **{f"fine{n}": (40, n % 6) for n in range(30)},
    }
    rows = [
        (None, host, None if n < num_failures else generate_text(1))
        for host, (num_docs, num_failures) in host_stats.items()
        for n in range(num_docs)
    ]
    quality_df = evaluate_document_quality(
        literal_frame(spark, rows, "doc_id long, host string, text string"), host="host"
    )
    actual = collect_sorted_rows(
        quality_df.filter("host IS NULL OR host > 'g'")
        .groupBy("host", "host_rejected", "kept")
        .count()
    )
    assert actual == [
        ("spam", True, False, 40),
        ("tiny", False, False, 2),
        ("tiny", False, True, 1),
        (None, False, False, 9),
        (None, False, True, 1),
    ]


def test_recovers_beta_prior_from_host_stats(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 5000)
    host_stats_df = literal_frame(
        spark,
        zip(doc_counts, rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))),
        HOST_STATS_SCHEMA,
    )
    assert estimate_beta_prior(host_stats_df) == pytest.approx((0.2, 10), rel=0.08)


@pytest.mark.parametrize(
    "hosts", [[], [(9, 3)], [(5, 0), (7, 0)], [(1, 1), (1, 0)], [(10, 2), (20, 4)]]
)
def test_indistinguishable_hosts_give_max_prior_strength(spark, hosts):
    assert (
        estimate_beta_prior(literal_frame(spark, hosts, HOST_STATS_SCHEMA))[1]
        == PRIOR_STRENGTH_RANGE[1]
    )
