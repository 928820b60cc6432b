"""Rule-based quality filtering for documents and their source hosts."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.names import as_column
from tradeloom.llm.batches import map_slices, to_utf8_bytes
from tradeloom.llm.documents import broadcast_if_small, pack_rows, unpack_rows
from tradeloom.plans.workspace import materialize

METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = b"#*$%&|<>"

# Bounds on the prior strength, in documents. The upper bound applies when hosts differ only by sampling noise.
PRIOR_STRENGTH_RANGE = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate per host. Percentages are relative to word count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_host_failure_rate: float = 0.5


def evaluate_document_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols``, the host, quality metrics and pass/fail flags for every row of ``docs``.

    A document is ``kept`` if it passes all rules and its host is not rejected. Documents with a null host skip the
    host check. Duplicate rows each count towards the host's failure rate. Text is read once and never shuffled.
    """
    checked_df = materialize(
        check_rules(docs, rules, list(dict.fromkeys([*keep_cols, host])))
    )
    host_quality_df = evaluate_host_quality(
        checked_df, rules.max_host_failure_rate, host
    ).withColumnRenamed("host", "key")
    is_host_rejected = F.coalesce("rejected", F.lit(False))
    return unpack_rows(
        pack_rows(checked_df, as_column(host)).join(
            broadcast_if_small(host_quality_df), "key", "left"
        ),
        kept=~F.col("row.rule_failed") & ~is_host_rejected,
        host_failure_rate=F.col("failure_rate"),
        host_rejected=is_host_rejected,
    )


def check_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add text metrics and the flags ``base_failed`` (too short or repetitive) and ``rule_failed`` (any rule).

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram. Null or empty text scores 0 on every metric and
    therefore fails. A metric equal to its threshold passes.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    exceeds_symbol_limit = (
        100 * F.col("n_symbols") > rules.max_symbol_percent * word_count
    )
    metrics_df = map_slices(
        docs, "text", _compute_batch_metrics, METRICS_SCHEMA, keep_cols
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "rule_failed": base_failed | exceeds_symbol_limit}
    )


def evaluate_host_quality(
    checked_df: DataFrame, max_failure_rate: float, host: str = "source"
) -> DataFrame:
    """Return ``documents``, ``failures``, the smoothed ``failure_rate`` and a ``rejected`` flag for each ``host``.

    A host is rejected if its rate exceeds ``max_failure_rate``. The rate is the posterior mean under a beta prior
    fitted to all hosts, so a few failures do not reject a small host, while large hosts stay near their observed rate.
    """
    by_host = checked_df.filter(as_column(host).isNotNull()).groupBy(
        as_column(host).alias("host")
    )
    host_counts_df = materialize(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("rule_failed").alias("failures")
        )
    )
    prior_mean, prior_strength = estimate_beta_prior(host_counts_df)
    failure_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    return host_counts_df.withColumns(
        {"failure_rate": failure_rate, "rejected": failure_rate > max_failure_rate}
    )


def estimate_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host failure rates by Kleinman's method of moments."""
    doc_count = F.col("documents").cast("double")
    failure_count = F.col("failures").cast("double")
    sums_df = host_counts_df.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failure_count),
        F.sum(doc_count * doc_count),
        F.sum(failure_count * failure_count / doc_count),
    )
    (
        num_hosts,
        total_docs,
        total_failures,
        squared_doc_counts,
        weighted_squared_failures,
    ) = sums_df.first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    mean = total_failures / total_docs if num_hosts else 0.0
    if num_hosts < 2 or total_docs == num_hosts or mean in (0, 1):
        return mean, max_strength
    overdispersion = (weighted_squared_failures - total_failures * mean) / (
        mean * (1 - mean)
    ) - (num_hosts - 1)
    if overdispersion <= 0:
        return mean, max_strength
    strength = (
        total_docs - squared_doc_counts / total_docs - (num_hosts - 1)
    ) / overdispersion - 1
    return mean, min(max(strength, min_strength), max_strength)


def _compute_batch_metrics(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_compute_text_metrics(text) for text in to_utf8_bytes(texts)], np.int64
    ).T


def _compute_text_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbol_count = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
