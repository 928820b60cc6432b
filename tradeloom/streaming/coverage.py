"""Maintain a streaming coverage report while a download runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.numbers import finite_or_null
from tradeloom.operators.moments import partial_moments, pool_moments
from tradeloom.operators.records import SLICE_KEY
from tradeloom.operators.trade import with_year
from tradeloom.plans.frames import literal_frame
from tradeloom.streaming.queries import RunningStream, start_merge_stream


def start_coverage(
    trade: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain a table of row, partner and missing-value counts and value statistics by year and reporter.

    Streaming does not support distinct counts, so the state has one fixed-size row per year, reporter and partner.
    It scales with the number of countries rather than rows, and each batch aggregates it into a new report.
    """
    pair_stats = (
        with_year(trade)
        .dropna(subset=SLICE_KEY)
        .groupBy(*SLICE_KEY, "partner_iso")
        .agg(
            F.count("*").alias("row_count"),
            F.max("fetched_at").alias("last_fetched_at"),
            *partial_moments(finite_or_null("primary_value")),
        )
    )
    schema = _build_coverage_report(
        literal_frame(trade.sparkSession, [], pair_stats.schema)
    ).schema
    return start_merge_stream(
        pair_stats,
        output_dir,
        trigger_interval,
        mode="complete",
        combine=lambda _, state: _build_coverage_report(state),
        schema=schema,
    )


def _build_coverage_report(pair_stats: DataFrame) -> DataFrame:
    reporter_stats = pool_moments(
        pair_stats,
        SLICE_KEY,
        F.sum("row_count").alias("row_count"),
        F.count("partner_iso").alias("partner_count"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    return reporter_stats.selectExpr(
        *SLICE_KEY,
        "row_count",
        "partner_count",
        "row_count - count AS missing_values",
        *(
            f"{statistic} AS {statistic}_value"
            for statistic in ("mean", "min", "max", "std")
        ),
        "last_fetched_at",
    )
