"""Reconcile reported totals against their detail rows, and importer reports against exporter reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tradeloom.config import WORLD_CODE, Choice, TradeSlice
from tradeloom.functions.numbers import is_finite
from tradeloom.functions.text import extract_chapter
from tradeloom.operators.flows import FLOW_KEY, sum_imports_and_exports_by
from tradeloom.operators.trade import select_slice, with_year
from tradeloom.plans.sizing import lookup, get_partition_count
from tradeloom.plans.workspace import materialize


def reconcile_chapter_totals(trade_df: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Compare each reported chapter total with the sum of its six-digit lines and assign a ``status``."""
    keys = ["year", "reporter_iso", "partner_iso", "flow_code"]
    bilateral_df = _select_rows_with_value(trade_df, ("AG2", "AG6"), keys).filter(
        F.col("partner_iso") != WORLD_CODE
    )
    is_line = F.length("cmd_code") == 6
    value = F.col("primary_value")
    chapters_df = _repartition_and_group(
        bilateral_df.withColumn("chapter", extract_chapter("cmd_code")),
        [*keys, "chapter"],
        trade_df.count(),
    ).agg(
        F.sum(F.when(~is_line, value)).alias("chapter_value"),
        F.sum(F.when(is_line, value)).alias("line_value"),
        F.count_distinct(F.when(is_line, F.col("cmd_code"))).alias("line_count"),
    )
    chapter_total = F.col("chapter_value")
    line_total = F.col("line_value")
    status = (
        F.when(chapter_total.isNull(), "no_total")
        .when(line_total.isNull(), "no_lines")
        .when(F.abs(chapter_total - line_total) < tolerance, "match")
        .otherwise("differs")
    )
    return chapters_df.withColumn("status", status)


def reconcile_world_totals(trade_df: DataFrame) -> DataFrame:
    """Compare each reported world total with the sum over partners. ``coverage`` is the partner-to-world ratio."""
    keys = ["year", "reporter_iso", "flow_code", "cmd_code"]
    is_world = F.col("partner_iso").eqNullSafe(WORLD_CODE)
    value = F.col("primary_value")
    products_df = _repartition_and_group(
        _select_rows_with_value(trade_df, None, keys), keys, trade_df.count()
    ).agg(
        F.sum(F.when(is_world, value)).alias("world_value"),
        F.sum(F.when(is_world, 0.0).otherwise(value)).alias("partner_value"),
        F.count_distinct(F.when(~is_world, F.col("partner_iso"))).alias(
            "partner_count"
        ),
    )
    coverage = F.try_divide("partner_value", "world_value")
    return products_df.filter("world_value IS NOT NULL").withColumn(
        "coverage", coverage
    )


def compare_mirror_flows(lines_df: DataFrame) -> DataFrame:
    """Compare both reports of each product flow. ``best_value`` is the import value, or the export value if null."""
    import_value = F.col("import_value")
    export_value = F.col("export_value")
    reported_by = (
        F.when(export_value.isNull(), "importer")
        .when(import_value.isNull(), "exporter")
        .otherwise("both")
    )
    return sum_imports_and_exports_by(lines_df, "year", *FLOW_KEY).withColumns(
        {
            "ratio": import_value / export_value,
            "best_value": F.coalesce(import_value, export_value),
            "reported_by": reported_by,
        }
    )


def reconciled_flows(
    lines_df: DataFrame, max_log_ratio: float = 2.0, prior_weight: int = 10
) -> DataFrame:
    """Compute a reliability-weighted ``reconciled_value`` for each product flow, at exporter prices.

    Imports include freight and insurance, so they are divided by ``markup``, the geometric mean import/export ratio
    of all flows reported by both sides. The residuals of the log ratios, with each ratio clipped to ``max_log_ratio``,
    give every country a variance as importer and as exporter, shrunk towards the overall variance by
    ``prior_weight`` pseudo-observations. ``importer_weight`` is the importer's inverse-variance weight in the
    geometric mean of the two reports.
    """
    flows_df = materialize(sum_imports_and_exports_by(lines_df, "year", *FLOW_KEY))
    log_ratio = F.greatest(
        F.least(F.ln("import_value") - F.ln("export_value"), F.lit(max_log_ratio)),
        F.lit(-max_log_ratio),
    )
    log_ratios_df = flows_df.dropna().select(
        "exporter", "importer", log_ratio.alias("gap")
    )
    mean, variance = (
        stat or 0.0
        for stat in log_ratios_df.agg(F.avg("gap"), F.var_pop("gap")).first()
    )

    country_variance = (F.sum((F.col("gap") - mean) ** 2) + prior_weight * variance) / (
        F.count("*") + prior_weight
    )
    variances_df = flows_df
    for role in ("importer", "exporter"):
        variances_df = variances_df.join(
            lookup(
                log_ratios_df.groupBy(role).agg(
                    country_variance.alias(f"{role}_variance")
                )
            ),
            role,
            "left",
        )
    weight_sql = """
        CASE WHEN export_value IS NULL THEN 1 WHEN import_value IS NULL THEN 0
             ELSE coalesce(try_divide(exporter_variance, importer_variance + exporter_variance), 0.5) END
    """
    weighted_df = variances_df.fillna(
        variance, ["importer_variance", "exporter_variance"]
    ).select(
        *flows_df.columns,
        F.exp(F.lit(mean)).alias("markup"),
        F.expr(weight_sql).alias("importer_weight"),
    )
    import_factor = F.expr("coalesce(pow(import_value / markup, importer_weight), 1)")
    export_factor = F.expr("coalesce(pow(export_value, 1 - importer_weight), 1)")
    return weighted_df.withColumn("reconciled_value", import_factor * export_factor)


def _select_rows_with_value(
    trade_df: DataFrame, levels: Choice, keys: Sequence[str]
) -> DataFrame:
    valid_df = select_slice(
        trade_df, TradeSlice(cmd_level=levels, flow_code=None)
    ).filter(is_finite("primary_value"))
    return with_year(valid_df).dropna(subset=list(keys))


def _repartition_and_group(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> GroupedData:
    """Group by ``keys`` with a single shuffle, using enough fixed-size partitions for ``max_rows`` rows.

    A distinct count keeps an entry for nearly every trade row, so map-side aggregation saves little,
    and Spark would size partitions by compressed bytes, a small fraction of the entries' in-memory size.
    """
    return df.repartition(get_partition_count(df, max_rows), *keys).groupBy(*keys)
