"""Row-level trade validation, cross-table country code audits and download completeness checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.config import WORLD_CODE
from tradeloom.functions.names import quoted, require_columns
from tradeloom.functions.numbers import is_finite, whole_number
from tradeloom.functions.text import is_digits, strip
from tradeloom.plans.frames import union_by_name
from tradeloom.plans.sizing import lookup, broadcast_if_small

CHECKED_COLUMNS = (
    "row_id",
    "ref_period",
    "reporter_iso",
    "partner_iso",
    "cmd_code",
    "primary_value",
)

# Number of reporters requested per download batch.
REQUESTS_PER_BATCH = 20


def with_validation_errors(trade: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of the validation rules each row fails. A null fails its column's rule."""
    require_columns(trade, CHECKED_COLUMNS, "The trade table")
    df = _flag_first_occurrences(trade)
    known_codes = lookup(codes.select("iso3", F.lit(True)))
    for role in ("reporter", "partner"):
        df = df.join(
            known_codes.toDF(f"{role}_iso", f"_known_{role}"), f"{role}_iso", "left"
        )

    rules = {
        "bad_year": whole_number("ref_period").isNotNull(),
        "bad_reporter": F.col("_known_reporter"),
        "bad_partner": F.col("_known_partner") | (F.col("partner_iso") == WORLD_CODE),
        "bad_product": (F.col("cmd_code") == "TOTAL") | is_digits("cmd_code", 2, 4, 6),
        "bad_value": is_finite("primary_value") & (F.col("primary_value") >= 0),
        "repeated": F.col("_is_first"),
    }
    violations = [
        F.when(is_valid, None).otherwise(reason) for reason, is_valid in rules.items()
    ]
    return df.select(
        *map(quoted, trade.columns),
        F.array_compact(F.array(*violations)).alias("reasons"),
    )


def _flag_first_occurrences(trade: DataFrame) -> DataFrame:
    """Add ``_is_first``, which is null for rows that duplicate the content of a row with a lower ``row_id``.

    Only row hashes are shuffled to find the few duplicate candidates, and only those are compared in full.
    Duplicates are pre-aggregated before both shuffles and joined back on ``row_id``, so large groups cause no skew.
    """
    dedup_key = [
        quoted(name) for name in trade.columns if name not in ("row_id", "fetched_at")
    ]
    hashed = trade.withColumn("_hash", F.xxhash64(*dedup_key))
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = hashed.join(duplicate_hashes, "_hash", "left_semi")
    first_ids = (
        candidates.groupBy(*dedup_key)
        .agg(F.min("row_id").alias("row_id"))
        .selectExpr("row_id", "true AS _is_first")
    )
    unique = hashed.join(duplicate_hashes, "_hash", "left_anti").withColumn(
        "_is_first", F.lit(True)
    )
    return unique.unionByName(
        candidates.join(first_ids.hint("merge"), "row_id", "left")
    )


def count_codes(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Count occurrences of each ``code`` per column. ``aliases`` maps input columns to count column names."""
    exploded = df.select(F.posexplode(F.array(*aliases)).alias("place", "code")).filter(
        "code IS NOT NULL"
    )
    counts = [
        F.count_if(F.col("place") == index).alias(name)
        for index, name in enumerate(aliases.values())
    ]
    return exploded.groupBy("code").agg(*counts)


def audit_codes(codes: DataFrame, *counts: DataFrame) -> DataFrame:
    """Merge ``count_codes`` results by code, adding ``is_known`` and a ``suggested`` fix for case or whitespace."""
    all_counts = union_by_name(counts)
    count_columns = all_counts.columns[1:]
    totals = all_counts.groupBy("code").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )
    known_codes = lookup(codes.select("iso3"))
    matched = totals.join(
        known_codes.toDF("exact"), F.col("code") == F.col("exact"), "left"
    ).join(
        known_codes.toDF("repaired"),
        F.upper(strip("code")) == F.col("repaired"),
        "left",
    )
    return matched.selectExpr(
        "code",
        *count_columns,
        "exact IS NOT NULL AS is_known",
        "if(exact IS NULL, repaired, NULL) AS suggested",
    )


def find_pending_requests(
    requested: DataFrame, outcomes: DataFrame, batch_size: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Return requests that have no successful response yet, with attempt counts and per-year batch numbers."""
    key = ["request_year", "reporter_code"]
    attempts = outcomes.groupBy(*key).agg(
        F.count("*").alias("attempts"),
        F.max("fetched_at").alias("last_tried"),
        F.bool_or(F.col("outcome").isin("ok", "empty")).alias("is_answered"),
    )
    requests = requested.withColumnRenamed("year", "request_year").join(
        attempts, key, "left"
    )
    pending = (
        requests.filter("is_answered IS NOT TRUE")
        .drop("is_answered")
        .fillna(0, ["attempts"])
    )
    row_number = F.row_number().over(
        Window.partitionBy("request_year").orderBy("reporter_code")
    )
    return pending.withColumn("batch_no", F.ceil(row_number / batch_size).cast("int"))
