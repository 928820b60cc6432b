"""Lookup table mapping ISO3 country codes to the numeric codes used in trade reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.config import deduplicate_entries, is_wildcard
from tradeloom.functions.text import strip, zero_pad
from tradeloom.plans.frames import literal_frame


def clean_mapping(mapping: DataFrame) -> DataFrame:
    """Normalise a manually maintained mapping, keeping the last non-empty ``country_code`` for each ``iso3``."""
    normalised = mapping.select(
        "line_no",
        F.upper(strip(F.col("iso3").cast("string"))).alias("iso3"),
        strip(F.col("country_code").cast("string")).alias("country_code"),
    )
    non_empty = normalised.filter("iso3 != '' AND country_code != ''")
    return non_empty.groupBy("iso3").agg(
        F.max_by(zero_pad("country_code"), "line_no").alias("country_code")
    )


def merge_country_codes(
    builtin: DataFrame, mapping: DataFrame | None = None
) -> DataFrame:
    """Extend the built-in codes with countries found only in ``mapping``, tagging each row with its ``source``."""
    codes = builtin.select("iso3", "country_code", F.lit("builtin").alias("source"))
    if mapping is None:
        return codes
    mapping_only = clean_mapping(mapping).join(codes, "iso3", "left_anti")
    return codes.unionByName(mapping_only.withColumn("source", F.lit("mapping")))


def select_reporters(codes: DataFrame, reporters: Sequence[str]) -> DataFrame:
    """Look up each requested country's ``reporter_code`` case-insensitively, skipping unknown countries."""
    selected = (
        codes
        if is_wildcard(reporters)
        else codes.filter(F.col("iso3").isin(_normalise_entries(reporters)))
    )
    return selected.selectExpr("country_code AS reporter_code")


def select_economies(
    codes: DataFrame, reporters: Sequence[str], partners: Sequence[str]
) -> DataFrame:
    """Return each ``economy`` in either list, known or not. A wildcard adds all known codes; duplicates may occur."""
    entries = [
        [code] for code in _normalise_entries([*reporters, *partners]) if code != "ALL"
    ]
    requested = literal_frame(codes.sparkSession, entries, "economy string")
    return (
        requested.union(codes.select("iso3"))
        if is_wildcard(reporters) or is_wildcard(partners)
        else requested
    )


def _normalise_entries(entries: Sequence[str]) -> list[str]:
    return [entry.upper() for entry in deduplicate_entries(entries)]
