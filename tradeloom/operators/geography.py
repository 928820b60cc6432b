"""Distribution of trade and GDP by distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.config import GDP
from tradeloom.operators.flows import sum_trade_by
from tradeloom.operators.gravity import expand_pair_directions
from tradeloom.operators.indicators import FOUR_DIGIT_YEAR, pivot_indicators
from tradeloom.operators.panel import add_gravity

UNKNOWN_BAND = -1


def remoteness(gravity: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Compute each country's GDP-weighted mean distance to all other countries, per year."""
    distances = expand_pair_directions(gravity.filter("distw_harmonic > 0"))
    gdp = pivot_indicators(raw_indicators, {GDP: "gdp"}, FOUR_DIGIT_YEAR).filter(
        "gdp > 0"
    )
    partners = distances.join(gdp, F.col("destination") == F.col("country_iso"))
    return partners.groupBy("year", F.col("origin").alias("country")).agg(
        F.count("*").alias("partner_count"),
        F.expr("sum(distw_harmonic * gdp) / sum(gdp) AS remoteness"),
    )


def trade_by_distance_band(
    imports: DataFrame, gravity: DataFrame, width_km: int = 1000
) -> DataFrame:
    """Aggregate trade by year and distance band, with subtotals for contiguous and common-language pairs."""
    pairs = add_gravity(sum_trade_by(imports, "year", "exporter", "importer"), gravity)
    distance = F.col("distw_harmonic")
    value = F.col("trade_value")
    band = F.when(
        distance >= 0, (distance - distance % width_km).try_cast("long")
    ).otherwise(UNKNOWN_BAND)
    bands = pairs.groupBy("year", band.alias("band_km")).agg(
        F.count("*").alias("pair_count"),
        F.sum(value).alias("trade_value"),
        F.sum(F.when(F.col("contig") == 1, value).otherwise(0.0)).alias("contig_value"),
        F.sum(F.when(F.col("comlang_off") == 1, value).otherwise(0.0)).alias(
            "comlang_value"
        ),
    )
    return bands.withColumn(
        "share", value / F.sum(value).over(Window.partitionBy("year"))
    )
