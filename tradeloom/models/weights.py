"""Impute a record's net weight from its value and the product's typical price per kilogram."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.numbers import bounded_exp, is_positive
from tradeloom.plans.sizing import lookup
from tradeloom.plans.workspace import materialize

# Prior strength: the record count at which an exporter's own price is weighted equally with the product's.
PRIOR_LINES = 1.5

# Cap on the difference between exporter and product log prices. A 1,000x weight error shifts the log price by 6.9.
MAX_PREMIUM = 1.0

# Code prefix lengths for the product, heading, chapter and all-goods levels.
_PRODUCT_PREFIX_LENGTHS = (6, 4, 2, 0)


def estimate_weights(imports: DataFrame, held_out_year: int) -> DataFrame:
    """Compute ``predicted_wgt`` for records without a known weight and for all records in the held-out year.

    The price is the product's median, falling back to the longest code prefix with data, adjusted towards the
    exporter's own median for the product. Medians are robust to weights mistakenly entered in tonnes or grams.
    """
    records = imports.withColumn(
        "known_wgt", F.when(is_positive("net_wgt"), F.col("net_wgt"))
    )
    is_training = F.col("known_wgt").isNotNull() & (F.col("year") != held_out_year)
    exporter_prices = materialize(
        records.filter(is_training)
        .groupBy("cmd_code", "exporter")
        .agg(
            F.expr(
                "percentile_approx(ln(primary_value) - ln(known_wgt), 0.5, 1000) AS own_price"
            ),
            F.count("*").alias("own_lines"),
        )
    )
    prefixes = F.explode(
        F.array(
            *(F.substring("cmd_code", 1, digits) for digits in _PRODUCT_PREFIX_LENGTHS)
        )
    )
    prefix_prices = lookup(
        exporter_prices.groupBy("cmd_code")
        .agg(F.expr("percentile(own_price, 0.5, own_lines) AS price"))
        .select(prefixes.alias("family"), "price")
        .groupBy("family")
        .agg(F.median("price"))
    )

    to_predict = records.filter(~is_training).join(
        lookup(exporter_prices), ["cmd_code", "exporter"], "left"
    )
    for digits in _PRODUCT_PREFIX_LENGTHS:
        matches_prefix = F.substring("cmd_code", 1, digits) == F.col(f"family_{digits}")
        to_predict = to_predict.join(
            prefix_prices.toDF(f"family_{digits}", f"price_{digits}"),
            matches_prefix,
            "left",
        )
    base_log_price = F.coalesce(
        *(f"price_{digits}" for digits in _PRODUCT_PREFIX_LENGTHS), F.lit(0.0)
    )
    premium = F.greatest(
        F.least(F.col("own_price") - base_log_price, F.lit(MAX_PREMIUM)),
        F.lit(-MAX_PREMIUM),
    )
    shrinkage_factor = F.coalesce(
        F.col("own_lines") / (F.col("own_lines") + PRIOR_LINES), F.lit(0.0)
    )
    predicted = bounded_exp(
        F.ln("primary_value") - base_log_price - shrinkage_factor * premium
    )
    return to_predict.select(
        "row_id",
        "cmd_code",
        "primary_value",
        "known_wgt",
        predicted.alias("predicted_wgt"),
    )
