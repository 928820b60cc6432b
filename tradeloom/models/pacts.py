"""Event study of the effect of trade agreements on trade, following Baier and Bergstrand.

Ordered-pair fixed effects control for selection: countries that sign agreements tend to trade heavily anyway.
Exporter-year and importer-year fixed effects absorb country-level shocks.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.numbers import whole_number
from tradeloom.functions.pairs import PAIR_COLUMNS
from tradeloom.functions.text import is_present
from tradeloom.models.absorption import absorb_fixed_effects
from tradeloom.models.design import COUNTRY_YEAR_EFFECTS, ORDERED_PAIR
from tradeloom.models.linear import clustered_standard_errors, least_squares
from tradeloom.operators.flows import sum_trade_by
from tradeloom.operators.gravity import select_pair_lines
from tradeloom.operators.panel import add_gravity
from tradeloom.plans.frames import literal_frame

# Event-time phases, each measured against a baseline of the years well before the agreement. The pair data
# skips years, so the exact start date within the entry window is unknown. The two years before that window
# are a placebo test: an effect there indicates a pre-trend.
PHASES = {
    "before_entry": "year BETWEEN last_without - 1 AND last_without",
    "entry_window": "year < first_with AND (last_without IS NULL OR year > last_without)",
    "years_0_to_2": "in_force AND year - first_with <= 2",
    "years_3_to_5": "in_force AND year - first_with BETWEEN 3 AND 5",
    "years_6_to_9": "in_force AND year - first_with BETWEEN 6 AND 9",
    "years_10_on": "in_force AND year - first_with >= 10",
    "after_exit": "year >= first_after",
}

_NORMAL_97_5 = 1.959963984540054


def get_agreement_dates(raw_gravity: DataFrame) -> DataFrame:
    """Return the agreement entry and exit years, if any, for each unordered pair with a known ``pact_type``.

    ``first_with`` is the first year with an agreement, ``last_without`` is the last earlier year without one,
    and ``first_after`` is the first year without one after the last year with one.
    """
    pact_type = F.col("pact_type")
    year = F.col("year")
    is_known = is_present(pact_type) & pact_type.rlike(
        r"(?i)\A\s*(?!unknown\s*\z)\p{L}"
    )
    records = (
        select_pair_lines(raw_gravity)
        .filter(is_known)
        .select(
            *PAIR_COLUMNS,
            whole_number("ref_year").cast("long").alias("year"),
            (~pact_type.rlike(r"(?i)\A\s*(?:no|none)\b")).alias("has_pact"),
        )
    )
    pair_years = (
        records.filter(year.isNotNull())
        .groupBy(*PAIR_COLUMNS, "year")
        .agg(F.bool_or("has_pact").alias("has_pact"))
    )
    window = Window.partitionBy(*PAIR_COLUMNS)
    pact_year = F.when(F.col("has_pact"), year)
    with_bounds = pair_years.withColumns(
        {
            "first_with": F.min(pact_year).over(window),
            "last_with": F.max(pact_year).over(window),
        }
    )
    return with_bounds.groupBy(*PAIR_COLUMNS, "first_with").agg(
        F.max(F.when(year < F.col("first_with"), year)).alias("last_without"),
        F.min(F.when(year > F.col("last_with"), year)).alias("first_after"),
        F.count("*").alias("years_known"),
    )


def estimate_agreement_effects(imports: DataFrame, raw_gravity: DataFrame) -> DataFrame:
    """Regress each pair's log annual imports on the ``PHASES`` indicators and return one row per phase.

    ``trade_change`` is the coefficient as a relative change (0.2 means 20% more trade), with a 95% confidence
    interval from standard errors clustered by ordered pair. Estimates are null for unidentified phases.
    """
    pairs = add_gravity(
        sum_trade_by(imports, "year", *ORDERED_PAIR), get_agreement_dates(raw_gravity)
    ).filter("years_known > 0")
    flagged = pairs.withColumn(
        "in_force",
        F.expr("year >= first_with AND (first_after IS NULL OR year < first_after)"),
    )
    indicators = [
        f"if({condition}, 1d, 0d) AS {phase}" for phase, condition in PHASES.items()
    ]
    observations = flagged.selectExpr(
        "year", *ORDERED_PAIR, *indicators, "ln(trade_value) AS ln_value"
    )

    columns = [*PHASES, "ln_value"]
    absorbed = absorb_fixed_effects(
        observations, [ORDERED_PAIR, *COUNTRY_YEAR_EFFECTS], columns, keep=ORDERED_PAIR
    )
    coefficients = least_squares(absorbed.gram, absorbed.scale)
    std_errors = clustered_standard_errors(
        absorbed.residuals, columns, absorbed.gram, coefficients, ORDERED_PAIR
    )

    # The sum of squares of a 0/1 indicator is the number of observations in its phase.
    rows = [
        (
            phase,
            position,
            int(phase_obs),
            absorbed.n_obs,
            *((None, None) if math.isnan(coef) else (coef, std_error)),
        )
        for position, (phase, phase_obs, coef, std_error) in enumerate(
            zip(PHASES, absorbed.scale, coefficients, std_errors), 1
        )
    ]
    schema = "term string, position int, phase_obs bigint, n_obs bigint, coefficient double, std_error double"
    return literal_frame(
        imports.sparkSession, rows if absorbed.n_obs else [], schema
    ).selectExpr(
        "*",
        "expm1(coefficient) AS trade_change",
        f"expm1(coefficient - {_NORMAL_97_5}d * std_error) AS change_low",
        f"expm1(coefficient + {_NORMAL_97_5}d * std_error) AS change_high",
    )
