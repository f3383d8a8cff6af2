"""Approximate reports built on sketches whose size does not grow with the number of payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.periods import month_start
from stipend.operators.selection import join_municipalities, filter_reference_year
from stipend.reports.profiles import rollup_label_columns, roll_up

# Sketches keep 2^14 entries, for a standard error of 0.8%. A 5% error is six standard errors.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def municipality_sketches(
    payments: DataFrame, municipalities: DataFrame, *, year: int = defaults.YEAR
) -> DataFrame:
    """Count payments and build a HyperLogLog of persons per municipality and month of `year`."""
    return (
        filter_reference_year(payments, year)
        .groupBy("municipality_id", F.month("reference_month").alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg("person_id", SKETCH_BITS).alias("persons"),
        )
        .join(municipalities.select("municipality_id", "state"), "municipality_id")
    )


def approx_beneficiary_rollup(
    sketches: DataFrame, *, year: int = defaults.YEAR
) -> DataFrame:
    """Roll up `municipality_sketches` to payment counts and person estimates by area and period."""
    rollup = roll_up(
        sketches,
        F.sum("payments").alias("payments"),
        F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("persons_estimate"),
    )
    return rollup.select(*rollup_label_columns(year), "payments", "persons_estimate")


def state_sketches(
    payments: DataFrame, municipalities: DataFrame, *, year: int = defaults.YEAR
) -> DataFrame:
    """Build a theta sketch of persons per state and month of `year`, for set intersections."""
    return (
        join_municipalities(filter_reference_year(payments, year), municipalities)
        .groupBy("state", month_start("reference_month").alias("month"))
        .agg(F.theta_sketch_agg("person_id", SKETCH_BITS).alias("persons"))
    )


def approx_retention(sketches: DataFrame) -> DataFrame:
    """Estimate persons retained per state from each month to each later one via `state_sketches`."""
    month = F.col("month")
    remaining_months = F.sequence(
        month, F.add_months(F.trunc(month, "year"), 11), F.expr("INTERVAL 1 MONTH")
    )
    from_sketches = sketches.select(
        "state",
        month.alias("from_month"),
        F.explode(remaining_months).alias("to_month"),
        "persons",
    ).filter(F.col("to_month") > F.col("from_month"))
    to_sketches = sketches.select(
        "state", month.alias("to_month"), F.col("persons").alias("later")
    )
    retained = F.theta_sketch_estimate(F.theta_intersection("persons", "later"))
    return from_sketches.join(to_sketches, ["state", "to_month"]).select(
        "state", "from_month", "to_month", retained.alias("retained_estimate")
    )


def approx_amount_quantiles(
    payments: DataFrame,
    *,
    year: int = defaults.YEAR,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate amount percentiles per municipality; each estimate is an observed amount."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        filter_reference_year(payments, year)
        .groupBy("municipality_id")
        .agg(
            F.count("*").alias("payments"),
            F.percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode("amounts").alias("position", "amount_estimate"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("position")])
        .select("municipality_id", "percentile", "payments", "amount_estimate")
    )
