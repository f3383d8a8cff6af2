"""Payment amount statistics by municipality and by state."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.money import percent, ratio, total
from stipend.operators.ordering import exact_percentile, rank_histogram
from stipend.operators.selection import (
    amount_summaries,
    join_municipalities,
    filter_reference_year,
)


def top_municipalities(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    focus_states: Sequence[str] = defaults.FOCUS_STATES,
    year: int = defaults.YEAR,
    n: int = defaults.RANKING_SIZE,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return the top `n` municipalities by mean payment, in the focus states and nationally.

    Municipalities with the same name and state are grouped together. Ties share a rank, but each
    list is capped at `n` rows, with state and then name as tiebreakers.
    """
    summaries = summaries or amount_summaries(filter_reference_year(payments, year))
    candidates = (
        summaries.join(municipalities, "municipality_id")
        .groupBy("municipality_name", "state")
        .agg(
            total("total_amount").alias("total_amount"),
            F.sum("payments").alias("payments"),
        )
        .withColumn("exact_mean", F.col("total_amount") / F.col("payments"))
        .withColumn("category", F.explode(F.lit(["focus", "national"])))
        .filter((F.col("category") == "national") | F.col("state").isin(*focus_states))
    )
    category_window = Window.partitionBy("category")
    mean_desc = F.desc("exact_mean")
    row_number = F.row_number().over(
        category_window.orderBy(mean_desc, "state", "municipality_name")
    )
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= n)
        .select(
            "category",
            F.rank()
            .over(category_window.orderBy(mean_desc))
            .cast("long")
            .alias("ranking"),
            "municipality_name",
            "state",
            ratio("total_amount", "payments").alias("avg_amount"),
        )
        .orderBy("ranking", "category", "state", "municipality_name")
    )


def value_band_split(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    focus_states: Sequence[str] = defaults.FOCUS_STATES,
    year: int = defaults.YEAR,
    cutoff: Decimal = defaults.HIGH_PAYMENT_THRESHOLD,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Count payments up to and above `cutoff`, for the focus states and for all other states."""
    summaries = summaries or amount_summaries(
        filter_reference_year(payments, year), cutoff=cutoff
    )
    state_group = F.when(F.col("state").isin(*focus_states), "focus").otherwise("other")
    return (
        summaries.join(municipalities, "municipality_id")
        .groupBy(state_group.alias("state_group"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("payments", "low_payments", "high_payments")
            )
        )
        .withColumn("high_pct", percent("high_payments", "payments"))
    )


def state_amount_profile(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    year: int = defaults.YEAR,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Compute the min, max, mean and sample standard deviation of payment amounts per state.

    Rows are sorted by descending standard deviation, with nulls (single-payment states) first.
    """
    summaries = summaries or amount_summaries(filter_reference_year(payments, year))
    state_window = Window.partitionBy("state")
    count = F.sum("payments")
    amount_sum = F.sum("total_amount")
    mean_diff = ratio("total_amount", "payments") - ratio(
        amount_sum.over(state_window), count.over(state_window)
    )
    variance = F.try_divide(F.sum("squares"), count - 1)
    # Merging partial aggregates can leave floating-point error when the true variance is zero.
    all_equal = (count > 1) & (F.min("min_amount") == F.max("max_amount"))
    return (
        summaries.join(municipalities, "municipality_id")
        .withColumn("squares", F.col("payments") * (F.col("variance") + mean_diff**2))
        .groupBy("state")
        .agg(
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            ratio(amount_sum, count).alias("avg_amount"),
            F.when(all_equal, 0.0).otherwise(F.sqrt(variance)).alias("stddev_amount"),
        )
        .orderBy(F.desc_nulls_first("stddev_amount"), "state")
    )


def state_amount_percentiles(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    year: int = defaults.YEAR,
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute exact interpolated percentiles of amounts, per state and nationally (null state)."""
    histogram = (
        join_municipalities(filter_reference_year(payments, year), municipalities)
        .groupBy("state", F.col("amount").alias("value"))
        .agg(F.count("*").alias("copies"))
        .groupingSets([["state", "value"], ["value"]], "state", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        rank_histogram(histogram, "state")
        .groupBy("state")
        .agg(
            F.sum("copies").alias("payments"),
            *(
                exact_percentile(percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ),
        )
    )
