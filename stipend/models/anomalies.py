"""Payment anomaly scores, broken down into components that an auditor can interpret.

Each component is the payment's negative log-likelihood relative to a typical payment. The
components are therefore additive, and a score of 7 corresponds to about one in a thousand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend.functions.periods import month_start, months_late
from stipend.operators.joins import lookup_join
from stipend.operators.skew import repartition_unless_skewed
from stipend.schema import PAYMENTS
from stipend.session import run_concurrently
from stipend.sources.scratch import materialize

# Weight of the state prior, in payments. Stabilizes the baselines of small municipalities.
STATE_PRIOR_WEIGHT = 30

# Lower bound on the standard deviation of log amounts.
MIN_SPREAD = 0.1

# Being paid k times for one month is assumed to be k^-4 times as likely as being paid once.
REPEAT_EXPONENT = 4


def _signed_log_amount() -> Column:
    """Return the signed log of `amount`, so that differences reflect ratios at any magnitude."""
    amount = F.col("amount").cast("double")
    return F.signum(amount) * F.log1p(F.abs(amount))


def _municipality_baselines(
    payments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute baseline statistics, with one row per municipality and delay.

    Each row holds the municipality's smoothed mean and standard deviation of log amounts, both
    excluding zero and negative amounts, and the delay's share of the state's payments.
    """
    positive_level = F.when(F.col("amount") > 0, F.col("level"))
    sums = (
        payments.groupBy("municipality_id", "delay")
        .agg(
            F.count("*").alias("payments"),
            F.count(positive_level).alias("positives"),
            F.sum(positive_level).alias("levels"),
            F.sum(positive_level * positive_level).alias("squares"),
        )
        .fillna(0)
        .join(
            municipalities.select("municipality_id", "state"), "municipality_id", "left"
        )
    )

    def window_sum(name: str, *keys: str) -> Column:
        return F.sum(name).over(Window.partitionBy("state", *keys))

    def smoothed_mean(name: str) -> Column:
        state_mean = window_sum(name) / F.greatest(window_sum("positives"), F.lit(1))
        weight = window_sum("positives", "municipality_id") + STATE_PRIOR_WEIGHT
        return (
            window_sum(name, "municipality_id") + state_mean * STATE_PRIOR_WEIGHT
        ) / weight

    variance = smoothed_mean("squares") - smoothed_mean("levels") ** 2
    return sums.select(
        "municipality_id",
        "delay",
        "state",
        smoothed_mean("levels").alias("local_level"),
        F.sqrt(F.greatest(variance, F.lit(MIN_SPREAD**2))).alias("spread"),
        (window_sum("payments", "delay") / window_sum("payments")).alias("delay_share"),
    )


def _person_baselines(payments: DataFrame) -> DataFrame:
    """Compute each person's trimmed mean log amount and their months with multiple payments.

    The mean excludes the highest and lowest payment, so that a single outlier does not make the
    person's other payments look anomalous. It is null with fewer than three payments.
    """
    monthly = payments.groupBy("person_id", "month").agg(
        F.count("*").alias("payments"),
        F.sum("level").alias("levels"),
        F.min("level").alias("lowest"),
        F.max("level").alias("highest"),
    )
    trimmed_sum = F.sum("levels") - F.min("lowest") - F.max("highest")
    trimmed_count = F.sum("payments") - 2
    # At most one entry per calendar month, however many payments the person has.
    repeated = F.collect_list(
        F.when(F.col("payments") > 1, F.struct("month", "payments"))
    )
    return monthly.groupBy("person_id").agg(
        F.when(trimmed_count > 0, trimmed_sum / trimmed_count).alias("own_level"),
        F.map_from_entries(repeated).alias("repeats"),
    )


def _negative_log_likelihood(baseline_col: str) -> Column:
    """Score the log amount against a baseline, using Student's t with four degrees of freedom.

    The heavy tail keeps moderately high amounts from dominating the other components.
    """
    residual = (F.col("level") - F.col(baseline_col)) / F.col("spread")
    return 2.5 * F.log1p(residual * residual / 4)


def payment_anomaly_scores(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each payment with its state, four component scores, their sum and the top component.

    The components measure the amount's deviation from the person and municipality baselines, the
    rarity of the delay within the state, and how often the person was paid for that month.
    """
    enriched = payments.withColumns(
        {
            "level": _signed_log_amount(),
            "delay": months_late(),
            "month": month_start("reference_month"),
        }
    )
    person_stats, municipality_stats = run_concurrently(
        payments.sparkSession,
        lambda: materialize(
            _person_baselines(repartition_unless_skewed(enriched, "person_id"))
        ),
        lambda: materialize(_municipality_baselines(enriched, municipalities)),
    )
    components = {
        "person": _negative_log_likelihood("own_level"),
        "municipality": _negative_log_likelihood("local_level"),
        "timing": F.log(1 / F.col("delay_share")),
        "repeat": REPEAT_EXPONENT * F.log(F.try_element_at("repeats", "month")),
    }
    with_baselines = lookup_join(
        lookup_join(enriched, person_stats, "person_id"),
        municipality_stats,
        ["municipality_id", "delay"],
    )
    scored = with_baselines.select(
        *PAYMENTS.names,
        "state",
        *(
            F.zeroifnull(score).alias(f"{name}_score")
            for name, score in components.items()
        ),
    )
    scores = {name: F.col(f"{name}_score") for name in components}
    max_score = F.greatest(*scores.values())
    reason = F.coalesce(
        *(F.when(score == max_score, name) for name, score in scores.items())
    )
    return scored.withColumns(
        {"anomaly_score": sum(scores.values()), "main_reason": reason}
    )
