"""Reports on spend concentration by state, municipality and person.

Window partitions in this module hold at most one row per state or per municipality.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.money import percent, ratio, total, widen_to_decimal
from stipend.operators.ordering import exact_percentile, rank_histogram
from stipend.operators.selection import (
    amount_summaries,
    join_municipalities,
    municipality_totals,
    filter_reference_year,
    filter_by_municipalities,
)
from stipend.operators.skew import repartition_unless_skewed
from stipend.schema import TOTAL
from stipend.sources.scratch import materialize


def state_concentration(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    year: int = defaults.YEAR,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return each state's total, share, cumulative share and average amounts, largest share first.

    Tied states have the same cumulative share. Only municipalities with payments for `year` are
    counted.
    """
    year_payments = filter_reference_year(payments, year)
    # Two distinct counts in one aggregation would triple the rows before the shuffle. Aggregated
    # separately, the totals shuffle one row per municipality and the person counts only the ids.
    state_totals = (
        (summaries or amount_summaries(year_payments))
        .join(municipalities, "municipality_id")
        .groupBy("state")
        .agg(
            total("total_amount").alias("total_amount"),
            F.count("*").alias("municipalities"),
        )
    )
    person_counts = (
        join_municipalities(year_payments, municipalities)
        .groupBy("state")
        .agg(F.count_distinct("person_id").alias("persons"))
    )
    amount = F.col("total_amount")
    grand_total = F.col("grand_total")
    share_order = F.when(grand_total < 0, -amount).otherwise(amount).desc()
    running_total = F.sum(amount).over(Window.orderBy(share_order))
    return (
        state_totals.join(person_counts, "state")
        .withColumn("grand_total", F.sum(amount).over(Window.partitionBy()))
        .select(
            "state",
            "total_amount",
            percent(amount, grand_total).alias("pct_of_total"),
            percent(running_total, grand_total).alias("cumulative_pct"),
            ratio(amount, "persons").alias("amount_per_person"),
            ratio(amount, "municipalities").alias("amount_per_municipality"),
        )
        .orderBy(F.desc("pct_of_total"), "state")
    )


def high_spend_municipalities(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    threshold: Decimal = defaults.HIGH_SPEND_THRESHOLD,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return municipalities (by id) whose total over all years exceeds `threshold`, largest first.

    Distinct counts cost more than sums, so persons are counted only for qualifying municipalities.
    """
    totals = (summaries or amount_summaries(payments)).select(
        "municipality_id", "total_amount"
    )
    above_threshold = totals.filter(F.col("total_amount") > threshold)
    high_spend = materialize(above_threshold.join(municipalities, "municipality_id"))
    return (
        filter_by_municipalities(payments, high_spend)
        .groupBy("municipality_id")
        .agg(F.count_distinct("person_id").alias("persons"))
        .join(high_spend, "municipality_id")
        .orderBy(F.desc("total_amount"), "municipality_id")
        .select("municipality_name", "state", "total_amount", "persons")
    )


def capital_vs_interior(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    capital: str = defaults.CAPITAL,
    state: str = defaults.STATE,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Compare total amount and distinct persons between the capital and the rest of a state.

    A person may be counted in both groups.
    """
    location = F.when(F.col("municipality_name") == capital, "capital").otherwise(
        "interior"
    )
    state_municipalities = municipalities.filter(F.col("state") == state).withColumn(
        "location", location
    )
    return (
        filter_by_municipalities(
            filter_reference_year(payments, year), state_municipalities
        )
        .groupBy("location")
        .agg(
            total().alias("total_amount"),
            F.count_distinct("person_id").alias("persons"),
        )
    )


def municipality_concentration(
    payments: DataFrame, municipalities: DataFrame, *, year: int = defaults.YEAR
) -> DataFrame:
    """Return each municipality's share of state spend and its state ranks by total and by mean."""
    amount = F.col("total_amount")
    state_window = Window.partitionBy("state")
    total_rank_window = state_window.orderBy(amount.desc())
    avg_rank_window = state_window.orderBy((amount / F.col("payments")).desc())
    state_total = F.sum(amount).over(state_window)
    return (
        municipality_totals(filter_reference_year(payments, year))
        .join(municipalities, "municipality_id")
        .select(
            "municipality_id",
            "state",
            "total_amount",
            ratio(amount, "payments").alias("avg_amount"),
            F.rank().over(total_rank_window).cast("long").alias("total_rank"),
            F.rank().over(avg_rank_window).cast("long").alias("avg_rank"),
            percent(amount, state_total).alias("pct_of_state"),
            percent(F.sum(amount).over(total_rank_window), state_total).alias(
                "cumulative_pct"
            ),
        )
    )


def person_concentration(
    payments: DataFrame, municipalities: DataFrame, *, year: int = defaults.YEAR
) -> DataFrame:
    """Compute the exact median, top-decile share and Gini index of positive per-person totals.

    Returns one row per state, plus a national row with a null state.
    """
    person_window = Window.partitionBy("person_id")
    is_first_state = F.col("state") == F.min("state").over(person_window)
    state_struct = F.struct("state", F.col("received").alias("value"))
    national_struct = F.struct(
        F.lit(None).alias("state"),
        F.when(is_first_state, F.sum("received").over(person_window))
        .cast(TOTAL)
        .alias("value"),
    )
    histogram = (
        join_municipalities(
            repartition_unless_skewed(
                filter_reference_year(payments, year), "person_id"
            ),
            municipalities,
        )
        .groupBy("state", "person_id")
        .agg(total().alias("received"))
        .select(F.array(state_struct, national_struct).alias("totals"))
        .select(F.inline("totals"))
        .filter(F.col("value") > 0)
        .groupBy("state", "value")
        .agg(F.count("*").alias("copies"))
    )
    value, frequency, count_below, group_size = map(
        F.col, ("value", "copies", "below", "size")
    )
    count_above = group_size - count_below - frequency
    top_decile_count = F.greatest(
        F.least(frequency, F.ceil(group_size / 10) - count_above), F.lit(0)
    )
    total_amount = F.sum(value * frequency)
    # In the sum of pairwise differences, a total is added once for each lower total and subtracted
    # once for each higher one, which avoids a self-join.
    pairwise_diff_sum = F.sum(
        value * frequency * widen_to_decimal(count_below - count_above)
    )
    return (
        rank_histogram(histogram, "state")
        .groupBy("state")
        .agg(
            F.sum(frequency).alias("persons"),
            exact_percentile(50).alias("median_total"),
            percent(F.sum(value * top_decile_count), total_amount).alias(
                "top_tenth_pct"
            ),
            ratio(pairwise_diff_sum, total_amount * F.sum(frequency)).alias("gini"),
        )
    )
