"""Reports on beneficiary counts and trends by municipality and state."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.money import divide_half_up, rounded_percent, widen_to_decimal
from stipend.functions.periods import month_start
from stipend.operators.selection import (
    join_municipalities,
    filter_reference_months,
    filter_reference_year,
    filter_by_municipalities,
)


def _monthly_person_counts(payments: DataFrame, *group_keys: str) -> DataFrame:
    return payments.groupBy(
        *group_keys, month_start("reference_month").alias("month")
    ).agg(F.count_distinct("person_id").alias("city_persons"))


def _compute_trend(monthly_counts: DataFrame, *city_keys: str) -> DataFrame:
    """Compute the percent change in city count and state average from each city's previous row.

    The average is kept as the fraction `state_persons` / `state_cities`, so its change is exact.
    """
    city_window = Window.partitionBy(*city_keys).orderBy("month")

    def lag_or_current(column: str) -> Column:
        return F.coalesce(F.lag(column).over(city_window), F.col(column))

    def pct_change(current: Column, previous: Column) -> Column:
        return rounded_percent(current - previous, previous)

    with_previous = monthly_counts.select(
        "*",
        lag_or_current("city_persons").alias("city_before"),
        (widen_to_decimal("state_persons") * lag_or_current("state_cities")).alias(
            "average_now"
        ),
        (widen_to_decimal("state_cities") * lag_or_current("state_persons")).alias(
            "average_before"
        ),
    )
    return with_previous.select(
        *city_keys,
        F.date_format("month", "yyyy-MM").alias("month"),
        "city_persons",
        divide_half_up("state_persons", "state_cities").alias("state_avg_persons"),
        pct_change(F.col("city_persons"), F.col("city_before")).alias(
            "city_change_pct"
        ),
        pct_change(F.col("average_now"), F.col("average_before")).alias(
            "state_avg_change_pct"
        ),
    )


def city_vs_state_trend(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    city: str = defaults.CITY,
    state: str = defaults.STATE,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Return a city's monthly person count and its state's municipal average, with percent changes.

    The average covers municipalities with payments for the month, including the city. Months with
    no payments in the city are skipped in both series, and the first month has a change of 0.
    """
    year_payments = filter_reference_year(payments, year)
    state_municipalities = municipalities.filter(F.col("state") == state)
    city_counts = _monthly_person_counts(
        filter_by_municipalities(
            year_payments,
            state_municipalities.filter(F.col("municipality_name") == city),
        )
    )
    state_counts = (
        _monthly_person_counts(
            filter_by_municipalities(year_payments, state_municipalities),
            "municipality_id",
        )
        .groupBy("month")
        .agg(
            F.sum("city_persons").alias("state_persons"),
            F.count("*").alias("state_cities"),
        )
    )
    return _compute_trend(city_counts.join(state_counts, "month")).orderBy("month")


def city_trends_all(
    payments: DataFrame, municipalities: DataFrame, *, year: int = defaults.YEAR
) -> DataFrame:
    """Compute `city_vs_state_trend` for every municipality id at once."""
    state_month_window = Window.partitionBy("state", "month")
    monthly_counts = (
        _monthly_person_counts(filter_reference_year(payments, year), "municipality_id")
        .join(municipalities, "municipality_id")
        .select(
            "*",
            F.sum("city_persons").over(state_month_window).alias("state_persons"),
            F.count("*").over(state_month_window).alias("state_cities"),
        )
    )
    return _compute_trend(monthly_counts, "municipality_id")


def beneficiary_change(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    start: date = defaults.FIRST_MONTH,
    end: date = defaults.LAST_MONTH,
) -> DataFrame:
    """Compare each state's person counts on two exact reference dates, largest increase first."""
    reference_date = F.col("reference_month")
    boundary_payments = filter_reference_months(payments, *sorted([start, end])).filter(
        reference_date.isin(start, end)
    )
    return (
        join_municipalities(boundary_payments, municipalities)
        .groupBy("state", "person_id")
        .agg(
            F.bool_or(reference_date == start).alias("at_start"),
            F.bool_or(reference_date == end).alias("at_end"),
        )
        .groupBy("state")
        .agg(
            F.count_if("at_start").alias("persons_start"),
            F.count_if("at_end").alias("persons_end"),
        )
        .withColumn("person_change", F.col("persons_end") - F.col("persons_start"))
        .orderBy(F.desc("person_change"), "state")
    )


def _state_medians(counts: DataFrame, column: str) -> DataFrame:
    """Return each state's exact median of per-municipality counts, largest first."""
    return (
        counts.groupBy("state")
        .agg(F.median(column).alias("median_persons"))
        .orderBy(F.desc("median_persons"), "state")
    )


def median_beneficiaries(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    exclude_states: Sequence[str] = defaults.STATES_WITHOUT_MEDIAN,
) -> DataFrame:
    """Return each state's median person count per municipality with payments, over all years.

    Municipalities that share a name within a state count as one.
    """
    # Key same-name municipalities by their lowest id to shuffle a number instead of a string.
    canonical_id = F.min("municipality_id").over(
        Window.partitionBy("state", "municipality_name")
    )
    included = municipalities.filter(~F.col("state").isin(*exclude_states))
    counts = (
        join_municipalities(
            payments,
            included.select("municipality_id", "state", canonical_id.alias("place")),
        )
        .groupBy("state", "place")
        .agg(F.count_distinct("person_id").alias("persons"))
    )
    return _state_medians(counts, "persons")


def median_from_counter(
    municipalities: DataFrame,
    *,
    exclude_states: Sequence[str] = defaults.STATES_WITHOUT_MEDIAN,
) -> DataFrame:
    """Return each state's median of the stored beneficiary counters, without scanning payments.

    Unlike `median_beneficiaries`, this includes municipalities without payments and counts
    same-name municipalities separately.
    """
    included = municipalities.filter(~F.col("state").isin(*exclude_states))
    return _state_medians(included, "beneficiary_count")


def counter_lookup(municipalities: DataFrame, municipality_id: int) -> DataFrame:
    """Return a municipality's name and stored beneficiary counter, or no rows for an unknown id."""
    municipality = municipalities.filter(F.col("municipality_id") == municipality_id)
    return municipality.select("municipality_name", "beneficiary_count")


def counter_readings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare counters in two municipality table versions, with `state_median` from `after`."""
    previous_counts = before.select(
        "municipality_id", F.col("beneficiary_count").alias("count_before")
    )
    medians = median_from_counter(after).toDF("state", "state_median")
    return (
        after.join(previous_counts, "municipality_id", "left")
        .join(medians, "state", "left")
        .select(
            "municipality_id",
            "state",
            "count_before",
            "beneficiary_count",
            "state_median",
        )
    )


def median_counter_gap(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    exclude_states: Sequence[str] = defaults.STATES_WITHOUT_MEDIAN,
) -> DataFrame:
    """Reconcile each state's counter-based median with the median recomputed from payments.

    The medians can differ even with correct counters, so both causes are also counted:
    municipalities without payments (`unpaid`) and duplicate names beyond the first (`namesakes`).
    """
    gap_causes = municipalities.groupBy("state").agg(
        F.count_if(F.col("beneficiary_count") == 0).alias("unpaid"),
        (F.count("*") - F.count_distinct("municipality_name")).alias("namesakes"),
    )
    counter_medians = median_from_counter(municipalities, exclude_states=exclude_states)
    recounted_medians = median_beneficiaries(
        payments, municipalities, exclude_states=exclude_states
    )
    return (
        counter_medians.toDF("state", "counter_median")
        .join(recounted_medians.toDF("state", "recounted_median"), "state", "left")
        .withColumn("gap", F.col("counter_median") - F.col("recounted_median"))
        .join(gap_causes, "state")
    )
