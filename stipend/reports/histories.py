"""Reports on the payment history and continuity of individual beneficiaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.bits import bitset_agg, has_bit
from stipend.functions.money import rounded_percent, total
from stipend.functions.periods import (
    MONTHS_OF_YEAR,
    in_year,
    is_retroactive,
    month_index,
    month_start,
)
from stipend.operators.joins import lookup_join
from stipend.operators.selection import (
    join_municipalities,
    filter_reference_year,
    filter_by_municipalities,
)
from stipend.operators.skew import repartition_unless_skewed
from stipend.sources.scratch import materialize


def first_retroactive_person(
    payments: DataFrame, municipality_id: int, year: int
) -> int | None:
    """Return the lowest person id paid in a municipality in `year` for the prior year, or None."""
    municipality_payments = payments.filter(F.col("municipality_id") == municipality_id)
    return (
        municipality_payments.filter(is_retroactive(year))
        .agg(F.min("person_id"))
        .first()[0]
    )


def payment_history(
    payments: DataFrame,
    persons: DataFrame,
    municipalities: DataFrame,
    *,
    person_id: int | None = None,
    municipality_id: int = defaults.CITY_ID,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Return a person's payments in one municipality over all years, oldest reference date first.

    Flags mark payments for reference year `year` and those paid in `year` for the prior year.
    `person_id` defaults to the result of `first_retroactive_person`.
    """
    if person_id is None:
        person_id = first_retroactive_person(payments, municipality_id, year)
    person_filter = F.col("person_id") == F.lit(person_id)
    municipality = municipalities.filter(F.col("municipality_id") == municipality_id)
    # Sorting reads its input twice, so materialize it to avoid a second scan of all payments.
    person_payments = materialize(
        filter_by_municipalities(payments.filter(person_filter), municipality)
    )
    label = F.date_format("reference_month", "MM-yyyy")
    return (
        lookup_join(person_payments, persons.filter(person_filter), "person_id", size=1)
        .orderBy("reference_month", "payment_id")
        .select(
            "person_name",
            "amount",
            in_year("reference_month", year).alias("in_year"),
            label.alias("reference_label"),
            is_retroactive(year).alias("is_retroactive"),
            F.when(is_retroactive(year), label).alias("retroactive_label"),
        )
    )


def beneficiary_statements(
    payments: DataFrame,
    persons: DataFrame,
    municipalities: DataFrame,
    *,
    year: int = defaults.YEAR,
) -> DataFrame:
    """Summarize payment history as one row per person and paying municipality."""
    amount = F.col("amount")
    retroactive = is_retroactive(year)
    statements = (
        join_municipalities(
            repartition_unless_skewed(payments, "person_id"), municipalities
        )
        .groupBy("person_id", "municipality_id")
        .agg(
            F.count("*").alias("payments"),
            total().alias("total_amount"),
            total(F.when(in_year("reference_month", year), amount)).alias(
                "in_year_amount"
            ),
            total(F.when(retroactive, amount)).alias("retroactive_amount"),
            bitset_agg(F.when(retroactive, F.month("reference_month"))).alias("months"),
        )
    )
    labels = [
        F.when(has_bit("months", month), f"{month:02}-{year - 1:04}")
        for month in MONTHS_OF_YEAR
    ]
    return statements.join(persons, "person_id").select(
        "person_id",
        "municipality_id",
        "person_name",
        "payments",
        "total_amount",
        "in_year_amount",
        "retroactive_amount",
        F.when(F.col("months").isNotNull(), F.concat_ws(",", *labels)).alias(
            "retroactive_months"
        ),
    )


def continuous_persons(payments: DataFrame, months: int, *group_keys: str) -> DataFrame:
    """Count all persons and those paid for exactly `months` months, per group.

    Expects payments for a single reference year.
    """
    return (
        payments.groupBy(*group_keys, "person_id")
        .agg(bitset_agg(F.month("reference_month")).alias("months"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("total_persons"),
            F.count_if(F.bit_count("months") == months).alias("continuous_persons"),
        )
    )


def _continuous_pct() -> Column:
    return rounded_percent("continuous_persons", "total_persons", precision=5)


def continuous_dependency(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    city: str = defaults.CITY,
    state: str = defaults.STATE,
    year: int = defaults.YEAR,
    months: int = defaults.CONTINUOUS_MONTHS,
) -> DataFrame:
    """Return a single row counting a city's persons paid for exactly `months` months of `year`.

    The months need not be consecutive. A city without payments has zero counts and a null share.
    """
    matching_municipalities = municipalities.filter(
        (F.col("municipality_name") == city) & (F.col("state") == state)
    )
    counts = continuous_persons(
        filter_by_municipalities(
            filter_reference_year(payments, year), matching_municipalities
        ),
        months,
    )
    return counts.withColumn("continuous_pct", _continuous_pct())


def continuous_dependency_all(
    payments: DataFrame,
    municipalities: DataFrame,
    *,
    year: int = defaults.YEAR,
    months: int = defaults.CONTINUOUS_MONTHS,
) -> DataFrame:
    """Compute `continuous_dependency` per municipality id, ranked by share within each state."""
    counts = continuous_persons(
        filter_reference_year(payments, year), months, "municipality_id"
    )
    rank = F.rank().over(
        Window.partitionBy("state").orderBy(F.desc_nulls_last("continuous_pct"))
    )
    return (
        municipalities.select("municipality_id", "state")
        .join(counts, "municipality_id", "left")
        .fillna(0, ["total_persons", "continuous_persons"])
        .withColumn("continuous_pct", _continuous_pct())
        .withColumn("state_rank", F.when(F.col("total_persons") > 0, rank.cast("long")))
    )


def _monthly_amounts(payments: DataFrame) -> DataFrame:
    month = month_start("reference_month").alias("month")
    return payments.groupBy("person_id", month).agg(total().alias("amount"))


def receipt_spells(payments: DataFrame) -> DataFrame:
    """Return each person's spells of consecutive paid reference months, with the gap before each.

    Payments are pre-aggregated, so a person's window partition has at most one row per month.
    """
    person_window = Window.partitionBy("person_id")
    # Gaps and islands: month index minus row number is constant within a spell and identifies it.
    spell_id = month_index("month") - F.row_number().over(
        person_window.orderBy("month")
    )
    previous_end = F.lag("end_month").over(person_window.orderBy("start_month"))
    return (
        repartition_unless_skewed(payments, "person_id", _monthly_amounts)
        .withColumn("spell", spell_id)
        .groupBy("person_id", "spell")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("months"),
            total().alias("total_amount"),
        )
        .withColumn(
            "gap_before", month_index("start_month") - month_index(previous_end) - 1
        )
        .drop("spell")
    )
