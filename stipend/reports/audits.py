"""Audit reports for outlier, repeated and late payments."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.money import percent, ratio, total
from stipend.functions.periods import month_start, months_late
from stipend.operators.joins import lookup_join
from stipend.operators.selection import (
    amount_summaries,
    join_municipalities,
    filter_reference_year,
)
from stipend.schema import PAYMENT_VALUE_COLUMNS
from stipend.sources.scratch import materialize


def filter_outliers(
    payments: DataFrame, totals: DataFrame, factor: Decimal
) -> DataFrame:
    """Return payments strictly above `factor` times the mean derived from `municipality_totals`.

    Adds the mean as `municipality_avg`. Amounts are whole cents, so flooring the threshold to
    whole cents gives the same result and avoids per-payment decimal arithmetic.
    """
    threshold = F.floor(
        F.col("total_amount") * Decimal(str(factor)) / F.col("payments"), 2
    )
    means = totals.select(
        "*",
        threshold.cast("decimal(18,2)").alias("limit"),
        ratio("total_amount", "payments").alias("municipality_avg"),
    )
    return lookup_join(payments, means, "municipality_id").filter(
        F.col("amount") > F.col("limit")
    )


def payment_outliers(
    payments: DataFrame,
    persons: DataFrame,
    municipalities: DataFrame,
    *,
    year: int = defaults.YEAR,
    factor: Decimal = defaults.OUTLIER_FACTOR,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return payments for `year` above `factor` times their municipality's mean, largest first."""
    year_payments = filter_reference_year(payments, year)
    totals = (summaries or amount_summaries(year_payments)).select(
        "municipality_id", "payments", "total_amount"
    )
    totals = materialize(totals.join(municipalities, "municipality_id"))
    outliers = materialize(filter_outliers(year_payments, totals, factor))
    return (
        lookup_join(outliers, persons, "person_id")
        .orderBy(F.desc("amount"), "payment_id")
        .select(
            "person_name", "municipality_name", "state", "amount", "municipality_avg"
        )
    )


def repeated_payments(payments: DataFrame) -> DataFrame:
    """Find persons paid more than once for the same month and count their duplicate payments.

    A plain count identifies those person-months first, so the expensive distinct counts run only
    on their payments.
    """
    with_month = payments.withColumn("month", month_start("reference_month"))
    keys = ["person_id", "month"]
    repeated_keys = (
        with_month.groupBy(keys).count().filter(F.col("count") > 1).select(keys)
    )
    return (
        lookup_join(with_month, materialize(repeated_keys), keys, "left_semi")
        .groupBy(*PAYMENT_VALUE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("person_id", month_start("reference_month").alias("month"))
        .agg(
            F.sum("copies").alias("payments"),
            total(F.col("amount") * F.col("copies")).alias("total_amount"),
            F.count_distinct("municipality_id").alias("municipalities"),
            F.count_distinct("payroll_month").alias("payrolls"),
            F.sum(F.col("copies") - 1).alias("extra_copies"),
        )
    )


def arrears_aging(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Aggregate payments by state, payroll month and delay in months (negative if paid early)."""
    payroll_size = F.sum("payments").over(Window.partitionBy("state", "payroll_month"))
    return (
        join_municipalities(payments, municipalities)
        .groupBy(
            "state",
            month_start("payroll_month").alias("payroll_month"),
            months_late().alias("delay_months"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("person_id").alias("persons"),
            total().alias("total_amount"),
        )
        .withColumn("pct_of_payments", percent("payments", payroll_size))
    )
