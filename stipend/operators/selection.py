"""Payment filters by year and municipality that allow partition pruning and predicate pushdown."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend import defaults
from stipend.functions.money import total
from stipend.operators.joins import lookup_join

MAX_PUSHDOWN_IDS = 1_000


def reference_year(payments: DataFrame) -> Column:
    """Return the year a payment is owed for, using the warehouse partition column if present."""
    if "reference_year" in payments.columns:
        return F.col("reference_year")
    return F.year("reference_month")


def filter_reference_months(payments: DataFrame, start: date, end: date) -> DataFrame:
    """Return the payments owed for the calendar months from `start` to `end`, inclusive.

    Payments read from a warehouse include its partition column, so other years are pruned.
    """
    if "reference_year" in payments.columns:
        payments = payments.filter(
            F.col("reference_year").between(start.year, end.year)
        )
    date_bounds = (start.replace(day=1), F.last_day(F.lit(end)))
    return payments.filter(F.col("reference_month").between(*date_bounds))


def filter_reference_year(payments: DataFrame, year: int) -> DataFrame:
    """Return the payments with a reference month in `year`, regardless of when they were paid."""
    return filter_reference_months(payments, date(year, 1, 1), date(year, 12, 1))


def join_municipalities(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Join payments to their municipality, dropping unmatched payments."""
    return lookup_join(payments, municipalities, "municipality_id")


def filter_by_municipalities(
    payments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Join payments to a subset of municipalities, pushing a short id list down to the scan."""
    ids = [
        row[0]
        for row in municipalities.select("municipality_id").take(MAX_PUSHDOWN_IDS + 1)
    ]
    if len(ids) > MAX_PUSHDOWN_IDS:
        return join_municipalities(payments, municipalities)
    filtered = payments.filter(F.col("municipality_id").isin(ids))
    return lookup_join(filtered, municipalities, "municipality_id", size=len(ids))


def municipality_totals(payments: DataFrame) -> DataFrame:
    """Return the payment count (`payments`) and sum (`total_amount`) per municipality id."""
    return payments.groupBy("municipality_id").agg(
        F.count("*").alias("payments"), total().alias("total_amount")
    )


def amount_summaries(
    payments: DataFrame,
    *group_by: Column,
    cutoff: Decimal = defaults.HIGH_PAYMENT_THRESHOLD,
) -> DataFrame:
    """Return `municipality_totals` plus the other amount statistics that reports need.

    Spark prunes unused aggregates. Reports that take these `summaries` as an argument can share
    one scan.
    """
    return payments.groupBy("municipality_id", *group_by).agg(
        F.count("*").alias("payments"),
        total().alias("total_amount"),
        F.count_if(F.col("amount") <= cutoff).alias("low_payments"),
        F.count_if(F.col("amount") > cutoff).alias("high_payments"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.var_pop("amount").alias("variance"),
    )
