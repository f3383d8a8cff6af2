"""Table summaries for reconciling a load or key change against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.functions.money import total
from stipend.functions.periods import month_start
from stipend.operators.joins import lookup_join, keys_with_flag, union_all
from stipend.operators.key_changes import APPLIED
from stipend.operators.selection import join_municipalities, municipality_totals
from stipend.operators.skew import repartition_unless_skewed
from stipend.schema import MUNICIPALITIES, PERSONS
from stipend.sources.warehouse import Snapshot


def table_row_counts(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        snapshot.read(name).select(
            F.lit(name).alias("table"), F.count("*").alias("rows")
        )
        for name in snapshot.tables
    )


def denormalize_payments(snapshot: Snapshot) -> DataFrame:
    """Join payments to persons and municipalities, adding a row per municipality with no payments."""
    payments = snapshot.read("payments")
    municipalities = snapshot.read("municipalities")
    # An outer join from municipalities would shuffle every payment on a heavily skewed key.
    paid_municipality_ids = payments.select("municipality_id").distinct()
    unpaid_municipalities = municipalities.join(
        paid_municipality_ids, "municipality_id", "left_anti"
    )
    return (
        join_municipalities(
            lookup_join(payments, snapshot.read("persons"), "person_id"), municipalities
        )
        .unionByName(unpaid_municipalities, allowMissingColumns=True)
        .select(
            "payment_id",
            "payroll_month",
            "reference_month",
            *MUNICIPALITIES.names,
            *PERSONS.names,
            "amount",
        )
    )


def municipality_summary(snapshot: Snapshot) -> DataFrame:
    """Return each municipality's payment count, distinct persons and total amount, or 0 if none."""
    metrics = (
        snapshot.read("payments")
        .groupBy("municipality_id")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("person_id").alias("persons"),
            total().alias("total_amount"),
        )
    )
    municipality_ids = snapshot.read("municipalities").select("municipality_id")
    return municipality_ids.join(metrics, "municipality_id", "left").fillna(0)


def increment_summary(snapshot: Snapshot, increment: Snapshot) -> DataFrame:
    """Summarize a load's `increment` (see `Snapshot.since`) and current totals per municipality."""
    new_persons = keys_with_flag(increment.read("persons"), "person_id", "is_new")
    added_counts = (
        repartition_unless_skewed(increment.read("payments"), "person_id")
        .groupBy("municipality_id", "person_id")
        .count()
        .join(new_persons, "person_id", "left")
        .groupBy("municipality_id")
        .agg(
            F.sum("count").alias("added_payments"),
            F.count("is_new").alias("added_persons"),
        )
    )
    new_municipalities = keys_with_flag(
        increment.read("municipalities"), "municipality_id", "is_new"
    )
    summary = snapshot.read("municipalities").select("municipality_id")
    for metrics in (
        new_municipalities,
        added_counts,
        municipality_totals(snapshot.read("payments")),
    ):
        summary = summary.join(metrics, "municipality_id", "left")
    return summary.fillna(0).fillna(False)


def payroll_summary(payments: DataFrame) -> DataFrame:
    """Return payment count, unique ids, total amount and first-time persons per payroll month.

    A payment id counts as unique only if it occurs exactly once in the whole table.
    """
    with_month = payments.withColumn("payroll_month", month_start("payroll_month"))

    def find_first_months(key: str) -> DataFrame:
        return with_month.groupBy(key).agg(
            F.min("payroll_month").alias("payroll_month"), F.count("*").alias("rows")
        )

    def count_by_month(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("payroll_month").agg(F.count("*").alias(output_column))

    unique_ids = count_by_month(
        find_first_months("payment_id").filter(F.col("rows") == 1), "distinct_ids"
    )
    first_time_persons = count_by_month(
        find_first_months("person_id"), "first_time_persons"
    )
    return (
        with_month.groupBy("payroll_month")
        .agg(F.count("*").alias("payments"), total().alias("total_amount"))
        .join(unique_ids, "payroll_month", "left")
        .join(first_time_persons, "payroll_month", "left")
        .fillna(0)
        .select(
            "payroll_month",
            "payments",
            "distinct_ids",
            "total_amount",
            "first_time_persons",
        )
    )


def municipalities_after_changes(outcomes: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each municipality with its id before the key change, payment count and total amount."""
    id_mapping = outcomes.filter(F.col("outcome") == APPLIED).select(
        F.col("new_municipality_id").alias("municipality_id"), "old_municipality_id"
    )
    return (
        snapshot.read("municipalities")
        .join(id_mapping, "municipality_id", "left")
        .join(municipality_totals(snapshot.read("payments")), "municipality_id", "left")
        .select(
            "municipality_id",
            F.coalesce("old_municipality_id", "municipality_id").alias("previous_id"),
            "municipality_name",
            "state",
            "payments",
            "total_amount",
        )
        .fillna(0)
    )


def persons_after_merge(id_mapping: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each person with the number of persons merged into them, payment count and total."""
    survivors = id_mapping.selectExpr("new_person_id AS person_id", "old_person_id")
    metrics = (
        snapshot.read("payments")
        .unionByName(survivors, allowMissingColumns=True)
        .groupBy("person_id")
        .agg(
            F.count("old_person_id").alias("merged_persons"),
            F.count("payment_id").alias("payments"),
            total().alias("total_amount"),
        )
    )
    return snapshot.read("persons").join(metrics, "person_id", "left").fillna(0)
