"""Pre-load checks for an extract: data quality and reconciliation against stored payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.functions.money import total
from stipend.functions.parsing import parse_date, parse_id
from stipend.functions.periods import month_start
from stipend.operators.integrity import domain_violations
from stipend.operators.joins import count_by_key
from stipend.operators.staging import build_payments, staging_rules
from stipend.schema import MUNICIPALITIES, PAYMENT_VALUE_COLUMNS, PERSONS, STAGING


def extract_quality(staging: DataFrame, date_format: str | None = None) -> DataFrame:
    """Count violations by payroll month, column and rule, with one example value for each.

    `delivery_month` is null for rows without a valid payroll month.
    """
    column_name = F.col("column_name")
    value = F.coalesce(
        *(F.when(column_name == column, F.col(column)) for column in STAGING.names)
    )
    delivery_month = month_start(parse_date(F.col("payroll_month"), date_format))
    return (
        domain_violations(staging, staging_rules(date_format))
        .groupBy(delivery_month.alias("delivery_month"), "column_name", "rule")
        .agg(F.count("*").alias("violations"), F.min(value).alias("example"))
    )


def attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Find ids with conflicting names, states or tax ids in an extract; a load keeps only one.

    Each row has the variant count, the row count and the most frequent value, with ties going to
    the lowest value.
    """
    attributes = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(key).alias("key_id"),
            F.col(name).alias("value"),
        )
        for key, *attribute_cols in (MUNICIPALITIES.names, PERSONS.names)
        for name in attribute_cols
    ]
    variants = (
        staging.withColumns(
            {key: parse_id(F.col(key)) for key in ("municipality_id", "person_id")}
        )
        .select(F.inline(F.array(*attributes)))
        .dropna()
        .groupBy("attribute", "key_id", "value")
        .agg(F.count("*").alias("rows"))
    )
    return (
        variants.groupBy("attribute", "key_id")
        .agg(
            F.count("*").alias("variants"),
            F.sum("rows").alias("row_count"),
            F.min_by("value", F.struct(-F.col("rows"), "value")).alias("top_value"),
            F.max("rows").alias("top_rows"),
        )
        .filter(F.col("variants") > 1)
    )


def reconcile_extract(
    staging: DataFrame, payments: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Reconcile an extract with the stored payments by payroll date and municipality.

    Returns the matched count, each side's unmatched count and the difference in amount. Identical
    payments match one to one. They are counted rather than joined, so duplicates on both sides
    cannot cause a join fan-out.
    """
    counts = count_by_key(
        *PAYMENT_VALUE_COLUMNS,
        extract=build_payments(staging, date_format),
        stored=payments
    )
    extract_count = F.col("extract")
    stored_count = F.col("stored")
    matched_count = F.least(extract_count, stored_count)
    return counts.groupBy("payroll_month", "municipality_id").agg(
        F.sum(matched_count).alias("matched"),
        F.sum(extract_count - matched_count).alias("only_extract"),
        F.sum(stored_count - matched_count).alias("only_stored"),
        total(F.col("amount") * (extract_count - stored_count)).alias("amount_gap"),
    )
