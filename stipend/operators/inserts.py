"""Validation of incoming persons and payments before they are inserted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.operators.integrity import text_rule
from stipend.operators.joins import lookup_join, keys_with_flag, prefilter_by_keys
from stipend.operators.ordering import first_per_key, add_row_numbers
from stipend.schema import PAYMENT_VALUE_COLUMNS, PAYMENTS
from stipend.sources.scratch import materialize

INSERTED = "inserted"

ENTRY_ORDER = (
    "entered_at",
    "reference_month",
    "municipality_id",
    "person_id",
    "payroll_month",
    "amount",
)


def _any_null(columns: Sequence[str]) -> Column:
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def _person_rejection_reason() -> Column:
    too_long = F.coalesce(text_rule("person_name"), text_rule("tax_id")) == "length"
    missing = _any_null(["person_id", "person_name"])
    return F.when(missing, "missing_value").when(too_long, "too_long")


def filter_valid_persons(incoming: DataFrame) -> DataFrame:
    """Return the incoming persons that have an id and a name and satisfy the length limits."""
    return incoming.filter(_person_rejection_reason().isNull())


def select_new_rows(
    target: DataFrame, incoming: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate `incoming` on `key` and drop keys that already exist in `target`.

    Keeps the first row per key by `order_by`, breaking ties by the row's values.
    """
    existing = prefilter_by_keys(target, incoming, key)
    return first_per_key(incoming, key, order_by).join(existing, key, "left_anti")


def assign_payment_ids(incoming: DataFrame, start: int = 1) -> DataFrame:
    """Drop incomplete payments and assign consecutive ids from `start`, in order of entry.

    Payment values break ties, or define the whole order if there is no `entered_at`, so the result
    does not depend on input order or partitioning.
    """
    order_by = [name for name in ENTRY_ORDER if name in incoming.columns]
    complete = incoming.select(order_by).dropna(subset=PAYMENT_VALUE_COLUMNS)
    return add_row_numbers(complete, order_by, "payment_id", start).select(
        PAYMENTS.names
    )


def validate_persons(incoming: DataFrame, persons: DataFrame) -> DataFrame:
    """Add each incoming person's `outcome`: missing_value, too_long, duplicate_key or inserted.

    For each id not yet in `persons`, the earliest valid row by `entered_at` is marked as inserted.
    """
    # Join back on row id rather than person id, so a heavily duplicated id is not a hot key.
    indexed = materialize(incoming.withColumn("_row", F.monotonically_increasing_id()))
    to_insert = select_new_rows(
        persons, filter_valid_persons(indexed), "person_id", ["entered_at"]
    )
    return (
        indexed.join(
            to_insert.select("_row", F.lit(INSERTED).alias("outcome")), "_row", "left"
        )
        .withColumn(
            "outcome",
            F.coalesce(_person_rejection_reason(), "outcome", F.lit("duplicate_key")),
        )
        .drop("_row")
    )


def validate_payments(
    incoming: DataFrame,
    persons: DataFrame,
    municipalities: DataFrame,
    required_columns: Sequence[str] = PAYMENT_VALUE_COLUMNS,
) -> DataFrame:
    """Add each incoming payment's `outcome`.

    In order of precedence: missing_value (a null in any of `required_columns`),
    unknown_municipality, unknown_person or inserted.
    """
    person_keys = keys_with_flag(persons, "person_id", "_person")
    municipality_keys = keys_with_flag(municipalities, "municipality_id", "_place")
    joined = lookup_join(
        lookup_join(incoming, person_keys, "person_id", "left"),
        municipality_keys,
        "municipality_id",
        "left",
    )
    outcome = (
        F.when(_any_null(required_columns), "missing_value")
        .when(F.isnull("_place"), "unknown_municipality")
        .when(F.isnull("_person"), "unknown_person")
        .otherwise(INSERTED)
    )
    return joined.select(*incoming.columns, outcome.alias("outcome"))
