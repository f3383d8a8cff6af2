"""Per-municipality beneficiary counters and the two rules for incrementing them.

The *first payment* rule counts a person once in every municipality that pays them, which keeps
the counter consistent with a full recount. The *new person* rule counts a person only once, at
registration, so it undercounts as soon as someone moves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.operators.joins import prefilter_by_keys
from stipend.operators.selection import join_municipalities

COUNTER_COLUMN = "beneficiary_count"
PAIR_KEY = ("municipality_id", "person_id")


def distinct_paid_pairs(payments: DataFrame) -> DataFrame:
    """Return the distinct non-null (`municipality_id`, `person_id`) pairs in `payments`."""
    return payments.select(*PAIR_KEY).dropna().distinct()


def add_counter(
    municipalities: DataFrame, payments: DataFrame | None = None
) -> DataFrame:
    """Add the counter column, initialized to the distinct person count in `payments`, or to 0."""
    zeroed = municipalities.withColumn(COUNTER_COLUMN, F.lit(0).cast("long"))
    return (
        zeroed
        if payments is None
        else increment_counters(zeroed, distinct_paid_pairs(payments))
    )


def apply_counter_deltas(municipalities: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add each row's `step`, which may be negative, to the counter of its municipality."""
    net_deltas = deltas.groupBy("municipality_id").agg(F.sum("step").alias("step"))
    return (
        municipalities.join(net_deltas, "municipality_id", "left")
        .withColumn(
            COUNTER_COLUMN, F.col(COUNTER_COLUMN) + F.coalesce("step", F.lit(0))
        )
        .select(municipalities.columns)
    )


def increment_counters(municipalities: DataFrame, credits: DataFrame) -> DataFrame:
    """Increment each municipality's counter once per matching row in `credits`."""
    return apply_counter_deltas(municipalities, credits.withColumn("step", F.lit(1)))


def first_payment_credits(
    municipalities: DataFrame, counted_pairs: DataFrame, new_payments: DataFrame
) -> DataFrame:
    """Return uncounted (municipality, person) pairs in `new_payments`, for known municipalities."""
    pairs = distinct_paid_pairs(
        join_municipalities(new_payments, municipalities.select("municipality_id"))
    )
    return pairs.join(
        prefilter_by_keys(counted_pairs, new_payments, *PAIR_KEY),
        list(PAIR_KEY),
        "left_anti",
    )


def first_payment() -> Column:
    """Aggregate to the earliest payment by reference date, with ties broken by municipality id."""
    payment = F.struct("reference_month", "municipality_id")
    return F.min(F.when(F.col("reference_month").isNotNull(), payment))


def registered_first_payments(
    municipalities: DataFrame, registrations: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each registered person's `first` dated payment in a known municipality.

    Persons without one are omitted. The inputs are unioned and aggregated instead of joined, so
    partial aggregation reduces duplicate keys before the shuffle.
    """
    registered = registrations.select("person_id", F.lit(True).alias("registered"))
    matched_payments = join_municipalities(
        payments, municipalities.select("municipality_id")
    )
    return (
        matched_payments.select(*PAIR_KEY, "reference_month")
        .unionByName(registered, allowMissingColumns=True)
        .filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.bool_or("registered").alias("registered"), first_payment().alias("first")
        )
        .filter(F.col("registered") & F.col("first").isNotNull())
        .drop("registered")
    )


def new_person_credits(
    municipalities: DataFrame,
    persons: DataFrame,
    new_persons: DataFrame,
    new_payments: DataFrame,
) -> DataFrame:
    """Return incoming persons not yet in `persons`, with their first payment's municipality."""
    candidate_payments = prefilter_by_keys(new_payments, new_persons, "person_id")
    return (
        registered_first_payments(municipalities, new_persons, candidate_payments)
        .join(
            prefilter_by_keys(persons, new_persons, "person_id"),
            "person_id",
            "left_anti",
        )
        .select("first.municipality_id", "person_id")
    )


def counter_drift(municipalities: DataFrame, payments: DataFrame) -> DataFrame:
    """Return municipalities whose counter differs from a recount of `payments`, with the drift."""
    stored = municipalities.select(
        "municipality_id", F.col(COUNTER_COLUMN).alias("kept_count")
    )
    return (
        add_counter(stored, payments)
        .withColumnRenamed(COUNTER_COLUMN, "true_count")
        .withColumn("drift", F.col("true_count") - F.col("kept_count"))
        .filter(F.col("drift") != 0)
    )
