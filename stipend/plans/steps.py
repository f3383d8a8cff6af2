"""Steps shared by the batch and streaming jobs. Each runs within an uncommitted transaction."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stipend import schema
from stipend.operators.counters import (
    PAIR_KEY,
    add_counter,
    first_payment_credits,
    distinct_paid_pairs,
    increment_counters,
    apply_counter_deltas,
)
from stipend.operators.inserts import INSERTED, validate_payments, validate_persons
from stipend.operators.integrity import IntegrityError, require_key_integrity
from stipend.operators.joins import lookup_join, semi_join, prefilter_by_keys
from stipend.operators.staging import distinct_municipalities, distinct_persons
from stipend.plans import tallies
from stipend.session import run_concurrently
from stipend.sources.scratch import materialize, materialize_with_metrics
from stipend.sources.warehouse import Transaction, Snapshot

# Auxiliary tables stored alongside the three star schema tables.
REJECTED_ROWS_TABLE = "rejected_extract_rows"
REJECTED_PERSONS_TABLE = "refused_persons"
REJECTED_PAYMENTS_TABLE = "refused_payments"
COUNTED_PAIRS_TABLE = tallies.STORED_COUNTER.ledger
CREDITED_PERSONS_TABLE = "credited_persons"
OUTLIER_BASELINE_TABLE = "outlier_baseline"

LAST_PAYMENT_ID = "last_payment_id"


def create_missing_tables(draft: Transaction) -> None:
    """Create any missing star schema tables as empty tables."""
    if "payments" not in draft.tables:
        draft.marks[LAST_PAYMENT_ID] = 0
    for table, columns in schema.STAR_TABLES.items():
        if table not in draft.tables:
            draft.create(table, columns)


def quarantine(draft: Transaction, table: str, df: DataFrame) -> DataFrame:
    """Append rows to a quarantine table. They are sparse, so rebalance to avoid a file per task."""
    return draft.append(table, df.hint("rebalance"))


def require_none(violations: DataFrame, message: str) -> None:
    """Raise `IntegrityError`, aborting the transaction, if `violations` is not empty."""
    if count := violations.count():
        raise IntegrityError(f"{message}: {count}")


def last_payment_id(snapshot: Snapshot) -> int:
    """Return the highest payment id assigned so far. Only a newly attached table needs a scan."""
    if LAST_PAYMENT_ID in snapshot.marks:
        return snapshot.marks[LAST_PAYMENT_ID]
    return snapshot.read("payments").agg(F.max("payment_id")).first()[0] or 0


@contextmanager
def numbering(draft: Transaction, payments: DataFrame) -> Iterator[DataFrame]:
    """Yield `payments` with new ids above all previous ones. The block must write it exactly once.

    Each write task assigns ids from its own range. This leaves gaps, but needs no shuffle, is
    safe under task retries, and allows for a billion tasks over the table's lifetime.
    """
    last_id = last_payment_id(draft)
    observation = Observation()
    with_ids = payments.withColumn(
        "payment_id", F.monotonically_increasing_id() + (last_id + 1)
    )
    max_id = F.coalesce(F.max("payment_id"), F.lit(last_id)).alias(LAST_PAYMENT_ID)
    yield with_ids.observe(observation, max_id)
    draft.marks.update(observation.get)


def append_payments(draft: Transaction, payments: DataFrame) -> DataFrame:
    """Append payments with new ids and return the written rows."""
    with numbering(draft, payments) as with_ids:
        return draft.append("payments", with_ids)


def count_first_payments(draft: Transaction, payments: DataFrame) -> None:
    """Increment the counter, if maintained, for each person's first payment in a municipality."""
    if COUNTED_PAIRS_TABLE in draft.tables:
        municipalities = draft.read("municipalities")
        new_pairs = first_payment_credits(
            municipalities, draft.read(COUNTED_PAIRS_TABLE), payments
        )
        written_pairs = draft.append(COUNTED_PAIRS_TABLE, new_pairs)
        draft.replace(
            "municipalities", increment_counters(municipalities, written_pairs)
        )


def decrement_counters(draft: Transaction, deleted_payments: DataFrame) -> None:
    """Decrement the counter, if maintained, for persons with no payments left in a municipality."""
    if COUNTED_PAIRS_TABLE in draft.tables:
        affected_pairs = materialize(distinct_paid_pairs(deleted_payments))
        counted_pairs, paid_pairs = (
            distinct_paid_pairs(semi_join(draft.read(table), affected_pairs, *PAIR_KEY))
            for table in (COUNTED_PAIRS_TABLE, "payments")
        )
        stale_pairs = materialize(
            counted_pairs.join(paid_pairs, list(PAIR_KEY), "left_anti")
        )
        delete_matching(draft, COUNTED_PAIRS_TABLE, stale_pairs)
        updated = apply_counter_deltas(
            draft.read("municipalities"), stale_pairs.withColumn("step", F.lit(-1))
        )
        draft.replace("municipalities", updated)


def delete_matching(
    draft: Transaction, table: str, keys: DataFrame, narrow_by: str | None = None
) -> DataFrame:
    """Delete and return the rows that match a row of `keys` on all of its columns.

    Only files containing a match are rewritten. `narrow_by` optionally names a low-cardinality
    column of `keys` to prefilter on, which avoids shuffling the rest of the table.
    """
    keys, metrics = materialize_with_metrics(keys.distinct(), size=F.count("*"))

    def join_with_keys(df: DataFrame, how: str) -> DataFrame:
        # Retained rows are rewritten, so small tasks would produce small files.
        return lookup_join(
            df, keys, keys.columns, how, metrics["size"], short_rows=how == "left_semi"
        )

    def find_matches(df: DataFrame) -> DataFrame:
        if narrow_by:
            df = prefilter_by_keys(df, keys.select(narrow_by).distinct(), narrow_by)
        return join_with_keys(df, "left_semi")

    original_rows = draft.revise(
        table, find_matches, lambda df: join_with_keys(df, "left_anti")
    )
    return join_with_keys(original_rows, "left_semi")


def auxiliary_tables_with_key(snapshot: Snapshot, key: str) -> list[str]:
    """Return the auxiliary tables that id changes in column `key` must cascade to."""
    names = {
        name
        for counter in tallies.get_maintained_counters(snapshot)
        for name in (counter.ledger, counter.counts)
    }
    for prefix in (CREDITED_PERSONS_TABLE, OUTLIER_BASELINE_TABLE):
        names |= {name for name in snapshot.tables if name.startswith(prefix)}
    return [
        name
        for name in sorted(names - schema.STAR_TABLES.keys())
        if key in snapshot.columns(name)
    ]


def valid_payments(validated: DataFrame) -> DataFrame:
    """Filter the output of `validate_staging` to payments: valid rows with a person id."""
    return validated.filter(F.col("valid") & F.col("person_id").isNotNull())


def build_extract_inserts(
    snapshot: Snapshot, validated: DataFrame, *order_cols: str
) -> dict[str, DataFrame]:
    """Build the rows to insert into each table from the materialized `validate_staging` output.

    Municipalities and persons are inserted only if absent, payments are always inserted, and
    invalid rows are quarantined. All retain `order_cols`, which determine the first row per key.
    """
    payments = valid_payments(validated)
    existing_persons = prefilter_by_keys(
        snapshot.read("persons"), payments, "person_id"
    )
    staged_municipalities = distinct_municipalities(
        validated.filter("valid"), *order_cols
    )
    new_municipalities = staged_municipalities.join(
        snapshot.read("municipalities"), "municipality_id", "left_anti"
    )
    # Attached payments may already reference a municipality that is not stored yet.
    maintains_counter = COUNTED_PAIRS_TABLE in snapshot.tables
    paid_pairs = (
        prefilter_by_keys(
            snapshot.read(COUNTED_PAIRS_TABLE), new_municipalities, "municipality_id"
        )
        if maintains_counter
        else None
    )
    return {
        "payments": payments,
        "persons": distinct_persons(payments, *order_cols).join(
            existing_persons, "person_id", "left_anti"
        ),
        "municipalities": add_counter(new_municipalities, paid_pairs),
        REJECTED_ROWS_TABLE: validated.filter("NOT valid")
        .select("rejected.*", *order_cols)
        .hint("rebalance"),
    }


def validate_inserted_keys(snapshot: Snapshot, inserted: dict[str, DataFrame]) -> None:
    """Check key integrity across the written rows, all municipalities and referenced persons."""
    referenced_persons = semi_join(
        snapshot.read("persons"), inserted["payments"], "person_id"
    )
    municipalities = snapshot.read("municipalities")
    require_key_integrity(
        municipalities.unionByName(
            inserted["municipalities"], allowMissingColumns=True
        ),
        referenced_persons.unionByName(inserted["persons"], allowMissingColumns=True),
        inserted["payments"],
    )


def insert_extract(draft: Transaction, validated: DataFrame) -> DataFrame:
    """Append and validate the rows from `build_extract_inserts`, and return the new payments."""
    create_missing_tables(draft)
    snapshot = draft.pinned()
    inserts = build_extract_inserts(draft, validated)
    with numbering(draft, inserts["payments"]) as with_ids:
        inserts["payments"] = with_ids
        jobs = (partial(draft.append, table, df) for table, df in inserts.items())
        inserted = dict(zip(inserts, run_concurrently(draft.spark, *jobs)))
    validate_inserted_keys(snapshot, inserted)
    count_first_payments(draft, inserted["payments"])
    return inserted["payments"]


def insert_persons(draft: Transaction, incoming: DataFrame) -> DataFrame:
    """Insert the valid incoming persons and quarantine the rest.

    Returns all written rows with their `outcome`.
    """
    validated = materialize(validate_persons(incoming, draft.read("persons")))
    is_valid = F.col("outcome") == INSERTED
    inserted, rejected = run_concurrently(
        draft.spark,
        lambda: draft.append("persons", validated.filter(is_valid)),
        lambda: quarantine(draft, REJECTED_PERSONS_TABLE, validated.filter(~is_valid)),
    )
    return _union_outcomes(inserted, rejected)


def validate_incoming_payments(
    snapshot: Snapshot,
    incoming: DataFrame,
    required: Sequence[str] = schema.PAYMENT_VALUE_COLUMNS,
) -> DataFrame:
    """Run `validate_payments` against the persons and municipalities in `snapshot`."""
    return validate_payments(
        incoming, snapshot.read("persons"), snapshot.read("municipalities"), required
    )


def append_payments_and_update_counter(
    draft: Transaction, payments: DataFrame
) -> DataFrame:
    """Run `append_payments` and the corresponding counter update concurrently."""
    inserted, _ = run_concurrently(
        draft.spark,
        lambda: append_payments(draft, payments),
        lambda: count_first_payments(draft, payments),
    )
    return inserted


def insert_payments(draft: Transaction, incoming: DataFrame) -> DataFrame:
    """Insert the valid incoming payments and quarantine the rest.

    Returns all written rows with their `outcome` and, if inserted, their `payment_id`.
    """
    validated = materialize(validate_incoming_payments(draft, incoming))
    is_valid = F.col("outcome") == INSERTED
    inserted, rejected = run_concurrently(
        draft.spark,
        lambda: append_payments_and_update_counter(draft, validated.filter(is_valid)),
        lambda: quarantine(draft, REJECTED_PAYMENTS_TABLE, validated.filter(~is_valid)),
    )
    return _union_outcomes(inserted, rejected)


def _union_outcomes(inserted: DataFrame, rejected: DataFrame) -> DataFrame:
    with_outcome = inserted.withColumn("outcome", F.lit(INSERTED))
    return with_outcome.unionByName(rejected, allowMissingColumns=True)
