"""Inserts, deletes and key updates on warehouse tables, with constraint enforcement.

By default a job applies the valid changes and reports the rest. With `strict` it acts like a
single database statement: any rejection raises `IntegrityError` and nothing changes.
"""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.operators.identities import resolve_final_ids, linked_persons
from stipend.operators.inserts import INSERTED, select_new_rows, filter_valid_persons
from stipend.operators.integrity import require_key_integrity, count_key_violations
from stipend.operators.joins import lookup_join, keys_with_flag
from stipend.operators.key_changes import (
    APPLIED,
    DELETED,
    audit_key_changes,
    recode,
    validate_deletes,
    validate_key_changes,
)
from stipend.plans import steps, tallies
from stipend.schema import PAYMENTS, PRIMARY_KEY, STAR_TABLES
from stipend.session import run_concurrently
from stipend.sources.scratch import materialize, materialize_with_metrics
from stipend.sources.warehouse import Transaction, Warehouse

MERGED_PERSONS = "merged_persons"


def insert_if_absent(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Insert valid incoming persons whose id is not yet stored, using the earliest row per id.

    Returns the merged table with an `is_new` flag. Existing persons are never updated.
    """
    stored = warehouse.read("persons")
    new_rows = select_new_rows(
        stored, filter_valid_persons(incoming), "person_id", ["entered_at"]
    )
    with warehouse.change() as txn:
        added = txn.append("persons", new_rows)
    return stored.withColumn("is_new", F.lit(False)).union(
        added.withColumn("is_new", F.lit(True))
    )


def append_rows(
    warehouse: Warehouse,
    persons: DataFrame,
    payments: DataFrame,
    *,
    strict: bool = False,
) -> DataFrame:
    """Insert typed persons, then payments, and quarantine rows that violate a constraint.

    Returns one row per input row, with its `target` table, its `outcome` and, for an inserted
    payment, the new `payment_id`.
    """
    with warehouse.change() as txn:
        person_rows = steps.insert_persons(txn, persons).withColumn(
            "target", F.lit("persons")
        )
        payment_rows = steps.insert_payments(txn, payments).withColumn(
            "target", F.lit("payments")
        )
        outcomes = person_rows.unionByName(payment_rows, allowMissingColumns=True)
        if strict:
            steps.require_none(
                outcomes.filter(F.col("outcome") != INSERTED), "refused rows"
            )
    return outcomes.select("target", "outcome", *PAYMENTS.names)


def delete_restrict(
    warehouse: Warehouse, table: str, requests: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Delete persons or municipalities, rejecting a whole request if any of its keys has payments.

    Returns the `validate_deletes` result with `still_stored`, read from the updated table.
    """
    key = PRIMARY_KEY[table]
    outcomes = materialize(
        validate_deletes(
            requests, warehouse.read(table), warehouse.read("payments"), key
        )
    )
    if strict:
        steps.require_none(
            outcomes.filter(F.col("outcome") == "blocked"), "blocked deletes"
        )
    with warehouse.change() as txn:
        deleted_keys = outcomes.filter(F.col("outcome") == DELETED).select(key)
        steps.delete_matching(txn, table, deleted_keys)
        if table == "municipalities":
            _remove_municipality_credits(txn, deleted_keys)
    return (
        lookup_join(
            outcomes,
            keys_with_flag(warehouse.read(table), key, "still_stored"),
            key,
            "left",
        )
        .fillna(False, ["still_stored"])
        .select(*outcomes.columns, "still_stored")
    )


def _remove_municipality_credits(txn: Transaction, deleted_keys: DataFrame) -> None:
    """Reverse the counts credited to deleted municipalities for payments that were never stored."""
    ledgers = [counter.ledger for counter in tallies.get_maintained_counters(txn)]
    with tallies.adjusting(txn, deleted_keys):
        for ledger in ledgers:
            steps.delete_matching(txn, ledger, deleted_keys)
    for aux_table in steps.auxiliary_tables_with_key(txn, "municipality_id"):
        if aux_table not in ledgers:
            steps.delete_matching(txn, aux_table, deleted_keys)


def _renumber(txn: Transaction, changes: DataFrame, key: str, *tables: str) -> None:
    """Remap `old_<key>` to `new_<key>` in `tables` and in every auxiliary table with that key."""
    mapping, metrics = materialize_with_metrics(
        changes.select(F.col(f"old_{key}").alias(key), f"new_{key}"), size=F.count("*")
    )
    update_table = partial(
        txn.revise,
        affected=lambda df: lookup_join(
            df, mapping, key, "left_semi", metrics["size"], short_rows=True
        ),
        change=lambda df: recode(df, mapping, key),
    )
    # Person counts need adjusting because two persons may merge. Municipality counts are only
    # re-keyed.
    affected_ids = mapping.select(F.explode(F.array("*")).alias(key))
    with tallies.adjusting(txn, affected_ids) if key == "person_id" else nullcontext():
        table_names = (*tables, *steps.auxiliary_tables_with_key(txn, key))
        run_concurrently(
            txn.spark, *(partial(update_table, name) for name in table_names)
        )


def _cascade_key_changes(
    warehouse: Warehouse, table: str, validated: DataFrame, strict: bool
) -> DataFrame:
    key = PRIMARY_KEY[table]
    outcomes = materialize(validated)
    is_applied = F.col("outcome") == APPLIED
    if strict:
        steps.require_none(outcomes.filter(~is_applied), "refused key changes")
    with warehouse.change() as txn:
        _renumber(txn, outcomes.filter(is_applied), key, "payments", table)
        updated_tables = txn.read(table), txn.read("payments")
        audit, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(audit_key_changes(outcomes, *updated_tables, key)),
            lambda: steps.quarantine(
                txn, f"refused_{key}_changes", outcomes.filter(~is_applied)
            ),
        )
        steps.require_none(audit.filter("botched"), "changes that would break a key")
    return audit.drop("botched")


def update_cascade(
    warehouse: Warehouse, table: str, changes: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Update person or municipality ids, cascading to their payments and all counters.

    Returns the `validate_key_changes` result with the payment counts for the old and new id after
    the update. Rejected changes are also quarantined in the table `refused_<key>_changes`.
    """
    validated = validate_key_changes(changes, warehouse.read(table), PRIMARY_KEY[table])
    return _cascade_key_changes(warehouse, table, validated, strict)


def cascade_id_chains(
    warehouse: Warehouse, changes: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Apply a backlog of chained person id changes as a single `update_cascade`.

    Each stored person with a change is mapped directly to the final id of their chain and has one
    row in the result. Branching chains are rejected as `ambiguous` and cyclic ones as `in_loop`,
    both without a new id.
    """
    persons = warehouse.read("persons")
    stored = persons.select(F.col("person_id").alias("old_person_id"))
    final_ids = materialize(
        resolve_final_ids(changes).join(stored, "old_person_id", "left_semi")
    )
    unresolved = final_ids.filter(F.col("outcome").isNotNull())
    validated = validate_key_changes(final_ids, persons, "person_id").unionByName(
        unresolved
    )
    return _cascade_key_changes(warehouse, "persons", validated, strict)


def merge_linked_persons(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge each group of `linked_persons` into its lowest id and reassign their payments to it.

    Returns each removed id with its surviving id, as appended to the table `merged_persons`.
    Payment ids are unchanged. Person counts decrease where several group members were counted.
    """
    duplicates = linked_persons(warehouse.read("persons"), changes).filter(
        "person_id != group_id"
    )
    id_mapping = duplicates.selectExpr(
        "person_id AS old_person_id", "group_id AS new_person_id"
    )
    with warehouse.change() as txn:
        merged = txn.append(MERGED_PERSONS, id_mapping)
        _renumber(txn, merged, "person_id", "payments")
        steps.delete_matching(
            txn, "persons", merged.selectExpr("old_person_id AS person_id")
        )
        existing_violations = count_key_violations(*map(warehouse.read, STAR_TABLES))
        require_key_integrity(
            *map(txn.read, STAR_TABLES), inherited=existing_violations
        )
    return merged
