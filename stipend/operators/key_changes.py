"""Deletes and primary key updates of persons or municipalities that leave no orphaned payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.operators.joins import (
    count_by_key,
    lookup_join,
    keys_with_flag,
    prefilter_by_keys,
)
from stipend.sources.scratch import materialize

DELETED = "deleted"
APPLIED = "applied"


def validate_deletes(
    requests: DataFrame, parent: DataFrame, payments: DataFrame, key: str
) -> DataFrame:
    """Return one row per `request_id` and key to delete, with its `payments` count and `outcome`.

    A stored key with payments is `blocked`, and the rest of its request is `refused`. Otherwise
    the key is `absent` or `deleted`. Every request is validated against the unmodified tables.
    """
    requested = requests.select("request_id", key).dropna()
    key_counts = count_by_key(
        key,
        asked=requested,
        stored=prefilter_by_keys(parent, requested, key),
        payments=prefilter_by_keys(payments, requested, key),
    ).filter(F.col("asked") > 0)
    joined = materialize(
        lookup_join(requested.distinct(), materialize(key_counts), key)
    )
    blocked = (F.col("stored") > 0) & (F.col("payments") > 0)
    refused = materialize(
        keys_with_flag(joined.filter(blocked), "request_id", "refused").distinct()
    )
    outcome = (
        F.when(blocked, "blocked")
        .when(F.col("refused"), "refused")
        .when(F.col("stored") == 0, "absent")
        .otherwise(DELETED)
    )
    return lookup_join(joined, refused, "request_id", "left").select(
        "request_id", key, "payments", outcome.alias("outcome")
    )


def _referenced_keys(changes: DataFrame, key: str) -> DataFrame:
    """Explode the old and new ids of `changes` into a single `key` column."""
    return changes.select(F.explode(F.array(f"old_{key}", f"new_{key}")).alias(key))


def _join_old_and_new(changes: DataFrame, key_counts: DataFrame, key: str) -> DataFrame:
    """Join `key_counts` on each change's old and new id, adding the structs `old` and `new`."""
    key_counts = materialize(key_counts)
    for side in ("old", "new"):
        lookup = key_counts.select(
            F.col(key).alias(f"{side}_{key}"), F.struct("*").alias(side)
        )
        changes = lookup_join(changes, lookup, f"{side}_{key}", "left")
    return changes


def validate_key_changes(
    requested: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return each distinct change from `old_<key>` to a different `new_<key>`, with its `outcome`.

    The outcome is `unknown` if the old id is not stored, `ambiguous` if another change has the
    same old id, `collision` if the new id is stored or targeted by another change, and `applied`
    otherwise. All changes are validated against the unmodified table, so swaps and chains are
    rejected.
    """
    old, new = f"old_{key}", f"new_{key}"
    changes = materialize(
        requested.filter(F.col(old) != F.col(new)).select(old, new).distinct()
    )
    key_counts = count_by_key(
        key,
        as_old=changes.withColumnRenamed(old, key),
        as_new=changes.withColumnRenamed(new, key),
        stored=prefilter_by_keys(parent, _referenced_keys(changes, key), key),
    ).filter(F.col("as_old") + F.col("as_new") > 0)
    outcome = (
        F.when(F.col("old.stored") == 0, "unknown")
        .when(F.col("old.as_old") > 1, "ambiguous")
        .when((F.col("new.stored") > 0) | (F.col("new.as_new") > 1), "collision")
        .otherwise(APPLIED)
    )
    return _join_old_and_new(changes, key_counts, key).select(
        old, new, outcome.alias("outcome")
    )


def recode(df: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Remap `key` using a `mapping` of `key` to `new_<key>`, leaving unmapped rows unchanged."""
    remapped = lookup_join(df, mapping, key, "left").withColumn(
        key, F.coalesce(f"new_{key}", key)
    )
    return remapped.select(df.columns)


def audit_key_changes(
    outcomes: DataFrame, parent: DataFrame, payments: DataFrame, key: str
) -> DataFrame:
    """Check each validated key change against the updated tables.

    Adds `payments_old` and `payments_new`, the payment counts for each id, and `botched`: true for
    an applied change whose old id still has payments or whose new id is not stored exactly once.
    """
    referenced = _referenced_keys(outcomes, key)
    key_counts = count_by_key(
        key,
        named=referenced,
        stored=prefilter_by_keys(parent, referenced, key),
        payments=prefilter_by_keys(payments, referenced, key),
    ).filter(F.col("named") > 0)
    violates_integrity = (F.col("old.payments") > 0) | (F.col("new.stored") != 1)
    return _join_old_and_new(outcomes, key_counts, key).select(
        *outcomes.columns,
        F.col("old.payments").alias("payments_old"),
        F.col("new.payments").alias("payments_new"),
        ((F.col("outcome") == APPLIED) & violates_integrity).alias("botched"),
    )
