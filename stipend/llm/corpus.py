"""Deduplication and join helpers for operators that compare documents with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.operators.joins import is_broadcastable


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return exactly one full row per key, with the key cast to long.

    Rows with a null key are dropped, since results could not reference them. Among duplicates,
    the row with the smallest `content_col` is kept, nulls last. A key-only scan checks for
    duplicates first, which avoids shuffling the text when the keys are already unique.
    """
    keyed_df = df.withColumn(key, F.col(key).cast("long")).filter(
        F.col(key).isNotNull()
    )
    if keyed_df.groupBy(key).count().filter("count > 1").count() == 0:
        return keyed_df
    sort_key = F.struct(
        F.isnull(content_col), F.col(content_col), F.struct("*").alias("row")
    )
    deduplicated = (
        keyed_df.select(key, sort_key.alias("ranked"))
        .groupBy(key)
        .agg(F.min("ranked").alias("first"))
    )
    return deduplicated.select("first.row.*")


def join_annotations(
    documents: DataFrame,
    annotations: DataFrame,
    how: str = "inner",
    entries: int | None = None,
) -> DataFrame:
    """Join `annotations`, which has one row per `doc_id`, to `documents`.

    Annotations contain arrays, so the row count does not bound their size. They are broadcast
    only if `entries`, the total number of array elements, is provided and small enough.
    """
    can_broadcast = entries is not None and is_broadcastable(annotations, entries)
    return documents.join(
        annotations.hint("broadcast" if can_broadcast else "merge"), "doc_id", how
    )
