"""Streaming ingestion into the municipality, person and payment tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stipend.functions.money import total
from stipend.operators.inserts import INSERTED
from stipend.plans import steps
from stipend.plans.loads import load_into
from stipend.schema import NEW_PAYMENTS
from stipend.sources.warehouse import Transaction, Snapshot, Warehouse
from stipend.streaming.sink import start_stream


def stream_load_star(
    warehouse: Warehouse,
    staging: DataFrame,
    *,
    date_format: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream extract rows into the star schema, loading each batch like `load_increment`."""
    load_batch = partial(load_into, date_format=date_format)
    return start_stream(staging, warehouse, "load_star", load_batch, interval)


def stream_checked_append(
    warehouse: Warehouse, payments: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Append incoming payments that are complete and reference an existing person and municipality.

    Rejected payments are quarantined with their outcome. An `entered_at` column is added to the
    payment table so that `summarize_daily_outcomes` can account for every input row.
    """

    def append_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.add_column("payments", NEW_PAYMENTS["entered_at"])
        steps.insert_payments(txn, batch)

    return start_stream(payments, warehouse, "checked_append", append_batch, interval)


def summarize_daily_outcomes(delta: Snapshot) -> DataFrame:
    """Count rows and sum amounts added by `stream_checked_append`, per entry date and outcome."""
    return (
        delta.read("payments")
        .withColumn("outcome", F.lit(INSERTED))
        .unionByName(
            delta.read(steps.REJECTED_PAYMENTS_TABLE), allowMissingColumns=True
        )
        .groupBy(F.to_date("entered_at").alias("entry_date"), "outcome")
        .agg(F.count("*").alias("row_count"), total().alias("total_amount"))
    )
