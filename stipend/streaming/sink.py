"""Exactly-once streaming sink that applies micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stipend.sources.folder import Folder
from stipend.sources.warehouse import Transaction, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each batch in a transaction on the latest `warehouse` version.

    Without `interval` (such as "5 minutes") the query processes all available data and stops.

    The batch ID is committed in the same version as the batch's writes. If the process fails before
    Spark's own commit, Spark replays the batch and the recorded ID causes it to be skipped.
    The checkpoint is stored in the warehouse, under `name`, so that the two stay together. Stream
    state is also stored in tables, not Spark's state store, so that key updates can be applied to it.
    """
    batch_id_key = f"last_batch_of_{name}"
    checkpoint_path = f"{warehouse.root}/_streams/{name}"
    if batch_id_key in warehouse.marks and not Folder(
        warehouse.spark, checkpoint_path
    ).has("offsets"):
        raise ValueError(
            f"{checkpoint_path} is lost, so new batches would be mistaken for replays"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if batch_id > warehouse.marks.get(batch_id_key, -1):
            with warehouse.change() as txn:
                apply_batch(txn, batch_df)
                txn.fold_small_parts()
                txn.marks[batch_id_key] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).trigger(**trigger)
    return writer.foreachBatch(process_batch).start()
