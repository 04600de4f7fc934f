"""Exactly-once processing of streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadledger.warehouse.store import Store, Transaction

_CHECKPOINT = "checkpoint"


def start_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, storing the checkpoint alongside the target tables.

    With an ``interval`` such as ``"1 minute"``, the query keeps running. Otherwise it stops once it has caught up.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.folder.path(_CHECKPOINT)
    )
    return writer.trigger(**trigger).start()


def start_transactions(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run one transaction per micro-batch. Each commit records the micro-batch ID so that replays are skipped."""
    if "micro_batch" in store.head().notes and not store.folder.exists(_CHECKPOINT):
        raise ValueError(
            f"{store.folder.root} has lost its checkpoint, so new micro-batches would pass for replays"
        )

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        head = store.head()
        if micro_batch_id > head.notes.get("micro_batch", -1):
            with store.transaction(head) as txn:
                apply_batch(batch_df, txn)
                txn.commit.notes["micro_batch"] = micro_batch_id

    return start_stream(stream_df, store, process_batch, interval)
