"""Merge a staged batch into a history table, optionally migrating the table from another warehouse first."""

from pyspark.sql import DataFrame

from loadledger.warehouse.history_table import HistoryTable, LogEntry


def merge_stage(
    table: HistoryTable,
    stage: DataFrame,
    exported_history: str | None = None,
    exported_log: str | None = None,
    *,
    delivery: int | None = None,
    undo_unfinished: bool = False,
    full_snapshot: bool = False,
) -> list[LogEntry]:
    """Merge ``stage`` as the table's next batch, first importing the exported history if the table does not exist.

    ``undo_unfinished`` rolls back batches that were never marked DONE in the exported log. Passing a ``delivery``
    number makes the job idempotent: it can be interrupted and rerun at any point, and the batch is merged exactly once.
    ``full_snapshot`` also closes the versions of keys that are missing from ``stage``.
    """
    if exported_history is not None and not table.exists():
        table.adopt(exported_history, exported_log)
    if undo_unfinished:
        table.recover()
    return table.merge(stage, delivery, full_snapshot)
