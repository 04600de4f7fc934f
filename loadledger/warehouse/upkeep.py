"""History table compaction, which keeps the cost of a load from growing with the table's age."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.versions import is_open, refresh_digests
from loadledger.warehouse.store import Segment, Transaction
from loadledger.warehouse.table_state import TableState

# Reading the log opens every commit file written since the last log compaction.
MAX_UNCOMPACTED_COMMITS = 24
# Compact when the ratio of open versions to tombstones drops below this, so the amortized cost is a few rows per tombstone.
_OPEN_VERSIONS_PER_CLOSING = 4


def compact_if_needed(table: TableState, txn: Transaction, table_name: str) -> None:
    """Compact commit events into the log and apply tombstones to the open versions, once each reaches its threshold."""
    if table.commit.version - table.notes.log_version >= MAX_UNCOMPACTED_COMMITS:
        truncate_log(table, txn, table_name, table.notes.last_batch)
    if table.notes.closings * _OPEN_VERSIONS_PER_CLOSING > table.notes.open_versions:
        txn.replace("open", txn.write(table.open_versions()))
        if table.is_adopted:
            txn.append("closed", txn.write(table.closed_on_adoption()))
        _clear_closings(table, txn)


def truncate_log(
    table: TableState, txn: Transaction, table_name: str, batch_id: int
) -> None:
    """Remove log entries after ``batch_id`` for ``table_name`` only, since an adopted log may cover other tables."""
    write_log(
        table,
        txn,
        table.entries().where(
            (F.col("tablename") != table_name) | (F.col("batch_id") <= batch_id)
        ),
    )
    last_batch, last_done = (
        min(batch, batch_id)
        for batch in (table.notes.last_batch, table.notes.last_done)
    )
    txn.commit.notes.update(last_batch=last_batch, last_done=last_done)


def write_log(table: TableState, txn: Transaction, entries_df: DataFrame) -> None:
    """Write ``entries_df`` as the compacted log for all commits before this transaction."""
    txn.replace("log", txn.write(entries_df))
    txn.commit.notes["log_version"] = table.commit.version


def replace_versions(
    table: TableState, txn: Transaction, versions_df: DataFrame
) -> Segment:
    """Overwrite the full history with ``versions_df`` and return the written segment, including any extra columns.

    Digests are recomputed for open versions because a reopened version may still carry an external system's digest.
    """
    open_segment, closed_segment = txn.write_split(
        refresh_digests(versions_df, table.definition.names), is_open()
    )
    txn.replace("open", Segment(table.version_schema, open_segment.folders))
    txn.replace("closed", Segment(table.version_schema, closed_segment.folders))
    _clear_closings(table, txn)
    return open_segment + closed_segment


def _clear_closings(table: TableState, txn: Transaction) -> None:
    txn.replace("closings", Segment(table.version_schema))
    txn.forget("adopted")
    txn.commit.notes["closings"] = 0
