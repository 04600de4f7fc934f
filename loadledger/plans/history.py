"""Queries that read, audit and repair the order history table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators import history, history_audit
from loadledger.operators.batch_log import get_last_done_batch
from loadledger.operators.mapping import empty_like
from loadledger.operators.sales import compute_revenue_restatement
from loadledger.orders import ORDER_HISTORY, ORDERS
from loadledger.plans.datasets import create_scratch_table
from loadledger.sources.tables import read_table, table_path


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open) versions.

    Rows are not deduplicated, so an order with multiple open versions appears multiple times.
    """
    return history.get_current_versions(_read_order_history(spark, data_dir)).drop(
        "batchid_out", DIGEST_COLUMN
    )


def history_as_of_batch(
    spark: SparkSession, data_dir: str, batch_id: int = 12
) -> DataFrame:
    """Return the versions that were valid when the given batch completed.

    This reproduces the snapshot that reports read at the time. Both ends of a version's batch range are inclusive.
    """
    return history.as_of_batch(_read_order_history(spark, data_dir), batch_id).drop(
        DIGEST_COLUMN
    )


def history_as_of_time(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2024, 3, 17, 2, 2)
) -> DataFrame:
    """Return a point-in-time snapshot as of the last batch completed by ``time``.

    The batch is looked up in the batch log. If no batch had completed, the result is empty.
    """
    batch_id = get_last_done_batch(
        read_table(spark, data_dir, "batch_log"), ORDER_HISTORY, time
    )
    versions = _read_order_history(spark, data_dir)
    snapshot = (
        empty_like(versions)
        if batch_id is None
        else history.as_of_batch(versions, batch_id)
    )
    return snapshot.select(
        F.lit(batch_id).cast("bigint").alias("as_of_batch"), "batchid_in", *ORDERS.names
    )


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change data feed of each batch's inserts, updates and deletes for downstream consumers.

    Each version appears once for the batch that opened it, as ``insert`` or ``update_new``, and once for the batch that
    closed it, as ``delete`` or ``update_old``.
    """
    return history.build_change_feed(_read_order_history(spark, data_dir), ORDERS.keys)


def history_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail with the old and new values for each order and batch.

    Values are cast to strings. If a batch replaced or opened multiple versions of an order, the old and new versions
    cannot be paired unambiguously, so those changes are omitted.
    """
    return history.get_field_changes(_read_order_history(spark, data_dir), ORDERS.keys)


def history_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per batch: versions opened and closed, and the resulting snapshot's counts and revenue.

    Use these to reconcile against the source system's totals. Batches with no changes are omitted.
    """
    totals = history_audit.compute_batch_totals(
        _read_order_history(spark, data_dir), ORDERS.keys, "totalrevenue"
    )
    return totals.withColumnsRenamed(
        {"valid_keys": "valid_orders", "valid_amount": "valid_revenue"}
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with overlapping versions, gaps or inverted batch ranges, or without exactly one open version.

    These violations result from interrupted or repeated loads. Orders with no violations are omitted.
    """
    return history_audit.find_integrity_violations(
        _read_order_history(spark, data_dir), ORDERS.keys
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, batch_id: int = 12
) -> DataFrame:
    """Compute how monthly revenue and profit per country have been restated since the given batch.

    This identifies previously reported figures that are now out of date. Orders without a parseable date are grouped
    under a null month.
    """
    return compute_revenue_restatement(_read_order_history(spark, data_dir), batch_id)


def history_rollback(
    spark: SparkSession, data_dir: str, batch_id: int = 20
) -> DataFrame:
    """Write the history and its log rolled back to the given batch, and return the restored versions.

    This reverts bad loads: later versions are dropped, and versions closed by later batches are reopened.
    """
    table = create_scratch_table(spark, ORDER_HISTORY, ORDERS)
    table.adopt(
        table_path(data_dir, "order_history"), table_path(data_dir, "batch_log")
    )
    table.roll_back(batch_id)
    return table.read()


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge identical versions with adjacent or overlapping ranges, write the history, and return it with merge counts.

    Conflicting duplicates cause merges to repeatedly close and reinsert the same content. Compaction preserves the set
    of orders as of every batch. Versions with inverted batch ranges are dropped.
    """
    table = create_scratch_table(spark, ORDER_HISTORY, ORDERS)
    table.adopt(table_path(data_dir, "order_history"))
    return table.compact().drop(DIGEST_COLUMN)


def _read_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_history")
