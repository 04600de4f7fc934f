"""Plans that merge staged orders into the order history or preview the merge as a dry run.

The input tables are never modified: a merge imports the history into a new table and returns that table's versions.
"""

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.jobs.merge import merge_stage
from loadledger.operators import merge
from loadledger.operators.batch_log import get_log_position
from loadledger.operators.estimates import estimate_merge
from loadledger.orders import ORDER_HISTORY, ORDERS
from loadledger.plans.datasets import create_scratch_table
from loadledger.sources.tables import read_table, table_path


def stage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staging table as the next batch (SCD Type 2): close changed versions and insert new ones.

    The batch ID is the highest logged ID plus one. Orders missing from the staging table stay open. Returns every
    version in the resulting history.
    """
    return _run_merge(spark, data_dir)


def stage_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last, incomplete batch, then merge the staging table in its place exactly once.

    Versions inserted after the last DONE batch are dropped, and versions closed after it are reopened. Until the new
    batch is DONE, readers see the history as of the last completed batch.
    """
    return _run_merge(spark, data_dir, undo_unfinished=True)


def merge_quarantine_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staging table, quarantining null and duplicate order IDs to make the merge idempotent.

    All rows with a duplicate ID are quarantined, even identical ones, and that order's versions are left unchanged.
    """
    return _run_merge(spark, data_dir, on_duplicate_keys="quarantine")


def stage_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staging table as a full snapshot, treating missing orders as deleted and closing their versions."""
    return _run_merge(spark, data_dir, full_snapshot=True)


def merge_expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open versions that the merge would close.

    This is a dry run for approving a load. Each version is returned as it would appear after the merge.
    """
    batch_id = (
        get_log_position(
            read_table(spark, data_dir, "batch_log"), ORDER_HISTORY
        ).last_batch
        + 1
    )
    return merge.find_expiring_versions(
        *_read_history_and_stage(spark, data_dir), ORDERS.keys, batch_id
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each staged row.

    This dry run returns the staged rows with an ``action`` column: ``insert_null_key``, ``insert_new``,
    ``insert_changed``, ``reinsert`` or ``skip``.
    """
    return merge.preview_merge(*_read_history_and_stage(spark, data_dir), ORDERS.keys)


def merge_rerun_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders for which the merge is not idempotent.

    Null IDs and orders with conflicting staged rows make the history grow on every rerun. The counts are the rows
    closed and inserted by a single rerun.
    """
    return merge.compute_rerun_churn(
        read_table(spark, data_dir, "order_stage"), ORDERS.keys
    )


def orders_missing_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders missing from the staging table. These may be deletions, which the merge does not detect."""
    missing = merge.find_keys_missing_from_stage(
        *_read_history_and_stage(spark, data_dir), ORDERS.keys, "totalrevenue"
    )
    return missing.withColumnRenamed("open_amount", "open_revenue")


def merge_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much staged data is new or changed, to size the cluster before the merge.

    Returns one row. Row counts are exact; distinct counts of orders and row contents use sketches to avoid a join.
    """
    estimate = estimate_merge(*_read_history_and_stage(spark, data_dir), ORDERS.keys)
    return estimate.withColumnsRenamed(
        {"staged_keys": "staged_orders", "new_keys": "new_orders"}
    )


def _run_merge(
    spark: SparkSession, data_dir: str, on_duplicate_keys: str = "keep", **options: bool
) -> DataFrame:
    table = create_scratch_table(spark, ORDER_HISTORY, ORDERS, on_duplicate_keys)
    stage = read_table(spark, data_dir, "order_stage", spread=True)
    export_paths = table_path(data_dir, "order_history"), table_path(
        data_dir, "batch_log"
    )
    merge_stage(table, stage, *export_paths, delivery=1, **options)
    return table.read().drop(DIGEST_COLUMN)


def _read_history_and_stage(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_history"), read_table(
        spark, data_dir, "order_stage"
    )
