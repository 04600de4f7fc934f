"""Maintenance and audit queries for a batch log shared by multiple target tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators.batch_log import (
    audit_log,
    close_latest_entries,
    create_next_entries,
)
from loadledger.plans.datasets import scratch_store
from loadledger.sources.tables import read_table

_MONTH_END = datetime(2024, 4, 1)


def batch_log_open(
    spark: SparkSession,
    data_dir: str,
    time: datetime = _MONTH_END,
    new_tables: Sequence[str] = ("FIRST_LOAD",),
) -> DataFrame:
    """Open the next batch for every logged or new table, write the log, and return the new entries.

    The next ID follows the table's highest batch ID regardless of status, so skipped or abandoned IDs are never reused.
    """
    batch_log = read_table(spark, data_dir, "batch_log")
    store = scratch_store(spark, "batch-log")
    table_names = batch_log.select("tablename").union(
        spark.range(1).select(F.explode(F.lit(list(new_tables))))
    )
    with store.transaction() as txn:
        new_entry_files = txn.write(create_next_entries(batch_log, table_names, time))
        txn.replace("batch_log", txn.write(batch_log) + new_entry_files)
    return store.scan(new_entry_files)


def batch_log_close(
    spark: SparkSession, data_dir: str, time: datetime = _MONTH_END
) -> DataFrame:
    """Close each table's latest open batch, then write and return the full log.

    Older unfinished batches are left unchanged so the audit can detect them.
    """
    batch_log = read_table(spark, data_dir, "batch_log")
    store = scratch_store(spark, "batch-log")
    with store.transaction() as txn:
        txn.replace("batch_log", txn.write(close_latest_entries(batch_log, time)))
    return store.read("batch_log")


def batch_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stuck loads, IDs reused by concurrent loads, skipped IDs and overlapping loads per table.

    An entry overlaps if it started before an earlier load of the same table ended. Exact duplicates are counted once.
    """
    return audit_log(read_table(spark, data_dir, "batch_log"))
