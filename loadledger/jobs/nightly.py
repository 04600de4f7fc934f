"""Incrementally load new files on a schedule, regardless of their delivery, and report row counts per file."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.versions import SOURCE_FILE, is_open
from loadledger.sources.landing import Landing
from loadledger.sources.records import MISSING_COLUMN_PREFIX
from loadledger.warehouse.history_table import HistoryTable, LogEntry


def load_nightly(
    table: HistoryTable,
    landing: Landing,
    read_files: Callable[[Landing], DataFrame],
    until: datetime,
) -> list[LogEntry]:
    """Backfill all nightly runs (midnight UTC) up to ``until``. Each run that finds new files loads one batch.

    The table's log stores the run date, in days since the Unix epoch, as the delivery number. A late-arriving file
    with a modification time before the last run, such as a moved file, is picked up by the next run.
    """
    last_run_day = table.files().agg(F.max("delivery")).first()[0]
    day_before_run = F.greatest(
        F.unix_date(F.to_date("modified_at")), F.lit(last_run_day)
    )
    scheduled_df = landing.files().select(
        "file_path", (day_before_run + 1).alias("delivery")
    )
    due_df = scheduled_df.where(F.col("delivery") <= F.unix_date(F.lit(until.date())))
    return table.load_new_files(
        due_df, lambda files_df: read_files(landing.only(files_df))
    )


def file_ledger(table: HistoryTable, landing: Landing) -> DataFrame:
    """Return the delivery, batch and row counts by outcome for each file loaded into a table with ``track_files``."""
    # When a CSV file is rejected for its header, the header line is quarantined too but must not count as a data row.
    header_count = F.max(
        F.col("reason").startswith(MISSING_COLUMN_PREFIX) & F.isnotnull("line_no")
    ).cast("int")
    rejected_df = (
        table.quarantine()
        .groupBy("file_path")
        .agg((F.count("*") - header_count).alias("rejected"))
    )
    versions_by_file = table.read().groupBy(F.col(SOURCE_FILE).alias("file_path"))
    versions_by_file = versions_by_file.agg(
        F.count("*").alias("inserted"), F.count_if(is_open()).alias("open")
    )
    accepted, rejected, inserted = (
        F.zeroifnull(name) for name in ("rows_accepted", "rejected", "inserted")
    )
    return (
        table.files()
        .drop("delivery")
        .join(landing.files().select("file_path", "delivery"), "file_path", "left")
        .join(rejected_df, "file_path", "left")
        .join(versions_by_file, "file_path", "left")
        .select(
            "file_path",
            "delivery",
            "batch_id",
            (accepted + rejected).alias("rows_read"),
            rejected.alias("rows_rejected"),
            inserted.alias("rows_inserted"),
            (accepted - inserted).alias("rows_skipped"),
            F.zeroifnull("open").alias("rows_open"),
        )
    )
