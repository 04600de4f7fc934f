"""The batch log: one entry per load of a target table, INITIALIZED when it starts and DONE when it has finished."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import null
from loadledger.functions.times import timestamp_ntz_literal, period_start
from loadledger.skew import skew_join

INITIALIZED = "INITIALIZED"
DONE = "DONE"
LOG_COLUMNS = (
    "tablename",
    "batch_id",
    "batch_ts",
    "start_ts",
    "end_ts",
    "batch_status",
)

_SECONDS_PER_HOUR = 3600


class LogPosition(NamedTuple):
    """A table's highest logged batch id and highest completed batch id. Each is 0 if there is none."""

    last_batch: int
    last_done: int


def is_done() -> Column:
    """Return a predicate that matches entries whose load has completed."""
    return F.col("batch_status") == DONE


def get_log_position(log: DataFrame, table: str) -> LogPosition:
    """Return the highest logged and highest completed batch ids for ``table``."""
    entries = log.where(F.col("tablename") == table)
    last_batch, last_done = entries.agg(
        F.max("batch_id"), F.max(F.when(is_done(), F.col("batch_id")))
    ).first()
    return LogPosition(last_batch or 0, last_done or 0)


def get_last_done_batch(log: DataFrame, table: str, as_of: datetime) -> int | None:
    """Return the highest batch id of ``table`` completed at or before ``as_of``, or None if there is none."""
    completed = log.where(
        (F.col("tablename") == table)
        & is_done()
        & (F.col("end_ts") <= timestamp_ntz_literal(as_of))
    )
    return completed.agg(F.max("batch_id")).first()[0]


def create_next_entries(
    log: DataFrame, tables: DataFrame, start_time: datetime
) -> DataFrame:
    """Return a new INITIALIZED entry with the next batch id for each distinct ``tablename`` in ``tables``."""
    max_batch_ids = log.groupBy("tablename").agg(F.max("batch_id").alias("batch_id"))
    return (
        tables.select("tablename")
        .distinct()
        .join(max_batch_ids, "tablename", "left")
        .select(
            "tablename",
            (F.zeroifnull("batch_id") + 1).alias("batch_id"),
            timestamp_ntz_literal(start_time).alias("batch_ts"),
            timestamp_ntz_literal(start_time).alias("start_ts"),
            null("timestamp_ntz").alias("end_ts"),
            F.lit(INITIALIZED).alias("batch_status"),
        )
    )


def close_latest_entries(log: DataFrame, end_time: datetime) -> DataFrame:
    """Return the full log with every entry of each table's highest INITIALIZED batch marked DONE at ``end_time``."""
    open_entries = log.where(F.col("batch_status") == INITIALIZED)
    latest_batches = open_entries.groupBy("tablename").agg(
        F.max("batch_id").alias("latest")
    )
    should_close = F.col("batch_id") == F.col("latest")
    updates = {
        "end_ts": F.when(should_close, timestamp_ntz_literal(end_time)).otherwise(
            F.col("end_ts")
        ),
        "batch_status": F.when(should_close, DONE).otherwise(F.col("batch_status")),
    }
    return (
        skew_join(log, latest_batches, ["tablename"])
        .withColumns(updates)
        .select(*LOG_COLUMNS)
    )


def audit_log(log: DataFrame) -> DataFrame:
    """Report each table's entry count, last completed batch, stuck batches, reused and skipped ids, and overlaps."""
    entries = log.select(*LOG_COLUMNS).distinct()
    table_stats = (
        entries.groupBy("tablename", "batch_id")
        .agg(F.count("*").alias("attempts"), F.bool_or(is_done()).alias("done"))
        .groupBy("tablename")
        .agg(
            F.sum("attempts").alias("entries"),
            F.max(F.when(F.col("done"), F.col("batch_id"))).alias("last_done"),
            F.count_if(~F.col("done")).alias("stuck_batches"),
            F.count_if(F.col("attempts") > 1).alias("reused_ids"),
            (F.max("batch_id") - F.min("batch_id") - F.count("*") + 1).alias(
                "skipped_ids"
            ),
        )
    )
    return table_stats.join(_count_overlaps(entries), "tablename")


def _count_overlaps(entries: DataFrame) -> DataFrame:
    """Count the entries that start while an earlier one is still running.

    The running maximum of ``end_ts`` is computed within each hour and then across hourly aggregates, so that a
    high-volume table's entries are never sorted in a single task.
    """

    def max_preceding_end(order_column: str, *partition_columns: str) -> Column:
        preceding_window = (
            Window.partitionBy("tablename", *partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("end_ts").over(preceding_window)

    starts = (
        entries.withColumn("hour", period_start("start_ts", _SECONDS_PER_HOUR))
        .groupBy("tablename", "hour", "start_ts")
        .agg(F.count("*").alias("attempts"), F.max("end_ts").alias("end_ts"))
    )
    hours = (
        starts.groupBy("tablename", "hour")
        .agg(F.max("end_ts").alias("end_ts"))
        .select("tablename", "hour", max_preceding_end("hour").alias("before_hour"))
    )
    is_overlapping = F.greatest("before_hour", "within_hour") > F.col("start_ts")
    return (
        starts.withColumn("within_hour", max_preceding_end("start_ts", "hour"))
        .join(hours, ["tablename", "hour"])
        .groupBy("tablename")
        .agg(
            F.sum(F.when(is_overlapping, F.col("attempts")).otherwise(0)).alias(
                "overlapping_entries"
            )
        )
    )
