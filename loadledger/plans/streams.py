"""Streaming jobs that process all available data in an input table, then return their output table.

Given a ``root`` folder, a job stores its tables and checkpoint there, and the next call processes only new data.
Without one, it starts from the beginning in a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.plans.datasets import FAKEDATA, FAKEDATA_FOLDER, RECORDS
from loadledger.session import scratch_folder
from loadledger.sources.landing import LandingTable
from loadledger.sources.tables import read_table, stream_table
from loadledger.streaming.loads import (
    start_feed_validation,
    start_history_load,
    start_notified_ingest,
)
from loadledger.streaming.metrics import start_latest_values, start_period_statistics
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.store import Store

_BYTES_PER_TRIGGER = 64 * 2**30


def stream_history_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge deliveries of test records into a history table as they arrive, with exactly-once semantics.

    A per-trigger byte limit would split deliveries, so the backlog is processed as one micro-batch. It is committed a
    few deliveries at a time, so a failure only loses progress since the last commit.
    """
    table = HistoryTable(
        spark, root or scratch_folder(spark, "warehouse"), "RECORDS", RECORDS
    )
    start_history_load(
        stream_table(spark, data_dir, "test_records", spread=True), table
    ).awaitTermination()
    return table.read().drop(DIGEST_COLUMN)


def stream_notified_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage CSV test files from queue notifications exactly once, even if notifications are duplicated or late."""
    notifications_df = _read_input_stream(spark, data_dir, "file_notices")
    landing = LandingTable.read(spark, data_dir)
    store = Store(spark, root or scratch_folder(spark, "notified"))
    start_notified_ingest(
        notifications_df, landing, FAKEDATA_FOLDER, FAKEDATA, store
    ).awaitTermination()
    return store.read("stage").select(
        "file_path", F.col("line_no").cast("int"), *FAKEDATA.names
    )


def stream_feed_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Route incoming order feed rows to staging or quarantine, and return the totals per delivery and outcome."""
    store = Store(spark, root or scratch_folder(spark, "feed"))
    start_feed_validation(
        _read_input_stream(spark, data_dir, "order_feed", spread=True), store
    ).awaitTermination()
    return store.read("totals")


def stream_metric_period_stats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain five-minute window statistics for each metric series, accepting data points up to three hours late."""
    store = Store(spark, root or scratch_folder(spark, "period-statistics"))
    start_period_statistics(
        _read_input_stream(spark, data_dir, "metric_points"), store
    ).awaitTermination()
    return store.read("period_statistics")


def stream_run_metrics_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest value of each collected metric for each job run."""
    points_df = _read_input_stream(spark, data_dir, "metric_points")
    job_runs_df = read_table(spark, data_dir, "job_runs")
    store = Store(spark, root or scratch_folder(spark, "latest-values"))
    start_latest_values(points_df, job_runs_df, store).awaitTermination()
    columns = (
        "job_run_id",
        "metric_name",
        "job_name",
        "period_start",
        "sample_count",
        "metric_value",
    )
    return store.read("latest_values").select(*columns)


def _read_input_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    return stream_table(spark, data_dir, name, _BYTES_PER_TRIGGER, spread)
