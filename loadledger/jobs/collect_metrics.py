"""Collect the performance metrics of a workflow run's jobs into the metrics table and the CSV report."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.times import dashed_time
from loadledger.operators.metrics import COLLECTED_METRICS, with_collected_values
from loadledger.operators.workflows import UNMEASURED_JOBS, Workflows, look_up_jobs
from loadledger.session import materialize
from loadledger.sources.files import write_files
from loadledger.warehouse.store import Store

EXECUTION_TIME = "job_execution_time"

# Dimension columns that identify a measurement. The metrics table and the CSV report order them differently.
_RUN_COLUMNS = (
    "workflow_run_id",
    "workflow_name",
    "job_run_id",
    "job_name",
    "job_language",
    "source",
    "target",
)
_SIZE_COLUMNS = ("number_of_rows", "number_of_columns")
_TABLE_COLUMNS = (
    *_RUN_COLUMNS,
    "runtime_version",
    "number_of_workers",
    "worker_type",
    *_SIZE_COLUMNS,
)
_REPORT_COLUMNS = (
    *_RUN_COLUMNS,
    "runtime_version",
    "worker_type",
    "number_of_workers",
    *_SIZE_COLUMNS,
)


@dataclass(frozen=True)
class CollectedMetrics:
    """Results of one metrics collection, with one row per job."""

    measured: DataFrame

    def wide(self) -> DataFrame:
        """Return the report rows in wide format: one row per job and one column per metric."""
        return self.measured.select(
            *_REPORT_COLUMNS,
            *(metric.column for metric in COLLECTED_METRICS),
            "execution_timestamp",
        )

    def long(self) -> DataFrame:
        """Unpivot to the metrics table's long format: one row per job and metric, including execution time."""
        value_cols = [
            *(F.col(metric.column).alias(metric.name) for metric in COLLECTED_METRICS),
            EXECUTION_TIME,
        ]
        long_df = self.measured.unpivot(
            [*_TABLE_COLUMNS, "execution_timestamp"],
            value_cols,
            "metric_name",
            "metric_value",
        )
        return long_df.select(
            *_TABLE_COLUMNS, "metric_name", "execution_timestamp", "metric_value"
        )


def collect_metrics(
    workflows: Workflows,
    points_df: DataFrame,
    store: Store,
    workflow_run_id: str | None = None,
    excluded: Collection[str] = UNMEASURED_JOBS,
) -> CollectedMetrics:
    """Collect and store job metrics for one workflow run, or for all runs that have a collection time.

    A single commit appends seven rows per job to the store's ``metrics`` table, and records jobs whose run was not
    found in ``skipped_jobs`` with the reason. This is not idempotent: rerunning appends duplicate rows.
    """
    runs_df = workflows.workflow_runs.where(F.isnotnull("collected_at"))
    if workflow_run_id is not None:
        runs_df = runs_df.where(F.col("workflow_run_id") == workflow_run_id)
    jobs_df = look_up_jobs(replace(workflows, workflow_runs=runs_df), excluded).select(
        *_TABLE_COLUMNS,
        "collected_at",
        dashed_time(F.col("collected_at")).alias("execution_timestamp"),
        F.col("execution_time").cast("double").alias(EXECUTION_TIME),
        F.col("status").alias("reason"),
    )
    with store.transaction() as txn:
        staged_jobs, skipped_jobs = txn.write_split(jobs_df, F.col("reason") == "ok")
        metrics = CollectedMetrics(
            materialize(
                with_collected_values(store.scan(staged_jobs), points_df), "collected"
            )
        )
        txn.append("metrics", txn.write(metrics.long()))
        txn.append(
            "skipped_jobs",
            skipped_jobs.select("workflow_run_id", "job_name", "job_run_id", "reason"),
        )
        txn.discard(staged_jobs)
    return metrics


def write_report(report_df: DataFrame, folder: str, timestamp: datetime) -> str:
    """Write the wide report as CSV to a timestamped folder under ``folder/dd/MM/yyyy/`` and return its path."""
    path = f"{folder.rstrip('/')}/{timestamp:%d/%m/%Y}/job_metrics{timestamp:%Y-%m-%d-%H-%M-%S}.csv"
    write_files(report_df, path, "csv")
    return path
