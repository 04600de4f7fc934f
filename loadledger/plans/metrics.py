"""Plans that collect performance metrics and aggregate raw metric points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.times import utc_now
from loadledger.jobs.collect_metrics import collect_metrics, write_report
from loadledger.operators import metrics
from loadledger.operators.workflows import SUPPORT_JOBS, Workflows, get_successful_loads
from loadledger.plans.datasets import scratch_store
from loadledger.sources.tables import read_table

# The custom counter's filter, lookback window before collection, and period, which must divide the window evenly.
_CUSTOM_COUNTER = (
    "metric_name = 'CUSTOM_1' AND metric_type = 'count' AND extra_dimension = 'xyz=ABC'"
)
_CUSTOM_WINDOW_SECONDS = 60000
_CUSTOM_PERIOD_SECONDS = 1000


def metrics_collect_long(
    spark: SparkSession, data_dir: str, workflow_run_id: str | None = None
) -> DataFrame:
    """Collect seven metrics for every measured job of one or all workflow runs and return the metrics table.

    The metrics are the job's execution time and six sampled metrics. Each sampled metric uses the first five-minute
    period with data in the three hours before collection, or -1 if there is none. Jobs whose run cannot be found are
    recorded as skipped instead of failing the collection.
    """
    store = scratch_store(spark, "metrics")
    collect_metrics(
        Workflows.read(spark, data_dir),
        _read_metric_points(spark, data_dir),
        store,
        workflow_run_id,
    )
    return store.read("metrics")


def metrics_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect metrics, including those of ad hoc test jobs, and write a CSV report with one row per job.

    The same values are written to the metrics table in long format. The report path includes the write timestamp.
    """
    store = scratch_store(spark, "metrics")
    collected = collect_metrics(
        Workflows.read(spark, data_dir),
        _read_metric_points(spark, data_dir),
        store,
        excluded=SUPPORT_JOBS,
    )
    report = collected.wide()
    write_report(report, store.folder.path("reports"), utc_now())
    return report


def metric_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each series in five-minute periods.

    A series is identified by a metric and all its dimensions. All finite points are included, even late arrivals.
    """
    return metrics.period_statistics(_read_metric_points(spark, data_dir))


def metric_configured_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-minute series for each job run and collected metric, using the metric's configured statistic.

    Byte and record counts are summed and other metrics are averaged. Periods are numbered from 1 so that runs can be
    compared.
    """
    return metrics.build_configured_series(_read_metric_points(spark, data_dir))


def metric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each job's CPU, heap and disk usage across all its runs.

    Each estimate is an observed value whose rank is close to the target rank. The count and maximum are exact.
    """
    return metrics.compute_gauge_percentiles(_read_metric_points(spark, data_dir))


def metric_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays per job, to show how long to wait before collecting and what a stream drops as late."""
    return metrics.summarise_arrival_delays(_read_metric_points(spark, data_dir))


def custom_counter_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the custom counter over the 60,000 seconds before each workflow run's collection time.

    The counter is not tied to a job, so a point counts towards every run whose window contains it.
    """
    runs = read_table(spark, data_dir, "workflow_runs")
    points = _read_metric_points(spark, data_dir)
    return metrics.sum_counter_points(
        runs,
        points,
        F.expr(_CUSTOM_COUNTER),
        _CUSTOM_WINDOW_SECONDS,
        _CUSTOM_PERIOD_SECONDS,
    )


def job_run_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise resource usage over the full duration of each job run, for sizing workers.

    The collector only uses a run's first period, so it misses later peaks. Metrics without data are reported as -1.
    """
    job_runs = read_table(spark, data_dir, "job_runs")
    job_defs = read_table(spark, data_dir, "job_defs")
    return metrics.summarise_resource_usage(
        job_runs, job_defs, _read_metric_points(spark, data_dir)
    )


def records_read_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare records read by each successful load with its test's row count to detect lost rows and repeated scans.

    The ``verdict`` is ``exact``, ``short``, ``over`` or ``no_data``. Redelivered metric points are deduplicated.
    """
    workflows = Workflows.read(spark, data_dir)
    loads = get_successful_loads(workflows.workflow_runs, workflows.job_runs)
    return metrics.compare_records_read(loads, _read_metric_points(spark, data_dir))


def _read_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")
