"""Statistics over raw metric points. Non-finite values are ignored, and duplicates are included unless noted."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import any_of, first_matching_label, map_lookup
from loadledger.functions.numbers import is_finite
from loadledger.functions.times import period_start, seconds
from loadledger.operators.lookback import Lookback, Measure
from loadledger.skew import skew_join

NAMESPACE = "Etl"
PERIOD_SECONDS = 300
LOOKBACK_SECONDS = 10800
NO_DATA = -1.0

SERIES = (
    "metric_namespace",
    "metric_name",
    "metric_type",
    "job_name",
    "job_run_id",
    "extra_dimension",
)
RUN = ("job_run_id", "job_name")

# Map each statistic to its aggregate function and its output column in period_statistics.
_AGGREGATES = {"Average": F.avg, "Sum": F.sum, "Maximum": F.max, "Minimum": F.min}
_STATISTIC_COLUMNS = {
    "Average": "value_avg",
    "Sum": "value_sum",
    "Maximum": "value_max",
    "Minimum": "value_min",
}
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_PERCENTILE_ACCURACY = 1000


class Metric(NamedTuple):
    """A metric definition: its name and type, the ``statistic`` used to aggregate it, and its output ``column``."""

    name: str
    type: str
    statistic: str
    column: str

    def value(self) -> Column:
        """Return ``metric_value`` for rows that match this metric's name, and null otherwise."""
        return F.when(F.col("metric_name") == self.name, F.col("metric_value"))


# Metrics collected for every monitored job.
ELAPSED_TIME = Metric(
    "driver.aggregate.elapsedTime", "count", "Average", "elapsed_time"
)
BYTES_READ = Metric("driver.aggregate.bytesRead", "count", "Sum", "bytes_read")
RECORDS_READ = Metric("driver.aggregate.recordsRead", "count", "Sum", "records_read")
CPU_LOAD = Metric("driver.system.cpuSystemLoad", "gauge", "Average", "cpu_system_load")
HEAP_USAGE = Metric("driver.jvm.heap.usage", "gauge", "Average", "heap_usage")
DISK_USED = Metric(
    "driver.BlockManager.disk.diskSpaceUsed_MB",
    "gauge",
    "Average",
    "disk_space_used_mb",
)
COLLECTED_METRICS = (
    ELAPSED_TIME,
    BYTES_READ,
    RECORDS_READ,
    CPU_LOAD,
    HEAP_USAGE,
    DISK_USED,
)


def filter_metric_points(points: DataFrame, metrics: Iterable[Metric]) -> DataFrame:
    """Return the valid points for the given metrics that belong to a job run."""
    metric_name = F.col("metric_name")
    metric_type = F.col("metric_type")
    is_requested = any_of(
        (metric_name == metric.name) & (metric_type == metric.type)
        for metric in metrics
    )
    return points.where(
        _is_valid_etl_point()
        & is_requested
        & F.isnotnull("job_name")
        & F.isnotnull("job_run_id")
    )


def period_statistics(
    points: DataFrame,
    series: Sequence[str] = SERIES,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum per series and period."""
    value = F.col("metric_value")
    return (
        points.where(is_finite(value))
        .withColumn("period_start", period_start("ts", period_seconds))
        .groupBy(*series, "period_start")
        .agg(
            *_build_statistic_columns(
                F.count("*"), F.sum(value), F.min(value), F.max(value)
            )
        )
    )


def combine_statistics(partial: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Merge partial ``period_statistics`` aggregates into one row per series and period."""
    aggregates = _build_statistic_columns(
        F.sum("sample_count"),
        F.sum("value_sum"),
        F.min("value_min"),
        F.max("value_max"),
    )
    return partial.groupBy(*series, "period_start").agg(*aggregates)


def get_latest_statistics(period_stats: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return the latest ``period_statistics`` row for each series."""
    latest_values = [
        F.max_by(name, "period_start").alias(name)
        for name in ("sample_count", *_STATISTIC_COLUMNS.values())
    ]
    return period_stats.groupBy(*series).agg(
        F.max("period_start").alias("period_start"), *latest_values
    )


def get_configured_statistic(metrics: Iterable[Metric]) -> Column:
    """Select the statistic configured for the metric of each ``period_statistics`` row."""
    name = F.col("metric_name")
    return F.coalesce(
        *(
            F.when(name == metric.name, F.col(_STATISTIC_COLUMNS[metric.statistic]))
            for metric in metrics
        )
    )


def build_configured_series(
    points: DataFrame, metrics: Sequence[Metric] = COLLECTED_METRICS
) -> DataFrame:
    """Build a time series of the configured statistic for each run and metric, with numbered periods.

    The window function runs over aggregated periods (at most 288 per day) rather than raw points.
    """
    series = ("job_name", "job_run_id", "metric_name")
    return period_statistics(filter_metric_points(points, metrics), series).select(
        *series,
        "period_start",
        F.row_number()
        .over(Window.partitionBy(*series).orderBy("period_start"))
        .alias("period_no"),
        map_lookup(
            F.col("metric_name"), {metric.name: metric.statistic for metric in metrics}
        ).alias("statistic"),
        get_configured_statistic(metrics).alias("metric_value"),
    )


def with_collected_values(
    jobs: DataFrame,
    points: DataFrame,
    metrics: Sequence[Metric] = COLLECTED_METRICS,
    use_latest: bool = False,
) -> DataFrame:
    """Add a column per metric with its value from the run's first period in the lookback before ``collected_at``.

    With ``use_latest``, the last period is used instead. Metrics with no points are set to ``NO_DATA``.
    """
    select_by = F.max_by if use_latest else F.min_by
    measures, aggregates = {}, []
    for metric in metrics:
        point_value = metric.value()
        period_value = F.col(metric.column)
        if metric.statistic == "Average":
            count_column = f"{metric.column}_count"
            measures |= {
                metric.column: Measure(point_value),
                count_column: Measure(F.when(point_value.isNotNull(), 1)),
            }
            period_value = period_value / F.col(count_column)
        else:
            measures[metric.column] = Measure(
                point_value, _AGGREGATES[metric.statistic]
            )
        aggregates.append(
            select_by(
                period_value, F.when(period_value.isNotNull(), F.col("period_start"))
            ).alias(metric.column)
        )

    windows = jobs.withColumn("window_end", F.col("collected_at"))
    periods = Lookback(LOOKBACK_SECONDS, PERIOD_SECONDS, measures, RUN).by_period(
        windows, filter_metric_points(points, metrics)
    )
    metric_values = periods.groupBy(*RUN, "window_end").agg(*aggregates)
    return skew_join(windows, metric_values, [*RUN, "window_end"]).select(
        *jobs.columns, *_fill_missing_metrics(metrics)
    )


def sum_counter_points(
    runs: DataFrame,
    points: DataFrame,
    predicate: Column,
    lookback_seconds: int,
    period_seconds: int,
) -> DataFrame:
    """Count and sum the points matching ``predicate`` in the lookback before each workflow run's ``collected_at``.

    ``period_seconds`` must divide ``lookback_seconds``. It controls bucket granularity and does not affect the result.
    """
    measures = {
        "sample_count": Measure(F.lit(1)),
        "value_sum": Measure(F.col("metric_value")),
    }
    windows = runs.where(F.isnotnull("collected_at")).withColumn(
        "window_end", F.col("collected_at")
    )
    totals = Lookback(lookback_seconds, period_seconds, measures).totals(
        windows, points.where(_is_valid_etl_point() & predicate)
    )
    return skew_join(windows, totals, ["window_end"]).select(
        "workflow_run_id",
        (F.col("window_end") - seconds(lookback_seconds)).alias("window_start"),
        F.zeroifnull("sample_count").alias("sample_count"),
        "value_sum",
    )


def summarise_resource_usage(
    job_runs: DataFrame, job_defs: DataFrame, points: DataFrame
) -> DataFrame:
    """Return worker seconds, total input, mean CPU load, and peak heap and disk usage for each run."""
    metrics = (
        BYTES_READ,
        RECORDS_READ,
        CPU_LOAD._replace(column="cpu_avg"),
        HEAP_USAGE._replace(statistic="Maximum", column="heap_max"),
        DISK_USED._replace(statistic="Maximum", column="disk_max_mb"),
    )
    aggregates = [
        _AGGREGATES[metric.statistic](metric.value()).alias(metric.column)
        for metric in metrics
    ]
    worker_seconds = F.col("execution_time").cast("bigint") * F.col("number_of_workers")
    return (
        skew_join(
            job_runs, job_defs.select("job_name", "number_of_workers"), ["job_name"]
        )
        .join(
            filter_metric_points(points, metrics).groupBy(*RUN).agg(*aggregates),
            list(RUN),
            "left",
        )
        .select(
            *RUN,
            "run_state",
            worker_seconds.alias("worker_seconds"),
            *_fill_missing_metrics(metrics),
        )
    )


def compare_records_read(loads: DataFrame, points: DataFrame) -> DataFrame:
    """Reconcile the records read by each load with its test's expected row count. Points are deduplicated first."""
    totals = (
        filter_metric_points(points, [RECORDS_READ])
        .select(*RUN, "ts", "metric_value")
        .distinct()
        .groupBy(*RUN)
        .agg(F.sum("metric_value").alias("records_read"))
    )
    actual = F.col("records_read")
    expected = F.col("number_of_rows")
    verdict = first_matching_label(
        {
            "no_data": actual.isNull(),
            "short": actual < expected,
            "exact": actual == expected,
        },
        "over",
    )
    return skew_join(loads.where(expected > 0), totals, RUN).select(
        "workflow_run_id",
        *RUN,
        expected.cast("bigint").alias("expected_rows"),
        actual,
        (actual / expected).alias("read_ratio"),
        verdict.alias("verdict"),
    )


def compute_gauge_percentiles(points: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 (rank error within 0.1%) and the maximum per job and gauge."""
    percentiles = F.approx_percentile(
        "metric_value", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        points.where(_is_valid_etl_point() & (F.col("metric_type") == "gauge"))
        .groupBy("job_name", "metric_name")
        .agg(
            F.count("*").alias("sample_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
            F.max("metric_value").alias("value_max"),
        )
    )


def summarise_arrival_delays(
    points: DataFrame, max_delay: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Count each job's points that arrived over one period and over ``max_delay`` late, and report the longest delay."""
    delay = F.col("received_at") - F.col("ts")
    return (
        points.where(is_finite(F.col("metric_value")))
        .groupBy("job_name")
        .agg(
            F.count("*").alias("sample_count"),
            F.count_if(delay > seconds(PERIOD_SECONDS)).alias("late_points"),
            F.count_if(delay > seconds(max_delay)).alias("too_late_points"),
            F.max(delay)
            .cast("decimal(24,6)")
            .cast("double")
            .alias("longest_delay_seconds"),
        )
    )


def _is_valid_etl_point() -> Column:
    return (F.col("metric_namespace") == NAMESPACE) & is_finite(F.col("metric_value"))


def _build_statistic_columns(
    count: Column, total: Column, minimum: Column, maximum: Column
) -> list[Column]:
    return [
        count.alias("sample_count"),
        total.alias("value_sum"),
        (total / count).alias("value_avg"),
        minimum.alias("value_min"),
        maximum.alias("value_max"),
    ]


def _fill_missing_metrics(metrics: Iterable[Metric]) -> list[Column]:
    return [
        F.coalesce(metric.column, F.lit(NO_DATA)).alias(metric.column)
        for metric in metrics
    ]
