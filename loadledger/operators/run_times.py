"""Execution time analysis for loads. ``loads`` is the output of ``workflows.get_successful_loads``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import holds
from loadledger.operators.workflows import get_job_settings
from loadledger.skew import skew_join, with_range_bucket

_SERIES = ("job_name", "test_name", "test_format", "target")
_SERIES_ORDER = ("started_at", "job_run_id", "workflow_run_id")
_EPSILON = 1e-6


def cells() -> Column:
    """Return the size of a test in cells (rows times columns)."""
    return F.col("number_of_rows").cast("bigint") * F.col("number_of_columns")


def compare_throughput(loads: DataFrame, job_defs: DataFrame) -> DataFrame:
    """Compute throughput and median execution time per format, target, job language and worker type.

    The median is exact. Spark computes it by merging counts per distinct execution time rather than individual rows.
    """
    total_rows = F.sum("number_of_rows")
    total_seconds = F.sum("execution_time")
    return (
        skew_join(
            loads.where(F.isnotnull("number_of_rows")),
            get_job_settings(job_defs),
            ["job_name"],
            "inner",
        )
        .groupBy("test_format", "target", "job_language", "worker_type")
        .agg(
            F.count("*").alias("loads"),
            total_rows.alias("total_rows"),
            total_seconds.alias("total_seconds"),
            (total_rows / total_seconds).alias("rows_per_second"),
            F.median("execution_time").alias("median_seconds"),
        )
    )


def flag_slow_loads(
    loads: DataFrame, window_size: int = 5, min_samples: int = 3, factor: float = 1.5
) -> DataFrame:
    """Flag loads that exceed ``factor`` times the median of the previous ``window_size`` loads of the same job and test.

    The baseline is null with fewer than ``min_samples`` earlier loads. Long series are sorted within range buckets. Only
    rows near bucket boundaries are then sorted across buckets, to find the predecessors of each bucket's first rows.
    """

    def collect_previous_times(bucket_column: str) -> Column:
        trailing_window = (
            Window.partitionBy(*_SERIES, bucket_column)
            .orderBy(*_SERIES_ORDER)
            .rowsBetween(-window_size, -1)
        )
        return F.sort_array(F.collect_list("execution_time").over(trailing_window))

    bucket_window = Window.partitionBy(*_SERIES, "range").orderBy(*_SERIES_ORDER)
    near_start = F.size("in_range") < window_size
    near_end = F.lead("range", window_size).over(bucket_window).isNull()
    load_times = loads.dropna(subset=list(_SERIES)).select(
        *_SERIES, *_SERIES_ORDER, "execution_time"
    )
    baseline = F.when(F.size("times") >= min_samples, _median_of_sorted(F.col("times")))
    return (
        with_range_bucket(load_times, [*_SERIES, *_SERIES_ORDER], "range")
        .withColumn("in_range", collect_previous_times("range"))
        .withColumn("inner_range", F.when(~near_start & ~near_end, F.col("range")))
        .withColumn(
            "times",
            F.when(near_start, collect_previous_times("inner_range")).otherwise(
                F.col("in_range")
            ),
        )
        .withColumn("baseline_seconds", baseline)
        .select(
            "workflow_run_id",
            "job_run_id",
            "job_name",
            "test_name",
            "execution_time",
            "baseline_seconds",
        )
        .withColumn(
            "is_slow",
            holds(F.col("execution_time") > factor * F.col("baseline_seconds")),
        )
    )


def fit_execution_times(loads: DataFrame) -> DataFrame:
    """Fit a least-squares regression of seconds (y) on size (x) per job, format and target.

    The slope is reported per million cells. A fit requires two distinct sizes, and near-zero coefficients are set to 0.

    Sizes and seconds are integers, so the fit uses exact decimal sums. A large outlier cannot cause precision loss, and
    the result is independent of row order. The fit falls back to doubles only when 38 digits would overflow.
    """
    size = F.col("cells").cast("decimal(18,0)")
    seconds = F.col("execution_time").cast("decimal(10,0)")
    count = F.count("*")
    sum_x = F.try_sum(size)
    sum_y = F.try_sum(seconds)
    sum_xx = F.try_sum(size * size)
    sum_xy = F.try_sum(size * seconds)
    denominator = _determinant(count, sum_x, sum_x, sum_xx)
    intercept = F.try_divide(_determinant(sum_y, sum_x, sum_xy, sum_xx), denominator)
    slope = F.try_divide(_determinant(count, sum_y, sum_x, sum_xy), denominator)

    def clean_coefficient(coefficient: Column) -> Column:
        return F.when(
            F.min(size) < F.max(size),
            F.when(F.abs(coefficient) < _EPSILON, 0.0).otherwise(coefficient),
        )

    return (
        loads.withColumn("cells", cells())
        .where(F.isnotnull("cells"))
        .groupBy("job_name", "test_format", "target")
        .agg(
            count.alias("loads"),
            clean_coefficient(
                F.coalesce(intercept, F.regr_intercept(seconds, size))
            ).alias("startup_seconds"),
            clean_coefficient(
                F.coalesce(slope, F.regr_slope(seconds, size)) * 1e6
            ).alias("seconds_per_million_cells"),
        )
    )


def _determinant(
    top_left: Column, top_right: Column, bottom_left: Column, bottom_right: Column
) -> Column:
    """Compute a 2x2 determinant exactly, then cast it to double. Return null on overflow."""
    difference = F.try_subtract(
        F.try_multiply(top_left, bottom_right), F.try_multiply(top_right, bottom_left)
    )
    return difference.cast("double")


def _median_of_sorted(values: Column) -> Column:
    middle = (F.size(values) - 1) / 2
    return (values[F.floor(middle)].cast("double") + values[F.ceil(middle)]) / 2
