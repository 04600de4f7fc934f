"""Model a load's execution time as a fixed startup cost plus a per-cell rate scaled by route and job factors.

    seconds = startup + million cells * rate * route factor * job factor

A route is the test's format and target. An unseen job falls back to the factor for its worker configuration, and any
other unseen level defaults to 1. The model is a DataFrame of ``term``, ``level`` and ``value``, so it can be saved like
any other table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import null
from loadledger.operators.run_times import cells
from loadledger.skew import skew_join
from loadledger.sources.tables import empty_dataframe

# Categorical terms that scale the rate, mapped to the columns that define their levels.
_TERMS = {
    "route": ("test_format", "target"),
    "job": ("job_name",),
    "workers": ("worker_type", "number_of_workers"),
}

# Shrinks the factors of rare levels towards 1. Equivalent to half a fully weighted observation with no effect.
_PRIOR_WEIGHT = 0.5

# Lower bounds on the fraction of execution time spent processing cells and on the rate. Both keep logarithms finite.
_MIN_WORK = 0.02
_MIN_RATE = 1e-9


class _LinearFit(NamedTuple):
    startup: float
    rate: float


def build_load_features(loads: DataFrame, job_defs: DataFrame) -> DataFrame:
    """Return loads of known size with the model features: ``million_cells`` and the level of each term."""
    levels = [
        F.to_json(F.struct(*columns)).alias(term) for term, columns in _TERMS.items()
    ]
    return (
        skew_join(
            loads,
            job_defs.select("job_name", "worker_type", "number_of_workers"),
            ["job_name"],
        )
        .select(*loads.columns, (cells() / 1e6).alias("million_cells"), *levels)
        .where(F.isnotnull("million_cells"))
    )


def train(features: DataFrame) -> DataFrame:
    """Fit the model to loads with an ``execution_time``. Return an empty model if there are no loads."""
    spark = features.sparkSession
    linear_fit = _fit_line(features)
    if linear_fit is None:
        return empty_dataframe(spark, "term STRING, level STRING, value DOUBLE")
    seconds = F.col("execution_time")
    expected_work_seconds = linear_fit.rate * F.col("million_cells")
    log_error = F.ln(
        F.greatest(seconds - linear_fit.startup, _MIN_WORK * seconds)
        / expected_work_seconds
    )
    # Down-weight small loads, which are dominated by startup time and carry little information about the rate.
    weight = (expected_work_seconds / (linear_fit.startup + expected_work_seconds)) ** 2
    group_errors = (
        features.where(F.col("million_cells") > 0)
        .groupBy(*_TERMS)
        .agg(
            _deterministic_sum(weight).alias("weight"),
            _deterministic_sum(weight * log_error).alias("weighted_error"),
        )
    )
    route_factors = _fit_factors(group_errors, "route")
    residual_error = F.col("weighted_error") - F.col("weight") * F.ln("route_factor")
    residuals = _with_factor(group_errors, route_factors, "route").withColumn(
        "weighted_error", residual_error
    )
    coefficients = F.map_from_arrays(
        F.lit(list(linear_fit._fields)), F.lit(list(linear_fit))
    )
    coefficient_rows = spark.range(1).select(
        F.lit("line").alias("term"), F.explode(coefficients).alias("level", "value")
    )
    return coefficient_rows.union(route_factors).union(
        _fit_factors(residuals, "job", "workers")
    )


def predict(model: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to a minimum of 1, or null if the model is empty."""
    coefficients = dict(
        model.where(F.col("term") == "line")
        .select("level", "value")
        .take(len(_LinearFit._fields))
    )
    if not coefficients:
        return features.withColumn("predicted_seconds", null("double"))
    linear_fit = _LinearFit(**coefficients)
    scored = features
    for term in _TERMS:
        scored = _with_factor(scored, model, term)
    one = F.lit(1.0)
    factor = F.coalesce("route_factor", one) * F.coalesce(
        "job_factor", "workers_factor", one
    )
    prediction = F.greatest(
        linear_fit.startup + F.col("million_cells") * linear_fit.rate * factor, one
    )
    return scored.select(*features.columns, prediction.alias("predicted_seconds"))


def _fit_line(features: DataFrame) -> _LinearFit | None:
    """Fit a line to the geometric mean execution time per test size, minimising squared relative error.

    The sums for the normal equations are aggregated in Spark. If there is no solution with a positive slope and a
    non-negative intercept, the fit falls back to a constant or a line through the origin.
    """
    geometric_mean = F.exp(_deterministic_sum(F.ln("execution_time")) / F.count("*"))
    size_stats = features.groupBy("million_cells").agg(
        F.count("*").alias("loads"), geometric_mean.alias("seconds")
    )
    x0 = 1 / F.col("seconds")
    x1 = F.col("million_cells") / F.col("seconds")
    products = (x0 * x0, x0 * x1, x1 * x1, x0, x1)
    # Cast to float to drop the low-order digits, which depend on task completion order.
    sums = size_stats.agg(
        *(F.sum(F.col("loads") * product).cast("float") for product in products)
    ).first()
    sum_x0_sq, sum_x0_x1, sum_x1_sq, sum_x0, sum_x1 = sums
    if sum_x0 is None:
        return None
    constant_fit = _LinearFit(sum_x0 / sum_x0_sq, _MIN_RATE)
    determinant = sum_x0_sq * sum_x1_sq - sum_x0_x1**2
    if determinant > 1e-4 * sum_x0_sq * sum_x1_sq:
        startup = (sum_x0 * sum_x1_sq - sum_x1 * sum_x0_x1) / determinant
        rate = (sum_x1 * sum_x0_sq - sum_x0 * sum_x0_x1) / determinant
        if rate <= 0:
            return constant_fit
        if startup >= 0:
            return _LinearFit(startup, rate)
    return _LinearFit(0.0, sum_x1 / sum_x1_sq) if sum_x1 else constant_fit


def _fit_factors(group_errors: DataFrame, *terms: str) -> DataFrame:
    mean_error = _deterministic_sum(F.col("weighted_error")) / (
        _deterministic_sum(F.col("weight")) + _PRIOR_WEIGHT
    )
    levels = group_errors.unpivot(
        ["weight", "weighted_error"], list(terms), "term", "level"
    )
    return levels.groupBy("term", "level").agg(F.exp(mean_error).alias("value"))


def _with_factor(df: DataFrame, model: DataFrame, term: str) -> DataFrame:
    factors = (
        model.where(F.col("term") == term)
        .select("level", "value")
        .toDF(term, f"{term}_factor")
    )
    return skew_join(df, factors, [term])


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is independent of task completion order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")
