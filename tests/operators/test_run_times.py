import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from statistics import fmean, mean, median

import pytest

from loadledger.operators import time_model
from loadledger.operators.retries import trace_retries
from loadledger.operators.run_times import fit_execution_times, flag_slow_loads
from loadledger.plans import shared_sql
from loadledger.plans.runs import execution_time_predict
from tests.support import make_df, collect_rows, run_sql, settings

RUN_SCHEMA = (
    "execution_time INT, million_cells DOUBLE, route STRING, job STRING, workers STRING"
)


def test_trace_retries_handles_long_chains_and_cycles(spark):
    chain = [(f"r{attempt}", f"r{attempt - 1}", 2**31 - 1) for attempt in range(1, 201)]
    other_runs = [("x", "y", 1), ("y", "x", 1), ("into", "x", 1), ("alone", None, None)]
    runs_df = make_df(
        spark,
        "job_run_id STRING, previous_run_id STRING, execution_time INT",
        chain + other_runs,
    )
    expected = [
        (f"r{attempt}", "r1", attempt, attempt * (2**31 - 1), True)
        for attempt in range(1, 201)
    ]
    expected += [(run_id, None, None, None, None) for run_id in ("x", "y", "into")] + [
        ("alone", "alone", 1, 0, False)
    ]
    assert collect_rows(trace_retries(runs_df)) == Counter(expected)


@pytest.mark.parametrize("ranges", ["3", "40"])
def test_rolling_baselines_span_range_partitions(spark, ranges):
    durations = random.Random(1).choices(range(1, 50), k=100)
    schema = """job_name STRING, test_name STRING, test_format STRING, target STRING, started_at TIMESTAMP_NTZ,
        job_run_id STRING, workflow_run_id STRING, execution_time INT"""
    loads = [
        (
            "job",
            "test",
            "csv",
            "files",
            datetime(2024, 3, 1) + timedelta(days=i // 30),
            f"{i:03}",
            "w",
            duration,
        )
        for i, duration in enumerate(durations)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": ranges,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        actual = collect_rows(
            flag_slow_loads(make_df(spark, schema, loads)),
            "job_run_id",
            "baseline_seconds",
        )
    assert actual == {
        (f"{i:03}", median(durations[:i][-5:]) if i >= 3 else None): 1
        for i in range(100)
    }


@pytest.mark.parametrize(
    "loads",
    [
        pytest.param(
            [(10, 5, 11), (999_999_999, 5, 2**31 - 1), (999_999_999, 5, 16)],
            id="outlier",
        ),
        pytest.param(
            [(999_999_999, 999_999_999, 500), (100_000_000, 999_999_999, 90)] * 200,
            id="beyond 38 digits",
        ),
    ],
)
def test_linear_fit_matches_exact_least_squares(spark, loads):
    points = [
        (Fraction(n_rows * n_columns, 10**6), Fraction(seconds))
        for n_rows, n_columns, seconds in loads
    ]
    mean_x, mean_y = (mean(values) for values in zip(*points, strict=True))
    slope = sum((x - mean_x) * y for x, y in points) / sum(
        (x - mean_x) ** 2 for x, _ in points
    )
    expected = [
        float(value) if abs(value) >= 1e-6 else 0
        for value in (mean_y - slope * mean_x, slope)
    ]
    schema = """job_name STRING, test_format STRING, target STRING, number_of_rows INT, number_of_columns INT,
        execution_time INT"""
    [fit] = fit_execution_times(
        make_df(spark, schema, [("job", "csv", None, *load) for load in loads])
    ).collect()
    assert [fit.startup_seconds, fit.seconds_per_million_cells] == pytest.approx(
        expected, rel=1e-12
    )


def test_predictions_beat_per_size_median_baseline_on_held_out_loads(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    cutoff = datetime(2024, 3, 21)
    loads = run_sql(
        data_dir,
        f"SELECT *, number_of_rows || 'x' || number_of_columns AS size FROM {shared_sql.LOADS}",
    )
    train_times, test_sizes = defaultdict(list), {}
    for load in loads.to_pylist():
        if load["size"] and load["started_at"] < cutoff:
            train_times[load["size"]].append(load["execution_time"])
            train_times["any"].append(load["execution_time"])
        elif load["size"]:
            test_sizes[
                load["workflow_run_id"], load["job_run_id"], load["execution_time"]
            ] = load["size"]

    predictions = sorted(execution_time_predict(spark, data_dir, cutoff).collect())
    assert [row[:3] for row in predictions] == sorted(test_sizes)
    model_error = fmean(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in predictions
    )
    baseline_error = fmean(
        abs(math.log(median(train_times[size] or train_times["any"]) / load[2]))
        for load, size in test_sizes.items()
    )
    assert model_error < 0.9 * baseline_error


def test_model_is_robust_to_noise_and_outliers_and_generalises_to_new_jobs(spark):
    rng = random.Random(1)
    route_factors = {"csv": 1.0, "json": 2.5}
    worker_factors = {"small": 2.0, "large": 0.5}

    def make_load(job: str, noise: float) -> tuple:
        size = rng.choice([0.0, 0.1, 2.0, 50.0])
        route = rng.choice(list(route_factors))
        worker = rng.choice(list(worker_factors))
        return (
            round(
                (40 + 10 * size * route_factors[route] * worker_factors[worker]) * noise
            ),
            size,
            route,
            job + worker,
            worker,
        )

    train_rows = [
        make_load("old", 8 if i % 50 == 0 else rng.uniform(0.9, 1.1))
        for i in range(600)
    ]
    test_rows = [make_load(job, 1) for job in ("old", "new") for _ in range(50)]
    scored_df = time_model.predict(
        time_model.train(make_df(spark, RUN_SCHEMA, train_rows)),
        make_df(spark, RUN_SCHEMA, test_rows),
    )
    assert (
        max(
            abs(math.log(row.predicted_seconds / row.execution_time))
            for row in scored_df.collect()
        )
        < 0.15
    )


def test_predictions_are_positive_and_do_not_depend_on_partitioning(spark, hostile_dir):
    predictions = collect_rows(execution_time_predict(spark, hostile_dir))
    assert predictions
    assert all(0 < row[-1] < math.inf for row in predictions)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_rows(execution_time_predict(spark, hostile_dir)) == predictions


@pytest.mark.parametrize(
    ("seconds_and_sizes", "expected"),
    [
        pytest.param(
            [(40, 1.0), (60, 3.0), (130, 10.0)], pytest.approx(80, rel=0.01), id="line"
        ),
        pytest.param([(20, 1.0)], pytest.approx(100, rel=0.01), id="one size"),
        pytest.param([(20, 0.0)], pytest.approx(20, rel=0.01), id="no cells"),
        pytest.param(
            [(21, 1.0), (20, 9.0)], pytest.approx(20.5, rel=0.01), id="falling"
        ),
        pytest.param([], None, id="no loads"),
    ],
)
def test_unseen_job_falls_back_to_linear_fit(spark, seconds_and_sizes, expected):
    model = time_model.train(
        make_df(
            spark,
            RUN_SCHEMA,
            [(*load, "csv", "job", "small") for load in seconds_and_sizes],
        )
    )
    [prediction] = time_model.predict(
        model, make_df(spark, RUN_SCHEMA, [(None, 5.0, "new", "new", "new")])
    ).collect()
    assert prediction.predicted_seconds == expected
