"""Reports on workflow runs: test definitions, job runs and execution times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.times import timestamp_ntz_literal
from loadledger.jobs.performance import run_latest_test, run_performance_test
from loadledger.operators import definitions, run_times, time_model, workflows
from loadledger.operators.retries import trace_retries
from loadledger.plans.datasets import scratch_store
from loadledger.session import materialize, scratch_folder
from loadledger.sources.files import write_files
from loadledger.sources.tables import read_table


def run_properties_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all run properties and default job arguments into one table of name-value pairs.

    Malformed JSON produces no rows. ``int_value`` holds the parsed value when it is an unsigned integer.
    """
    return workflows.flatten_properties(
        _runs(spark, data_dir), read_table(spark, data_dir, "job_defs")
    )


def schema_code_columns(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Return each test's columns, keys and target types, and write runs with an invalid definition to a report."""
    runs_df = _runs(spark, data_dir)
    write_files(
        definitions.find_invalid_definitions(runs_df),
        report_folder or scratch_folder(spark, "invalid-tests"),
        "json",
    )
    return definitions.expand_schema_codes(runs_df)


def test_run_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's input folder and target, and flag runs whose data must be generated first.

    ``route`` is ``merge`` or ``copy``. If a test cannot be routed, it holds the reason: ``incomplete``,
    ``bad_format`` or ``unsupported``.
    """
    return definitions.route_tests(
        _runs(spark, data_dir), read_table(spark, data_dir, "landing_files")
    )


def job_run_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the language and job run of each workflow run's measured jobs, retaining failed lookups.

    ``status`` gives the reason the metrics collector would skip a job: ``no_definition``, ``no_run_id``,
    ``unknown_run`` or ``wrong_job``.
    """
    jobs_df = workflows.look_up_jobs(workflows.Workflows.read(spark, data_dir))
    return jobs_df.select(
        "workflow_run_id",
        "job_name",
        "job_run_id",
        "job_language",
        "run_state",
        "execution_time",
        "status",
    )


def job_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each job run back to its first attempt and compute the cumulative execution time across retries.

    A chain is broken if its earliest known run retries one that was purged. Runs that lead into a cycle get nulls.
    """
    return trace_retries(read_table(spark, data_dir, "job_runs"))


def load_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load throughput by file format, target, job language and worker type.

    This is the main output of the performance tests. A load is a successful job run referenced by a workflow run.
    """
    return run_times.compare_throughput(
        _read_successful_loads(spark, data_dir), read_table(spark, data_dir, "job_defs")
    )


def slow_run_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect performance regressions by comparing each load with recent runs of the same job and test.

    A load is slow if it took over 1.5 times the median of the previous five. At least three prior loads are required.
    """
    return run_times.flag_slow_loads(_read_successful_loads(spark, data_dir))


def execution_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's fixed startup time and time per million cells, by format and target.

    These are the intercept and slope of a least-squares linear regression, which separates startup overhead from
    processing time.
    """
    return run_times.fit_execution_times(_read_successful_loads(spark, data_dir))


def execution_time_predict(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 21)
) -> DataFrame:
    """Train the execution time model on loads that started before ``cutoff``, save it, and score the later loads.

    Predictions are used to plan worker capacity and timeouts. The later loads are held out from training, so their
    errors are out-of-sample.
    """
    features_df = time_model.build_load_features(
        _read_successful_loads(spark, data_dir), read_table(spark, data_dir, "job_defs")
    )
    features_df = materialize(features_df, "loads")
    store = scratch_store(spark, "time-model")
    is_before_cutoff = F.col("started_at") < timestamp_ntz_literal(cutoff)
    with store.transaction() as txn:
        txn.replace(
            "model", txn.write(time_model.train(features_df.where(is_before_cutoff)))
        )
    predictions_df = time_model.predict(
        store.read("model"), features_df.where(~is_before_cutoff)
    )
    actual_seconds = F.col("execution_time").alias("actual_seconds")
    return predictions_df.select(
        "workflow_run_id", "job_run_id", actual_seconds, "predicted_seconds"
    )


def performance_test_workflow(
    spark: SparkSession, data_dir: str, workflow_run_id: str | None = None
) -> DataFrame:
    """Run a workflow run's performance test end to end, defaulting to the latest runnable test.

    Generate the full dataset unless it exists, load it with each of the workflow's load jobs, then collect, store
    and return the metrics of those job runs.
    """
    tables = [
        read_table(spark, data_dir, name)
        for name in ("workflow_runs", "workflow_nodes", "job_defs")
    ]
    root = scratch_folder(spark, "performance")
    return (
        run_performance_test(*tables, workflow_run_id, root)
        if workflow_run_id
        else run_latest_test(*tables, root)
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_runs", spread=True)


def _read_successful_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflows.get_successful_loads(
        _runs(spark, data_dir), read_table(spark, data_dir, "job_runs")
    )
