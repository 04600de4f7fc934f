"""Run an end-to-end performance test: generate its data, run its load jobs, and collect their metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import full_match
from loadledger.functions.times import timestamp_ntz_literal, utc_now
from loadledger.jobs.collect_metrics import collect_metrics
from loadledger.jobs.generate import choose_file_count, generate_data
from loadledger.jobs.ingest import RUNS_FOLDER, ingest
from loadledger.operators.definitions import route, get_schema_error
from loadledger.operators.mapping import empty_like
from loadledger.operators.workflows import (
    Workflows,
    with_test_columns,
    get_workflow_jobs,
)
from loadledger.skew import skew_join
from loadledger.warehouse.run_registry import JobRun, RunRegistry
from loadledger.warehouse.store import Store
from loadledger.workload import ROUTES, LoadTest

# Test names and folders are used in paths, so disallow glob patterns, URI schemes and path traversal.
_SAFE_NAME_PATTERN = r"\w[\w .+-]*"


def run_performance_test(
    workflow_runs: DataFrame,
    workflow_nodes: DataFrame,
    job_defs: DataFrame,
    workflow_run_id: str,
    root: str,
) -> DataFrame:
    """Run the test defined by a workflow run under ``root`` and return its rows from the metrics table.

    Data generated by an earlier test is reused. Load jobs run sequentially, each into its own target, so they neither
    compete for cluster resources nor skip data that another job has loaded. The test uses its full row count, and the
    metrics report the language and workers that were actually used.
    """
    spark = workflow_runs.sparkSession
    run_df = workflow_runs.where(F.col("workflow_run_id") == workflow_run_id)
    test_config = (
        _filter_runnable_tests(run_df)
        .select("workflow_name", "properties", "number_of_rows")
        .first()
    )
    if test_config is None:
        raise ValueError(
            f"workflow run {workflow_run_id} does not define a test that can be run"
        )
    test = LoadTest.from_properties(test_config.properties, f"{root}/landing")
    row_count = test_config.number_of_rows
    generate_data(
        spark,
        row_count,
        test.definition,
        test.folder,
        choose_file_count(spark, row_count),
        test.file_format,
    )

    registry = RunRegistry(spark, f"{root}/{RUNS_FOLDER}")
    jobs_df = _get_load_jobs(
        workflow_nodes.where(F.col("workflow_name") == test_config.workflow_name),
        job_defs,
    )
    for job_name in sorted(job.job_name for job in jobs_df.collect()):
        job_run = JobRun(job_name, workflow_run_id)
        ingest(
            spark,
            test,
            f"{root}/output/{job_run.job_run_id}",
            job_run,
            registry=registry,
        )
    return _collect_test_metrics(run_df, workflow_nodes, job_defs, root)


def run_latest_test(
    workflow_runs: DataFrame, workflow_nodes: DataFrame, job_defs: DataFrame, root: str
) -> DataFrame:
    """Run the most recent runnable test whose workflow has load jobs. Return empty metrics if there is none."""
    load_workflows_df = (
        _get_load_jobs(workflow_nodes, job_defs).select("workflow_name").distinct()
    )
    runnable_df = skew_join(
        _filter_runnable_tests(workflow_runs),
        load_workflows_df,
        ["workflow_name"],
        "inner",
    )
    latest_run = (
        runnable_df.orderBy(F.desc("started_at"), "workflow_run_id")
        .select("workflow_run_id")
        .first()
    )
    if latest_run is None:
        return _collect_test_metrics(
            empty_like(workflow_runs), workflow_nodes, job_defs, root
        )
    return run_performance_test(
        workflow_runs, workflow_nodes, job_defs, latest_run.workflow_run_id, root
    )


def _collect_test_metrics(
    workflow_runs: DataFrame, workflow_nodes: DataFrame, job_defs: DataFrame, root: str
) -> DataFrame:
    spark = workflow_runs.sparkSession
    registry = RunRegistry(spark, f"{root}/{RUNS_FOLDER}")
    finished_runs_df = registry.with_run_ids(workflow_runs).withColumn(
        "collected_at", timestamp_ntz_literal(utc_now())
    )
    workflows = Workflows(
        finished_runs_df,
        workflow_nodes,
        _with_actual_runtime(job_defs),
        registry.job_runs(),
    )
    return collect_metrics(
        workflows, registry.metric_points(), Store(spark, f"{root}/metrics")
    ).long()


def _with_actual_runtime(job_defs: DataFrame) -> DataFrame:
    """Replace each job's configured runtime with the one actually used: Python on this session's executors."""
    spark = job_defs.sparkSession
    # The executor list includes the driver, which is the only worker in local mode.
    worker_count = max(
        1, len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1
    )
    return job_defs.select(
        "job_name",
        F.lit('{"--job-language": "python"}').alias("default_arguments"),
        F.lit(spark.version).alias("runtime_version"),
        F.lit(f"{spark.sparkContext.defaultParallelism // worker_count} cores").alias(
            "worker_type"
        ),
        F.lit(worker_count).alias("number_of_workers"),
    )


def _filter_runnable_tests(workflow_runs: DataFrame) -> DataFrame:
    return (
        with_test_columns(workflow_runs)
        .where(get_schema_error().isNull() & route().isin(*ROUTES.values()))
        .where((F.col("number_of_rows") > 0) & (F.col("max_length") > 0))
        .where(
            full_match(F.col("test_name"), _SAFE_NAME_PATTERN)
            & full_match(F.col("test_folder"), f"(?>{_SAFE_NAME_PATTERN}/?)++")
        )
    )


def _get_load_jobs(workflow_nodes: DataFrame, job_defs: DataFrame) -> DataFrame:
    return get_workflow_jobs(workflow_nodes).join(job_defs, "job_name", "left_semi")
