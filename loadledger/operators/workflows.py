"""Parse workflow run properties and resolve the job runs they reference."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.columns import first_matching_label, evaluate_once
from loadledger.functions.json_text import parse_properties
from loadledger.functions.numbers import parse_count
from loadledger.skew import skew_join
from loadledger.sources.tables import read_table

# Jobs excluded from measurement: test support jobs and the ad hoc job for manual runs.
SUPPORT_JOBS = ("metrics_collector_job", "fakedata_generator_job")
UNMEASURED_JOBS = (*SUPPORT_JOBS, "performance_test_adhoc")

# Run properties that define a test, mapped to their output column names.
_TEXT_PROPERTIES = {
    "TestName": "test_name",
    "TestSchema": "schema_code",
    "TestOutdir": "test_folder",
    "TestFormat": "test_format",
    "TestSource": "source",
    "TestTarget": "target",
}
_COUNT_PROPERTIES = {
    "TestRows": "number_of_rows",
    "TestColumns": "number_of_columns",
    "TestPrimaryKeys": "key_count",
    "TestMaxStrLen": "max_length",
}


@dataclass(frozen=True)
class Workflows:
    """The four tables describing each workflow's jobs and their run history."""

    workflow_runs: DataFrame
    workflow_nodes: DataFrame
    job_defs: DataFrame
    job_runs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the four workflow tables from ``data_dir``."""
        other_tables = [
            read_table(spark, data_dir, name)
            for name in ("workflow_nodes", "job_defs", "job_runs")
        ]
        return cls(
            read_table(spark, data_dir, "workflow_runs", spread=True), *other_tables
        )


def with_test_columns(workflow_runs: DataFrame) -> DataFrame:
    """Add a ``properties`` map and one column per test property, null if the property is missing or unparseable."""
    properties = F.col("properties")
    columns = {column: properties[name] for name, column in _TEXT_PROPERTIES.items()}
    columns |= {
        column: parse_count(properties[name])
        for name, column in _COUNT_PROPERTIES.items()
    }
    return workflow_runs.withColumn(
        "properties", evaluate_once(parse_properties(F.col("run_properties")))
    ).withColumns(columns)


def get_job_settings(job_defs: DataFrame) -> DataFrame:
    """Extract ``job_language`` (default ``python``) from each job's default arguments and drop the arguments."""
    language = F.coalesce(
        parse_properties(F.col("default_arguments"))["--job-language"], F.lit("python")
    )
    return job_defs.withColumn("job_language", language).drop("default_arguments")


def flatten_properties(workflow_runs: DataFrame, job_defs: DataFrame) -> DataFrame:
    """Explode run properties and default job arguments into one row per key-value pair."""
    entries = F.explode(parse_properties(F.col("text"))).alias(
        "property_name", "property_value"
    )
    return (
        workflow_runs.select(F.lit("workflow_run"), "workflow_run_id", "run_properties")
        .union(job_defs.select(F.lit("job"), "job_name", "default_arguments"))
        .toDF("owner_kind", "owner_id", "text")
        .select("owner_kind", "owner_id", entries)
        .withColumn("int_value", parse_count(F.col("property_value")))
    )


def get_workflow_jobs(
    workflow_nodes: DataFrame, excluded_jobs: Collection[str] = UNMEASURED_JOBS
) -> DataFrame:
    """Return the distinct ``job_name`` values of each workflow, omitting ``excluded_jobs``."""
    node_name = F.col("node_name")
    jobs = workflow_nodes.where(
        (F.col("node_type") == "JOB") & ~node_name.isin(list(excluded_jobs))
    )
    return jobs.select("workflow_name", node_name.alias("job_name")).distinct()


def look_up_jobs(
    workflows: Workflows, excluded_jobs: Collection[str] = UNMEASURED_JOBS
) -> DataFrame:
    """Return one row per workflow run and job in that workflow, with job settings, run details and a ``status``.

    Each job stores its run ID in a run property keyed by the job name. Any status other than ``ok`` identifies the
    lookup step that failed.
    """
    jobs = skew_join(
        get_workflow_jobs(workflows.workflow_nodes, excluded_jobs),
        get_job_settings(workflows.job_defs),
        ["job_name"],
    )
    job_run_refs = (
        skew_join(
            with_test_columns(workflows.workflow_runs), jobs, ["workflow_name"], "inner"
        )
        .withColumn("job_run_id", F.try_element_at("properties", "job_name"))
        .drop("properties", "run_properties")
    )
    job_runs = workflows.job_runs.select(
        "job_run_id", F.col("job_name").alias("run_of"), "run_state", "execution_time"
    )
    is_same_job = F.col("run_of") == F.col("job_name")
    failure_conditions = {
        "no_definition": F.isnull("job_language"),
        "no_run_id": F.isnull("job_run_id"),
        "unknown_run": F.isnull("run_of"),
        "wrong_job": ~is_same_job,
    }
    result_columns = {
        name: F.when(is_same_job, F.col(name))
        for name in ("run_state", "execution_time")
    }
    result_columns["status"] = first_matching_label(failure_conditions, "ok")
    joined = skew_join(
        job_run_refs, job_runs, ["job_run_id"], spread_nulls_by="workflow_run_id"
    )
    return joined.withColumns(result_columns).drop("run_of")


def get_successful_loads(workflow_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Join successful job runs with a positive execution time to each referencing workflow run's test properties."""
    job_run_refs = with_test_columns(workflow_runs).select(
        "workflow_run_id",
        *_TEXT_PROPERTIES.values(),
        *_COUNT_PROPERTIES.values(),
        F.explode("properties").alias("job_name", "job_run_id"),
    )
    successful_runs = job_runs.where(
        (F.col("run_state") == "SUCCEEDED") & (F.col("execution_time") > 0)
    )
    return skew_join(
        job_run_refs,
        successful_runs.drop("run_state", "previous_run_id"),
        ["job_run_id", "job_name"],
        "inner",
    )
