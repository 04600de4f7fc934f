import json
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadledger.jobs.collect_metrics import (
    EXECUTION_TIME,
    collect_metrics,
    write_report,
)
from loadledger.jobs.performance import run_performance_test
from loadledger.operators.metrics import (
    BYTES_READ,
    COLLECTED_METRICS,
    CPU_LOAD,
    HEAP_USAGE,
    RECORDS_READ,
)
from loadledger.operators.workflows import Workflows
from loadledger.plans.metrics import metrics_collect_long
from loadledger.plans.runs import performance_test_workflow, schema_code_columns
from loadledger.sources.files import read_written_files
from loadledger.sources.tables import SCHEMAS
from loadledger.warehouse.store import Store
from tests.support import make_df, get_physical_plan, collect_rows

NOON = datetime(2024, 3, 1, 12)
TEST_PROPERTIES = {
    "TestName": "tiny",
    "TestRows": "40",
    "TestColumns": "2",
    "TestSchema": "l1s1",
    "TestPrimaryKeys": "1",
    "TestMaxStrLen": "8",
    "TestOutdir": "tiny/",
    "TestFormat": "json",
    "TestSource": "files",
    "TestTarget": "warehouse",
}


@pytest.fixture(scope="module")
def workflows(spark) -> Workflows:
    properties_by_run = {
        "small": TEST_PROPERTIES | {"load_a": "run_a", "load_b": "run_a"},
        "large": TEST_PROPERTIES | {"load_a": "run_a", "TestRows": "41"},
        "unsupported": TEST_PROPERTIES | {"TestRows": "1", "TestSource": "queue"},
        "escaping": TEST_PROPERTIES | {"TestRows": "1", "TestOutdir": "tiny/../../"},
    }
    jobs = ["load_a", "load_b", "undefined", "metrics_collector_job"]
    rows_by_table = {
        "workflow_runs": [
            (run_id, "flow", NOON, NOON, json.dumps(props))
            for run_id, props in properties_by_run.items()
        ],
        "workflow_nodes": [("flow", "JOB", name) for name in jobs],
        "job_defs": [
            (name, None, "3.0", "small", 2) for name in jobs if name != "undefined"
        ],
        "job_runs": [("run_a", "load_a", None, NOON, 30, "SUCCEEDED")],
    }
    return Workflows(
        **{
            name: make_df(spark, SCHEMAS[name], rows)
            for name, rows in rows_by_table.items()
        }
    )


def test_collect_metrics_appends_run_metrics_and_records_skipped_jobs(
    spark, workflows, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    points_df = make_df(spark, SCHEMAS["metric_points"], [])
    collect_metrics(workflows, points_df, store, "small")
    report_df = collect_metrics(workflows, points_df, store, "small").wide()

    expected = {("small", metric.name, -1.0): 2 for metric in COLLECTED_METRICS} | {
        ("small", EXECUTION_TIME, 30.0): 2
    }
    assert (
        collect_rows(
            store.read("metrics"), "workflow_run_id", "metric_name", "metric_value"
        )
        == expected
    )
    skipped_jobs = collect_rows(store.read("skipped_jobs"), "job_name", "reason")
    assert skipped_jobs == {
        ("load_b", "wrong_job"): 2,
        ("undefined", "no_definition"): 2,
    }
    assert store.unused_folders() == []
    assert "Exchange" not in get_physical_plan(report_df)

    path = write_report(report_df, str(tmp_path), datetime(2024, 3, 2, 4, 5, 6))
    assert path == f"{tmp_path}/02/03/2024/job_metrics2024-03-02-04-05-06.csv"
    assert collect_rows(
        read_written_files(spark, path, "csv", report_df.schema)
    ) == collect_rows(report_df)


def test_performance_test_collects_metrics_for_every_load_job(workflows, tmp_path):
    tables = workflows.workflow_runs, workflows.workflow_nodes, workflows.job_defs
    metrics_df = run_performance_test(*tables, "small", str(tmp_path))

    total_bytes = sum(
        path.stat().st_size
        for path in tmp_path.glob("landing/tiny/json/baseline/*.json")
    )
    read_metrics_df = metrics_df.where(
        F.col("metric_name").isin(RECORDS_READ.name, BYTES_READ.name)
    )
    assert collect_rows(metrics_df, "job_name") == {("load_a",): 7, ("load_b",): 7}
    assert collect_rows(read_metrics_df, "metric_name", "metric_value") == {
        (RECORDS_READ.name, 40): 2,
        (BYTES_READ.name, total_bytes): 2,
    }
    assert Counter(path.name for path in tmp_path.glob("output/*/*")) == {
        "tiny_JSON_PYTHON": 2
    }


def test_workflow_runs_latest_test_in_full_and_reports_actual_runtime_labels(
    spark, hostile_dir
):
    metrics_df = performance_test_workflow(spark, hostile_dir)
    labels = collect_rows(
        metrics_df,
        "job_name",
        "number_of_rows",
        "job_language",
        "runtime_version",
        "number_of_workers",
    )
    assert labels == {
        (job, 30, "python", spark.version, 1): 7
        for job in ("load_a", "load_b", "Load_A")
    }
    values = dict(
        metrics_df.where("job_name = 'load_a'")
        .select("metric_name", "metric_value")
        .collect()
    )
    assert (values[RECORDS_READ.name], values[CPU_LOAD.name]) == (
        30,
        -1,
    ) and 0 < values[HEAP_USAGE.name] < 1


def test_collector_pushes_down_time_filters_and_semi_joins_before_aggregating(
    spark, sample_dir, written_plans
):
    metrics_collect_long(spark, sample_dir)
    [plan] = [plan for plan in written_plans if "metric_points.parquet" in plan]
    pushed_filters = re.findall(r"metric_points\.parquet\]\nPushedFilters: (.*)", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(ts," in filters and "LessThan(ts," in filters
        for filters in pushed_filters
    )
    plan_tree = plan.partition("\n\n")[0]
    for scan_id in re.findall(
        r"\((\d+)\) Scan parquet ?\n.*\n.*\n.*metric_points", plan
    ):
        plan_above_scan = plan_tree.partition(f"Scan parquet  ({scan_id})")[0]
        assert plan_above_scan.rindex(
            "BroadcastHashJoin LeftSemi"
        ) > plan_above_scan.rindex("HashAggregate")


def test_every_run_has_columns_listed_or_is_reported_invalid(
    spark, hostile_dir, tmp_path
):
    valid_runs = collect_rows(
        schema_code_columns(spark, hostile_dir, str(tmp_path)), "workflow_run_id"
    )
    invalid_runs = collect_rows(
        spark.read.json(str(tmp_path)).where("reason IS NOT NULL"), "workflow_run_id"
    )
    all_runs = collect_rows(
        Workflows.read(spark, hostile_dir).workflow_runs, "workflow_run_id"
    )
    assert Counter(valid_runs.keys()) + invalid_runs == all_runs


@pytest.mark.parametrize("run", ["unsupported", "escaping", "absent"])
def test_invalid_performance_test_raises_before_writing_output(
    workflows, tmp_path, run
):
    tables = workflows.workflow_runs, workflows.workflow_nodes, workflows.job_defs
    with pytest.raises(ValueError, match="does not define a test that can be run"):
        run_performance_test(*tables, run, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
