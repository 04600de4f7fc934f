"""Tests for ingestion driven by workflow runs. The malformed files are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.jobs import workflow_ingest
from loadledger.jobs.ingest import RUNS_FOLDER
from loadledger.jobs.workflow_ingest import (
    REPORTS_FOLDER,
    ingest_workflow_runs,
    read_rejected_lines,
)
from loadledger.schemas import TableDefinition
from loadledger.sources.files import read_written_files
from loadledger.sources.landing import LandingFolder, LandingTable
from loadledger.sources.tables import SCHEMAS
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.run_registry import RunRegistry
from loadledger.warehouse.store import SHARED_FOLDER, Store, unused_shared_folders
from tests.merge_model import merge_sequentially, random_batches
from tests.support import (
    SimulatedFailure,
    make_df,
    make_landing_table,
    collect_rows,
    write_texts,
)

FILES = {
    "a/csv/baseline/1.csv": "h\n1,x,TRUE\n2,long,true\n3,x,true\n3,y,true",
    "a/csv/baseline/stray.json": "{}",
    "b/csv/baseline/deep/2.csv": "h\n1,z,false",
    "a/json/baseline/1.json": '{"id": 1, "col1": "x", "col2": true}\n \n{"id": 2, "col2": "true"}',
    "c/json/baseline/stray.csv": "h",
}
TEST_PROPERTIES = {
    "TestName": "t",
    "TestSchema": "s1b1",
    "TestPrimaryKeys": "0",
    "TestMaxStrLen": "3",
    "TestOutdir": "a/",
    "TestFormat": "csv",
    "TestSource": "files",
    "TestTarget": "warehouse",
}
NOT_EXECUTED = (None,) * 6
# Each run's overrides of TEST_PROPERTIES and its expected outcome, ordered by start time.
RUNS = {
    "z first": ({}, ("merge", "t_CSV_PYTHON", 1, 4, 1, 3, 0)),
    "again": ({"TestSchema": "s01l0b1"}, ("merge", "t_CSV_PYTHON", 2, 4, 1, 2, 2)),
    "longer": ({"TestMaxStrLen": "9"}, ("conflict", *NOT_EXECUTED)),
    "elsewhere": ({"TestOutdir": "b/"}, ("merge", "t_CSV_PYTHON", 3, 1, 0, 1, 1)),
    "json": ({"TestFormat": "json"}, ("merge", "t_JSON_PYTHON", 1, 3, 2, 1, 0)),
    "copy": (
        {"TestTarget": "files", "TestName": "../u"},
        ("copy", "../u_csv_Python/", None, 4, 0, 4, 0),
    ),
    "strays": ({"TestOutdir": "c/", "TestFormat": "json"}, ("no_data", *NOT_EXECUTED)),
    "parquet": ({"TestFormat": "parquet"}, ("no_data", *NOT_EXECUTED)),
    "bad code": ({"TestSchema": "x1"}, ("refused", *NOT_EXECUTED)),
    "queue": ({"TestSource": "queue"}, ("refused", *NOT_EXECUTED)),
}


@pytest.mark.parametrize("in_folder", [False, True], ids=["table", "folder"])
def test_executes_runs_according_to_properties(spark, tmp_path, in_folder):
    landing = (
        LandingFolder(spark, write_texts(tmp_path / "in", FILES))
        if in_folder
        else make_landing_table(spark, FILES)
    )
    rows = [
        (
            run,
            "w",
            datetime(2024, 3, 1, n),
            None,
            json.dumps(TEST_PROPERTIES | RUNS[run][0]),
        )
        for n, run in enumerate(RUNS)
    ]
    runs = make_df(spark, SCHEMAS["workflow_runs"], rows)
    root = tmp_path / "out"

    outcomes = ingest_workflow_runs(runs, landing, str(root))
    assert collect_rows(outcomes.drop("reason")) == Counter(
        (run, *outcome) for run, (_, outcome) in RUNS.items()
    )
    assert collect_rows(outcomes.where("status = 'refused'"), "reason") == {
        ("bad_schema_code",): 1,
        ("unsupported",): 1,
    }
    rejected = collect_rows(
        read_rejected_lines(spark, str(root), "t_CSV_PYTHON"),
        "workflow_run_id",
        "reason",
        "line_no",
    )
    assert rejected == Counter([("z first", "too_long", 3), ("again", "too_long", 3)])
    assert "2,long,true" in "".join(
        path.read_text() for path in root.glob("*_csv_Python/*.csv")
    )
    recorded = Store(spark, str(root / REPORTS_FOLDER)).read("workflow_runs").collect()
    executed = {run for run, (_, outcome) in RUNS.items() if outcome[1]}
    assert {
        row.workflow_run_id
        for row in recorded
        if "ingest" in json.loads(row.run_properties)
    } == executed

    for run, outcome in (
        ("longer", ("conflict", None, None)),
        ("elsewhere", ("merge", 4, 0)),
    ):
        single_run_df = ingest_workflow_runs(runs, landing, str(root), run)
        assert collect_rows(single_run_df, "status", "batch_id", "rows_written") == {
            outcome: 1
        }


def make_runs(spark, run_overrides: list[dict]):
    """Build workflow runs that start a minute apart, each with its own overrides of TEST_PROPERTIES."""
    rows = [
        (
            f"run {n}",
            "w",
            datetime(2024, 3, 1) + timedelta(minutes=n),
            None,
            json.dumps(TEST_PROPERTIES | overrides),
        )
        for n, overrides in enumerate(run_overrides)
    ]
    return make_df(spark, SCHEMAS["workflow_runs"], rows)


def test_write_count_does_not_grow_with_destinations_or_runs(
    spark, tmp_path, written_plans
):
    def count_writes(num_destinations: int, runs_per_destination: int) -> int:
        targets = ("warehouse", "files")
        writes_before = len(written_plans)
        overrides = [
            {"TestName": f"t{n}", "TestTarget": target}
            for n in range(num_destinations)
            for target in targets
        ]
        runs = make_runs(spark, overrides * runs_per_destination)
        root = str(tmp_path / str(num_destinations))
        outcomes = ingest_workflow_runs(runs, make_landing_table(spark, FILES), root)
        assert collect_rows(outcomes, "rows_read") == {
            (4,): len(overrides) * runs_per_destination
        }
        return len(written_plans) - writes_before

    assert count_writes(3, 9) == count_writes(1, 1)


@pytest.mark.parametrize("runs_per_report", [100, 7], ids=["at once", "in parts"])
def test_table_history_matches_sequential_merge_of_its_runs(
    spark, tmp_path, monkeypatch, runs_per_report
):
    monkeypatch.setattr(workflow_ingest, "_RUNS_PER_REPORT", runs_per_report)
    inputs = random_batches(range(3), seed=5) | {3: []}
    lines = {
        n: [
            f"{'' if key is None else key},{content or ''}"
            for key, content in inputs[n]
        ]
        for n in inputs
    }
    landing = make_landing_table(
        spark, {f"{n}/csv/baseline/1.csv": "\n".join(["h", *lines[n]]) for n in inputs}
    )
    folders = {"p": [0, 0, 0, 1, 3, 1, 2, 2, 0, 1, 1], "q": [2, 0], "empty": [3]}
    overrides = [
        {"TestName": name, "TestSchema": "s1", "TestOutdir": f"{n}/"}
        for name in folders
        for n in folders[name]
    ]
    ingest_workflow_runs(make_runs(spark, overrides), landing, str(tmp_path))

    for name, folder_ids in folders.items():
        table = HistoryTable.open(spark, str(tmp_path), f"{name}_CSV_PYTHON")
        batches = {
            batch: [row for row in inputs[n] if row[0] is not None]
            for batch, n in enumerate(folder_ids, 1)
        }
        versions, report, rejects = merge_sequentially([], batches), [], Counter()
        for batch, n in enumerate(folder_ids, 1):
            inserted = sum(first == batch for first, *_ in versions)
            closed = sum(last == batch - 1 for _, last, *_ in versions)
            still_open = sum(first <= batch <= last for first, last, *_ in versions)
            rejects[batch,] = rejected = len(inputs[n]) - len(batches[batch])
            report.append(
                (batch, batch, len(inputs[n]), rejected, inserted, closed, still_open)
            )
        assert collect_rows(table.read().drop(DIGEST_COLUMN)) == Counter(versions)
        assert collect_rows(table.batch_report().drop("rows_skipped")) == Counter(
            report
        )
        assert collect_rows(table.quarantine(), "batch_id") == rejects


@pytest.mark.parametrize("in_folder", [False, True], ids=["table", "folder"])
def test_copy_runs_write_only_to_their_destination_folder(spark, tmp_path, in_folder):
    subdir = "a/json/baseline/inner/"
    files = {
        "a/json/baseline/1.json": '{"id": 1}',
        f"{subdir}json/baseline/2.json": '{"id": 2}',
    }
    files["blank/json/baseline/3.json"] = " "
    landing = (
        LandingFolder(spark, write_texts(tmp_path / "in", files))
        if in_folder
        else make_landing_table(spark, files)
    )
    copies = [("p", "a/"), ("p", "a/"), ("p", subdir), ("q", subdir), ("r", "blank/")]
    overrides = [
        {
            "TestName": name,
            "TestOutdir": path,
            "TestFormat": "json",
            "TestTarget": "files",
        }
        for name, path in copies
    ]

    outcomes = ingest_workflow_runs(
        make_runs(spark, overrides), landing, str(tmp_path / "out")
    )
    assert [
        row.rows_written for row in outcomes.orderBy("workflow_run_id").collect()
    ] == [2, 2, 1, 1, 0]
    schema = TableDefinition.from_code("s1b1", 0, 3).source_schema
    for name, ids in {"p": {(1,): 2, (2,): 3}, "q": {(2,): 1}, "r": {}}.items():
        assert (
            collect_rows(
                read_written_files(
                    spark, f"{tmp_path}/out/{name}_json_Python", "json", schema
                ),
                "id",
            )
            == ids
        )


def test_duplicate_runs_and_files_are_processed_twice(spark, tmp_path):
    runs = make_runs(spark, [{}])
    files = make_landing_table(spark, FILES).rows
    outcomes = ingest_workflow_runs(
        runs.union(runs), LandingTable(files.union(files)), str(tmp_path)
    )
    assert collect_rows(outcomes, "batch_id", "rows_read", "rows_written") == {
        (1, 8, 6): 1,
        (2, 8, 4): 1,
    }


def test_failed_table_commits_no_rows_and_does_not_affect_other_tables(
    spark, tmp_path, monkeypatch
):
    close_batches = HistoryTable.close_batches

    def fail_on_table_q(table, *args):
        if table.name == "q_CSV_PYTHON":
            raise SimulatedFailure
        close_batches(table, *args)

    runs = make_runs(spark, [{"TestName": "p"}, {"TestName": "q"}])
    landing = make_landing_table(spark, FILES)
    root = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(HistoryTable, "close_batches", fail_on_table_q)
        ingest_workflow_runs(runs, landing, root)

    for name, (status, num_versions, num_rejects) in {
        "p": ("DONE", 3, 1),
        "q": ("INITIALIZED", 0, 0),
    }.items():
        table = HistoryTable.open(spark, root, f"{name}_CSV_PYTHON")
        assert collect_rows(table.batch_log(), "batch_id", "batch_status") == {
            (1, status): 1
        }
        assert (table.read().count(), table.quarantine().count()) == (
            num_versions,
            num_rejects,
        )
        assert table.store.unused_folders() == []
    states = collect_rows(
        RunRegistry(spark, f"{root}/{RUNS_FOLDER}").job_runs(), "run_state"
    )
    assert states == {("SUCCEEDED",): 1, ("FAILED",): 1}
    folders = {
        "p_CSV_PYTHON",
        "q_CSV_PYTHON",
        RUNS_FOLDER,
        REPORTS_FOLDER,
        SHARED_FOLDER,
    }
    assert {path.name for path in tmp_path.iterdir()} == folders
    assert collect_rows(
        ingest_workflow_runs(runs, landing, root, "run 1"), "batch_id", "rows_written"
    ) == {(1, 3): 1}


def test_shared_files_stay_in_use_while_any_table_references_them(spark, tmp_path):
    root = tmp_path.as_uri()
    ingest_workflow_runs(
        make_runs(spark, [{"TestName": "p"}, {"TestName": "q #1"}]),
        make_landing_table(spark, FILES),
        root,
    )
    first, second = (
        HistoryTable.open(spark, root, f"{name}_CSV_PYTHON") for name in ("p", "q %231")
    )

    first.roll_back(0)
    assert (
        first.read().count(),
        second.read().count(),
        second.quarantine().count(),
    ) == (0, 3, 1)
    assert unused_shared_folders(spark, root) == []
    second.roll_back(0)
    assert unused_shared_folders(spark, root) == [
        path.as_uri() for path in (tmp_path / SHARED_FOLDER).iterdir()
    ]
