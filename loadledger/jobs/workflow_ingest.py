"""Ingest landing data using each workflow run's configured folder, format, schema, key, length limit and target.

Eligibility is determined for all runs at once. Runs with the same route, format and schema then share Spark jobs,
regardless of how many destinations they have. Each destination is a separate table or folder, committed independently.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched, chain, groupby
from operator import attrgetter
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadledger.jobs.ingest import RUNS_FOLDER, copy_to_folders, read_text_files
from loadledger.operators.definitions import (
    NO_DATA,
    explode_input_folders,
    plan_ingests,
)
from loadledger.schemas import TableDefinition
from loadledger.session import Workspace
from loadledger.skew import skew_join
from loadledger.sources.landing import Landing
from loadledger.warehouse.history_table import HistoryTable, LogEntry
from loadledger.warehouse.joint_load import load_tables
from loadledger.warehouse.run_registry import JobRun, RunRegistry
from loadledger.warehouse.store import Store

REPORTS_FOLDER = "ingest_reports"

_OUTCOME = """
    workflow_run_id STRING, status STRING, destination STRING, batch_id BIGINT, rows_read BIGINT, rows_rejected BIGINT,
    rows_written BIGINT, versions_closed BIGINT, reason STRING"""
# Overlap one layout's planning or commit with another's execution. More concurrent plans would only use more memory.
_LAYOUTS_AT_ONCE = 2
# Maximum number of runs whose metadata and log entries are held in memory at a time.
_RUNS_PER_REPORT = 8192

# Maps each destination's folder name to its ordered runs.
_Destinations = Mapping[str, Sequence[Row]]


def ingest_workflow_runs(
    workflow_runs: DataFrame,
    landing: Landing,
    root: str,
    workflow_run_id: str | None = None,
    job_name: str = "ingest",
) -> DataFrame:
    """Ingest data for one or all workflow runs into destinations under ``root`` and return each run's outcome.

    A run reads all CSV or JSON files in its input folder. Merges become successive batches of their history table in
    start time order, and copies append to their folder. A run is skipped if it is ``refused``, has ``no_data``, or has
    a ``conflict`` with its table's schema or key; ``reason`` gives the cause. The ``ingest_reports`` store holds all
    ``outcomes``, and the ``workflow_runs`` with this job's run IDs added to their properties.
    """
    spark = workflow_runs.sparkSession
    selected_runs_df = workflow_runs
    if workflow_run_id is not None:
        selected_runs_df = workflow_runs.where(
            F.col("workflow_run_id") == workflow_run_id
        )
    loader = _Loader(spark, landing, root, job_name)
    report_store = Store(spark, f"{root}/{REPORTS_FOLDER}")

    def append_outcomes(outcomes_df: DataFrame) -> DataFrame:
        with report_store.transaction() as txn:
            txn.append("outcomes", written := txn.write(outcomes_df))
        return report_store.scan(written)

    with Workspace(spark) as workspace, ThreadPoolExecutor(_LAYOUTS_AT_ONCE) as pool:
        plan_df = workspace.keep(
            plan_ingests(selected_runs_df, landing.files()), "plan"
        )
        skip_reason = F.col("obstacle")
        status = (
            F.when(skip_reason == NO_DATA, NO_DATA).otherwise("refused").alias("status")
        )
        skipped_df = plan_df.where(skip_reason.isNotNull()).select(
            "workflow_run_id", status, skip_reason.alias("reason")
        )
        outcome_dfs = [append_outcomes(skipped_df.to(StructType.fromDDL(_OUTCOME)))]
        for runs in batched(
            _sort_runs(plan_df.where(skip_reason.isNull())).toLocalIterator(),
            _RUNS_PER_REPORT,
        ):
            groups, outcomes = loader.sort_out(runs)
            outcomes += chain.from_iterable(
                pool.map(loader.execute, groups, groups.values())
            )
            outcome_dfs.append(
                append_outcomes(
                    workspace.keep_records(
                        outcomes, _OUTCOME, f"outcomes-{len(outcome_dfs)}"
                    )
                )
            )
    with report_store.transaction() as txn:
        txn.replace(
            "workflow_runs", txn.write(loader.registry.with_run_ids(workflow_runs))
        )
    return reduce(DataFrame.union, outcome_dfs)


def read_rejected_lines(spark: SparkSession, root: str, destination: str) -> DataFrame:
    """Return the quarantined lines of a history table under ``root``, with the ID of the workflow run that read each."""
    outcomes_df = (
        Store(spark, f"{root}/{REPORTS_FOLDER}")
        .read("outcomes")
        .where(F.col("destination") == destination)
    )
    quarantine_df = HistoryTable.open(
        spark, root, _safe_folder_name(destination)
    ).quarantine()
    return skew_join(
        quarantine_df, outcomes_df.select("batch_id", "workflow_run_id"), ["batch_id"]
    )


def _sort_runs(runs_df: DataFrame) -> DataFrame:
    """Sort runs by destination and start time, grouping destinations with the same initial schema to load together."""
    order_columns = "started_at", "workflow_run_id"
    initial_schema = F.min_by(
        F.struct("schema_code", "key_count", "max_length"), F.struct(*order_columns)
    ).alias("first_columns")
    destinations_df = runs_df.groupBy("destination").agg(initial_schema)
    return skew_join(runs_df, destinations_df, ["destination"]).orderBy(
        "first_columns", "destination", *order_columns
    )


class _Layout(NamedTuple):
    """Grouping key for runs that can share Spark jobs."""

    route: str
    file_format: str
    definition: TableDefinition


@dataclass(frozen=True)
class _Loader:
    spark: SparkSession
    landing: Landing
    root: str
    job_name: str

    @property
    def registry(self) -> RunRegistry:
        return RunRegistry(self.spark, f"{self.root}/{RUNS_FOLDER}")

    def sort_out(
        self, runs: Iterable[Row]
    ) -> tuple[dict[_Layout, _Destinations], list[dict]]:
        """Return runs grouped by layout, along with the outcomes of runs that have schema conflicts.

        ``runs`` must be contiguous by destination and in execution order.
        """
        groups = defaultdict(lambda: defaultdict(list))
        conflicts = []
        for destination, (first_run, *other_runs) in groupby(
            runs, attrgetter("destination")
        ):
            name = _safe_folder_name(destination)
            target_definition = (
                self._table(name, _get_layout(first_run).definition).definition
                if first_run.route == "merge"
                else None
            )
            for run in (first_run, *other_runs):
                layout = _get_layout(run)
                if target_definition in (None, layout.definition):
                    groups[layout][name].append(run)
                else:
                    reason = f"the table has ({target_definition.target_ddl})"
                    conflicts.append(
                        {
                            "workflow_run_id": run.workflow_run_id,
                            "status": "conflict",
                            "reason": reason,
                        }
                    )
        return groups, conflicts

    def execute(self, layout: _Layout, destinations: _Destinations) -> list[dict]:
        """Execute runs that share a layout and return their outcomes. Each distinct input folder is read once."""
        paths = sorted(
            {run.input_path for runs in destinations.values() for run in runs}
        )
        delivery_by_path = {path: delivery for delivery, path in enumerate(paths)}
        deliveries_by_folder = {
            name: [delivery_by_path[run.input_path] for run in runs]
            for name, runs in destinations.items()
        }
        job_runs = {
            name: [JobRun(self.job_name, run.workflow_run_id) for run in runs]
            for name, runs in destinations.items()
        }
        (route, file_format, definition), outcomes = layout, {}

        def record_outcomes(name: str, results: Sequence) -> None:
            for run, job_run, result in zip(
                destinations[name], job_runs[name], results, strict=True
            ):
                outcomes[job_run] = (
                    _merge_result(run, result)
                    if route == "merge"
                    else _copy_result(run, result)
                )

        recording = self.registry.recording_all(
            chain.from_iterable(job_runs.values()), finished=outcomes
        )
        with recording, Workspace(self.spark) as workspace:
            files = self._files(delivery_by_path, file_format, workspace)
            if route == "merge":
                tables = {
                    HistoryTable(self.spark, self.root, name, definition): deliveries
                    for name, deliveries in deliveries_by_folder.items()
                }
                load_tables(
                    read_text_files(files, file_format, definition),
                    tables,
                    self.root,
                    record_outcomes,
                )
            else:
                copy_to_folders(
                    files,
                    file_format,
                    definition,
                    self.root,
                    deliveries_by_folder,
                    record_outcomes,
                )
        return list(outcomes.values())

    def _table(self, name: str, definition: TableDefinition) -> HistoryTable:
        table = HistoryTable(self.spark, self.root, name, definition)
        return (
            HistoryTable.open(self.spark, self.root, name) if table.exists() else table
        )

    def _files(
        self, numbers: Mapping[str, int], file_format: str, workspace: Workspace
    ) -> Landing:
        """Select the files in the input folders, using each folder's number as the delivery. Folders may be nested."""
        landing = self.landing.select(commonprefix(list(numbers)), f".{file_format}")
        records = [
            {"input_path": path, "delivery": delivery}
            for path, delivery in numbers.items()
        ]
        folders_df = F.broadcast(
            workspace.keep_records(
                records, "input_path STRING, delivery INT", "folders"
            )
        )
        files_df = (
            explode_input_folders(landing.files())
            .join(folders_df, "input_path")
            .select("file_path", "delivery")
        )
        return landing.only(workspace.keep(files_df.distinct(), "files"))


def _get_layout(run: Row) -> _Layout:
    """Return a run's layout. Copies ignore the key and length limit, so neither affects their layout."""
    constraints = (run.key_count, run.max_length) if run.route == "merge" else (0, 0)
    return _Layout(
        run.route, run.test_format, _get_table_definition(run.schema_code, *constraints)
    )


@lru_cache
def _get_table_definition(
    schema_code: str, key_count: int, max_length: int
) -> TableDefinition:
    return TableDefinition.from_code(schema_code, key_count, max_length)


def _merge_result(run: Row, entry: LogEntry) -> dict:
    counts = {
        name: entry[name]
        for name in ("batch_id", "rows_read", "rows_rejected", "versions_closed")
    }
    return _run_result(run, **counts, rows_written=entry["rows_inserted"])


def _copy_result(run: Row, rows: int) -> dict:
    return _run_result(
        run, rows_read=rows, rows_rejected=0, rows_written=rows, versions_closed=0
    )


def _run_result(run: Row, **counts: int) -> dict:
    return counts | {
        "workflow_run_id": run.workflow_run_id,
        "status": run.route,
        "destination": run.destination,
    }


def _safe_folder_name(destination: str) -> str:
    """Percent-encode the destination to prevent path traversal and glob expansion, since test names are untrusted."""
    return quote(destination.removesuffix("/"), safe=" ")
