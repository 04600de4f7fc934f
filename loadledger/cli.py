"""Command-line interface with one subcommand per job."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

import loadledger
from loadledger.functions.times import utc_now
from loadledger.jobs.collect_metrics import collect_metrics, write_report
from loadledger.jobs.generate import resolve_table_definition, generate_data
from loadledger.jobs.ingest import (
    copy_csv,
    build_document_definition,
    ingest,
    load_documents,
)
from loadledger.jobs.merge import merge_stage
from loadledger.jobs.nightly import load_nightly
from loadledger.jobs.performance import run_performance_test
from loadledger.jobs.repairs import replay_repairs
from loadledger.jobs.sales import load_sales, read_orders
from loadledger.jobs.workflow_ingest import ingest_workflow_runs
from loadledger.operators.history import as_of_batch, build_change_feed
from loadledger.operators.workflows import Workflows
from loadledger.orders import ORDER_HISTORY, ORDERS
from loadledger.plans.catalog import named_queries
from loadledger.session import build_session
from loadledger.sources.files import FORMATS, read_files, write_files
from loadledger.sources.landing import LandingFolder, locate
from loadledger.sources.tables import read_table
from loadledger.warehouse.history_table import HistoryTable, LogEntry
from loadledger.warehouse.run_registry import JobRun
from loadledger.warehouse.staging import DUPLICATE_MODES
from loadledger.warehouse.store import Store
from loadledger.workload import LoadTest

_VIEWS: dict[str, Callable[[HistoryTable], DataFrame]] = {
    "current": HistoryTable.current,
    "versions": HistoryTable.read,
    "changes": lambda table: build_change_feed(table.read(), table.definition.keys),
    "log": HistoryTable.batch_log,
    "report": HistoryTable.batch_report,
    "quarantine": HistoryTable.quarantine,
    "files": HistoryTable.files,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Exit with status 2 if the job rejects its input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(loadledger.__name__).setLevel(logging.INFO)
    try:
        options.run(options)
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _list_queries(options: Namespace) -> None:
    """List the named queries, or describe one."""
    if options.name:
        print(inspect.getdoc(named_queries()[options.name]))
        return
    for name, query in named_queries().items():
        print(f"{name:30}{_docstring_summary(query)}")


def _query(options: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_show(
        named_queries()[options.name](_create_session(options), options.data_dir),
        options,
    )


def _stream(options: Namespace) -> None:
    """Run a streaming query on the data added to its input table since the last run."""
    _write_or_show(
        named_queries()[options.name](
            _create_session(options), options.data_dir, options.root
        ),
        options,
    )


def _generate(options: Namespace) -> None:
    """Generate a test dataset unless one already exists in the folder."""
    definition = resolve_table_definition(
        options.max_length, options.schema, options.columns, options.keys
    )
    generate_data(
        _create_session(options),
        options.rows,
        definition,
        options.folder,
        options.files,
        options.format,
        options.seed,
    )


def _ingest(options: Namespace) -> None:
    """Load test data into a history table using its schema code, or copy it to files."""
    load_test = LoadTest(
        name=options.name,
        folder=options.folder,
        file_format=options.format,
        schema_code=options.schema,
        key_count=options.keys,
        max_length=options.max_length,
        source=options.source,
        target=options.target,
    )
    job_run = JobRun(options.job_name, options.workflow_run_id)
    result = ingest(_create_session(options), load_test, options.output, job_run)
    print(
        f"{job_run.job_run_id} read {result.records_read} records into {load_test.destination}"
    )


def _ingest_runs(options: Namespace) -> None:
    """Ingest landed files for one or all workflow runs, as configured by their run properties."""
    spark = _create_session(options)
    runs_df = read_table(spark, options.data_dir, "workflow_runs")
    landing = LandingFolder(spark, options.landing)
    _write_or_show(
        ingest_workflow_runs(
            runs_df, landing, options.root, options.workflow_run_id, options.job_name
        ),
        options,
    )


def _copy_csv(options: Namespace) -> None:
    """Read CSV files using a JSON schema, count their rows and copy them."""
    result = copy_csv(
        _create_session(options), options.folder, options.schema, options.output
    )
    print(f"read {result.records_read} records")


def _load_documents(options: Namespace) -> None:
    """Incrementally load deliveries of multi-line JSON documents into a history table."""
    spark = _create_session(options)
    definition = build_document_definition(
        options.schema, options.keys, options.max_length
    )
    table = HistoryTable(spark, options.warehouse, options.table, definition)
    _print_entries(
        load_documents(
            spark,
            "",
            table,
            LandingFolder(spark, options.folder, options.delivery_pattern),
        )
    )


def _load_sales(options: Namespace) -> None:
    """Incrementally load sales deliveries into their history table."""
    spark = _create_session(options)
    table_name = options.table or f"SALES_{options.format.upper()}"
    definition = ORDERS.in_whole_numbers() if options.whole_numbers else ORDERS
    table = HistoryTable(
        spark,
        options.warehouse,
        table_name,
        definition,
        on_duplicate_keys=options.on_duplicate_keys,
    )
    folder, landing = options.folder, None
    if options.format != "parquet" or options.delivery_pattern:
        folder = ""
        landing = LandingFolder(spark, options.folder, options.delivery_pattern)
    _print_entries(
        load_sales(spark, folder, options.format, table, landing, options.lenient)
    )


def _load_nightly(options: Namespace) -> None:
    """Load unprocessed sales files in nightly batches, by arrival time with a midnight cutoff."""
    spark = _create_session(options)
    table = HistoryTable(
        spark, options.warehouse, options.table, ORDERS, track_files=True
    )
    files = locate(spark, options.folder, options.format)
    _print_entries(
        load_nightly(
            table,
            files,
            lambda batch: read_orders(batch, options.format),
            options.until or utc_now(),
        )
    )


def _replay_repairs(options: Namespace) -> None:
    """Load new records from repaired CSV files into the history table that holds the originals."""
    spark = _create_session(options)
    table = HistoryTable.open(spark, options.warehouse, options.table)
    original_files = LandingFolder(
        spark, options.folder, options.delivery_pattern
    ).select(suffix=".csv")
    repaired_df = read_table(spark, options.data_dir, "repaired_files")
    _print_entries(
        replay_repairs(
            table, original_files, repaired_df, Store(spark, options.reports)
        )
    )


def _merge_orders(options: Namespace) -> None:
    """Merge typed orders staged as Parquet into their history table as one batch."""
    spark = _create_session(options)
    table = HistoryTable(
        spark,
        options.warehouse,
        options.table,
        ORDERS,
        on_duplicate_keys=options.on_duplicate_keys,
    )
    entries = merge_stage(
        table,
        read_files(spark, options.stage, "parquet"),
        options.exported_history,
        options.exported_log,
        delivery=options.delivery,
        undo_unfinished=options.undo_unfinished,
        full_snapshot=options.full_snapshot,
    )
    _print_entries(entries)


def _read(options: Namespace) -> None:
    """Show or export a history table, its log or its quarantine."""
    table = HistoryTable.open(
        _create_session(options), options.warehouse, options.table
    )
    df = (
        _VIEWS[options.view](table)
        if options.as_of is None
        else as_of_batch(table.read(), options.as_of)
    )
    _write_or_show(df, options)


def _roll_back(options: Namespace) -> None:
    """Restore a history table to its state after a given batch."""
    HistoryTable.open(
        _create_session(options), options.warehouse, options.table
    ).roll_back(options.batch)


def _compact(options: Namespace) -> None:
    """Merge identical consecutive versions in a history table and list its unused folders."""
    table = HistoryTable.open(
        _create_session(options), options.warehouse, options.table
    )
    table.compact()
    print(*table.store.unused_folders(), sep="\n")


def _collect_metrics(options: Namespace) -> None:
    """Collect metrics for one or all workflow runs into the metrics table."""
    spark = _create_session(options)
    workflows = Workflows.read(spark, options.data_dir)
    points_df = read_table(spark, options.data_dir, "metric_points")
    metrics = collect_metrics(
        workflows, points_df, Store(spark, options.store), options.workflow_run_id
    )
    if options.report_folder:
        print(write_report(metrics.wide(), options.report_folder, utc_now()))


def _performance_test(options: Namespace) -> None:
    """Run the performance test defined by a workflow run: generate data, run the loads and collect metrics."""
    spark = _create_session(options)
    tables = [
        read_table(spark, options.data_dir, name)
        for name in ("workflow_runs", "workflow_nodes", "job_defs")
    ]
    _write_or_show(
        run_performance_test(*tables, options.workflow_run_id, options.root), options
    )


def _create_session(options: Namespace) -> SparkSession:
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        write_files(df, options.output, options.format)
    else:
        df.show(truncate=False)


def _print_entries(entries: Iterable[LogEntry]) -> None:
    for entry in entries:
        print(json.dumps(entry))


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loadledger", description=loadledger.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *arg_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        for add_arguments in arg_groups:
            add_arguments(command)
        return command

    add_command("queries", _list_queries).add_argument(
        "name", nargs="?", choices=named_queries(), metavar="NAME"
    )

    command = add_command("query", _query, _result_arguments)
    command.add_argument("name", choices=named_queries(), metavar="NAME")
    command.add_argument("data_dir", help="folder of input tables")

    command = add_command("stream", _stream, _result_arguments)
    command.add_argument(
        "name", choices=[name for name in named_queries() if name.startswith("stream_")]
    )
    command.add_argument("data_dir", help="folder of input tables")
    command.add_argument(
        "root", help="folder for the stream's tables and its checkpoint"
    )

    command = add_command("generate", _generate, _data_set_arguments, _format_arguments)
    command.add_argument("--rows", type=int, required=True)
    command.add_argument(
        "--schema", help="a schema code such as l1s2d2, or a base64-encoded JSON schema"
    )
    command.add_argument(
        "--columns", type=int, help="number of columns, if there is no schema"
    )
    command.add_argument(
        "--files",
        type=int,
        default=1,
        help="number of files, and of tasks that write them",
    )
    command.add_argument("--seed", type=int, default=0)

    command = add_command("ingest", _ingest, _data_set_arguments, _format_arguments)
    command.add_argument(
        "output", help="folder for the table or the copy, and for the record of runs"
    )
    command.add_argument(
        "--name", required=True, help="the test's name, after which its target is named"
    )
    command.add_argument("--schema", required=True, help="a schema code such as l1s2d2")
    command.add_argument("--source", default="files")
    command.add_argument("--target", default="warehouse", help="warehouse or files")
    command.add_argument(
        "--job-name", default="ingest", help="the name that the run is recorded under"
    )
    command.add_argument("--workflow-run-id")

    command = add_command("ingest-runs", _ingest_runs, _result_arguments)
    command.add_argument("data_dir", help="folder with the table workflow_runs")
    command.add_argument("landing", help="folder that the tests' own folders lie in")
    command.add_argument(
        "root", help="folder for the tables, the copies and the record of runs"
    )
    command.add_argument(
        "--job-name", default="ingest", help="the name that the runs are recorded under"
    )
    command.add_argument("--workflow-run-id")

    command = add_command("copy-csv", _copy_csv)
    command.add_argument("folder")
    command.add_argument("output")
    command.add_argument("--schema", required=True, help="a Spark schema as JSON")

    command = add_command(
        "load-documents",
        _load_documents,
        _data_set_arguments,
        _table_arguments,
        _delivery_arguments,
    )
    command.add_argument(
        "--schema",
        required=True,
        help="a schema code without an implicit id, or a schema as JSON",
    )

    command = add_command(
        "load-sales",
        _load_sales,
        _format_arguments,
        _delivery_arguments,
        _duplicate_arguments,
    )
    command.add_argument("folder")
    command.add_argument("warehouse", help="folder of history tables")
    command.add_argument("--table", help="SALES_<FORMAT> by default")
    command.add_argument(
        "--lenient",
        action="store_true",
        help="keep rows with unreadable numbers, as nulls",
    )
    command.add_argument(
        "--whole-numbers",
        action="store_true",
        help="store amounts without decimal places",
    )

    command = add_command(
        "load-nightly", _load_nightly, _table_arguments, _format_arguments
    )
    command.add_argument("folder")
    command.add_argument(
        "--until", type=datetime.fromisoformat, help="a UTC time; now by default"
    )

    command = add_command(
        "replay-repairs", _replay_repairs, _table_arguments, _delivery_arguments
    )
    command.add_argument("folder", help="folder of the original files")
    command.add_argument("data_dir", help="folder with the table repaired_files")
    command.add_argument("reports", help="folder for the reports")

    command = add_command("merge-orders", _merge_orders, _duplicate_arguments)
    command.add_argument("stage")
    command.add_argument("warehouse", help="folder of history tables")
    command.add_argument("--table", default=ORDER_HISTORY)
    command.add_argument(
        "--exported-history",
        help="Parquet history to adopt if the table does not exist",
    )
    command.add_argument("--exported-log", help="Parquet batch log of that history")
    command.add_argument(
        "--delivery",
        type=int,
        help="a number for the stage, which makes the job safe to repeat",
    )
    command.add_argument(
        "--undo-unfinished",
        action="store_true",
        help="first undo exported batches that are not DONE",
    )
    command.add_argument(
        "--full-snapshot",
        action="store_true",
        help="close the orders that the stage lacks",
    )

    command = add_command("read", _read, _table_arguments, _result_arguments)
    view_group = command.add_mutually_exclusive_group()
    view_group.add_argument("--view", choices=_VIEWS, default="current")
    view_group.add_argument(
        "--as-of",
        type=int,
        metavar="BATCH",
        help="the versions that held after this batch",
    )

    add_command("roll-back", _roll_back, _table_arguments).add_argument(
        "batch", type=int
    )
    add_command("compact", _compact, _table_arguments)

    command = add_command("collect-metrics", _collect_metrics)
    command.add_argument("data_dir", help="folder of input tables")
    command.add_argument("store", help="folder of the metrics table")
    command.add_argument("--workflow-run-id")
    command.add_argument(
        "--report-folder", help="also write the wide CSV report under this folder"
    )

    command = add_command("performance-test", _performance_test, _result_arguments)
    command.add_argument("data_dir", help="folder of input tables")
    command.add_argument("workflow_run_id")
    command.add_argument("root", help="folder for the test's data, targets and metrics")
    return parser


def _result_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="write all rows to this folder instead of showing the first few",
    )
    command.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the output"
    )


def _data_set_arguments(command: ArgumentParser) -> None:
    command.add_argument("folder", help="folder of the data set")
    command.add_argument(
        "--keys",
        type=int,
        default=1,
        help="number of key columns, besides a schema code's id",
    )
    command.add_argument(
        "--max-length", type=int, default=64, help="longest text, in characters"
    )


def _format_arguments(command: ArgumentParser) -> None:
    command.add_argument("--format", choices=FORMATS, default="csv")


def _delivery_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--delivery-pattern",
        help="finds a file's delivery in its path, as 'drop([0-9]+)/' does",
    )


def _duplicate_arguments(command: ArgumentParser) -> None:
    command.add_argument("--on-duplicate-keys", choices=DUPLICATE_MODES, default="keep")


def _table_arguments(command: ArgumentParser) -> None:
    command.add_argument("warehouse", help="folder of history tables")
    command.add_argument("table")
