"""Ingest test data defined by a schema code, either merging it into a history table or copying it to files."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.numbers import JSON_NUMBERS, PLAIN_NUMBERS
from loadledger.operators.mapping import apply_mapping, mapping_from_schema
from loadledger.operators.metrics import BYTES_READ, RECORDS_READ
from loadledger.operators.validation import validate
from loadledger.schemas import TableDefinition, is_schema_code, schema_from_json
from loadledger.session import Workspace
from loadledger.sources.files import (
    read_written_files,
    repartition_small_scan,
    write_files,
)
from loadledger.sources.filesystem import MAX_CONCURRENT_FOLDERS, Folder, WorkFolder
from loadledger.sources.landing import Landing, LandingFolder, LandingTable, locate
from loadledger.sources.records import (
    read_csv_by_position,
    read_json_documents,
    read_json_line_values,
    read_json_lines,
)
from loadledger.tally import RowMetrics
from loadledger.warehouse.history_table import HistoryTable, LogEntry
from loadledger.warehouse.run_registry import JobRun, RunRegistry
from loadledger.workload import LoadTest

RUNS_FOLDER = "job_runs"

_VALUES_PER_COPIED_FILE = 2**22


@dataclass(frozen=True)
class IngestResult:
    """The number of records read, the target's rows after the load, and the source files that were opened."""

    records_read: int
    rows: DataFrame
    opened: tuple[Landing, ...] = ()


def ingest(
    spark: SparkSession,
    test: LoadTest,
    output: str,
    run: JobRun,
    landing: Landing | None = None,
    registry: RunRegistry | None = None,
) -> IngestResult:
    """Load a test's data into its destination under ``output`` and record the run under its job name.

    ``test.folder`` is a path prefix within ``landing``, or a filesystem path if no landing is given. Parquet is always
    read from the filesystem and may carry delivery numbers in a ``delivery`` column. The run is recorded in
    ``registry``, which defaults to the registry under ``output``.
    """
    with (registry or RunRegistry(spark, f"{output}/{RUNS_FOLDER}")).recording(
        run
    ) as metrics:
        load = _merge_test_data if test.route == "merge" else _copy_test_data
        result = load(spark, test, output, landing)
        metrics[RECORDS_READ] = result.records_read
        # File size does not reflect bytes read for Parquet (column pruning) or a LandingTable (not read per file).
        if test.file_format != "parquet" and not isinstance(landing, LandingTable):
            metrics[BYTES_READ] = sum(files.size() for files in result.opened)
    return result


def copy_csv(
    spark: SparkSession,
    folder: str,
    schema_json: str,
    output: str,
    landing: Landing | None = None,
) -> IngestResult:
    """Read the CSV files in ``folder`` using a JSON schema, count their rows, and copy them to ``output``."""
    definition = TableDefinition.from_schema(schema_from_json(schema_json))
    return copy_text_files(
        locate(spark, folder, "csv", landing), "csv", definition, output
    )


def copy_text_files(
    files: Landing, file_format: str, definition: TableDefinition, folder: str
) -> IngestResult:
    """Cast CSV or JSON Lines records to the schema and append them to ``folder`` in the same format."""
    records_df = _read_records_to_copy(files, file_format, definition)
    return replace(_copy(records_df, definition, folder, file_format), opened=(files,))


def copy_to_folders(
    files: Landing,
    file_format: str,
    definition: TableDefinition,
    root: str,
    deliveries_by_folder: Mapping[str, Sequence[int]],
    on_done: Callable[[str, list[int]], None],
) -> None:
    """Like ``copy_text_files``, but fan out to multiple folders under ``root`` in a single write.

    Each delivery is parsed once and copied once per occurrence in ``deliveries_by_folder``. When a folder's files are
    in place, ``on_done`` is called with the folder name and the row count of each delivery copied to it.
    """
    records_df = _read_records_to_copy(
        files, file_format, definition, keep=["delivery"]
    )
    spark = records_df.sparkSession
    folder_names = list(deliveries_by_folder)
    with Workspace(spark) as workspace, WorkFolder(
        spark, root
    ) as staging, ThreadPoolExecutor(MAX_CONCURRENT_FOLDERS) as pool:
        typed_df = workspace.keep(
            _cast_records(records_df, definition, file_format, keep=["delivery"]),
            "rows",
        )
        row_counts = Counter(dict(typed_df.groupBy("delivery").count().collect()))
        copies_df = _copies(
            typed_df, row_counts, deliveries_by_folder.values(), workspace
        )
        write_files(copies_df, staging.root, file_format, folder_keys=["_folder"])

        def publish_partition(folder_index: int, name: str) -> None:
            folder = Folder(spark, f"{root}/{name}")
            partition = f"_folder={folder_index}"
            folder.make()
            for file in staging.children(partition):
                staging.move(f"{partition}/{file}", folder, file)
            on_done(
                name, [row_counts[delivery] for delivery in deliveries_by_folder[name]]
            )

        list(pool.map(publish_partition, range(len(folder_names)), folder_names))


def read_text_files(
    files: Landing, file_format: str, definition: TableDefinition
) -> DataFrame:
    """Read CSV or JSON Lines files, then cast and validate their records."""
    records_df = (
        read_csv_by_position(files, definition.names)
        if file_format == "csv"
        else read_json_lines(files, definition)
    )
    return validate(records_df, definition)


def build_document_definition(
    schema: str, key_count: int, max_length: int
) -> TableDefinition:
    """Build the table definition for JSON documents from a legacy schema code or a JSON schema."""
    if is_schema_code(schema):
        return TableDefinition.from_code(schema, key_count, max_length, legacy=True)
    parsed_schema = schema_from_json(schema)
    return TableDefinition.from_schema(
        parsed_schema, max_length, keys=parsed_schema.names[:key_count]
    )


def load_documents(
    spark: SparkSession,
    folder: str,
    table: HistoryTable,
    landing: Landing | None = None,
) -> list[LogEntry]:
    """Load the multi-line JSON documents in ``folder``. Their keys must match the table's column names exactly."""
    documents = locate(spark, folder, "json", landing)
    definition = table.definition
    return table.load_files(
        documents,
        lambda files: validate(read_json_documents(files, definition), definition),
    )


def _merge_test_data(
    spark: SparkSession, test: LoadTest, warehouse: str, landing: Landing | None
) -> IngestResult:
    table = HistoryTable(spark, warehouse, test.destination, test.definition)
    opened_files = []

    def read_and_track(files: Landing) -> DataFrame:
        opened_files.append(files)
        return read_text_files(files, test.file_format, table.definition)

    if test.file_format == "parquet":
        entries = table.load(
            validate(
                repartition_small_scan(_read_parquet_records(spark, test), test.folder),
                table.definition,
            )
        )
    else:
        entries = table.load_files(
            locate(spark, test.folder, test.file_format, landing), read_and_track
        )
    return IngestResult(
        sum(entry["rows_read"] for entry in entries), table.read(), tuple(opened_files)
    )


def _copy_test_data(
    spark: SparkSession, test: LoadTest, output: str, landing: Landing | None
) -> IngestResult:
    folder = f"{output}/{test.destination}"
    file_format = test.file_format
    if file_format == "parquet":
        return _copy(
            _read_parquet_records(spark, test), test.definition, folder, file_format
        )
    return copy_text_files(
        locate(spark, test.folder, file_format, landing),
        file_format,
        test.definition,
        folder,
    )


def _read_parquet_records(spark: SparkSession, test: LoadTest) -> DataFrame:
    return LandingFolder(spark, test.folder).parquet_rows(
        test.definition.source_schema.add("delivery", "integer")
    )


def _read_records_to_copy(
    files: Landing,
    file_format: str,
    definition: TableDefinition,
    keep: Sequence[str] = (),
) -> DataFrame:
    if file_format == "csv":
        return read_csv_by_position(files, definition.names)
    return read_json_line_values(files, definition, keep)


def _copies(
    df: DataFrame,
    row_counts: Mapping[int, int],
    folder_deliveries: Iterable[Sequence[int]],
    workspace: Workspace,
) -> DataFrame:
    """Replicate file-backed rows each time a ``_folder`` lists their delivery, and repartition by output file.

    The partition count is explicit because Spark sizes partitions by bytes and would otherwise write thousands of
    small files from a single task.
    """
    spark = df.sparkSession
    column_count = len(df.columns)
    assignments = []
    total_files = 0.0
    for folder_index, deliveries in enumerate(folder_deliveries):
        estimated_files = (
            sum(row_counts[delivery] for delivery in deliveries)
            * column_count
            / _VALUES_PER_COPIED_FILE
        )
        assignments += [
            {
                "_folder": folder_index,
                "_files": int(estimated_files) + 1,
                "delivery": delivery,
            }
            for delivery in deliveries
        ]
        total_files += estimated_files
    assignments_df = workspace.keep_records(
        assignments, "_folder INT, _files BIGINT, delivery INT", "copies"
    )
    partition_count = spark.sparkContext.defaultParallelism + int(total_files)
    return (
        df.withColumn("_row", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
        .join(F.broadcast(assignments_df), "delivery")
        .repartition(partition_count, "_folder", F.pmod("_row", "_files"))
        .drop("delivery", "_row", "_files")
    )


def _cast_records(
    records_df: DataFrame,
    definition: TableDefinition,
    file_format: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast records to the source schema without dropping rows. Values that cannot be cast become null."""
    number_format = JSON_NUMBERS if file_format == "json" else PLAIN_NUMBERS
    return apply_mapping(
        records_df,
        mapping_from_schema(definition.source_schema),
        numbers=number_format,
        keep=keep,
    )


def _copy(
    records_df: DataFrame, definition: TableDefinition, folder: str, file_format: str
) -> IngestResult:
    schema = definition.source_schema
    metrics = RowMetrics({"rows": F.count("*")})
    write_files(
        metrics.watch(_cast_records(records_df, definition, file_format)),
        folder,
        file_format,
    )
    return IngestResult(
        metrics.results()["rows"],
        read_written_files(records_df.sparkSession, folder, file_format, schema),
    )
