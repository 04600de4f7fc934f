"""Plans that load data into a new history table. Most return the table's versions, read back from storage.

Each delivery is loaded as one batch, in ascending order. Rows that violate the target schema are quarantined with a
rejection reason, and each batch is logged as INITIALIZED and then as DONE.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.jobs.ingest import build_document_definition, ingest, load_documents
from loadledger.jobs.nightly import file_ledger, load_nightly
from loadledger.jobs.repairs import replay_repairs
from loadledger.jobs.sales import load_sales, read_orders
from loadledger.jobs.workflow_ingest import ingest_workflow_runs
from loadledger.operators.validation import validate
from loadledger.orders import ORDERS
from loadledger.plans import datasets
from loadledger.plans.datasets import scratch_store, create_scratch_table
from loadledger.session import scratch_folder
from loadledger.sources.landing import Landing, LandingTable
from loadledger.sources.tables import read_table, table_path
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.run_registry import JobRun
from loadledger.workload import LoadTest


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales CSV files, mapping columns by each file's header.

    Files without an order ID column are rejected, as are rows with the wrong field count, text over the length limit
    or an unparseable number.
    """
    table = create_scratch_table(spark, "SALES_CSV", ORDERS)
    load_sales(
        spark, datasets.SALES_FOLDER, "csv", table, LandingTable.read(spark, data_dir)
    )
    return table.read().drop(DIGEST_COLUMN)


def sales_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales CSV files in lenient mode: set unparseable numbers and missing fields to null and keep the row."""
    table = create_scratch_table(spark, "SALES_CSV", ORDERS)
    load_sales(
        spark,
        datasets.SALES_FOLDER,
        "csv",
        table,
        LandingTable.read(spark, data_dir),
        lenient=True,
    )
    return table.read().drop(DIGEST_COLUMN)


def sales_whole_number_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales CSV files with amounts rounded to whole numbers. Changes are detected after rounding."""
    table = create_scratch_table(spark, "SALES_CSV", ORDERS.in_whole_numbers())
    load_sales(
        spark, datasets.SALES_FOLDER, "csv", table, LandingTable.read(spark, data_dir)
    )
    return table.read().drop(DIGEST_COLUMN)


def sales_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders from multi-line JSON documents, normalizing their field names.

    A document that fails strict JSON parsing is rejected entirely, since no part of it can be trusted.
    """
    table = create_scratch_table(spark, "SALES_JSON", ORDERS)
    load_sales(
        spark, datasets.SALES_FOLDER, "json", table, LandingTable.read(spark, data_dir)
    )
    return table.read().drop(DIGEST_COLUMN)


def sales_parquet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order feed, renaming, validating and casting its string columns so that 12.5 and 12.50 compare equal."""
    table = create_scratch_table(spark, "SALES_PARQUET", ORDERS)
    load_sales(spark, table_path(data_dir, "order_feed"), "parquet", table)
    return table.read().drop(DIGEST_COLUMN)


def coded_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV test data by column position, using the types, key and length limit from its schema code."""
    test = LoadTest("fakedata", datasets.FAKEDATA_FOLDER, "csv", datasets.FAKEDATA_CODE)
    return _ingest_test_data(spark, test, LandingTable.read(spark, data_dir))


def coded_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines test data using its schema code, without coercing between JSON numbers and strings."""
    test = LoadTest(
        "fakedata", datasets.FAKEDATA_FOLDER, "json", datasets.FAKEDATA_CODE
    )
    return _ingest_test_data(spark, test, LandingTable.read(spark, data_dir))


def coded_parquet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Parquet test records using their schema code. Numbers are compared at four decimal places."""
    source_path = table_path(data_dir, "test_records")
    return _ingest_test_data(
        spark, LoadTest("records", source_path, "parquet", datasets.RECORDS_CODE)
    )


def legacy_json_load(
    spark: SparkSession, data_dir: str, schema: str = datasets.LEGACY_CODE
) -> DataFrame:
    """Load JSON documents using a legacy schema code, which has no implicit ID column, or a JSON schema document."""
    table = create_scratch_table(
        spark,
        "LEGACY_JSON",
        build_document_definition(schema, key_count=1, max_length=64),
    )
    load_documents(
        spark, datasets.LEGACY_FOLDER, table, LandingTable.read(spark, data_dir)
    )
    versions = table.read().drop(DIGEST_COLUMN)
    return versions.toDF(*(name.lower() for name in versions.columns))


def load_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery of test records and return the rejected, inserted and skipped row counts per batch."""
    table = create_scratch_table(spark, "RECORDS", datasets.RECORDS)
    table.load(
        validate(
            read_table(spark, data_dir, "test_records", spread=True), datasets.RECORDS
        )
    )
    return table.batch_report()


def incremental_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate nightly incremental loads of the sales CSV files and return each file's row counts by outcome.

    Each run loads the unprocessed files that arrived before its midnight cutoff, including late-arriving files from
    earlier deliveries.
    """
    files = LandingTable.read(spark, data_dir).select(datasets.SALES_FOLDER, ".csv")
    table = HistoryTable(
        spark, scratch_folder(spark, "warehouse"), "SALES_CSV", ORDERS, track_files=True
    )
    load_nightly(
        table,
        files,
        lambda pending_files: read_orders(pending_files, "csv"),
        until=datetime.max,
    )
    return file_ledger(table, files)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV test data and replay its repaired files, loading only the new rows from each repair.

    Also writes a report of what each repair added and of repairs that match no earlier file.
    """
    table = create_scratch_table(spark, "FAKEDATA_CSV", datasets.FAKEDATA)
    original_files = LandingTable.read(spark, data_dir).select(
        datasets.FAKEDATA_FOLDER, ".csv"
    )
    replay_repairs(
        table,
        original_files,
        read_table(spark, data_dir, "repaired_files"),
        scratch_store(spark, "repairs"),
    )
    return table.read().drop(DIGEST_COLUMN)


def workflow_run_ingest(
    spark: SparkSession, data_dir: str, workflow_run_id: str | None = None
) -> DataFrame:
    """Ingest landing data for one or all workflow runs, configured by their properties, and return each run's outcome.

    ``status`` is ``merge`` or ``copy`` for executed runs, and ``refused``, ``no_data`` or ``conflict`` otherwise.
    """
    runs = read_table(spark, data_dir, "workflow_runs")
    landing = LandingTable.read(spark, data_dir)
    return ingest_workflow_runs(
        runs, landing, scratch_folder(spark, "ingest"), workflow_run_id
    ).drop("reason")


def _ingest_test_data(
    spark: SparkSession, test: LoadTest, landing: Landing | None = None
) -> DataFrame:
    run = JobRun(f"load_{test.file_format}")
    return ingest(
        spark, test, scratch_folder(spark, "warehouse"), run, landing
    ).rows.drop(DIGEST_COLUMN)
