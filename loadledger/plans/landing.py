"""Data quality checks for the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.jobs.sales import read_orders
from loadledger.jobs.screening import validate_and_write_records
from loadledger.operators import landing_checks
from loadledger.operators.discovery import discover_fields
from loadledger.operators.mapping import apply_mapping, mapping_from_schema
from loadledger.operators.validation import count_rejections
from loadledger.orders import ORDERS
from loadledger.plans import datasets
from loadledger.plans.datasets import FAKEDATA, FAKEDATA_FOLDER, scratch_store
from loadledger.sources.landing import LandingTable
from loadledger.sources.records import (
    MALFORMED_JSON,
    read_csv_by_position,
    read_json_lines,
)
from loadledger.sources.tables import read_table


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes and lines by folder, format and delivery, including unsupported formats.

    Every file is counted once, which exposes unexpected files that a load would silently skip.
    """
    return landing_checks.build_inventory(read_table(spark, data_dir, "landing_files"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV header against the expected columns, before a positional read drops a row or misaligns values.

    ``status`` is ``ok``, ``reordered``, ``mismatch``, ``no_header`` or ``empty``. Name matching ignores case, spaces
    and underscores.
    """
    expected_columns = {
        datasets.SALES_FOLDER: ORDERS.names,
        FAKEDATA_FOLDER: FAKEDATA.names,
        datasets.PLAIN_FOLDER: datasets.PLAIN.names,
    }
    return landing_checks.check_headers(
        read_table(spark, data_dir, "landing_files"), expected_columns
    )


def json_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each JSON file's records and the malformed lines or documents that would silently become null rows.

    Test data is parsed as JSON Lines, and every other file as a single document. Only the syntax is validated, not the
    schema.
    """
    return landing_checks.check_json(
        LandingTable.read(spark, data_dir), lines_prefix=FAKEDATA_FOLDER
    )


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields, types and schema drift of JSON landing files by folder and delivery, and write them to a table.

    ``drift`` is ``first``, ``added``, ``dropped``, ``retyped`` or ``same``. It flags changes that a load with a fixed
    schema would ignore or reject.
    """
    landing = LandingTable.read(spark, data_dir).select(suffix=".json")
    store = scratch_store(spark, "discovery")
    is_json_lines = F.col("file_path").startswith(FAKEDATA_FOLDER)
    with store.transaction() as txn:
        txn.replace(
            "fields",
            txn.write(
                discover_fields(
                    landing.where(is_json_lines), landing.where(~is_json_lines)
                )
            ),
        )
    return store.read("fields")


def coded_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CSV test data, quarantine invalid records, and return them for repair.

    Each row has the file path, line number, raw text and first applicable rejection reason: ``field_count``,
    ``null_key``, ``bad_integer``, ``bad_number`` or ``too_long``.
    """
    store = scratch_store(spark, "screened")
    files = LandingTable.read(spark, data_dir).select(FAKEDATA_FOLDER, ".csv")
    validate_and_write_records(
        read_csv_by_position(files, FAKEDATA.names), FAKEDATA, store
    )
    rejections = store.read("quarantine").select("rejection.*")
    return rejections.select(
        "file_path",
        F.col("line_no").cast("int"),
        "reason",
        F.col("raw").alias("raw_line"),
    )


def sales_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a strict load would reject per sales CSV file and reason, to identify files to be resent."""
    files = LandingTable.read(spark, data_dir).select(datasets.SALES_FOLDER, ".csv")
    return count_rejections(read_orders(files, "csv"))


def format_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose occurrence counts differ between the CSV and JSON copies of the test data.

    Load times are only comparable if both formats contain the same rows. Rows are compared per delivery, regardless of
    source file.
    """
    landing = LandingTable.read(spark, data_dir)
    mapping = mapping_from_schema(FAKEDATA.source_schema)
    json_records = read_json_lines(
        landing.select(FAKEDATA_FOLDER, ".json"), FAKEDATA, strings_only=True
    )
    records_by_format = {
        "csv": read_csv_by_position(
            landing.select(FAKEDATA_FOLDER, ".csv"), FAKEDATA.names
        ),
        "json": json_records.where(~F.col("defect").eqNullSafe(MALFORMED_JSON)),
    }
    return landing_checks.find_row_count_mismatches(
        {
            file_format: apply_mapping(df, mapping, keep=["delivery"])
            for file_format, df in records_by_format.items()
        }
    )


def file_notice_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile queue notifications with landing files to find missing files and those an event-driven load would skip.

    Returns one row per path, marked ``announced``, ``unannounced`` or ``missing``, with message and redelivery counts.
    """
    notifications = read_table(spark, data_dir, "file_notices")
    files = read_table(spark, data_dir, "landing_files")
    return landing_checks.reconcile_notices(notifications, files)
