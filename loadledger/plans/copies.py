"""Landing file scans and file-to-file copies. Each copy returns the rows read back from its output."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.jobs.ingest import copy_csv, ingest
from loadledger.jobs.sales import export_sales
from loadledger.orders import FEED, ORDERS
from loadledger.plans import datasets
from loadledger.session import scratch_folder
from loadledger.sources.landing import Landing, LandingTable
from loadledger.sources.records import read_csv_by_header
from loadledger.sources.tables import read_table, table_path
from loadledger.warehouse.run_registry import JobRun
from loadledger.workload import LoadTest

logger = logging.getLogger(__name__)


def coded_csv_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the CSV test data, typed by its schema code. Unparseable values become null and no rows are dropped."""
    test = LoadTest(
        "fakedata",
        datasets.FAKEDATA_FOLDER,
        "csv",
        datasets.FAKEDATA_CODE,
        target="files",
    )
    return _copy(spark, test, LandingTable.read(spark, data_dir))


def coded_json_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the JSON Lines test data, typed by its schema code. A malformed line produces an all-null row."""
    test = LoadTest(
        "fakedata",
        datasets.FAKEDATA_FOLDER,
        "json",
        datasets.FAKEDATA_CODE,
        target="files",
    )
    return _copy(spark, test, LandingTable.read(spark, data_dir))


def coded_parquet_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the Parquet test records unchanged, selecting the columns defined by their schema code.

    No validation or rounding is applied, so this measures raw read and write performance.
    """
    input_dir = table_path(data_dir, "test_records")
    return _copy(
        spark,
        LoadTest(
            "records", input_dir, "parquet", datasets.RECORDS_CODE, target="files"
        ),
    )


def plain_csv_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the plain CSV files using a JSON-serialized schema and log the row count."""
    schema_json = datasets.PLAIN.source_schema.json()
    output_dir = scratch_folder(spark, "copy")
    result = copy_csv(
        spark,
        datasets.PLAIN_FOLDER,
        schema_json,
        output_dir,
        LandingTable.read(spark, data_dir),
    )
    logger.info("read %d rows from %s", result.records_read, datasets.PLAIN_FOLDER)
    return result.rows


def sales_csv_scan(
    spark: SparkSession,
    data_dir: str,
    mapping: Mapping[str, str] | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Read all sales CSV records as strings, mapping the files' differing headers to a common schema.

    ``mapping`` maps header names to column names. It defaults to the order fields and the digest column.
    """
    mapping = mapping or {name: name for name in (*ORDERS.names, DIGEST_COLUMN)}
    files = LandingTable.read(spark, data_dir).select(datasets.SALES_FOLDER, ".csv")
    records = read_csv_by_header(files, mapping, case_sensitive=case_sensitive)
    return records.select("file_path", F.col("line_no").cast("int"), *mapping.values())


def sales_json_export(
    spark: SparkSession, data_dir: str, folder_keys: Sequence[str] = ()
) -> DataFrame:
    """Export the order feed as JSON Lines, writing numeric fields as JSON numbers."""
    feed = read_table(spark, data_dir, "order_feed", spread=True)
    return export_sales(
        feed, FEED.source_schema.json(), scratch_folder(spark, "export"), folder_keys
    )


def _copy(
    spark: SparkSession, test: LoadTest, landing: Landing | None = None
) -> DataFrame:
    return ingest(
        spark,
        test,
        scratch_folder(spark, "copy"),
        JobRun(f"copy_{test.file_format}"),
        landing,
    ).rows
