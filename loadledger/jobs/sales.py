"""Load sales orders from CSV, JSON or Parquet into their history table, and export them as typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions.numbers import SALES_NUMBERS
from loadledger.operators.mapping import apply_mapping, mapping_from_schema
from loadledger.operators.sales import validate_feed
from loadledger.operators.validation import REJECTION_REASONS, validate
from loadledger.orders import ORDERS
from loadledger.schemas import TableDefinition, schema_from_json
from loadledger.sources.files import (
    check_format,
    read_written_files,
    repartition_small_scan,
    write_files,
)
from loadledger.sources.landing import Landing, LandingFolder, locate
from loadledger.sources.records import (
    FIELD_COUNT,
    read_csv_by_header,
    read_json_documents_by_normalized_name,
    read_parquet_by_name,
)
from loadledger.warehouse.history_table import HistoryTable, LogEntry

_LENIENT_REASONS = ("too_long",)


def load_sales(
    spark: SparkSession,
    folder: str,
    file_format: str,
    table: HistoryTable,
    landing: Landing | None = None,
    lenient: bool = False,
) -> list[LogEntry]:
    """Load the deliveries in ``folder`` that are not yet marked DONE into the orders history ``table``.

    ``folder`` is a path prefix within ``landing``, or a filesystem path if no landing is given. Files and rows that
    fail validation are quarantined. A ``lenient`` load keeps rows with unparseable numbers or the wrong field count,
    using null for the affected values, and rejects only strings over the length limit and files without order IDs.

    Files are discovered recursively and column names are normalized. Parquet is always read from the filesystem and
    may carry delivery numbers in a ``delivery`` column instead of in its paths.
    """
    check_format(file_format)
    if file_format == "parquet":
        source_files = (
            LandingFolder(spark, folder)
            if landing is None
            else landing.select(folder, ".parquet")
        )
        if source_files.delivery_pattern is None:
            return table.load(
                read_orders(source_files, file_format, table.definition, lenient)
            )
    else:
        source_files = locate(spark, folder, file_format, landing)
    return table.load_files(
        source_files,
        lambda files: read_orders(files, file_format, table.definition, lenient),
    )


def read_orders(
    files: Landing,
    file_format: str,
    target: TableDefinition = ORDERS,
    lenient: bool = False,
) -> DataFrame:
    """Read orders from CSV files, JSON documents or Parquet files, then cast and validate them against ``target``."""
    if file_format == "parquet":
        feed_df = repartition_small_scan(
            read_parquet_by_name(files, target.keys), files.root
        )
        return validate_feed(
            feed_df, target, _LENIENT_REASONS if lenient else REJECTION_REASONS
        )
    if file_format == "csv":
        records_df = read_csv_by_header(
            files, {name: name for name in target.names}, required=target.keys
        )
    else:
        records_df = read_json_documents_by_normalized_name(files, target.names)
    if lenient:
        return validate(
            records_df,
            target,
            SALES_NUMBERS,
            _LENIENT_REASONS,
            tolerated_defects=[FIELD_COUNT],
        )
    return validate(records_df, target, SALES_NUMBERS)


def export_sales(
    feed_df: DataFrame, schema_json: str, folder: str, folder_keys: Sequence[str] = ()
) -> DataFrame:
    """Cast the feed to the types in ``schema_json``, write it as JSON Lines, and return the written rows.

    Unparseable numbers become null and their rows are kept. As with any partitioned Spark output, an empty string in
    a partition column (``folder_keys``) is read back as null.
    """
    schema = schema_from_json(schema_json)
    typed_df = apply_mapping(
        feed_df, mapping_from_schema(schema), numbers=SALES_NUMBERS
    )
    write_files(typed_df, folder, "json", folder_keys=folder_keys)
    return read_written_files(feed_df.sparkSession, folder, "json", schema).to(
        schema.toNullable()
    )
