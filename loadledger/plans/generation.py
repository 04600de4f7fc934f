"""Generate synthetic test data sized to match the ``test_records`` table."""

import base64

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadledger.jobs.generate import (
    resolve_table_definition,
    write_change_batch,
    choose_file_count,
    generate_data,
)
from loadledger.plans import datasets
from loadledger.schemas import TableDefinition
from loadledger.session import scratch_folder
from loadledger.sources.tables import read_table
from loadledger.workload import DATA_FOLDER

_FULL_SCHEMA = "Column_1 BIGINT NOT NULL, Column_2 STRING, Column_3 STRING, Column_4 DOUBLE, Column_5 DOUBLE"


def fake_data_from_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate CSV test data from a schema code.

    IDs are sequential from 1. All other values are deterministic hashes of their position, so tests are reproducible.
    """
    return _generate(
        spark,
        data_dir,
        resolve_table_definition(max_length=64, schema=datasets.FAKEDATA_CODE),
    )


def fake_data_from_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate CSV test data from a full schema, passed as base64-encoded JSON.

    Column names and types are preserved, no ID column is added, and the non-nullable column holds the row number.
    """
    encoded_schema = base64.b64encode(
        StructType.fromDDL(_FULL_SCHEMA).json().encode()
    ).decode()
    return _generate(
        spark, data_dir, resolve_table_definition(max_length=128, schema=encoded_schema)
    )


def fake_data_from_column_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate CSV test data with five columns, including one key column."""
    return _generate(
        spark, data_dir, resolve_table_definition(max_length=64, columns=5, key_count=1)
    )


def fake_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next delivery of test records, with 10% of keys updated, 10% omitted and 10% inserted.

    This gives merge tests a known mix of changes. The batch is written as the next delivery and returned with each
    row's ``action``.
    """
    test_records = read_table(spark, data_dir, "test_records")
    return write_change_batch(
        test_records, datasets.RECORDS, scratch_folder(spark, "delivery")
    )


def _generate(
    spark: SparkSession, data_dir: str, definition: TableDefinition
) -> DataFrame:
    row_count = read_table(spark, data_dir, "test_records").count()
    output_dir = f"{scratch_folder(spark, 'fakedata')}/csv/{DATA_FOLDER}"
    result = generate_data(
        spark, row_count, definition, output_dir, choose_file_count(spark, row_count)
    )
    return result.rows.toDF(*(name.lower() for name in definition.names))
