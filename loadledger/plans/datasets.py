"""Dataset definitions and scratch table helpers shared by the named queries."""

from pyspark.sql import SparkSession

from loadledger.schemas import TableDefinition
from loadledger.session import scratch_folder
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.store import Store

SALES_FOLDER = "sales/"

LEGACY_FOLDER = "legacy/"
LEGACY_CODE = "l1s2d1"

FAKEDATA_FOLDER = "fakedata/"
FAKEDATA_CODE = "l1s2d2"
FAKEDATA = TableDefinition.from_code(FAKEDATA_CODE, key_count=1, max_length=64)

PLAIN_FOLDER = "plain/"
PLAIN = TableDefinition.from_code("l2s2", key_count=1, max_length=8)

RECORDS_CODE = "l1s2d2b1"
RECORDS = TableDefinition.from_code(RECORDS_CODE, key_count=1, max_length=64)


def scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in shared scratch space."""
    return Store(spark, scratch_folder(spark, label))


def create_scratch_table(
    spark: SparkSession,
    name: str,
    definition: TableDefinition,
    on_duplicate_keys: str = "keep",
) -> HistoryTable:
    """Create an empty history table in shared scratch space."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    return HistoryTable(
        spark, warehouse_dir, name, definition, on_duplicate_keys=on_duplicate_keys
    )
