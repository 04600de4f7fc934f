"""Input tables for the named queries: one Parquet file or folder per table, each with a declared schema."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from loadledger.sources.files import repartition_small_scan

_ORDER_COLUMNS = """
    region STRING, country STRING, itemtype STRING, saleschannel STRING, orderpriority STRING, orderdate STRING,
    orderid BIGINT, shipdate STRING, unitssold BIGINT, unitprice DECIMAL(30,4), unitcost DECIMAL(30,4),
    totalrevenue DECIMAL(30,4), totalcost DECIMAL(30,4), totalprofit DECIMAL(30,4)"""

# By default, a stream ignores files over a week older than the newest, which would skip many backfilled or moved files.
_MAX_FILE_AGE = "365000d"

SCHEMAS = {
    # One row per landing file, with its full text.
    "landing_files": "file_path STRING, delivery INT, modified_at TIMESTAMP_NTZ, file_text STRING",
    # Corrected copies of landing files, each with the path of the file it replaces.
    "repaired_files": """
        repair_id BIGINT, file_path STRING, replaces_path STRING, delivery INT, modified_at TIMESTAMP_NTZ,
        file_text STRING""",
    # File arrival notifications from a queue. They may be duplicated, late or missing.
    "file_notices": "message_id STRING, file_location STRING, revision_id STRING, sent_at TIMESTAMP_NTZ",
    # Raw sales orders, with every field as a string.
    "order_feed": """
        region STRING, country STRING, item_type STRING, sales_channel STRING, order_priority STRING,
        order_date STRING, order_id STRING, ship_date STRING, units_sold STRING, unit_price STRING, unit_cost STRING,
        total_revenue STRING, total_cost STRING, total_profit STRING, delivery INT""",
    # Incoming test data for schema code l1s2d2b1.
    "test_records": """
        id BIGINT, col1 BIGINT, col2 STRING, col3 STRING, col4 DOUBLE, col5 DOUBLE, col6 BOOLEAN, delivery INT""",
    # One batch of typed orders, staged for merging.
    "order_stage": _ORDER_COLUMNS,
    # Order version history from a legacy warehouse, with that warehouse's row hashes.
    "order_history": f"batchid_in BIGINT, batchid_out BIGINT, {_ORDER_COLUMNS}, message_digest STRING",
    # One entry per attempt to load a batch into a target table.
    "batch_log": """
        tablename STRING, batch_id BIGINT, batch_ts TIMESTAMP_NTZ, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
        batch_status STRING""",
    # The jobs, triggers and crawlers of each workflow.
    "workflow_nodes": "workflow_name STRING, node_type STRING, node_name STRING",
    # One row per job, with its arguments as a JSON object.
    "job_defs": """
        job_name STRING, default_arguments STRING, runtime_version STRING, worker_type STRING,
        number_of_workers INT""",
    # One row per workflow run. Its JSON properties define the test and identify its job runs.
    "workflow_runs": """
        workflow_run_id STRING, workflow_name STRING, started_at TIMESTAMP_NTZ, collected_at TIMESTAMP_NTZ,
        run_properties STRING""",
    # One row per job attempt, with its execution time in seconds and, for retries, the previous attempt.
    "job_runs": """
        job_run_id STRING, job_name STRING, previous_run_id STRING, started_at TIMESTAMP_NTZ, execution_time INT,
        run_state STRING""",
    # Raw metric data points, with their event time and arrival time.
    "metric_points": """
        job_run_id STRING, job_name STRING, metric_namespace STRING, metric_name STRING, metric_type STRING,
        extra_dimension STRING, ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, metric_value DOUBLE""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. ``spread`` applies ``repartition_small_scan`` for heavy per-row work."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_small_scan(df, table_path(data_dir, name)) if spread else df


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans instead of scanning it."""
    return spark.createDataFrame([], schema).limit(0)


def literal_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Embed a few records in the plan as a literal, matching fields by name. No Python workers are needed."""
    parsed = F.from_json(
        F.lit(json.dumps(records)),
        ArrayType(StructType.fromDDL(schema)),
        {"mode": "FAILFAST"},
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_trigger: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a table as a file stream, oldest files first and regardless of their age.

    ``bytes_per_trigger`` splits a backlog into micro-batches of that size, so a failure only loses one batch of work.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", _MAX_FILE_AGE)
    if bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    # The streaming file source rejects a single file's path, but accepts a glob that matches a file or a folder.
    df = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return repartition_small_scan(df, table_path(data_dir, name)) if spread else df
