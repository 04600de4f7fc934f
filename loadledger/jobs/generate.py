"""Generate test datasets and incremental change batches."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.times import utc_now
from loadledger.operators.generate import (
    ChangeFractions,
    generate_change_batch,
    generate_rows,
)
from loadledger.schemas import TableDefinition, is_schema_code, schema_from_base64
from loadledger.sources.files import read_written_files, write_files, write_if_absent
from loadledger.sources.filesystem import Folder

logger = logging.getLogger(__name__)

_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class GenerationResult:
    """Whether the dataset was newly written, and its rows as read back from storage."""

    written: bool
    rows: DataFrame


def resolve_table_definition(
    max_length: int,
    schema: str | None = None,
    columns: int | None = None,
    key_count: int = 1,
) -> TableDefinition:
    """Build a table definition from a schema code, a base64-encoded JSON schema, or a column count.

    A schema takes precedence over a column count. With only a count, the keys are longs, half of the remaining
    columns are strings and the rest are doubles.
    """
    if schema is not None:
        if is_schema_code(schema):
            return TableDefinition.from_code(schema, key_count, max_length)
        return TableDefinition.from_schema(schema_from_base64(schema), max_length)
    if columns is None or not 0 <= key_count <= columns:
        raise ValueError(
            "give a schema, or a column count that is at least the key count"
        )
    double_count = (columns - key_count) // 2
    column_types = (
        ["long"] * key_count
        + ["string"] * (columns - key_count - double_count)
        + ["double"] * double_count
    )
    return TableDefinition.from_kinds(column_types, key_count, max_length)


def choose_file_count(spark: SparkSession, row_count: int) -> int:
    """Choose a file count that uses the available cores while avoiding very small or very large files."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(cores, row_count // _MIN_ROWS_PER_FILE), row_count // _MAX_ROWS_PER_FILE
    )


def generate_data(
    spark: SparkSession,
    row_count: int,
    definition: TableDefinition,
    folder: str,
    file_count: int = 1,
    file_format: str = "csv",
    seed: int = 0,
) -> GenerationResult:
    """Write ``row_count`` rows to ``folder`` and a metadata file next to it, unless the folder already contains files.

    Each file is written by its own task without a shuffle. The generated rows do not depend on ``file_count``.
    """
    schema = definition.source_schema
    written = write_if_absent(
        generate_rows(spark, definition, row_count, file_count, seed),
        folder,
        file_format,
    )
    if written:
        metadata = {
            "rows": row_count,
            "columns": definition.target_ddl,
            "keys": definition.keys,
            "format": file_format,
            "files": file_count,
            "seed": seed,
            "schema": schema.jsonValue(),
        }
        parent, _, name = Folder(spark, folder).uri().rpartition("/")
        readme_name = f"README-{name}-{utc_now():%Y%m%d%H%M%S%f}.txt"
        Folder(spark, parent).create_text(readme_name, json.dumps(metadata, indent=2))
        logger.info("generated %d rows in %s", row_count, folder)
    else:
        logger.info("skipped generation: %s already holds data", folder)
    return GenerationResult(
        written, read_written_files(spark, folder, file_format, schema)
    )


def write_change_batch(
    existing_df: DataFrame,
    definition: TableDefinition,
    folder: str,
    fractions: ChangeFractions | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write a change batch to ``folder`` as the next Parquet delivery, and return it with its ``action`` column."""
    changes_df = generate_change_batch(
        existing_df, definition, fractions or ChangeFractions(), seed
    )
    last_delivery = existing_df.agg(F.max("delivery")).first()[0] or 0
    write_files(
        changes_df.drop("action").withColumn("delivery", F.lit(last_delivery + 1)),
        folder,
        "parquet",
    )
    return changes_df
