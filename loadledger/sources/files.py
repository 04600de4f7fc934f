"""Read and write CSV, JSON and Parquet datasets with Spark's built-in data sources."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from loadledger.sources.filesystem import Folder

FORMATS = ("csv", "json", "parquet")
CORRUPT_RECORD = "corrupt_record"

_PARSE_MODES = {
    "null": "PERMISSIVE",
    "drop": "DROPMALFORMED",
    "fail": "FAILFAST",
    "quarantine": "PERMISSIVE",
}

# CSV dialect: header row, quotes escaped by doubling, literal backslashes and no whitespace trimming.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's minimum split size is 4 MiB, but parsing and hashing 512 KiB already justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**19


def check_format(file_format: str) -> None:
    """Raise ``ValueError`` if the file format is unsupported."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; expected one of {FORMATS}"
        )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | None = None,
    *,
    on_bad: str = "null",
    multiline: bool = False,
    recursive: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read a file or folder. Without a schema, CSV columns are read as strings and named from the header.

    ``on_bad`` controls how malformed records are handled: ``null`` sets unparseable fields to null, ``drop`` skips
    the record, ``fail`` fails the scan, and ``quarantine`` keeps the raw text in an extra ``corrupt_record`` column.
    A CSV header that does not match ``schema`` fails the scan, because values would otherwise silently end up in the
    wrong columns. Additional ``options`` are passed to Spark's reader.
    """
    check_format(file_format)
    if on_bad not in _PARSE_MODES:
        raise ValueError(f"on_bad is {on_bad!r}; expected one of {tuple(_PARSE_MODES)}")
    reader_options = {
        "mode": _PARSE_MODES[on_bad],
        "multiLine": multiline,
        "recursiveFileLookup": recursive,
    }
    if file_format == "csv":
        reader_options |= _CSV_DIALECT | {"enforceSchema": False}
    if on_bad == "quarantine":
        if schema is None:
            raise ValueError(
                "malformed records can only be quarantined against a schema"
            )
        schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
        reader_options["columnNameOfCorruptRecord"] = CORRUPT_RECORD
    return spark.read.load(path, file_format, schema, **(reader_options | options))


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition a scan of ``path`` ahead of expensive per-row work, if that at least doubles its parallelism.

    Large inputs already have a split per core and tiny inputs do not justify the cost, so neither is shuffled.
    """
    size_bytes = Folder(df.sparkSession, path).size()
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    num_splits = max(1, math.ceil(size_bytes / _MIN_SPLIT_BYTES))
    return df.repartition(num_tasks) if num_tasks >= 2 * num_splits else df


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    *,
    file_count: int | None = None,
    folder_keys: Sequence[str] = (),
) -> None:
    """Append ``df`` to a folder, partitioned by ``folder_keys``. Existing files are never overwritten."""
    check_format(file_format)
    if file_count is not None:
        df = df.repartition(file_count)
    options = _CSV_DIALECT | {"lineSep": "\n"} if file_format == "csv" else {}
    df.write.save(path, file_format, "append", list(folder_keys) or None, **options)


def write_if_absent(df: DataFrame, path: str, file_format: str) -> bool:
    """Write ``df`` unless ``path`` already contains files. Return whether it was written."""
    if Folder(df.sparkSession, path).holds_files():
        return False
    write_files(df, path, file_format)
    return True


def read_written_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_files``. LF is the only line separator, so carriage returns in values are kept."""
    return read_files(spark, path, file_format, schema, on_bad="fail", lineSep="\n")
