"""Run NumPy code over a text column on the executors with bounded memory."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loadledger.session import scratch_folder
from loadledger.sources.filesystem import Folder

# Intermediate arrays take tens of bytes per byte of text. At this slice size they mostly fit in the CPU cache.
SLICE_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        folder = Folder(spark, scratch_folder(spark, "code"))
        zip_name = f"loadledger-{uuid.uuid4().hex}.zip"
        folder.create(zip_name, _zip_package())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{zip_name}")
        _initialized_contexts.add(spark.sparkContext)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns with the same names.

    ``compute`` receives a slice of the texts in ``column``, with nulls replaced by empty strings, and returns an array
    or list for each new column. Only the text column is serialized to Python.
    """
    prepare_executors(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_slices(texts, slice_bytes):
                computed = compute(texts[row_slice].fill_null(""))
                yield pa.StructArray.from_arrays(
                    [pa.array(computed[f.name], f.type) for f in fields], fields=fields
                )

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    compute_udf = F.arrow_udf(compute_batches, result_schema).asNondeterministic()
    result_column = make_temp_column_name()
    new_columns = {name: F.col(result_column)[name] for name in result_schema.names}
    return (
        df.withColumn(result_column, compute_udf(F.col(column).cast("string")))
        .withColumns(new_columns)
        .drop(result_column)
    )


def filter_by_text(
    df: DataFrame,
    column: str,
    predicate: Callable[[pa.Array], np.ndarray],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Keep rows whose text in ``column`` satisfies ``predicate``, which is called as in ``with_computed_columns``."""
    flag_column = make_temp_column_name()
    flagged = with_computed_columns(
        df,
        column,
        lambda texts: {flag_column: predicate(texts)},
        f"{flag_column} BOOLEAN",
        slice_bytes,
    )
    return flagged.where(F.col(flag_column)).drop(flag_column)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``slice_bytes`` in ``column``. An oversized value gets its own batch."""
    for batch in batches:
        for row_slice in _iter_slices(batch[column], slice_bytes):
            yield batch[row_slice]


def make_temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def _iter_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    byte_offsets = np.concatenate(
        [
            [0],
            np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64),
        ]
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, and Arrow's allocator would otherwise hold its peak memory until they exit.
    pa.default_memory_pool().release_unused()


def _zip_package() -> bytes:
    package_dir = Path(__file__).parents[1]
    if package_dir.parent.is_file():
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
