"""Partition documents into shards of near-equal byte size with a histogram sort, using only Spark built-ins."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.llm.histogram_sort import (
    SplitPoint,
    Histogram,
    array_literal,
    key_with_tiebreak,
    range_partition_id,
)
from loadledger.llm.workers import make_temp_column_name
from loadledger.session import Workspace, materialize

ROW_OVERHEAD_BYTES = 8

# Number of low bits in the sort key used to order documents with identical text.
_COPY_BITS = 24


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.002,
    task_bytes: int = 256 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``sort_key``, a zero-based ``shard`` and a ``slot`` numbered consecutively within each shard.

    ``size`` is the UTF-8 byte length of ``text`` plus 8, so null or empty text has size 8. Documents are sorted by a
    hash of their text, then a hash of ``doc_id``. This randomizes their order by ``seed`` and colocates identical texts
    in one shard unless balancing requires splitting them. Each boundary is within ``tolerance`` (a fraction of the
    shard size) of its ideal position, or else at the nearer end of the document spanning that position. Shards larger
    than ``task_bytes`` are sorted as multiple range partitions, so no task has to process an entire shard.

    Rows with the same ID (including null) and text are adjacent, and may also be split across shards. Some shards may
    be empty if documents are few or very long, and empty input gives empty output. Existing columns are preserved
    unless an output column has the same name. ``docs`` is read more than once and must not change between reads.
    """
    if n_shards < 1:
        raise ValueError(f"shards is {n_shards}; expected at least 1")
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )
    keyed_df = docs.withColumns({"size": size, "sort_key": _sort_key(seed)})
    key = F.col("sort_key")
    tiebreak_col = make_temp_column_name()
    with Workspace(docs.sparkSession) as workspace:
        histogram = Histogram(
            workspace.keep(keyed_df.select(key.alias("key"), "size"), "keys")
        )
        shard_bytes = histogram.total / n_shards
        ranges_per_shard = max(1, math.ceil(shard_bytes / task_bytes))
        step = shard_bytes / ranges_per_shard
        # Only the boundaries between shards have to be precise.
        targets = [
            (n * step, step / 4 if n % ranges_per_shard else tolerance * shard_bytes)
            for n in range(1, n_shards * ranges_per_shard)
        ]
        splits = histogram.cuts(targets)
        if tied_keys := histogram.ties(targets):
            keyed_df, key = _number_duplicate_keys(
                keyed_df, tied_keys, tiebreak_col
            ), key_with_tiebreak(key, F.col(tiebreak_col), _COPY_BITS)
            splits = Histogram(
                workspace.keep(keyed_df.select(key.alias("key"), "size"), "finer-keys")
            ).cuts(targets)

    # "shard" holds the range partition ID until the final step.
    range_id = F.col("shard")
    partitioned_df = keyed_df.withColumn(
        "shard", range_partition_id(key, [split.key for split in splits])
    ).drop(tiebreak_col)
    row_offsets = array_literal(
        [split.rows for split in (SplitPoint(0, 0, 0), *splits)]
    )
    first_slot = F.get(row_offsets, range_id) - F.get(
        row_offsets, range_id - range_id % ranges_per_shard
    )
    row_index = (
        F.row_number().over(Window.partitionBy("shard").orderBy("sort_key", "doc_id"))
        - 1
    )
    indexed_df = partitioned_df.repartitionById(
        n_shards * ranges_per_shard, "shard"
    ).withColumn("slot", first_slot + row_index)
    return indexed_df.withColumn(
        "shard", F.floor(range_id / ranges_per_shard).cast("int")
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, **options: float
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, and read it back.

    Each non-empty shard is a subdirectory whose files, sorted by name, are in slot order. Fails if ``path`` exists.
    """
    sharded_df = assign_shards(docs, n_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _number_duplicate_keys(
    keyed_df: DataFrame, tied_keys: list[int], tiebreak_col: str
) -> DataFrame:
    """Add a unique tiebreaker to rows with the given sort keys, materializing them so it is stable across reads."""
    is_tied = F.col("sort_key").isin(tied_keys)
    tied_df = materialize(
        keyed_df.where(is_tied).withColumn(
            tiebreak_col, F.monotonically_increasing_id()
        ),
        "repeats",
    )
    return keyed_df.where(~is_tied).withColumn(tiebreak_col, F.lit(0)).union(tied_df)


def _sort_key(seed: int) -> Column:
    text_hash = F.shiftleft(
        F.shiftright(F.xxhash64(F.lit(seed), "text"), _COPY_BITS), _COPY_BITS
    )
    return text_hash.bitwiseOR(
        F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(2**_COPY_BITS - 1)
    )
