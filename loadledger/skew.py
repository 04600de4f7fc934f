"""Helpers for mitigating data skew and checking table sizes before broadcasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.columns import any_of

# Session config keys and their defaults.
BROADCAST_SETTING = "spark.loadledger.maxBroadcastBytes"
HOT_KEY_SETTING = "spark.loadledger.hotKeyRows"
_DEFAULTS = {BROADCAST_SETTING: 128 * 2**20, HOT_KEY_SETTING: 50_000}

_MAX_HOT_KEYS = 1000
_ROW_OVERHEAD_BYTES = 48
_COPIES_PER_BLOCK = 2**16


def fits_broadcast(spark: SparkSession, estimated_bytes: int | None) -> bool:
    """Return whether a table's upper-bound size estimate is within the broadcast limit, or False if it is unknown."""
    return estimated_bytes is not None and estimated_bytes <= broadcast_limit(spark)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return _get_int_setting(spark, BROADCAST_SETTING)


def size_in_memory(df: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the size of ``df``, in bytes, as the build side of a join.

    Assumes ``df`` has only numeric and string columns.
    """
    string_sizes = [
        F.zeroifnull(F.octet_length(df[name]))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return F.zeroifnull(
        F.sum(sum(string_sizes, F.lit(_ROW_OVERHEAD_BYTES + 16 * len(df.columns))))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is within the broadcast limit.

    Assumes only numeric and string columns. The estimate triggers a job, so ``df`` should be cheap to scan.
    """
    estimated_bytes = df.agg(size_in_memory(df)).first()[0]
    return F.broadcast(df) if fits_broadcast(df.sparkSession, estimated_bytes) else df


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> list[int]:
    """Count rows per key and return the hashes of the keys that exceed the hot key threshold.

    Only the 1,000 most frequent are returned, so any hot key left out accounts for less than 0.1% of the rows.
    """
    counts_df = df.groupBy(F.xxhash64(*key_cols).alias("hash")).count()
    hot_keys_df = counts_df.where(
        F.col("count") > _get_int_setting(df.sparkSession, HOT_KEY_SETTING)
    )
    return [
        row.hash for row in hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot_keys: Sequence[int] = (),
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join ``skewed_df``, which may be arbitrarily skewed, to ``lookup_df``, which has a bounded row count per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. A DataFrame that was just grouped by
    ``join_keys`` would be joined without a new shuffle, which silently disables this optimization. Adding the key
    hash to the join condition forces the join to use its own partitioning.

    AQE also measures partitions in compressed bytes, so it misses skew caused by many identical rows. If the input
    may contain duplicates, pass the result of ``find_hot_keys`` as ``hot_keys``. Rows with those keys then skip the
    shuffle and are broadcast joined with the few matching lookup rows. The result is the same either way.

    Null keys never match, so they can go to any partition. ``spread_nulls_by`` names a column to salt them with.
    """
    skewed_types = dict(skewed_df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched_keys := [
        key for key in join_keys if skewed_types[key] != lookup_types[key]
    ]:
        raise ValueError(
            f"key columns {mismatched_keys} differ in type, so equal values would not hash alike"
        )
    key_hash = F.xxhash64(*join_keys)
    join_cols = [*join_keys, "_key_hash"]
    lookup_df = lookup_df.select("*", key_hash.alias("_key_hash"))
    if spread_nulls_by is not None:
        key_hash = F.when(
            any_of(F.isnull(key) for key in join_keys), F.xxhash64(spread_nulls_by)
        ).otherwise(key_hash)
    skewed_df = skewed_df.select("*", key_hash.alias("_key_hash"))
    if not hot_keys:
        return skewed_df.join(lookup_df, join_cols, how).drop("_key_hash")
    is_hot = F.col("_key_hash").isin(list(hot_keys))
    hot_joined_df = skewed_df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), join_cols, how
    )
    return (
        skewed_df.where(~is_hot)
        .join(lookup_df.where(~is_hot), join_cols, how)
        .union(hot_joined_df)
        .drop("_key_hash")
    )


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times, dropping rows whose count is below 1.

    Copies are exploded in bounded blocks to avoid building one large array per row.
    """
    blocks = F.sequence(
        repeat_count.cast("bigint"), F.lit(1), F.lit(-_COPIES_PER_BLOCK)
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_BLOCK)))
    blocks_df = df.where(repeat_count > 0).withColumn("_left", F.explode(blocks))
    return blocks_df.withColumn("_left", F.explode(copy_indices)).drop("_left")


def with_range_bucket(
    df: DataFrame, order_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Range-partition ``df`` by ``order_cols`` into roughly equal buckets and add the partition ID as ``bucket_col``.

    Adding the bucket to a window's partition key keeps its partitions small, even if the leading columns are skewed.
    Range boundaries are sampled and vary between evaluations, so use the result only once or materialize it first.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        bucket_col, F.spark_partition_id()
    )


def _get_int_setting(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))
