"""Approximate statistics from mergeable HyperLogLog (HLL) sketches, using one scan and shuffling only sketches.

Each scan task produces one set of sketches. These are merged in two stages, first within each of several hundred
salt buckets, so that no single task has to merge the sketches from every scan task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import column
from loadledger.operators.versions import get_content_columns, has_non_null_key, is_open

# Sketches of 2**14 and 2**18 buckets have standard errors of 0.8% and 0.2%.
_PROFILE_HLL_PRECISION = 14
_MERGE_HLL_PRECISION = 18
_SALT_BUCKETS = 512


def profile_text_columns(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute exact row, null and empty counts, max length and approximate distinct count per group and column."""
    empty_count = F.sum("empty_count")
    return (
        _with_salt(df)
        .groupBy(group_col, "_lane")
        .agg(F.array([_profile_column(name) for name in columns]).alias("_profiles"))
        .select(group_col, F.inline("_profiles"))
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("null_count").alias("null_count"),
            empty_count.alias("empty_count"),
            F.max("max_length").alias("max_length"),
            # HLL sketches ignore empty strings, so count the empty string separately as one distinct value.
            (_estimate_distinct("sketch") + F.least(empty_count, F.lit(1))).alias(
                "approx_distinct"
            ),
        )
    )


def estimate_merge(
    history_df: DataFrame, staging_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of staged row and open version counts, and estimated staged keys, new keys and new contents.

    To avoid a join, new keys and contents are estimated as the increase in distinct count when the staged rows are
    added to the open versions.
    """
    columns = get_content_columns(staging_df)
    # xxhash64 ignores nulls, so hash the null flags too to preserve their positions.
    hashes = F.xxhash64(*keys).alias("key"), F.xxhash64(
        *columns, *map(F.isnull, columns)
    ).alias("content")
    combined_df = (
        staging_df.where(has_non_null_key(keys))
        .select(*hashes, F.lit(True).alias("staged"))
        .union(
            history_df.where(is_open() & has_non_null_key(keys)).select(
                *hashes, F.lit(False)
            )
        )
    )
    is_staged = F.col("staged")
    key_hash = F.col("key")
    content_hash = F.col("content")
    sketch_inputs = {
        "all_keys": key_hash,
        "staged_keys": F.when(is_staged, key_hash),
        "open_keys": F.when(~is_staged, key_hash),
        "all_contents": content_hash,
        "open_contents": F.when(~is_staged, content_hash),
    }
    estimates = {
        "staged_keys": _estimate_distinct("staged_keys"),
        "new_keys": _estimate_distinct("all_keys") - _estimate_distinct("open_keys"),
        "new_contents": _estimate_distinct("all_contents")
        - _estimate_distinct("open_contents"),
    }
    staged_count = F.zeroifnull(F.sum("staged_rows"))
    return (
        _with_salt(combined_df)
        .groupBy("_lane")
        .agg(
            F.count_if(is_staged).alias("staged_rows"),
            F.count_if(~is_staged).alias("open_versions"),
            *(
                F.hll_sketch_agg(value, _MERGE_HLL_PRECISION).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .agg(
            staged_count.alias("staged_rows"),
            F.zeroifnull(F.sum("open_versions")).alias("open_versions"),
            *(
                F.greatest(F.lit(0), F.least(value, staged_count)).alias(name)
                for name, value in estimates.items()
            ),
        )
    )


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS)


def _profile_column(name: str) -> Column:
    value = column(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(value)).alias("null_count"),
        F.count_if(value == "").alias("empty_count"),
        F.max(F.length(value)).alias("max_length"),
        F.hll_sketch_agg(value, _PROFILE_HLL_PRECISION).alias("sketch"),
    )


def _estimate_distinct(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
