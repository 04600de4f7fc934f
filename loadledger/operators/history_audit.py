"""Control totals and integrity checks for a history table of row versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import any_of, named
from loadledger.operators.history import merge_batch_ranges
from loadledger.operators.versions import has_valid_range, has_non_null_key, is_open


def compute_batch_totals(
    history_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Count the versions each batch opened and closed, and total the versions, keys and ``amount_col`` valid after it.

    Versions are not exploded into one row per batch. Instead, each range adds a delta at its first batch and reverses
    it after its last, so the totals are running sums over a window with only one row per batch.
    """
    ranges_df = history_df.groupBy("batchid_in", "batchid_out").agg(
        F.count("*").alias("versions"), F.sum(amount_col).alias("amount")
    )
    is_start = F.col("sign") > 0
    version_count = F.col("versions")
    total_amount = F.col("amount")
    version_deltas_df = _explode_range_boundaries(ranges_df).select(
        "batch_id",
        F.when(is_start, version_count).alias("opened"),
        F.when(~is_start & ~is_open(), version_count).alias("closed"),
        F.when(has_valid_range(), F.col("sign") * version_count).alias("versions"),
        F.when(
            has_valid_range(),
            F.when(is_start, total_amount).otherwise(0 - total_amount),
        ).alias("amount"),
    )
    key_ranges_df = merge_batch_ranges(history_df.where(has_non_null_key(keys)), keys)
    key_deltas_df = _explode_range_boundaries(key_ranges_df).select(
        "batch_id", F.col("sign").alias("keys")
    )

    delta_cols = ("versions", "keys", "amount")
    window = Window.orderBy("batch_id")
    return (
        version_deltas_df.unionByName(key_deltas_df, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("opened", "closed", *delta_cols)
            )
        )
        .select(
            "batch_id",
            "opened",
            "closed",
            *(F.sum(name).over(window).alias(f"valid_{name}") for name in delta_cols),
        )
        .where(F.col("opened") + F.col("closed") > 0)
    )


def find_integrity_violations(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that have overlapping versions, gaps or inverted ranges, or do not have exactly one open version.

    Versions that start in the same batch overlap by definition, so one row per key and opening batch is enough.
    """
    starts_df = (
        history_df.where(has_non_null_key(keys))
        .groupBy(*keys, "batchid_in")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(is_open()).alias("open_versions"),
            F.count_if(has_valid_range()).alias("_covering"),
            F.max(F.when(has_valid_range(), F.col("batchid_out"))).alias("_last"),
        )
    )
    start_batch = F.col("batchid_in")
    valid_count = F.col("_covering")
    prev_max_end = F.col("_reach")
    window = Window.partitionBy(*keys).orderBy("batchid_in")
    window_exprs = {
        "_reach": F.max("_last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "_next_start": F.expr(
            "lead(if(_covering > 0, batchid_in, NULL)) IGNORE NULLS"
        ).over(window),
    }
    has_overlap = (
        (valid_count > 1)
        | (prev_max_end >= start_batch)
        | (F.col("_next_start") <= F.col("_last"))
    )
    violations = {
        "inverted_versions": F.sum(F.col("versions") - valid_count),
        "overlapping_versions": F.sum(F.when(has_overlap, valid_count).otherwise(0)),
        "uncovered_batches": F.sum(
            F.when(
                (valid_count > 0) & (prev_max_end < start_batch),
                start_batch - prev_max_end - 1,
            ).otherwise(0)
        ),
    }
    return (
        starts_df.withColumns(window_exprs)
        .groupBy(*keys)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("open_versions").alias("open_versions"),
            *named(violations),
        )
        .where(
            (F.col("open_versions") != 1)
            | any_of(F.col(name) > 0 for name in violations)
        )
    )


def _explode_range_boundaries(ranges_df: DataFrame) -> DataFrame:
    """Emit two rows per range: ``sign`` 1 at its first batch and ``sign`` -1 at the batch after its last."""
    batch_id = F.when(F.col("sign") > 0, F.col("batchid_in")).otherwise(
        F.col("batchid_out") + 1
    )
    return ranges_df.withColumn("sign", F.explode(F.lit([1, -1]))).withColumn(
        "batch_id", batch_id
    )
