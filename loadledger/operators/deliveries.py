"""Pre-merge data quality checks on delivered rows. Rows have a ``delivery`` number; null keys are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import first_matching_label
from loadledger.functions.digest import DIGEST_COLUMN, DIGEST_LENGTH
from loadledger.operators.versions import has_non_null_key, with_digest


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys duplicated within a delivery, with their total and distinct row counts and a conflict flag."""
    return (
        df.where(has_non_null_key(keys))
        .groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy("delivery", *keys)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variants"))
        .where(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def compare_deliveries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify each key in each delivery as ``new``, ``unchanged``, ``reverted`` or ``changed``.

    Deliveries are compared on the set of distinct rows for the key. That set is unbounded, so it is aggregated into
    a 128-bit fingerprint, and the window functions process one small row per key and delivery.
    """
    value_columns = [name for name in df.columns if name not in (*keys, "delivery")]
    half_length = DIGEST_LENGTH // 2
    fingerprint = F.array(
        [
            F.bit_xor(F.xxhash64(F.substring(DIGEST_COLUMN, start, half_length)))
            for start in (1, 1 + half_length)
        ]
    )
    lag_columns = {
        "previous_delivery": F.lag("delivery").over(
            Window.partitionBy(*keys).orderBy("delivery")
        ),
        "_last_alike": F.lag("delivery").over(
            Window.partitionBy(*keys, "_fingerprint").orderBy("delivery")
        ),
    }
    status_conditions = {
        "new": F.isnull("previous_delivery"),
        "unchanged": F.col("_last_alike") == F.col("previous_delivery"),
        "reverted": F.isnotnull("_last_alike"),
    }
    return (
        with_digest(df.where(has_non_null_key(keys)), value_columns or keys)
        .select("delivery", *keys, DIGEST_COLUMN)
        .distinct()
        .groupBy("delivery", *keys)
        .agg(fingerprint.alias("_fingerprint"))
        .withColumns(lag_columns)
        .select(
            "delivery",
            *keys,
            "previous_delivery",
            first_matching_label(status_conditions, "changed").alias("status")
        )
    )
