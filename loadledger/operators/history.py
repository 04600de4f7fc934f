"""Query and repair a history table of row versions (SCD Type 2).

Versions are aggregated to one row per key and opening batch before window functions are applied, so a window
partition never has more rows than there are batches, regardless of how many versions a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import first_matching_label
from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators.versions import (
    OPEN_BATCH_ID,
    SOURCE_FILE,
    get_content_columns,
    has_valid_range,
    has_non_null_key,
    is_open,
    is_valid_as_of,
    with_digest,
)
from loadledger.skew import find_hot_keys, skew_join


def get_current_versions(history_df: DataFrame) -> DataFrame:
    """Return the versions that are still open."""
    return history_df.where(is_open())


def as_of_batch(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the versions that were valid when the given batch completed."""
    return history_df.where(is_valid_as_of(batch_id))


def get_latest_batch_id(history_df: DataFrame) -> int:
    """Return the highest batch ID that opened or closed a version, or 0 if the history is empty."""
    closing_batch_id = F.when(~is_open(), F.col("batchid_out") + 1)
    return (
        history_df.agg(F.max(F.greatest("batchid_in", closing_batch_id))).first()[0]
        or 0
    )


def roll_back(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Undo all batches after ``batch_id``: drop the versions they opened and reopen those they closed."""
    end_batch = F.col("batchid_out")
    restored_end_batch = F.when(end_batch >= batch_id, OPEN_BATCH_ID).otherwise(
        end_batch
    )
    return history_df.where(F.col("batchid_in") <= batch_id).withColumn(
        "batchid_out", restored_end_batch
    )


def build_change_feed(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per version open or close event, with its ``batch_id`` and ``change_type``.

    Events are updates if the same batch both closes and opens versions of a key, and inserts or deletes otherwise.
    """
    events_df = _explode_version_events(history_df)
    join_keys = [*keys, "batch_id"]
    updates_df = (
        events_df.where(has_non_null_key(keys))
        .groupBy(join_keys)
        .agg((F.min("_opens") != F.max("_opens")).alias("_updated"))
        .where("_updated")
    )
    is_open_event = F.col("_opens")
    is_update = F.col("_updated")
    change_type = first_matching_label(
        {
            "update_new": is_update & is_open_event,
            "update_old": is_update,
            "insert": is_open_event,
        },
        "delete",
    )
    flagged_df = skew_join(
        events_df, updates_df, join_keys, hot_keys=find_hot_keys(events_df, join_keys)
    )
    return flagged_df.select(
        "batch_id", change_type.alias("change_type"), *get_content_columns(history_df)
    )


def get_field_changes(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, batch and changed field, with the old and new values as strings.

    Only unambiguous updates are included, where a batch replaces exactly one distinct version of a key with one other.
    This is checked by comparing the min and max version on each side, which avoids collecting versions into a list.
    """
    non_key_cols = [
        name for name in get_content_columns(history_df) if name not in keys
    ]
    version = F.struct("batchid_in", "batchid_out", *non_key_cols)
    old = F.when(~F.col("_opens"), F.col("_version"))
    new = F.when(F.col("_opens"), F.col("_version"))
    is_unambiguous = (F.min(old) == F.max(old)) & (F.min(new) == F.max(new))
    return (
        _explode_version_events(
            history_df.where(has_non_null_key(keys)).withColumn("_version", version)
        )
        .groupBy(*keys, "batch_id")
        .agg(
            F.min(old).alias("_old"),
            F.min(new).alias("_new"),
            is_unambiguous.alias("_unambiguous"),
        )
        .where("_unambiguous")
        .select(
            *keys,
            "batch_id",
            F.inline(
                F.array_compact(F.array([_diff_field(name) for name in non_key_cols]))
            ),
        )
    )


def compact(history_df: DataFrame) -> DataFrame:
    """Merge versions with equal content and overlapping or adjacent batch ranges, counted in ``versions_joined``.

    Digests are recomputed. If the history tracks source files, each version keeps the one from its first batch.
    """
    columns = get_content_columns(history_df)
    hashed_df = with_digest(history_df)
    merged_df = merge_batch_ranges(hashed_df, [DIGEST_COLUMN], columns)
    merged_df = merged_df.select(
        "batchid_in", "batchid_out", *columns, DIGEST_COLUMN, "versions_joined"
    )
    if SOURCE_FILE not in history_df.columns:
        return merged_df
    source_files_df = hashed_df.groupBy(DIGEST_COLUMN, "batchid_in").agg(
        F.min(SOURCE_FILE).alias(SOURCE_FILE)
    )
    return merged_df.join(source_files_df, [DIGEST_COLUMN, "batchid_in"]).select(
        *merged_df.columns, SOURCE_FILE
    )


def merge_batch_ranges(
    history_df: DataFrame, group_cols: Sequence[str], shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent batch ranges within each group, retaining the group's ``shared_cols``."""
    start_batch = F.col("batchid_in")
    window = Window.partitionBy(*group_cols).orderBy("batchid_in")
    prev_max_end = F.max("batchid_out").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history_df.where(has_valid_range())
        .groupBy(*group_cols, *shared_cols, "batchid_in")
        .agg(F.max("batchid_out").alias("batchid_out"), F.count("*").alias("_versions"))
        .withColumn(
            "_range_start",
            F.when(start_batch - 1 <= prev_max_end, None).otherwise(start_batch),
        )
        .withColumn("batchid_in", F.max("_range_start").over(window))
        .groupBy(*group_cols, *shared_cols, "batchid_in")
        .agg(
            F.max("batchid_out").alias("batchid_out"),
            F.sum("_versions").alias("versions_joined"),
        )
    )


def _explode_version_events(history_df: DataFrame) -> DataFrame:
    """Emit an open event for every version and a close event for every closed one, distinguished by ``_opens``."""
    is_open_event = F.explode(
        F.when(is_open(), F.lit([True])).otherwise(F.lit([True, False]))
    )
    batch_id = F.when(F.col("_opens"), F.col("batchid_in")).otherwise(
        F.col("batchid_out") + 1
    )
    return history_df.withColumn("_opens", is_open_event).withColumn(
        "batch_id", batch_id
    )


def _diff_field(name: str) -> Column:
    old = F.col(f"_old.{name}")
    new = F.col(f"_new.{name}")
    values = old.cast("string").alias("old_value"), new.cast("string").alias(
        "new_value"
    )
    return F.when(
        ~old.eqNullSafe(new), F.struct(F.lit(name).alias("field_name"), *values)
    )
