"""Columns, predicates and digest helpers for row versioning (SCD Type 2).

A version is valid from batch ``batchid_in`` through ``batchid_out``, which is ``OPEN_BATCH_ID`` while it is current.
``message_digest`` is the digest of its content columns, meaning all columns other than the versioning metadata.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import all_of
from loadledger.functions.digest import DIGEST_COLUMN, row_digest

# Sentinel batchid_out for versions that have not been closed yet.
OPEN_BATCH_ID = 999999999
# Lineage column holding a version's source file, in tables that track it.
SOURCE_FILE = "source_file"
VERSION_COLUMNS = ("batchid_in", "batchid_out", DIGEST_COLUMN, SOURCE_FILE)


def is_open() -> Column:
    """Return a predicate for versions that have not been closed."""
    return F.col("batchid_out") == OPEN_BATCH_ID


def is_live() -> Column:
    """Return a predicate for versions a merge can match or close: open, with a non-null digest."""
    return is_open() & F.isnotnull(DIGEST_COLUMN)


def is_valid_as_of(batch_id: int) -> Column:
    """Return a predicate for versions that were valid when the given batch completed."""
    return (F.col("batchid_in") <= batch_id) & (F.col("batchid_out") >= batch_id)


def has_valid_range() -> Column:
    """Return a predicate that is false for inverted batch ranges, which can result from running a batch twice."""
    return F.col("batchid_in") <= F.col("batchid_out")


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate for rows with no null key columns. Raise ``ValueError`` if ``keys`` is empty."""
    if not keys:
        raise ValueError("at least one key column is needed")
    return all_of(F.isnotnull(key) for key in keys)


def get_content_columns(df: DataFrame) -> list[str]:
    """Return the column names of a staging or history table, excluding versioning metadata."""
    return [name for name in df.columns if name not in VERSION_COLUMNS]


def with_digest(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add a digest of ``columns``, which defaults to all content columns."""
    return df.withColumn(
        DIGEST_COLUMN,
        row_digest(df.schema[name] for name in columns or get_content_columns(df)),
    )


def refresh_digests(
    history: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Recompute the digests of open versions, replacing those written by another system. Null digests stay null."""
    digest = row_digest(
        history.schema[name] for name in columns or get_content_columns(history)
    )
    return history.withColumn(
        DIGEST_COLUMN, F.when(is_live(), digest).otherwise(F.col(DIGEST_COLUMN))
    )
