"""Change-detecting merge of staged batches into a versioned (SCD Type 2) history table.

Merging batch b:

1. Closes every open version that differs from any batch row with the same key, setting ``batchid_out = b - 1``.
2. Inserts every batch row, including duplicates, that does not match a version that is still open.

Keys missing from the batch stay open. Null keys never match, and a version with a null digest is neither closed nor
matched. Rows are compared by digest against a one-row summary of their key rather than pairwise, so the cost stays
linear regardless of the number of duplicates per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.columns import any_of, first_matching_label, holds
from loadledger.functions.digest import DIGEST_COLUMN, DIGEST_LENGTH
from loadledger.operators.versions import (
    get_content_columns,
    has_non_null_key,
    is_live,
    is_open,
    with_digest,
)
from loadledger.session import materialize
from loadledger.skew import find_hot_keys, fits_broadcast, skew_join

# Sentinel for a key with multiple distinct digests in one batch. It never equals a real digest.
_CONFLICT = "conflict"

# Memory overhead of a key summary, excluding the key values: per row, and per key column or batch column.
_SUMMARY_ROW_BYTES = 32
_SUMMARY_COLUMN_BYTES = 16

# Up to this many batches, key summaries are pivoted to one column per batch. Above it, they use a row per key and batch.
_MAX_PIVOT_BATCHES = 8


def merge_batches(
    history: DataFrame,
    stage: DataFrame,
    keys: Sequence[str],
    batch_ids: range,
    summary_bytes: int | None = None,
    close_unsent: bool = False,
) -> DataFrame:
    """Return the history that results from merging ``batch_ids`` in order, computed in a single pass.

    ``stage`` contains the batch rows formatted as open versions. After each batch, the open digests of a key in that
    batch are exactly the digests the batch had for it. A row is therefore closed by the first later batch that has its
    key with a different digest. A batch's rows for a key are skipped if and only if they all share one digest that was
    also in the key's previous batch. Live versions are treated as a batch immediately before the first one.

    Full rows are shuffled once, except for hot keys. If ``summary_bytes`` (``estimate_summary_bytes`` of the stage) is
    given and small enough to broadcast, merging up to eight batches shuffles no full rows and no data for unstaged keys.

    With ``close_unsent``, the stage is a single full snapshot, and live versions of keys missing from it are closed.
    """
    if close_unsent and len(batch_ids) > 1:
        raise ValueError("full snapshots can only be merged one at a time")
    has_key = has_non_null_key(keys)
    base_batch_id = batch_ids[0] - 1
    existing = history.withColumn("_sent_in", F.when(is_live(), base_batch_id))
    incoming = stage.select(*history.columns, F.col("batchid_in").alias("_sent_in"))
    all_rows = existing.union(incoming)
    summary_columns = [*keys, DIGEST_COLUMN, "_sent_in"]
    hot_keys = []
    if len(batch_ids) > _MAX_PIVOT_BATCHES:
        return _merge_by_key_batch(all_rows, keys).select(history.columns)
    if fits_broadcast(stage.sparkSession, summary_bytes):
        matched = existing.select(summary_columns).join(
            F.broadcast(stage.select(*keys)), list(keys), "left_semi"
        )
        key_summary = F.broadcast(
            _summarise_resent_keys(
                matched.union(incoming.select(summary_columns)), keys, batch_ids
            )
        )
    else:
        hot_keys = find_hot_keys(all_rows, keys)
        matched = skew_join(
            existing.select(summary_columns),
            stage.select(*keys).distinct(),
            keys,
            "inner",
            hot_keys,
        )
        key_summary = _summarise_resent_keys(
            matched.union(incoming.select(summary_columns)), keys, batch_ids
        )

    row_batch = F.col("_sent_in")
    digest = F.col(DIGEST_COLUMN)
    close_conditions = {
        batch - 1: (row_batch < batch) & (F.col(f"_content_in_{batch}") != digest)
        for batch in batch_ids
    }
    if close_unsent:
        close_conditions[base_batch_id] |= (
            (row_batch == base_batch_id)
            & has_key
            & F.isnull(f"_content_in_{batch_ids[0]}")
        )
    return (
        skew_join(all_rows, key_summary, keys, hot_keys=hot_keys)
        .where(~holds(F.array_contains("_repeated_in", row_batch)))
        .withColumn(
            "batchid_out",
            first_matching_label(close_conditions, otherwise=F.col("batchid_out")),
        )
        .select(history.columns)
    )


def estimate_summary_bytes(keys: Sequence[str], batches: int) -> Column:
    """Return an aggregate over staged rows giving an upper bound on key summary bytes, assuming all keys are unique."""
    fixed_bytes = (
        _SUMMARY_ROW_BYTES
        + (len(keys) + batches) * _SUMMARY_COLUMN_BYTES
        + batches * DIGEST_LENGTH
    )
    return F.sum(F.octet_length(F.concat_ws("", *keys)) + fixed_bytes)


def find_expiring_versions(
    history: DataFrame, stage: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the open versions that merging ``stage`` as ``batch_id`` would close, with their new ``batchid_out``."""
    columns = get_content_columns(history)
    live = with_digest(history.where(is_live() & has_non_null_key(keys)))
    return (
        skew_join(
            live,
            _summarise_staged_keys(with_digest(stage, columns), keys),
            keys,
            "inner",
            find_hot_keys(live, keys),
        )
        .where(F.col("_content") != F.col(DIGEST_COLUMN))
        .select(
            "batchid_in",
            F.lit(batch_id - 1).cast("bigint").alias("batchid_out"),
            *columns,
        )
    )


def preview_merge(
    history: DataFrame, stage: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each staged row with the ``action`` a merge would take. Every action except ``skip`` inserts the row.

    The action is ``insert_null_key`` if the key is null, ``insert_new`` if the key has no live version,
    ``insert_changed`` if no live version matches the row, ``reinsert`` if one matches but is closed by another staged
    row, and ``skip`` otherwise. Each input is read and hashed once, then materialized to scratch space.
    """
    columns = get_content_columns(history)
    staged = materialize(with_digest(stage.select(columns)), "preview-stage")
    live = with_digest(history.where(is_live())).select(
        *keys, DIGEST_COLUMN, F.lit(False).alias("_staged")
    )
    source_flags = F.max("_staged").alias("_staged"), F.max(~F.col("_staged")).alias(
        "_live"
    )
    combined = live.union(staged.select(*keys, DIGEST_COLUMN, F.lit(True))).where(
        has_non_null_key(keys)
    )
    key_digests = materialize(
        combined.groupBy(*keys, DIGEST_COLUMN).agg(*source_flags), "preview-contents"
    )
    matched_keys = (
        key_digests.groupBy(*keys)
        .agg(
            F.count_if("_staged").alias("_variants"), F.max("_live").alias("_key_known")
        )
        .where((F.col("_variants") > 0) & F.col("_key_known"))
    )
    digest_lookup = skew_join(key_digests.where("_staged"), matched_keys, keys, "inner")
    actions = {
        "insert_null_key": ~has_non_null_key(keys),
        "insert_new": F.isnull("_key_known"),
        "insert_changed": ~F.col("_live"),
        "reinsert": F.col("_variants") > 1,
    }
    joined = skew_join(
        staged,
        digest_lookup,
        [*keys, DIGEST_COLUMN],
        hot_keys=find_hot_keys(staged, [*keys, DIGEST_COLUMN]),
    )
    return joined.select(
        *columns, first_matching_label(actions, "skip").alias("action")
    )


def compute_rerun_churn(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows that merging ``stage`` a second time would close and insert, for each affected key.

    The result does not depend on the history. The first merge leaves only the staged rows of a conflicting key open,
    and the second closes and reinserts all of them. Rows with a null key are inserted on every merge.
    """
    has_key = has_non_null_key(keys)
    row_count = F.col("_rows")
    return (
        _summarise_staged_keys(with_digest(stage), keys)
        .where((F.col("_content") == _CONFLICT) | ~has_key)
        .select(
            *keys,
            F.when(has_key, row_count).otherwise(0).alias("rows_closed"),
            row_count.alias("rows_inserted"),
        )
    )


def get_rerun_rows(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the staged rows with a conflicting or null key, as counted by ``compute_rerun_churn``.

    Only these rows have an effect if the merge is rerun immediately. ``stage`` must already have the digest column.
    """
    conflicts = _summarise_staged_keys(stage, keys).where(
        F.col("_content") == _CONFLICT
    )
    flagged = skew_join(stage, conflicts, keys, hot_keys=find_hot_keys(stage, keys))
    return flagged.where(F.isnotnull("_content") | ~has_non_null_key(keys)).select(
        stage.columns
    )


def find_keys_missing_from_stage(
    history: DataFrame, stage: DataFrame, keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Return open keys that are missing from ``stage``. These are possible deletions, which a merge leaves open."""
    open_keys = (
        history.where(is_open() & has_non_null_key(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("open_versions"),
            F.max("batchid_in").alias("last_batch"),
            F.sum(amount_column).alias("open_amount"),
        )
    )
    return open_keys.join(stage.select(*keys).distinct(), list(keys), "left_anti")


def _summarise_staged_keys(stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate one batch by key into a row count (``_rows``) and a digest or conflict sentinel (``_content``)."""
    return stage.groupBy(*keys).agg(
        F.count("*").alias("_rows"), _digest_or_conflict().alias("_content")
    )


def _digest_or_conflict() -> Column:
    return F.when(
        F.min(DIGEST_COLUMN) == F.max(DIGEST_COLUMN), F.min(DIGEST_COLUMN)
    ).otherwise(_CONFLICT)


def _merge_by_key_batch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop skipped rows and close superseded versions, using a query plan that is independent of the batch count."""
    join_keys = [*keys, "_sent_in"]
    inserted = _get_inserted_key_batches(df.where(has_non_null_key(join_keys)), keys)
    closing_batch = F.when(
        F.col("_next_content") == F.col(DIGEST_COLUMN), F.col("_next_but_one")
    ).otherwise(F.col("_next"))
    return (
        skew_join(df, inserted, join_keys, hot_keys=find_hot_keys(df, join_keys))
        .where(F.isnotnull("_content") | ~has_non_null_key(join_keys))
        .withColumn("batchid_out", F.coalesce(closing_batch - 1, "batchid_out"))
    )


def _get_inserted_key_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and batch that is not skipped, with the next two batches that change the key.

    A batch changes a key unless its only digest for that key equals the key's only open digest. A row survives the next
    change if it matches that batch's only digest, so it is closed by the change after that. Each window partition has
    at most one row per batch.
    """
    row_batch = F.col("_sent_in")
    batch_digest = F.col("_content")
    key_window, digest_window = (
        Window.partitionBy(*columns).orderBy(row_batch)
        for columns in (keys, [*keys, DIGEST_COLUMN])
    )
    lag_columns = {
        "_skipped": (batch_digest != _CONFLICT)
        & holds(F.col("_sent_before") == F.lag(row_batch).over(key_window)),
        "_unchanged": (batch_digest != _CONFLICT)
        & holds(batch_digest == F.lag(batch_digest).over(key_window)),
    }
    lead_columns = {
        "_next": F.lead(row_batch).over(key_window),
        "_next_content": F.lead(batch_digest).over(key_window),
        "_next_but_one": F.lead(row_batch, 2).over(key_window),
    }
    return (
        df.select(*keys, DIGEST_COLUMN, row_batch)
        .distinct()
        .withColumn("_sent_before", F.lag(row_batch).over(digest_window))
        .groupBy(*keys, row_batch)
        .agg(
            _digest_or_conflict().alias("_content"),
            F.max("_sent_before").alias("_sent_before"),
        )
        .withColumns(lag_columns)
        .where(~F.col("_unchanged"))
        .withColumns(lead_columns)
        .where(~F.col("_skipped"))
        .select(*keys, row_batch, batch_digest, *lead_columns)
    )


def _summarise_resent_keys(
    df: DataFrame, keys: Sequence[str], batch_ids: range
) -> DataFrame:
    """Return one summary row per staged key that already has a live version or appeared in an earlier batch.

    For each batch in which the key reappears, ``_content_in_<batch>`` holds its only digest or the conflict sentinel.
    ``_repeated_in`` lists the batches whose only digest was also in the key's previous batch. This is the case when the
    latest earlier batch with that digest is also the latest earlier batch with the key.
    """
    row_batch = F.col("_sent_in")
    last_batch_aggs = [
        F.max(F.when(row_batch <= batch, row_batch)).alias(f"_last_by_{batch}")
        for batch in (batch_ids[0] - 1, *batch_ids)
    ]
    key_digests = (
        df.where(has_non_null_key(keys))
        .groupBy(*keys, DIGEST_COLUMN)
        .agg(*last_batch_aggs)
    )

    batch_digests, repeated_batches = {}, []
    for batch in batch_ids:
        in_batch = F.col(f"_last_by_{batch}") == batch
        prev_digest_batch = F.col(f"_last_by_{batch - 1}")
        digest_count = F.count_if(in_batch)
        prev_key_batch = F.max(prev_digest_batch)
        digest = F.when(digest_count > 1, _CONFLICT).otherwise(
            F.max(F.when(in_batch, F.col(DIGEST_COLUMN)))
        )
        batch_digests[f"_content_in_{batch}"] = F.when(
            F.isnotnull(prev_key_batch), digest
        )
        repeated_batches.append(
            F.when(
                (digest_count == 1)
                & (F.max(F.when(in_batch, prev_digest_batch)) == prev_key_batch),
                batch,
            )
        )
    return (
        key_digests.groupBy(*keys)
        .agg(
            F.array(repeated_batches).alias("_repeated_in"),
            *(digest.alias(name) for name, digest in batch_digests.items()),
        )
        .where(any_of(F.isnotnull(name) for name in batch_digests))
    )
