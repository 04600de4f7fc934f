"""Backfill a missed delivery at its original position among already loaded batches.

Each key is merged independently, so only the keys in the missed delivery are reprocessed across all deliveries.
Versions of all other keys are unchanged.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators.batch_log import is_done
from loadledger.operators.merge import merge_batches
from loadledger.operators.versions import has_non_null_key, with_digest
from loadledger.session import Workspace
from loadledger.skew import find_hot_keys, skew_join, repeat_rows
from loadledger.sources.tables import literal_dataframe, empty_dataframe
from loadledger.warehouse.staging import to_open_versions, write_stage
from loadledger.warehouse.store import Transaction
from loadledger.warehouse.table_state import COUNT_COLUMNS, TableState
from loadledger.warehouse.upkeep import replace_versions, write_log


def backfill(
    state: TableState, validated_df: DataFrame, batch_id: int, batches_per_pass: int
) -> DataFrame:
    """See ``HistoryTable.backfill``."""
    entries = {
        entry.batch_id: entry
        for entry in state.entries().where(is_done()).orderBy("batch_id").collect()
    }
    deliveries = {batch: entry.delivery for batch, entry in entries.items()}
    if None in deliveries.values() or len(set(deliveries.values())) < len(deliveries):
        raise ValueError(
            "only a history in which each batch has a numbered delivery of its own can be restated"
        )
    if batch_id not in entries:
        raise ValueError(f"there is no finished batch {batch_id}")
    if entries[batch_id].rows_read:
        return _compute_corrections(
            *[empty_dataframe(state.store.spark, state.version_schema)] * 2
        )
    input_counts = dict(
        to_open_versions(validated_df, deliveries)
        .groupBy("batchid_in")
        .count()
        .collect()
    )
    input_counts[batch_id] = 0
    if mismatched := [
        batch
        for batch, entry in entries.items()
        if input_counts.get(batch, 0) != entry.rows_read
    ]:
        raise ValueError(
            f"the rows of batches {mismatched} are not as many as were loaded"
        )

    with state.store.transaction(state.commit) as txn, Workspace(
        state.store.spark
    ) as workspace:
        stage = write_stage(
            state, txn, validated_df, {batch_id: deliveries[batch_id]}, "keep"
        )
        backfill_df = state.store.scan(stage.segment)
        keys = state.definition.keys
        other_df = to_open_versions(validated_df, deliveries).where(
            F.isnull("rejection") & (F.col("batchid_in") != batch_id)
        )
        other_df = with_digest(
            _filter_by_keys(other_df, backfill_df, keys, "left_semi"),
            state.definition.names,
        )
        incoming_df = workspace.keep(
            other_df.select(backfill_df.columns).union(backfill_df), "sent"
        )
        restated_df = empty_dataframe(state.store.spark, state.version_schema)
        for batch_ids in batched(deliveries, batches_per_pass):
            staged_df = incoming_df.where(F.col("batchid_in").isin(*batch_ids))
            merged_df = merge_batches(
                restated_df, staged_df, keys, range(batch_ids[0], batch_ids[-1] + 1)
            )
            restated_df = workspace.keep(merged_df, f"after-{batch_ids[-1]}")

        versions_df = state.versions()
        corrections = txn.write(
            _compute_corrections(
                _filter_by_keys(versions_df, backfill_df, keys, "left_semi"),
                restated_df,
            )
        )
        txn.append("corrections", corrections)
        replace_versions(
            state,
            txn,
            _filter_by_keys(versions_df, backfill_df, keys, "left_anti").union(
                restated_df
            ),
        )
        _update_log_counts(
            state, txn, entries, stage.counts, state.store.scan(corrections)
        )
        txn.discard(stage.segment)
    return state.store.scan(corrections)


def _filter_by_keys(
    df: DataFrame, backfill_df: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    keys_df = backfill_df.where(has_non_null_key(keys)).select(*keys).distinct()
    return skew_join(df, keys_df, keys, how, find_hot_keys(df, keys)).select(df.columns)


def _compute_corrections(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff the old and new versions, preserving duplicates. Each row's ``action`` is ``add`` or ``retract``."""
    columns = old_df.columns[: old_df.columns.index(DIGEST_COLUMN)]
    signed_df = old_df.withColumn("_surplus", F.lit(-1)).union(
        new_df.withColumn("_surplus", F.lit(1))
    )
    diff_df = signed_df.groupBy(columns).agg(F.sum("_surplus").alias("_surplus"))
    net_count = F.col("_surplus")
    action = F.when(net_count > 0, "add").otherwise("retract").alias("action")
    return repeat_rows(diff_df, F.abs(net_count)).select(action, *columns)


def _update_log_counts(
    state: TableState,
    txn: Transaction,
    entries: dict,
    stage_counts: dict,
    corrections_df: DataFrame,
) -> None:
    """Update the batch log counts to match the restated history."""
    net_count = F.sum(F.when(F.col("action") == "add", 1).otherwise(-1))
    opened_deltas = dict(corrections_df.groupBy("batchid_in").agg(net_count).collect())
    closed_deltas = dict(
        corrections_df.groupBy(F.col("batchid_out") + 1).agg(net_count).collect()
    )
    input_metrics = ("rows_read", "rows_rejected")
    deltas = []
    net_opened = 0
    for batch in entries:
        net_opened += opened_deltas.get(batch, 0) - closed_deltas.get(batch, 0)
        input_deltas = (stage_counts.get((batch, name), 0) for name in input_metrics)
        deltas.append(
            {
                "batch_id": batch,
                "shift": [
                    *input_deltas,
                    opened_deltas.get(batch, 0),
                    closed_deltas.get(batch, 0),
                    net_opened,
                ],
            }
        )
    log_df = state.entries()
    joined_df = log_df.join(
        literal_dataframe(
            state.store.spark, deltas, "batch_id BIGINT, shift ARRAY<BIGINT>"
        ),
        "batch_id",
    )
    counts = {
        name: F.col(name) + F.col("shift")[index]
        for index, name in enumerate(COUNT_COLUMNS)
    }
    write_log(state, txn, joined_df.withColumns(counts).select(log_df.columns))
    txn.commit.notes["open_versions"] = state.notes.open_versions + net_opened
