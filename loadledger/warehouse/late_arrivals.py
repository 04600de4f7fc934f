"""Handle late-arriving data for deliveries that are already DONE: ignore replays and quarantine new rows.

Merging late rows on arrival would apply them after the deliveries that should supersede them. They are quarantined
under their delivery's batch with the reason ``late_for_delivery``, unless they already have a rejection reason.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators.validation import LATE, reject
from loadledger.operators.versions import with_digest
from loadledger.session import Workspace
from loadledger.skew import broadcast_if_small, skew_join, repeat_rows
from loadledger.warehouse.store import Transaction
from loadledger.warehouse.table_state import TableState

logger = logging.getLogger(__name__)


def quarantine_late_files(
    state: TableState, files_df: DataFrame, read_rows: Callable[[DataFrame], DataFrame]
) -> None:
    """Quarantine the rows of new files that belong to completed deliveries. No other files are read."""
    if not state.notes.loaded:
        return
    new_files_df = files_df.join(state.files(), "file_path", "left_anti")
    with Workspace(state.store.spark) as workspace:
        late_files_df = workspace.keep(
            skew_join(new_files_df, state.finished(), ["delivery"], "inner"),
            "late-files",
        )
        if not late_files_df.isEmpty():
            late_rows_df = read_rows(late_files_df.select(files_df.columns)).join(
                broadcast_if_small(state.finished()), "delivery"
            )
            with state.store.transaction(state.commit) as txn:
                _quarantine(
                    state, txn, reject(late_rows_df, state.definition, F.lit(LATE))
                )
                processed_files_df = late_files_df.withColumn(
                    "rows_accepted", F.lit(0)
                ).to(state.files().schema)
                txn.append("files", txn.write(processed_files_df))


def quarantine_late_rows(state: TableState, validated_df: DataFrame) -> None:
    """Quarantine rows of completed deliveries that the original batch neither left open nor rejected.

    Every valid row in a batch matches a version that is open after that batch, so the history identifies the rows
    already merged. Duplicate rows are grouped and counted first, so each is compared only once.
    """
    if not state.notes.loaded:
        return
    redelivered_df = validated_df.join(broadcast_if_small(state.finished()), "delivery")
    if redelivered_df.isEmpty():
        return
    row_digest = F.when(F.isnull("rejection"), F.col(DIGEST_COLUMN)).otherwise(
        F.md5("rejection.raw")
    )
    hashed_df = with_digest(redelivered_df, state.definition.names).withColumn(
        DIGEST_COLUMN, row_digest
    )
    counts_df = (
        reject(hashed_df, state.definition, F.lit(LATE))
        .groupBy("batchid_in", DIGEST_COLUMN, "rejection")
        .count()
    )

    versions_df = state.versions().select(
        F.col(DIGEST_COLUMN).alias("held"),
        F.col("batchid_in").alias("since"),
        "batchid_out",
    )
    was_merged = (F.col(DIGEST_COLUMN) == F.col("held")) & F.col("batchid_in").between(
        F.col("since"), F.col("batchid_out")
    )
    unmerged_df = counts_df.join(
        versions_df.distinct(), was_merged, "left_anti"
    ).withColumn("raw", F.col("rejection.raw"))
    rejected_df = state.rejected().select("batchid_in", "rejection.raw").distinct()
    with Workspace(state.store.spark) as workspace:
        late_rows_df = workspace.keep(
            unmerged_df.join(rejected_df, ["batchid_in", "raw"], "left_anti"),
            "late-rows",
        )
        if not late_rows_df.isEmpty():
            with state.store.transaction(state.commit) as txn:
                _quarantine(state, txn, repeat_rows(late_rows_df, F.col("count")))


def _quarantine(state: TableState, txn: Transaction, rejected_df: DataFrame) -> None:
    txn.append("quarantine", txn.write(rejected_df.select("batchid_in", "rejection")))
    logger.warning(
        "rows came for finished deliveries of %s; see its quarantine",
        state.store.folder.root,
    )
