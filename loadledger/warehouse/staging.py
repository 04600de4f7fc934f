"""Write steps of a load: stage or quarantine input rows, merge staged rows into versions, and record source files."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions.columns import first_matching_label
from loadledger.operators.merge import merge_batches, estimate_summary_bytes
from loadledger.operators.validation import DUPLICATE_KEY, reject_null_or_duplicate_keys
from loadledger.operators.versions import (
    OPEN_BATCH_ID,
    SOURCE_FILE,
    is_open,
    is_valid_as_of,
    with_digest,
)
from loadledger.tally import RowMetrics
from loadledger.warehouse.store import Segment, Transaction
from loadledger.warehouse.table_state import TableState

DUPLICATE_MODES = ("keep", "quarantine", "fail")

# Row counts keyed by (batch id, metric name).
Counts = dict[tuple[int, str], int]


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys and ``on_duplicate_keys`` is ``"fail"``."""


@dataclass(frozen=True)
class Stage:
    """Accepted rows from one or more batches, staged as candidate open versions."""

    segment: Segment
    batch_ids: range
    counts: Counts
    summary_bytes: int


def in_deliveries(deliveries: Collection[int | None]) -> Column:
    """Return a predicate matching rows in the given deliveries. None matches the unnumbered delivery."""
    in_numbered = F.col("delivery").isin(
        [delivery for delivery in deliveries if delivery is not None]
    )
    return in_numbered | F.isnull("delivery") if None in deliveries else in_numbered


def to_open_versions(df: DataFrame, batches: Mapping[int, int | None]) -> DataFrame:
    """Filter to the deliveries in ``batches`` and add the batch id columns that mark each row as an open version."""
    batch_id = first_matching_label(
        {batch: in_deliveries([delivery]) for batch, delivery in batches.items()}
    )
    batch_columns = {
        "batchid_in": batch_id.cast("bigint"),
        "batchid_out": F.lit(OPEN_BATCH_ID).cast("bigint"),
    }
    return df.where(in_deliveries(batches.values())).withColumns(batch_columns)


def write_stage(
    table: TableState,
    txn: Transaction,
    validated_df: DataFrame,
    batches: Mapping[int, int | None],
    on_duplicate_keys: str,
) -> Stage:
    """Parse and hash the input in a single pass, writing each row to either staging or quarantine.

    ``batches`` maps consecutive batch ids to their deliveries.
    """
    definition = table.definition
    df = to_open_versions(validated_df, batches)
    if on_duplicate_keys != "keep":
        df = reject_null_or_duplicate_keys(df, definition, "batchid_in")

    is_rejected = F.isnotnull("rejection")
    aggregates = {
        "summary_bytes": estimate_summary_bytes(definition.keys, len(batches))
    }
    for batch in batches:
        in_batch = F.col("batchid_in") == batch
        aggregates[batch, "rows_read"] = F.count_if(in_batch)
        aggregates[batch, "rows_rejected"] = F.count_if(in_batch & is_rejected)
    metrics = RowMetrics(aggregates)
    df = with_digest(df, definition.names).select(
        *table.version_schema.names, "rejection"
    )
    quarantine, accepted = txn.write_split(metrics.watch(df), is_rejected)

    if on_duplicate_keys == "fail":
        duplicates_df = table.store.scan(quarantine).where(
            F.col("rejection.reason") == DUPLICATE_KEY
        )
        if example := duplicates_df.select(*definition.keys).first():
            raise DuplicateKeyError(f"a batch repeats keys, such as {example.asDict()}")
    txn.append("quarantine", quarantine.select("batchid_in", "rejection"))
    counts = metrics.results()
    summary_bytes = counts.pop("summary_bytes")
    batch_ids = range(min(batches), max(batches) + 1)
    return Stage(
        accepted.select(*table.version_schema.names), batch_ids, counts, summary_bytes
    )


def record_files(
    table: TableState, txn: Transaction, files_df: DataFrame, stage: Stage
) -> None:
    """Record which batch ingested each file, including its accepted row count if the table tracks files."""
    if table.tracks_files:
        accepted_counts_df = (
            table.store.scan(stage.segment)
            .groupBy(F.col(SOURCE_FILE).alias("file_path"))
            .count()
        )
        files_df = files_df.join(accepted_counts_df, "file_path", "left").withColumn(
            "rows_accepted", F.zeroifnull("count")
        )
    txn.append("files", txn.write(files_df.to(txn.commit.tables["files"].schema)))


def apply_stage(
    table: TableState, txn: Transaction, stage: Stage, close_missing: bool = False
) -> Counts:
    """Merge the staged rows into the table's versions, leaving no staging data behind.

    Only versions that the batches open or close are written. A single-batch initial load reuses the staged files as is.
    """
    if not table.has_versions and len(stage.batch_ids) == 1:
        txn.replace("open", stage.segment)
        batch = stage.batch_ids[0]
        row_count = (
            stage.counts[batch, "rows_read"] - stage.counts[batch, "rows_rejected"]
        )
        return {
            (batch, "rows_inserted"): row_count,
            (batch, "versions_closed"): 0,
            (batch, "open_after"): row_count,
        }

    current_df = table.open_versions().withColumn("_staged", F.lit(False))
    staged_df = table.store.scan(stage.segment).withColumn("_staged", F.lit(True))
    merged_df = merge_batches(
        current_df,
        staged_df,
        table.definition.keys,
        stage.batch_ids,
        stage.summary_bytes,
        close_missing,
    )

    aggregates = {}
    for batch in stage.batch_ids:
        aggregates[batch, "rows_inserted"] = F.count_if(F.col("batchid_in") == batch)
        aggregates[batch, "versions_closed"] = F.count_if(
            F.col("batchid_out") == batch - 1
        )
        aggregates[batch, "open_after"] = F.count_if(is_valid_as_of(batch))
    metrics = RowMetrics(aggregates)
    changed_df = (
        metrics.watch(merged_df).where(F.col("_staged") | ~is_open()).drop("_staged")
    )
    opened, closed = txn.write_split(changed_df, is_open())
    counts = metrics.results()

    add_versions(
        table,
        txn,
        opened,
        closed,
        sum(counts[batch, "versions_closed"] for batch in stage.batch_ids),
    )
    txn.discard(stage.segment)
    return counts


def add_versions(
    table: TableState,
    txn: Transaction,
    opened: Segment,
    closed: Segment,
    closed_count: int,
) -> None:
    """Append newly opened and closed versions. ``closed_count`` is the number of rows in ``closed``."""
    txn.append("open", opened)
    txn.append("closed", closed)
    if table.has_versions:
        txn.append("closings", closed)
        txn.commit.notes["closings"] = table.notes.closings + closed_count
