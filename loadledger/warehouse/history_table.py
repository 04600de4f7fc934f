"""A batch-versioned history table with a batch log and a quarantine.

A load reads the open versions and writes only those it opens or closes, so its cost does not grow with the table's
history. Versions, rejected rows, the file list and the DONE entry are committed atomically.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.times import utc_now
from loadledger.operators import history
from loadledger.operators.batch_log import (
    DONE,
    INITIALIZED,
    LOG_COLUMNS,
    get_log_position,
)
from loadledger.operators.validation import accept_all
from loadledger.operators.versions import VERSION_COLUMNS
from loadledger.schemas import TableDefinition
from loadledger.session import Workspace
from loadledger.sources.filesystem import Folder
from loadledger.sources.landing import Landing
from loadledger.sources.records import RECORD_COLUMNS
from loadledger.warehouse.backfill import backfill
from loadledger.warehouse.late_arrivals import (
    quarantine_late_files,
    quarantine_late_rows,
)
from loadledger.warehouse.staging import (
    DUPLICATE_MODES,
    Counts,
    apply_stage,
    to_open_versions,
    in_deliveries,
    record_files,
    write_stage,
)
from loadledger.warehouse.store import Segment, Store, Transaction
from loadledger.warehouse.table_state import COUNT_COLUMNS, TableState
from loadledger.warehouse.upkeep import (
    truncate_log,
    compact_if_needed,
    replace_versions,
)

# Log entry for a completed batch: the batch log columns, the delivery number and the row counts.
LogEntry = dict[str, Any]
Deliveries = Sequence[int | None]

_RESERVED_NAMES = {*RECORD_COLUMNS, *VERSION_COLUMNS, "rejection"}


class HistoryTable:
    """The history table ``name`` in the ``warehouse`` folder. The first load creates the table and its log.

    ``on_duplicate_keys`` controls how duplicate keys within a batch are handled: ``keep`` all rows, ``quarantine``
    them along with null keys, or ``fail``. Up to ``batches_per_commit`` pending deliveries are processed in one pass
    and one commit, with the same result as loading them sequentially. A table created with ``track_files`` records
    each version's ``source_file``.

    Every load returns the log entries of the batches it completed, or raises ``ConcurrentWriteError`` if another
    writer modifies the table during the load.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        name: str,
        definition: TableDefinition,
        *,
        on_duplicate_keys: str = "keep",
        batches_per_commit: int = 8,
        track_files: bool = False,
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        if not definition.keys:
            raise ValueError("a history table needs at least one key column")
        if reserved := _RESERVED_NAMES.intersection(
            column.lower() for column in definition.names
        ):
            raise ValueError(f"the column names {sorted(reserved)} are reserved")
        if on_duplicate_keys not in DUPLICATE_MODES:
            raise ValueError(
                f"on_duplicate_keys is {on_duplicate_keys!r}; expected one of {DUPLICATE_MODES}"
            )
        if batches_per_commit < 1:
            raise ValueError("batches_per_commit must be at least 1")
        self.name = name
        self.definition = definition
        self.store = Store(spark, f"{warehouse.rstrip('/')}/{name}")
        self._on_duplicate_keys = on_duplicate_keys
        self._batches_per_commit = batches_per_commit
        self._track_files = track_files
        self._clock = clock

    @classmethod
    def open(cls, spark: SparkSession, warehouse: str, name: str) -> Self:
        """Open an existing table using its stored definition."""
        state = TableState.latest(Store(spark, f"{warehouse.rstrip('/')}/{name}"))
        return cls(spark, warehouse, name, state.definition)

    def exists(self) -> bool:
        """Return whether the table has ever started a load or adopted an external history."""
        return self.store.head().version > 0

    def read(self) -> DataFrame:
        """Return all versions as of the last completed batch."""
        return self._state().visible_versions()

    def current(self) -> DataFrame:
        """Return the open versions. For closed versions, only the digests of the most recent ones are read."""
        return history.get_current_versions(
            self._state().visible_versions(open_only=True)
        )

    def quarantine(self) -> DataFrame:
        """Return every rejected row with its batch ID, rejection reason, source location and raw text."""
        return (
            self._state()
            .rejected()
            .select(F.col("batchid_in").alias("batch_id"), "rejection.*")
        )

    def batch_log(self) -> DataFrame:
        """Return the adopted log entries, if any, plus one entry for each batch loaded since."""
        return self._state().entries().select(*LOG_COLUMNS)

    def batch_report(self) -> DataFrame:
        """Return the row counts for each batch, excluding adopted batches."""
        skipped = (
            F.col("rows_read") - F.col("rows_rejected") - F.col("rows_inserted")
        ).alias("rows_skipped")
        counts = [
            "rows_read",
            "rows_rejected",
            "rows_inserted",
            skipped,
            "versions_closed",
            "open_after",
        ]
        return (
            self._state()
            .entries()
            .where(F.isnotnull("rows_read"))
            .select("batch_id", "delivery", *counts)
        )

    def files(self) -> DataFrame:
        """Return every ingested file with its batch and delivery, plus ``rows_accepted`` if files are tracked."""
        return self._state().files().withColumnRenamed("batchid_in", "batch_id")

    def load(
        self, validated_df: DataFrame, announced: DataFrame | None = None
    ) -> list[LogEntry]:
        """Merge each delivery in ``validated_df`` that is not yet DONE as a new batch, in ascending order.

        Each delivery is merged only once. If it is resent, rows that were not in the original batch are quarantined.
        Rows without a delivery number are always loaded. Each ``delivery`` in ``announced`` gets a batch even if it
        has no rows, as a placeholder for a later ``backfill``.
        """
        quarantine_late_rows(self._state(), validated_df)
        state = self._state()
        deliveries_df = validated_df.select("delivery")
        if announced is not None:
            deliveries_df = deliveries_df.union(announced.select("delivery"))
        return self._load_waiting(
            state, state.not_loaded(deliveries_df.distinct()), lambda _: validated_df
        )

    def load_files(
        self, landing: Landing, read_rows: Callable[[Landing], DataFrame]
    ) -> list[LogEntry]:
        """Load landing files as in ``load``, using ``read_rows`` to parse them into validated rows.

        Files already ingested for a completed delivery are not reread, and rows from files added to it later are
        quarantined. A delivery whose files contain no rows still gets a batch.
        """
        files_df = landing.files().select("file_path", "delivery")
        quarantine_late_files(
            self._state(),
            files_df,
            lambda late_files_df: read_rows(landing.only(late_files_df)),
        )
        state = self._state()
        pending_df = state.not_loaded(files_df.select("delivery").distinct())
        return self._load_waiting(
            state,
            pending_df,
            lambda group: read_rows(landing.where(in_deliveries(group))),
            files_df,
        )

    def load_new_files(
        self, files_df: DataFrame, read_rows: Callable[[DataFrame], DataFrame]
    ) -> list[LogEntry]:
        """Load the files whose ``file_path`` has not been ingested yet, as one new batch per ``delivery``.

        This includes deliveries that are DONE. ``read_rows`` returns the validated rows for a subset of ``files_df``.
        """
        state = self._state()
        with Workspace(self.store.spark) as workspace:
            new_files_df = workspace.keep(
                files_df.join(state.files(), "file_path", "left_anti"), "new-files"
            )
            pending_df = new_files_df.select("delivery").distinct()
            return self._load_waiting(
                state,
                pending_df,
                lambda group: read_rows(new_files_df.where(in_deliveries(group))),
                new_files_df,
            )

    def merge(
        self,
        source_df: DataFrame,
        delivery: int | None = None,
        full_snapshot: bool = False,
    ) -> list[LogEntry]:
        """Merge rows that already match the table's column types as a single batch.

        Passing a ``delivery`` number makes the call idempotent, as in ``load``. A ``full_snapshot`` contains every
        key that still exists, so missing keys are treated as deleted and their versions are closed.
        """
        if full_snapshot and self._on_duplicate_keys == "quarantine":
            raise ValueError(
                "keys that a full snapshot sets aside would be taken for deleted"
            )
        state = self._state()
        validated_df = accept_all(
            source_df.select(self.definition.names).to(self.definition.stored_schema),
            delivery,
        )
        if delivery is not None and state.has_loaded(delivery):
            quarantine_late_rows(state, validated_df)
            return []
        return self._load_batches(
            state, validated_df, [delivery], close_unsent=full_snapshot
        ).commit.events

    def backfill(self, validated_df: DataFrame, batch_id: int) -> DataFrame:
        """Backfill an empty batch, restating the history as if all deliveries had been loaded in order.

        ``validated_df`` must contain the rows of all the table's deliveries. A single commit replaces the versions,
        quarantines the missed delivery's invalid rows, updates the log counts and appends to ``corrections``.
        Returns those corrections: the versions to ``retract`` from or ``add`` to a copy of the old history.
        Backfilling a non-empty batch is a no-op.
        """
        if self._on_duplicate_keys != "keep":
            raise ValueError("only a table that keeps repeated keys can be restated")
        return backfill(self._state(), validated_df, batch_id, self._batches_per_commit)

    def adopt(self, history_path: str, log_path: str | None = None) -> None:
        """Initialize the table from a history and batch log that another system exported as Parquet.

        The files are never modified. They are read in place until maintenance or ``compact`` copies them into this
        table. Without a log, every batch in the history is treated as completed.
        """
        spark, state = self.store.spark, self._state()
        if state.commit.version > 0:
            raise ValueError(f"{self.name} already exists")
        with self.store.transaction(state.commit) as txn:
            history_segment = Segment(
                state.version_schema, (Folder(spark, history_path).uri(),)
            )
            txn.replace("adopted", history_segment)
            if log_path is None:
                last_batch = last_done = history.get_latest_batch_id(
                    self.store.scan(history_segment)
                )
            else:
                log_segment = Segment(
                    state.commit.tables["log"].schema, (Folder(spark, log_path).uri(),)
                )
                txn.replace("log", log_segment)
                last_batch, last_done = get_log_position(
                    self.store.scan(log_segment), self.name
                )
            txn.commit.notes.update(
                last_batch=last_batch,
                last_done=last_done,
                log_version=txn.commit.version,
            )

    def recover(self) -> None:
        """Roll back incomplete batches in an adopted history so that their IDs are reused.

        Loads run by this class never need this: a failed load leaves only an INITIALIZED entry, which the next reuses.
        """
        state = self._state()
        if state.is_as_exported and state.notes.undone_after is None:
            with self.store.transaction(state.commit) as txn:
                truncate_log(state, txn, self.name, state.notes.last_done)
                txn.commit.notes["undone_after"] = state.notes.last_done

    def roll_back(self, batch_id: int) -> None:
        """Restore the table, its log and its quarantine to their state after the given batch.

        Deliveries from later batches are no longer DONE, so they can be reloaded once they are fixed.
        """
        if batch_id < 0:
            raise ValueError(f"cannot roll back to batch {batch_id}")
        state = self._state()
        with self.store.transaction(state.commit) as txn:
            restored_df = history.roll_back(state.versions(), batch_id)
            if state.is_as_exported:
                txn.replace("adopted", txn.write(restored_df))
                txn.commit.notes["undone_after"] = batch_id
            else:
                replace_versions(state, txn, restored_df)
            for name, df in (
                ("quarantine", state.rejected()),
                ("files", state.files()),
            ):
                if state.holds(name):
                    txn.replace(
                        name, txn.write(df.where(F.col("batchid_in") <= batch_id))
                    )
            truncate_log(state, txn, self.name, batch_id)

    def compact(self) -> DataFrame:
        """Merge identical versions with adjacent batch ranges. Returns the new versions with ``versions_joined``."""
        state = self._state()
        with self.store.transaction(state.commit) as txn:
            compacted = replace_versions(state, txn, history.compact(state.versions()))
        return self.store.scan(compacted)

    def open_batches(
        self, deliveries: Deliveries, state: TableState | None = None
    ) -> TableState:
        """Commit an INITIALIZED entry for one new batch per delivery, on top of ``state`` (default: the latest)."""
        state = state or self._state()
        start_ts = self._clock().isoformat()
        base_entry = {
            "tablename": self.name,
            "batch_ts": start_ts,
            "start_ts": start_ts,
            "batch_status": INITIALIZED,
        }
        batches = enumerate(deliveries, state.notes.last_batch + 1)
        with self.store.transaction(state.commit) as txn:
            compact_if_needed(state, txn, self.name)
            txn.commit.events = [
                base_entry | {"batch_id": batch, "delivery": delivery}
                for batch, delivery in batches
            ]
        return replace(state, commit=txn.commit)

    def close_batches(
        self, state: TableState, txn: Transaction, counts: Counts
    ) -> None:
        """Mark the batches from ``open_batches`` as DONE, in the same transaction as their data changes."""
        done_fields = {"end_ts": self._clock().isoformat(), "batch_status": DONE}
        txn.commit.events = [
            entry
            | done_fields
            | {name: counts[entry["batch_id"], name] for name in COUNT_COLUMNS}
            for entry in state.commit.events
        ]
        last_batch = state.commit.events[-1]["batch_id"]
        txn.commit.notes.update(
            last_batch=last_batch,
            last_done=last_batch,
            loaded=True,
            open_versions=counts[last_batch, "open_after"],
        )

    def _state(self) -> TableState:
        return TableState.latest(self.store, self.definition, self._track_files)

    def _load_waiting(
        self,
        state: TableState,
        pending_df: DataFrame,
        read_rows: Callable[[Deliveries], DataFrame],
        files_df: DataFrame | None = None,
    ) -> list[LogEntry]:
        """Load the pending deliveries in ascending order, up to ``batches_per_commit`` at a time."""
        remaining_df, delivery, entries = pending_df, F.col("delivery"), []
        while group := [
            row.delivery
            for row in remaining_df.orderBy(delivery).take(self._batches_per_commit)
        ]:
            state = self._load_batches(state, read_rows(group), group, files_df)
            entries += state.commit.events
            if len(group) < self._batches_per_commit:
                break
            remaining_df = pending_df.where(
                delivery.isNotNull() if group[-1] is None else delivery > group[-1]
            )
        return entries

    def _load_batches(
        self,
        state: TableState,
        validated_df: DataFrame,
        deliveries: Deliveries,
        files_df: DataFrame | None = None,
        close_unsent: bool = False,
    ) -> TableState:
        """Log the batches as INITIALIZED in one commit, then apply their changes and mark them DONE in a second."""
        batches = dict(enumerate(deliveries, state.notes.last_batch + 1))
        state = self.open_batches(deliveries, state)

        with self.store.transaction(state.commit) as txn:
            stage = write_stage(
                state, txn, validated_df, batches, self._on_duplicate_keys
            )
            if files_df is not None:
                record_files(state, txn, to_open_versions(files_df, batches), stage)
            self.close_batches(
                state, txn, stage.counts | apply_stage(state, txn, stage, close_unsent)
            )
        return replace(state, commit=txn.commit)
