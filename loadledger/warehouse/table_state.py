"""A committed snapshot of a history table and its storage layout.

The store keeps versions in the ``open`` and ``closed`` tables, alongside ``quarantine``, ``files`` and ``log``. An
``adopted`` table exists while an external export is read in place. Batches are append-only: closing a version appends
it to ``closed`` and leaves a stale row in ``open`` or ``adopted``. Readers filter out stale rows using the tombstones
in ``closings``, the subset of ``closed`` added since the open versions were last compacted.

Recent log entries are stored as events in the commits they describe, so the log is always consistent with the data.
"""

from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators.batch_log import is_done
from loadledger.operators.history import roll_back
from loadledger.operators.validation import REJECTION_SCHEMA
from loadledger.operators.versions import (
    SOURCE_FILE,
    has_valid_range,
    is_live,
    is_open,
    refresh_digests,
)
from loadledger.schemas import TableDefinition
from loadledger.skew import find_hot_keys, fits_broadcast, skew_join
from loadledger.sources.tables import SCHEMAS
from loadledger.warehouse.store import Commit, Segment, Store

# A log entry has the batch log columns, its delivery and, once it is DONE, these counts.
COUNT_COLUMNS = (
    "rows_read",
    "rows_rejected",
    "rows_inserted",
    "versions_closed",
    "open_after",
)
_ENTRY_SCHEMA = f"{SCHEMAS['batch_log']}, delivery INT, " + ", ".join(
    f"{name} BIGINT" for name in COUNT_COLUMNS
)
_FILE_SCHEMA = "batchid_in BIGINT, delivery INT, file_path STRING, rows_accepted BIGINT"
_BYTES_PER_CLOSING = 80


@dataclass(frozen=True)
class TableMetadata:
    """Table metadata stored in every commit so that loads can read it without scanning data."""

    # The definition that the table was created with, as JSON.
    definition: str
    last_batch: int = 0
    last_done: int = 0
    # Whether any batch was loaded into this store, in which case the log may contain completed deliveries.
    loaded: bool = False
    # Events up to and including this commit version have been compacted into the log table.
    log_version: int = 0
    # The batch id that the adopted history was rolled back to, if any.
    undone_after: int | None = None
    # Row counts for tombstones (the closings table) and open versions.
    closings: int = 0
    open_versions: int = 0


@dataclass(frozen=True)
class TableState:
    """A snapshot of a history table at ``commit``. Version 0 means the table does not exist yet."""

    store: Store
    commit: Commit
    definition: TableDefinition

    @classmethod
    def latest(
        cls,
        store: Store,
        definition: TableDefinition | None = None,
        track_files: bool = False,
    ) -> Self:
        """Return the latest snapshot. If the table exists, any given ``definition`` must match the stored one.

        ``track_files`` only applies when the table does not exist yet.
        """
        head = store.head()
        if head.version > 0:
            stored_definition = TableDefinition.from_json(
                TableMetadata(**head.notes).definition
            )
            if definition not in (None, stored_definition):
                raise ValueError(
                    f"{store.folder.root} was created as ({stored_definition.target_ddl}) with key {stored_definition.keys}"
                )
            return cls(store, head, stored_definition)
        if definition is None:
            raise ValueError(f"there is no table {store.folder.root}")
        metadata = asdict(TableMetadata(definition.to_json()))
        return cls(
            store,
            Commit(tables=dict(_empty_tables(definition, track_files)), notes=metadata),
            definition,
        )

    @cached_property
    def notes(self) -> TableMetadata:
        """The table metadata stored in this commit."""
        return TableMetadata(**self.commit.notes)

    @property
    def version_schema(self) -> StructType:
        """The schema of a version: batch ids, data columns, digest and, if tracked, source file."""
        return self.commit.tables["open"].schema

    @property
    def tracks_files(self) -> bool:
        """Whether each version records its source file."""
        return SOURCE_FILE in self.version_schema.names

    @property
    def is_adopted(self) -> bool:
        """Whether versions are still read in place from an external export."""
        return "adopted" in self.commit.tables

    @property
    def is_as_exported(self) -> bool:
        """Whether the table is adopted and no batch has been loaded since."""
        return self.is_adopted and not self.notes.loaded

    @property
    def has_versions(self) -> bool:
        """Whether there may be existing versions for the next batch to merge with."""
        return self.is_adopted or self.holds("open")

    def holds(self, table: str) -> bool:
        """Return whether the given store table has any data folders."""
        return bool(self.commit.tables[table].folders)

    def open_versions(self) -> DataFrame:
        """Return the open versions for the next merge, with digests comparable to those of incoming rows."""
        # An export can contain versions with batch ids not yet reached here. Their tombstones have inverted ranges.
        native_df = self._not_closed_since(
            self.store.scan(self.commit.tables["open"]),
            [F.col(DIGEST_COLUMN)],
            has_valid_range(),
        )
        if not self.is_adopted:
            return native_df
        return native_df.union(
            refresh_digests(self._adopted_versions().where(is_open()))
        )

    def versions(self) -> DataFrame:
        """Return all versions, including changes left by incomplete batches in an adopted history."""
        if self.is_as_exported:
            return self._exported_versions()
        closed_df = self.store.scan(self.commit.tables["closed"])
        return self.open_versions().union(closed_df).union(self.closed_on_adoption())

    def closed_on_adoption(self) -> DataFrame:
        """Return the versions that were already closed in the adopted export, if the table still reads one."""
        return self._exported_versions().where(~is_open())

    def visible_versions(self, open_only: bool = False) -> DataFrame:
        """Return the versions as of the last completed batch. With ``open_only``, closed versions may be omitted."""
        if not self.is_as_exported:
            return self.open_versions() if open_only else self.versions()
        return (
            roll_back(self.versions(), self.notes.last_done)
            if self.notes.undone_after is None
            else self.versions()
        )

    def files(self) -> DataFrame:
        """Return each ingested ``file_path`` with its ``delivery`` and batch id (``batchid_in``)."""
        return self.store.scan(self.commit.tables["files"])

    def rejected(self) -> DataFrame:
        """Return the ``rejection`` and batch id (``batchid_in``) of every quarantined row."""
        return self.store.scan(self.commit.tables["quarantine"])

    def entries(self) -> DataFrame:
        """Return the compacted log plus the latest event for each batch attempted since compaction."""
        log_df = self.store.scan(self.commit.tables["log"])
        if self.commit.version <= self.notes.log_version:
            return log_df
        return (
            self.store.events(
                _ENTRY_SCHEMA,
                range(self.notes.log_version + 1, self.commit.version + 1),
            )
            .groupBy("batch_id")
            .agg(F.max_by(F.struct(log_df.columns), "version").alias("entry"))
            .select("entry.*")
            .union(log_df)
        )

    def finished(self) -> DataFrame:
        """Return each completed, numbered ``delivery`` with its first DONE batch id as ``batchid_in``."""
        completed_df = self.entries().where(is_done() & F.isnotnull("delivery"))
        return completed_df.groupBy("delivery").agg(
            F.min("batch_id").alias("batchid_in")
        )

    def has_loaded(self, delivery: int) -> bool:
        """Return whether a completed batch has loaded this delivery."""
        return (
            self.notes.loaded
            and not self.finished().where(F.col("delivery") == delivery).isEmpty()
        )

    def not_loaded(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the rows whose ``delivery`` has not been loaded by a completed batch."""
        return (
            deliveries_df.join(self.finished(), "delivery", "left_anti")
            if self.notes.loaded
            else deliveries_df
        )

    def _exported_versions(self) -> DataFrame:
        exported_df = self.store.scan(
            self.commit.tables.get("adopted", Segment(self.version_schema))
        )
        return (
            exported_df
            if self.notes.undone_after is None
            else roll_back(exported_df, self.notes.undone_after)
        )

    def _adopted_versions(self) -> DataFrame:
        """Apply tombstones to the export by value, as its digests are external. Hashes skip nulls, so add null flags."""
        match_columns = [
            column
            for name in self.definition.names
            for column in (F.col(name), F.isnull(name))
        ]
        return self._not_closed_since(
            self._exported_versions(), match_columns, F.lit(True)
        )

    def _not_closed_since(
        self,
        versions_df: DataFrame,
        match_columns: list[Column],
        tombstone_filter: Column,
    ) -> DataFrame:
        """Drop live versions whose ``batchid_in`` and ``match_columns`` match a tombstone that passes the filter."""
        if not self.notes.closings:
            return versions_df
        hash_columns = {
            f"_identity_{seed}": F.xxhash64(F.lit(seed), "batchid_in", *match_columns)
            for seed in range(2)
        }
        join_keys = [*hash_columns, "_live"]
        tombstones_df = self.store.scan(self.commit.tables["closings"]).where(
            tombstone_filter
        )
        tombstones_df = tombstones_df.withColumns(
            hash_columns | {"_live": F.lit(True)}
        ).select(join_keys)
        keyed_df = versions_df.withColumns(hash_columns | {"_live": is_live()})
        if fits_broadcast(self.store.spark, self.notes.closings * _BYTES_PER_CLOSING):
            return keyed_df.join(
                F.broadcast(tombstones_df), join_keys, "left_anti"
            ).select(versions_df.columns)
        return skew_join(
            keyed_df,
            tombstones_df.distinct(),
            join_keys,
            "left_anti",
            find_hot_keys(keyed_df, join_keys),
        ).select(versions_df.columns)


@lru_cache
def _empty_tables(definition: TableDefinition, track_files: bool) -> dict[str, Segment]:
    batch_in_field = StructField("batchid_in", LongType())
    batch_out_field = StructField("batchid_out", LongType())
    metadata_fields = [
        StructField(name, StringType())
        for name in ([DIGEST_COLUMN, SOURCE_FILE] if track_files else [DIGEST_COLUMN])
    ]
    version_schema = StructType(
        [batch_in_field, batch_out_field, *definition.stored_schema, *metadata_fields]
    )
    return {
        "open": Segment(version_schema),
        "closed": Segment(version_schema),
        "closings": Segment(version_schema),
        "quarantine": Segment(
            StructType([batch_in_field, StructField("rejection", REJECTION_SCHEMA)])
        ),
        "files": Segment(StructType.fromDDL(_FILE_SCHEMA)),
        "log": Segment(StructType.fromDDL(_ENTRY_SCHEMA)),
    }
