"""Atomic multi-table transactions for Parquet tables under one root.

Plain Parquet has no transactions, but a load must publish its versions, rejected rows and log entry atomically.
Rows are therefore only written to new folders under ``data/``. They become part of a table once the next numbered
commit file, a manifest of every table's folders, appears under ``commits/``. An interrupted writer changes nothing.
Concurrency control is optimistic: if two writers start from the same commit, the second to commit fails.

A job that loads many stores in one parent folder writes their rows to shared files in the sibling ``_shared/`` folder.
Each row there has an owner column, and a store references a shared folder together with the owner value to filter on.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadledger.functions.columns import holds
from loadledger.sources.filesystem import Folder, WorkFolder
from loadledger.sources.tables import empty_dataframe

# Partition columns for partitioned tables and for two-way split writes, respectively.
_PART = "_part"
_SIDE = "_side"

SHARED_FOLDER = "_shared"
OWNER = "_owner"
_SHARED_PREFIX = f"../{SHARED_FOLDER}/"

# Each time a table gains this many folders, the small ones among them are compacted into one.
_FOLDERS_PER_TIDYING = 32
_SMALL_FOLDER_BYTES = 256 * 2**20


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first."""


@dataclass(frozen=True)
class Segment:
    """The schema and folders of written data. Paths are relative to the store's root unless they are outside it."""

    schema: StructType
    folders: tuple[str, ...] = ()

    @classmethod
    def shared(cls, schema: StructType, folder: str, owner: str) -> Self:
        """Create a segment for the rows of one ``OWNER`` in a folder under ``SHARED_FOLDER``."""
        return cls(schema, (f"{_SHARED_PREFIX}{folder}#{owner}",))

    def __add__(self, other: Self) -> Self:
        if self.schema.simpleString() != other.schema.simpleString():
            raise ValueError(
                f"cannot add rows of {other.schema.simpleString()} to {self.schema.simpleString()}"
            )
        return Segment(self.schema, self.folders + other.folders)

    def select(self, *columns: str) -> Self:
        """Project the segment onto the given columns without rewriting any data."""
        return Segment(
            StructType([self.schema[name] for name in columns]), self.folders
        )


@dataclass
class Commit:
    """A store snapshot: its tables, writer metadata (``notes``), and the ``events`` added by this commit."""

    version: int = 0
    tables: dict[str, Segment] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    events: list[dict[str, Any]] = field(default_factory=list)

    def to_json(self) -> str:
        """Serialize the commit to the JSON stored in its commit file."""
        tables = {
            name: {"schema": table.schema.jsonValue(), "folders": table.folders}
            for name, table in self.tables.items()
        }
        return json.dumps(
            {
                "version": self.version,
                "tables": tables,
                "notes": self.notes,
                "events": self.events,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a commit from the output of ``to_json``."""
        document = json.loads(text)
        tables = {
            name: Segment(StructType.fromJson(table["schema"]), tuple(table["folders"]))
            for name, table in document["tables"].items()
        }
        return cls(document["version"], tables, document["notes"], document["events"])


class Transaction:
    """Pending changes, invisible to readers until committed. ``commit`` holds the resulting snapshot."""

    def __init__(self, work_folder: WorkFolder, base: Commit) -> None:
        self.commit = Commit(base.version + 1, dict(base.tables), dict(base.notes))
        self._work = work_folder
        self._writes = 0

    def write(self, rows: DataFrame) -> Segment:
        """Write rows to a new segment without adding it to a table."""
        name = self._next_name()
        rows.write.parquet(self._work.path(name))
        return Segment(rows.schema, (self._in_store(name),))

    def write_unless_empty(self, rows: DataFrame) -> Segment:
        """Like ``write``, but return a segment with no folders if the input is empty."""
        return self.write_split(rows, F.lit(True))[0]

    def write_split(
        self, rows: DataFrame, condition: Column
    ) -> tuple[Segment, Segment]:
        """Write rows in one pass and return the (matching, remaining) segments. Either segment may be empty."""
        segments = self._write_by(rows.withColumn(_SIDE, holds(condition)), _SIDE)
        empty = Segment(rows.schema)
        return segments.get("true", empty), segments.get("false", empty)

    def append(self, table: str, segment: Segment) -> None:
        """Append a segment to a table, creating the table with the segment's schema if it does not exist."""
        self.replace(
            table, self.commit.tables.get(table, Segment(segment.schema)) + segment
        )

    def replace(self, table: str, segment: Segment) -> None:
        """Overwrite a table's contents with a segment."""
        self.commit.tables[table] = segment

    def replace_parts(
        self, table: str, rows: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite only the partitions whose ``partition_expr`` values appear in ``rows``."""
        written = self._write_by(
            rows.withColumn(_PART, partition_expr).hint("rebalance", _PART), _PART
        )
        existing = self.commit.tables.get(table, Segment(rows.schema))
        unchanged = Segment(
            existing.schema,
            tuple(
                name
                for name in existing.folders
                if _partition_value(name) not in written
            ),
        )
        self.replace(table, sum(written.values(), unchanged))

    def forget(self, table: str) -> None:
        """Drop a table from the store if it exists, without deleting its files."""
        self.commit.tables.pop(table, None)

    def discard(self, segment: Segment) -> None:
        """Delete a segment that this transaction wrote and no longer needs."""
        txn_prefix = self._in_store("")
        for name in segment.folders:
            if not name.startswith(txn_prefix):
                raise ValueError(f"{name} was not written by this transaction")
            self._work.remove(name.removeprefix(txn_prefix))

    def _write_by(self, rows: DataFrame, column: str) -> dict[str, Segment]:
        """Write rows partitioned by ``column`` in one pass. Return one segment per value, without that column."""
        name = self._next_name()
        schema = StructType(
            [
                schema_field
                for schema_field in rows.schema
                if schema_field.name != column
            ]
        )
        rows.write.partitionBy(column).parquet(self._work.path(name))
        segments = {
            child.removeprefix(f"{column}="): Segment(
                schema, (self._in_store(f"{name}/{child}"),)
            )
            for child in self._work.children(name)
            if child.startswith(f"{column}=")
        }
        if not segments:
            self._work.remove(name)
        return segments

    def _next_name(self) -> str:
        self._writes += 1
        return str(self._writes)

    def _in_store(self, name: str) -> str:
        return f"data/{self._work.name}/{name}"


class Store:
    """A transactional store for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._head = Commit()

    def head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing them all."""
        version, stride = self._head.version, 1
        while stride:
            if self.folder.exists(_commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._head.version:
            self._head = Commit.from_json(self.folder.read_text(_commit_file(version)))
        return self._head

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table at the latest commit, optionally pruned to the partitions in ``parts``."""
        segment = self.head().tables[table]
        if parts is not None:
            segment = Segment(
                segment.schema,
                tuple(
                    name for name in segment.folders if _partition_value(name) in parts
                ),
            )
        return self.scan(segment)

    def scan(self, segment: Segment) -> DataFrame:
        """Read a segment, whether or not it has been committed."""
        if not segment.folders:
            return empty_dataframe(self.spark, segment.schema)
        paths_by_owner = defaultdict(list)
        for name in segment.folders:
            folder, owner = (
                name.split("#", 1) if name.startswith(_SHARED_PREFIX) else (name, None)
            )
            paths_by_owner[owner].append(
                self.folder.path(folder)
                if folder.startswith(("data/", _SHARED_PREFIX))
                else folder
            )
        return reduce(
            DataFrame.union,
            (
                self._read(paths, segment.schema, owner)
                for owner, paths in paths_by_owner.items()
            ),
        )

    def events(self, schema_ddl: str, versions: range) -> DataFrame:
        """Read the given commits' events, with the commit ``version`` and the columns in ``schema_ddl``."""
        files = [self.folder.path(_commit_file(version)) for version in versions]
        reader = self.spark.read.schema(
            f"version BIGINT, events ARRAY<STRUCT<{schema_ddl}>>"
        )
        return reader.json(files, mode="FAILFAST").select("version", F.inline("events"))

    @contextmanager
    def transaction(self, base: Commit | None = None) -> Iterator[Transaction]:
        """Start a transaction from ``base`` (default: the latest commit) and commit it if the block succeeds."""
        work_folder = WorkFolder(self.spark, self.folder.path("data"))
        base = base or self.head()
        txn = Transaction(work_folder, base)
        try:
            yield txn
            self._join_small_folders(txn, base)
        except Exception:
            work_folder.remove()
            raise
        try:
            self.folder.create_text(
                _commit_file(txn.commit.version), txn.commit.to_json()
            )
        except FileExistsError as error:
            work_folder.remove()
            raise ConcurrentWriteError(
                f"{self.folder.root} was changed by another writer"
            ) from error
        self._head = txn.commit

    def consolidate(self, table: str) -> None:
        """Compact the small folders left by repeated appends to a table into one folder of full-sized files."""
        head = self.head()
        if any(map(_is_partition, head.tables[table].folders)):
            raise ValueError(
                f"{table} is kept in parts, which have to stay apart to be replaced one by one"
            )
        with self.transaction(head) as txn:
            txn.replace(
                table, txn.write(self.scan(head.tables[table]).hint("rebalance"))
            )

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by the latest commit, for a retention job to delete while no job is running."""
        used = {name for table in self.head().tables.values() for name in table.folders}
        unused = []
        pending = [f"data/{name}" for name in self.folder.children("data")]
        while pending:
            name = pending.pop()
            if any(folder.startswith(name + "/") for folder in used):
                pending += [
                    f"{name}/{child}"
                    for child in self.folder.children(name)
                    if child != "_SUCCESS"
                ]
            elif name not in used:
                unused.append(self.folder.path(name))
        return sorted(unused)

    def _read(
        self, paths: list[str], schema: StructType, owner: str | None
    ) -> DataFrame:
        if owner is None:
            return self.spark.read.schema(schema).parquet(*paths)
        shared_df = self.spark.read.schema(
            StructType(list(schema)).add(OWNER, "string")
        ).parquet(*paths)
        return shared_df.where(F.col(OWNER) == owner).drop(OWNER)

    def _join_small_folders(self, txn: Transaction, base: Commit) -> None:
        """Compact small folders so that the folder count grows with table size rather than with commit count."""
        for table, segment in list(txn.commit.tables.items()):
            if len(
                segment.folders
            ) % _FOLDERS_PER_TIDYING or segment == base.tables.get(table):
                continue
            recent = segment.folders[-_FOLDERS_PER_TIDYING:]
            owned = [name for name in recent if name.startswith("data/")]
            small = tuple(
                name
                for name in owned
                if not _is_partition(name)
                and self.folder.size(name) < _SMALL_FOLDER_BYTES
            )
            small += tuple(name for name in recent if name.startswith(_SHARED_PREFIX))
            if len(small) > 1:
                unchanged = Segment(
                    segment.schema,
                    tuple(name for name in segment.folders if name not in small),
                )
                compacted = txn.write(
                    self.scan(Segment(segment.schema, small)).hint("rebalance")
                )
                txn.replace(table, unchanged + compacted)


def unused_shared_folders(spark: SparkSession, parent: str) -> list[str]:
    """List shared folders that no store under ``parent`` references. See ``Store.unused_folders``."""
    parent_folder = Folder(spark, parent)
    unused = set(parent_folder.children(SHARED_FOLDER))
    for store_name in parent_folder.children():
        for table in (
            Store(spark, parent_folder.path(store_name)).head().tables.values()
        ):
            unused -= {
                name.removeprefix(_SHARED_PREFIX).split("/")[0]
                for name in table.folders
                if name.startswith(_SHARED_PREFIX)
            }
    return [parent_folder.path(f"{SHARED_FOLDER}/{name}") for name in sorted(unused)]


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _is_partition(folder: str) -> bool:
    return f"/{_PART}=" in folder


def _partition_value(folder: str) -> str:
    return folder.rpartition(f"{_PART}=")[2]
