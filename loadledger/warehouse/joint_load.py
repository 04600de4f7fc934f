"""Load multiple history tables that share a definition with a single set of Spark jobs.

The table name is added to the merge key, so one merge covers all tables and batches. The output is written to shared
files. Each table then registers its own rows in a single commit, as with any other load.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.merge import merge_batches, get_rerun_rows
from loadledger.operators.versions import (
    OPEN_BATCH_ID,
    SOURCE_FILE,
    is_open,
    with_digest,
)
from loadledger.schemas import TableDefinition
from loadledger.session import Workspace
from loadledger.sources.files import write_files
from loadledger.sources.filesystem import MAX_CONCURRENT_FOLDERS, WorkFolder
from loadledger.sources.tables import empty_dataframe
from loadledger.warehouse.history_table import HistoryTable, LogEntry
from loadledger.warehouse.staging import Counts, add_versions
from loadledger.warehouse.store import OWNER, SHARED_FOLDER, Segment
from loadledger.warehouse.table_state import COUNT_COLUMNS, TableState

_BATCH_SCHEMA = f"{OWNER} STRING, batchid_in BIGINT, delivery INT, _again BOOLEAN"
_TABLES_PER_PLAN = 32


@dataclass(frozen=True)
class _PendingLoad:
    """A table whose batches are INITIALIZED in ``state``. ``inputs`` maps each batch ID to its input ID."""

    table: HistoryTable
    state: TableState
    inputs: dict[int, int]


def load_tables(
    validated_df: DataFrame,
    inputs: Mapping[HistoryTable, Sequence[int]],
    warehouse: str,
    on_commit: Callable[[str, list[LogEntry]], None],
) -> None:
    """Merge each table's ``inputs``, in order, as its next batches and deliveries. Duplicate keys are kept.

    An input ID selects the rows of ``validated_df`` with that ``delivery`` value. Each input is parsed and hashed
    once, however many batches use it. The tables must be in ``warehouse``. Each table commits all its batches
    atomically, after which ``on_commit`` is called with the table name and the new log entries.
    """
    definitions = {table.definition for table in inputs}
    if len(definitions) != 1 or not all(inputs.values()):
        raise ValueError(
            "tables that are loaded together need the same definition, and an input each"
        )
    spark = validated_df.sparkSession
    definition = definitions.pop()
    shared_folder = WorkFolder(spark, f"{warehouse.rstrip('/')}/{SHARED_FOLDER}")
    with ThreadPoolExecutor(MAX_CONCURRENT_FOLDERS) as pool:
        loads = list(pool.map(_begin_load, inputs, inputs.values()))
        try:
            with Workspace(spark) as workspace:
                counts = _write_batches(
                    validated_df, definition, loads, shared_folder, workspace
                )
        except Exception:
            shared_folder.remove()
            raise

        def commit_load(load: _PendingLoad, load_counts: Counts) -> None:
            on_commit(load.table.name, _commit(load, shared_folder, load_counts))

        list(pool.map(commit_load, loads, counts))


def _begin_load(table: HistoryTable, inputs: Sequence[int]) -> _PendingLoad:
    last_delivery = (
        (table.batch_report().agg(F.max("delivery")).first()[0] or 0)
        if table.exists()
        else 0
    )
    state = table.open_batches(
        range(last_delivery + 1, last_delivery + 1 + len(inputs))
    )
    return _PendingLoad(
        table, state, dict(enumerate(inputs, state.commit.events[0]["batch_id"]))
    )


def _write_batches(
    validated_df: DataFrame,
    definition: TableDefinition,
    loads: Sequence[_PendingLoad],
    shared_folder: WorkFolder,
    workspace: Workspace,
) -> list[Counts]:
    """Write the rejected rows and the newly opened or closed versions. Returns the counts for each load."""
    batches_df = workspace.keep_records(
        _build_batch_records(loads), _BATCH_SCHEMA, "batches"
    )
    if not any(load.state.tracks_files for load in loads):
        validated_df = validated_df.drop(SOURCE_FILE)
    parsed_df = workspace.keep(with_digest(validated_df, definition.names), "parsed")
    input_counts_df = parsed_df.groupBy("delivery").agg(
        F.count("*"), F.count("rejection.reason")
    )
    input_counts = {
        delivery: (read, rejected)
        for delivery, read, rejected in input_counts_df.collect()
    }

    quarantine_df = parsed_df.where(F.isnotnull("rejection")).join(
        F.broadcast(batches_df), "delivery"
    )
    _write_shared(
        quarantine_df.select(OWNER, "batchid_in", "rejection"),
        shared_folder.path("quarantine"),
    )

    incoming_df = _build_incoming_versions(
        parsed_df.where(F.isnull("rejection")).drop("rejection"),
        batches_df,
        definition.keys,
        workspace,
    )
    staged_df = workspace.keep(incoming_df, "stage")
    workspace.discard("parsed")

    current_df = _read_open_versions(
        loads, empty_dataframe(staged_df.sparkSession, staged_df.schema), workspace
    )
    batch_ids = range(
        min(min(load.inputs) for load in loads),
        max(max(load.inputs) for load in loads) + 1,
    )
    merged_df = merge_batches(
        current_df, staged_df, [OWNER, *definition.keys], batch_ids
    )
    changed_df = merged_df.where(F.col("_staged") | ~is_open()).withColumn(
        "_open", is_open()
    )
    change_counts = _count_changes(
        current_df,
        _write_shared(changed_df, shared_folder.path("versions"), "_open").drop(
            "_open"
        ),
        batches_df,
    )
    return [
        _compute_load_counts(load, input_counts, change_counts[load.table.name])
        for load in loads
    ]


def _build_batch_records(loads: Sequence[_PendingLoad]) -> list[dict]:
    return [
        {
            OWNER: load.table.name,
            "batchid_in": batch,
            "delivery": input_id,
            "_again": load.inputs.get(batch - 1) == input_id,
        }
        for load in loads
        for batch, input_id in load.inputs.items()
    ]


def _build_incoming_versions(
    valid_df: DataFrame,
    batches_df: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Return each batch's rows as open versions, omitting no-op rows when a batch repeats the previous input."""
    rerun_df = workspace.keep(get_rerun_rows(valid_df, ["delivery", *keys]), "churning")
    is_rerun = F.col("_again")
    return (
        valid_df.join(F.broadcast(batches_df.where(~is_rerun)), "delivery")
        .union(rerun_df.join(F.broadcast(batches_df.where(is_rerun)), "delivery"))
        .drop("delivery", "_again")
        .withColumns(
            {"batchid_out": F.lit(OPEN_BATCH_ID).cast("bigint"), "_staged": F.lit(True)}
        )
    )


def _read_open_versions(
    loads: Sequence[_PendingLoad], empty_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return all tables' open versions with the columns of ``empty_df``, unioning in chunks to keep plans small."""
    dfs = [
        load.state.open_versions().withColumns(
            {OWNER: F.lit(load.table.name), "_staged": F.lit(False)}
        )
        for load in loads
        if load.state.has_versions
    ]
    while len(dfs) > _TABLES_PER_PLAN:
        dfs = [
            workspace.keep(_union(chunk), uuid.uuid4().hex)
            for chunk in batched(dfs, _TABLES_PER_PLAN)
        ]
    return _union([empty_df, *dfs])


def _count_changes(
    current_df: DataFrame, changed_df: DataFrame, batches_df: DataFrame
) -> Mapping[str, Counts]:
    """Count the versions inserted, closed and ended (no longer valid from that batch on) per table and batch.

    All batches before this load are counted under the last of them. Closed and ended counts can differ because an
    adopted version may be closed before its start batch.
    """
    closed_df = changed_df.where(~is_open())
    closing_batch = F.col("batchid_out") + 1
    events = {
        "rows_inserted": (
            current_df.unionByName(changed_df.where("_staged")),
            F.col("batchid_in"),
        ),
        "versions_closed": (closed_df, closing_batch),
        "ended": (closed_df, F.greatest("batchid_in", closing_batch)),
    }
    event_dfs = (
        df.select(OWNER, batch_col.alias("batch"), F.lit(name).alias("name"))
        for name, (df, batch_col) in events.items()
    )
    prior_batch_df = F.broadcast(
        batches_df.groupBy(OWNER).agg((F.min("batchid_in") - 1).alias("earlier"))
    )
    totals_df = (
        _union(event_dfs)
        .join(prior_batch_df, OWNER)
        .groupBy(OWNER, F.greatest("batch", "earlier"), "name")
        .count()
    )
    change_counts = defaultdict(Counter)
    for table, batch, name, total in totals_df.collect():
        change_counts[table][batch, name] = total
    return change_counts


def _compute_load_counts(
    load: _PendingLoad,
    input_counts: Mapping[int, tuple[int, int]],
    change_counts: Counts,
) -> Counts:
    counts = Counter(change_counts)
    open_count = counts[min(load.inputs) - 1, "rows_inserted"]
    for batch, input_id in load.inputs.items():
        counts[batch, "rows_read"], counts[batch, "rows_rejected"] = input_counts.get(
            input_id, (0, 0)
        )
        open_count += counts[batch, "rows_inserted"] - counts[batch, "ended"]
        counts[batch, "open_after"] = open_count
    return counts


def _commit(
    load: _PendingLoad, shared_folder: WorkFolder, counts: Counts
) -> list[LogEntry]:
    state = load.state
    totals = {
        name: sum(counts[batch, name] for batch in load.inputs)
        for name in COUNT_COLUMNS
    }

    def build_segment(table: str, subfolder: str, count_column: str) -> Segment:
        schema = state.commit.tables[table].schema
        has_rows = totals[count_column] and shared_folder.exists(subfolder)
        return (
            Segment.shared(schema, f"{shared_folder.name}/{subfolder}", load.table.name)
            if has_rows
            else Segment(schema)
        )

    with state.store.transaction(state.commit) as txn:
        txn.append(
            "quarantine", build_segment("quarantine", "quarantine", "rows_rejected")
        )
        open_segment = build_segment("open", "versions/_open=true", "rows_inserted")
        closed_segment = build_segment(
            "closed", "versions/_open=false", "versions_closed"
        )
        add_versions(
            state, txn, open_segment, closed_segment, totals["versions_closed"]
        )
        load.table.close_batches(state, txn, counts)
    return txn.commit.events


def _write_shared(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` and read it back. Rows are clustered by table so that readers can skip other tables' data."""
    clustered_df = df.hint("rebalance", OWNER).sortWithinPartitions(
        *partition_columns, OWNER
    )
    write_files(clustered_df, path, "parquet", folder_keys=partition_columns)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
