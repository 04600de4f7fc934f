from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.jobs.merge import merge_stage
from loadledger.operators.validation import validate
from loadledger.operators.versions import OPEN_BATCH_ID, with_digest
from loadledger.schemas import Field, TableDefinition
from loadledger.skew import BROADCAST_SETTING
from loadledger.sources.filesystem import Folder
from loadledger.sources.tables import SCHEMAS
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.staging import DuplicateKeyError
from loadledger.warehouse.store import ConcurrentWriteError
from loadledger.warehouse.upkeep import MAX_UNCOMPACTED_COMMITS
from tests.merge_model import merge_sequentially, random_batches
from tests.support import (
    SimulatedFailure,
    make_df,
    make_landing_table,
    collect_rows,
    settings,
)

NOTES = TableDefinition(
    (Field("key", "long"), Field("content", "string", max_length=3)), keys=("key",)
)
ROW_SCHEMA = "key BIGINT, content STRING"
START = datetime(2024, 3, 1)
DELIVERIES = {
    10: [(1, "a"), (2, "a")],
    20: [(1, "b"), (2, "a"), (3, "long")],
    30: [(1, "c"), (4, "long")],
}


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a new process."""
    return lambda **options: HistoryTable(
        spark, str(tmp_path), "NOTES", NOTES, **options
    )


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that fails the n-th upcoming commit after its data is written but before its commit file is."""

    def inject_failure(commit_number: int) -> None:
        call_counter = count(1)
        original_create_text = Folder.create_text

        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            if next(call_counter) == commit_number:
                raise SimulatedFailure
            original_create_text(folder, name, text)

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory) -> tuple[str, str]:
    """Return paths to an external system's history and batch log, where batch 2 was interrupted after updating key 1."""
    export_dir = tmp_path_factory.mktemp("export")
    history_rows = [
        (1, 1, 1, "a", "x"),
        (2, OPEN_BATCH_ID, 1, "b", "y"),
        (1, OPEN_BATCH_ID, 2, "a", "z"),
    ]
    batch_statuses = [
        ("NOTES", 1, "DONE"),
        ("NOTES", 2, "INITIALIZED"),
        ("OTHER", 9, "DONE"),
    ]
    log_entries = [
        (table_name, batch_id, START, START, None, status)
        for table_name, batch_id, status in batch_statuses
    ]
    make_df(
        spark,
        f"batchid_in BIGINT, batchid_out BIGINT, {ROW_SCHEMA}, {DIGEST_COLUMN} STRING",
        history_rows,
    ).write.parquet(f"{export_dir}/h")
    make_df(spark, SCHEMAS["batch_log"], log_entries).write.parquet(f"{export_dir}/log")
    return f"{export_dir}/h", f"{export_dir}/log"


def make_validated_deliveries(
    spark, deliveries: dict[int, list[tuple]], *delivery_ids: int
):
    rows = [
        (*row, delivery_id)
        for delivery_id in delivery_ids or deliveries
        for row in deliveries[delivery_id]
    ]
    return validate(make_df(spark, f"{ROW_SCHEMA}, delivery INT", rows), NOTES)


def versions(table: HistoryTable) -> Counter:
    return collect_rows(table.read().drop(DIGEST_COLUMN))


def get_batch_statuses(table: HistoryTable) -> list[tuple]:
    return sorted(
        collect_rows(table.batch_log(), "batch_id", "batch_status").elements()
    )


def test_load_writes_versions_digests_quarantine_and_batch_log(spark, open_table):
    minutes = count()
    table = open_table(clock=lambda: START + timedelta(minutes=next(minutes)))
    assert not table.exists()
    table.load(make_validated_deliveries(spark, DELIVERIES, 10, 20))

    assert versions(table) == Counter(
        [(1, 1, 1, "a"), (1, OPEN_BATCH_ID, 2, "a"), (2, OPEN_BATCH_ID, 1, "b")]
    )
    assert collect_rows(table.read()) == collect_rows(with_digest(table.read()))
    assert collect_rows(table.quarantine()) == {
        (2, "too_long", None, None, '{"key":3,"content":"long"}'): 1
    }
    end_time = START + timedelta(minutes=1)
    assert collect_rows(table.batch_log()) == Counter(
        ("NOTES", batch_id, START, START, end_time, "DONE") for batch_id in (1, 2)
    )
    assert collect_rows(table.batch_report()) == Counter(
        [(1, 10, 2, 0, 2, 0, 0, 2), (2, 20, 3, 1, 1, 1, 1, 2)]
    )
    assert table.store.unused_folders() == []


@pytest.mark.parametrize("batches_per_commit", [1, 3])
def test_history_is_independent_of_batches_per_commit(
    spark, open_table, batches_per_commit
):
    batches = random_batches(range(1, 5), seed=3)
    table = open_table(batches_per_commit=batches_per_commit)
    entries = table.load(make_validated_deliveries(spark, batches))
    expected = merge_sequentially([], batches)
    assert versions(table) == Counter(expected)
    assert {entry["batch_id"]: entry["rows_inserted"] for entry in entries} == Counter(
        row[0] for row in expected
    )


def test_interrupted_load_hides_uncommitted_rows_and_resumes_from_failed_delivery(
    spark, open_table, stop_before_commit
):
    stop_before_commit(4)
    with pytest.raises(SimulatedFailure):
        open_table(batches_per_commit=1).load(
            make_validated_deliveries(spark, DELIVERIES)
        )
    assert get_batch_statuses(open_table()) == [(1, "DONE"), (2, "INITIALIZED")]
    assert versions(open_table()) == Counter(
        [(1, OPEN_BATCH_ID, 1, "a"), (1, OPEN_BATCH_ID, 2, "a")]
    )
    assert open_table().quarantine().isEmpty()

    assert [
        entry["delivery"]
        for entry in open_table().load(make_validated_deliveries(spark, DELIVERIES))
    ] == [20, 30]
    assert open_table().load(make_validated_deliveries(spark, DELIVERIES)) == []
    assert get_batch_statuses(open_table()) == [(1, "DONE"), (2, "DONE"), (3, "DONE")]
    assert collect_rows(open_table().current(), "key", "content") == Counter(
        [(1, "c"), (2, "a")]
    )
    assert collect_rows(open_table().quarantine(), "batch_id") == Counter([(2,), (3,)])


def test_task_retries_write_and_count_rows_exactly_once(spark, open_table):
    @F.udf("long", useArrow=False)
    def fail_on_first_attempt(key):
        if key % 2000 == 1999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return key

    stage_df = spark.range(0, 4000, 1, 2).select(
        fail_on_first_attempt("id").alias("key"), F.lit("a").alias("content")
    )
    [entry] = open_table().merge(stage_df)
    assert entry["rows_read"] == entry["open_after"] == 4000
    assert versions(open_table()) == Counter(
        (1, OPEN_BATCH_ID, key, "a") for key in range(4000)
    )


def test_concurrent_writers_do_not_load_same_delivery_twice(spark, open_table):
    delivery_df = make_validated_deliveries(spark, {1: [(None, "a")]})

    def read_with_concurrent_load(_files):
        open_table().load(delivery_df)
        return delivery_df

    with pytest.raises(ConcurrentWriteError):
        open_table().load_files(
            make_landing_table(spark, {"notes.csv": ""}), read_with_concurrent_load
        )
    assert versions(open_table()) == {(1, OPEN_BATCH_ID, None, "a"): 1}


def test_merge_and_current_do_not_scan_closed_versions(spark, open_table, tmp_path):
    table = open_table()
    table.load(make_validated_deliveries(spark, DELIVERIES, 10, 20))
    [closed_folder] = table.store.head().tables["closed"].folders
    for path in (tmp_path / "NOTES" / closed_folder).glob("*.parquet"):
        path.write_text("made up for the test: no reader gets past this")
    table.load(make_validated_deliveries(spark, DELIVERIES, 30))
    assert collect_rows(table.current(), "key", "content") == Counter(
        [(1, "c"), (2, "a")]
    )


def test_merge_writes_only_changed_rows(spark, open_table, tmp_path):
    def get_parquet_size() -> int:
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    stage_df = spark.range(0, 50_000, 1, 1).selectExpr("id AS key", "'a' AS content")
    table = open_table()
    table.merge(stage_df)
    initial_size = get_parquet_size()
    table.merge(stage_df)
    assert get_parquet_size() == initial_size
    [entry] = table.merge(stage_df.where("key % 100 = 0").replace("a", "b"))
    assert get_parquet_size() < 1.05 * initial_size
    assert (entry["rows_inserted"], entry["versions_closed"], entry["open_after"]) == (
        500,
        500,
        50_000,
    )
    for broadcast_threshold in ("1000000", "0"):
        with settings(spark, {BROADCAST_SETTING: broadcast_threshold}):
            actual = collect_rows(table.read(), "batchid_in", "batchid_out", "content")
        assert actual == {
            (1, OPEN_BATCH_ID, "a"): 49_500,
            (1, 2, "a"): 500,
            (3, OPEN_BATCH_ID, "b"): 500,
        }


def test_adopted_history_is_not_copied_until_version_closures_are_compacted(
    spark, open_table, exported
):
    table = open_table()
    merge_stage(table, make_df(spark, ROW_SCHEMA, [(1, "c")]), *exported)
    assert collect_rows(table.store.read("open"), "key", "content") == {(1, "c"): 1}
    expected = Counter(
        [
            (1, 1, 1, "a"),
            (2, 2, 1, "b"),
            (3, OPEN_BATCH_ID, 1, "c"),
            (1, OPEN_BATCH_ID, 2, "a"),
        ]
    )
    assert versions(table) == expected
    table.merge(make_df(spark, ROW_SCHEMA, []))
    assert versions(table) == expected and "adopted" not in table.store.head().tables


def test_load_reads_only_recent_commits(spark, open_table, tmp_path):
    table = open_table()
    table.load(make_validated_deliveries(spark, DELIVERIES, 10))
    for _ in range(200):
        with table.store.transaction():
            pass
    table.load(make_validated_deliveries(spark, DELIVERIES, 20))
    for path in sorted((tmp_path / "NOTES" / "commits").glob("*.json"))[
        :-MAX_UNCOMPACTED_COMMITS
    ]:
        path.write_text("made up for the test: no reader gets past this")
    assert [
        entry["delivery"]
        for entry in open_table().load(make_validated_deliveries(spark, DELIVERIES))
    ] == [30]
    assert get_batch_statuses(table) == [(1, "DONE"), (2, "DONE"), (3, "DONE")]


def test_late_arriving_rows_are_quarantined_once(spark, open_table):
    table = open_table()
    table.load(make_validated_deliveries(spark, DELIVERIES))
    versions_before = versions(table)
    commit_version = table.store.head().version
    table.load(make_validated_deliveries(spark, DELIVERIES))
    assert table.store.head().version == commit_version
    for _ in range(2):
        assert (
            table.load(
                make_validated_deliveries(
                    spark, {10: [(1, "a"), (1, "b"), (9, "x"), (9, "x"), (3, "long")]}
                )
            )
            == []
        )
    assert versions(table) == versions_before
    assert collect_rows(table.quarantine().where("batch_id = 1"), "reason", "raw") == {
        ("late_for_delivery", '{"key":1,"content":"b"}'): 1,
        ("late_for_delivery", '{"key":9,"content":"x"}'): 2,
        ("too_long", '{"key":3,"content":"long"}'): 1,
    }


def test_backfill_matches_history_and_counts_of_in_order_load(spark, open_table):
    batches = random_batches(range(1, 5), seed=5)
    table = open_table(batches_per_commit=3)
    deliveries_df = make_validated_deliveries(
        spark, batches | {2: [*batches[2], (1, "long")]}
    )
    table.load(deliveries_df.where("delivery <> 2"), announced=deliveries_df)
    old_versions = versions(table)
    new_versions = Counter(merge_sequentially([], batches))
    with pytest.raises(ValueError, match=r"batches \[3\]"):
        table.backfill(deliveries_df.where("delivery <> 3"), 2)

    corrections = collect_rows(table.backfill(deliveries_df, 2))
    expected = [
        ("retract", *row) for row in (old_versions - new_versions).elements()
    ] + [("add", *row) for row in (new_versions - old_versions).elements()]
    assert (
        corrections
        == collect_rows(table.store.read("corrections"))
        == Counter(expected)
    )
    assert (
        table.backfill(deliveries_df, 2).isEmpty() and versions(table) == new_versions
    )
    assert collect_rows(table.quarantine(), "batch_id", "reason") == {
        (2, "too_long"): 1
    }
    for entry in table.batch_report().collect():
        assert entry.rows_read == 200 + (entry.batch_id == 2)
        assert entry.rows_inserted == sum(
            row[0] == entry.batch_id for row in new_versions.elements()
        )
        assert entry.versions_closed == sum(
            row[1] == entry.batch_id - 1 for row in new_versions.elements()
        )
        assert entry.open_after == sum(
            row[0] <= entry.batch_id <= row[1] for row in new_versions.elements()
        )


@pytest.mark.parametrize(
    "commit", [1, 2, 3, 4], ids=["adopting", "undoing", "opening", "finishing"]
)
def test_restart_merges_stage_exactly_once_after_failure_at_any_commit(
    spark, open_table, exported, stop_before_commit, commit
):
    stage_df = make_df(spark, ROW_SCHEMA, [(1, "c"), (2, "a")])
    stop_before_commit(commit)
    with pytest.raises(SimulatedFailure):
        merge_stage(open_table(), stage_df, *exported, delivery=7, undo_unfinished=True)
    assert not open_table().exists() or versions(open_table()) == Counter(
        [(1, OPEN_BATCH_ID, 1, "a"), (1, OPEN_BATCH_ID, 2, "a")]
    )

    assert (
        len(
            merge_stage(
                open_table(), stage_df, *exported, delivery=7, undo_unfinished=True
            )
        )
        == 1
    )
    assert (
        merge_stage(open_table(), stage_df, *exported, delivery=7, undo_unfinished=True)
        == []
    )
    assert versions(open_table()) == Counter(
        [(1, 1, 1, "a"), (2, OPEN_BATCH_ID, 1, "c"), (1, OPEN_BATCH_ID, 2, "a")]
    )
    assert get_batch_statuses(open_table()) == [(1, "DONE"), (2, "DONE"), (9, "DONE")]


def test_adopted_version_digests_match_in_later_merges(spark, open_table, exported):
    merge_stage(open_table(), make_df(spark, ROW_SCHEMA, [(1, "b")]), *exported)
    [entry] = open_table().merge(make_df(spark, ROW_SCHEMA, [(2, "a")]))
    assert (
        entry["batch_id"],
        entry["rows_inserted"],
        entry["versions_closed"],
        entry["open_after"],
    ) == (4, 0, 0, 2)


def test_rollback_allows_reloading_later_deliveries(spark, open_table):
    table = open_table()
    table.load(make_validated_deliveries(spark, DELIVERIES))
    for _ in range(2):
        table.roll_back(2)
        assert versions(table) == Counter(
            [(1, 1, 1, "a"), (1, OPEN_BATCH_ID, 2, "a"), (2, OPEN_BATCH_ID, 1, "b")]
        )
    assert get_batch_statuses(table) == [(1, "DONE"), (2, "DONE")]
    assert collect_rows(table.quarantine(), "batch_id") == {(2,): 1}
    [entry] = table.load(make_validated_deliveries(spark, DELIVERIES))
    assert (entry["batch_id"], entry["delivery"], entry["versions_closed"]) == (
        3,
        30,
        1,
    )


def test_compact_merges_versions_split_by_key_conflicts(spark, open_table):
    table = open_table()
    table.load(
        make_validated_deliveries(
            spark, {delivery_id: [(1, "a"), (1, "b")] for delivery_id in (1, 2, 3)}
        )
    )
    assert collect_rows(table.compact(), "content", "versions_joined") == Counter(
        [("a", 3), ("b", 3)]
    )
    table.merge(make_df(spark, ROW_SCHEMA, [(1, "a")]))
    assert versions(table) == Counter([(1, OPEN_BATCH_ID, 1, "a"), (1, 3, 1, "b")])


def test_quarantine_policy_quarantines_duplicate_and_null_keys(spark, open_table):
    table = open_table(on_duplicate_keys="quarantine")
    stage_rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a")]
    table.merge(make_df(spark, ROW_SCHEMA, stage_rows))
    assert versions(table) == {(1, OPEN_BATCH_ID, 2, "a"): 1}
    assert collect_rows(table.quarantine(), "reason") == {
        ("repeated_key",): 2,
        ("null_key",): 1,
    }
    with pytest.raises(ValueError, match="taken for deleted"):
        table.merge(make_df(spark, ROW_SCHEMA, stage_rows), full_snapshot=True)


def test_fail_policy_raises_on_duplicate_keys(spark, open_table):
    table = open_table(on_duplicate_keys="fail")
    with pytest.raises(DuplicateKeyError, match="'key': 1"):
        table.merge(make_df(spark, ROW_SCHEMA, [(1, "a"), (1, "b"), (2, "a")]))
    assert (versions(table), table.store.unused_folders()) == ({}, [])


def test_table_definition_is_persisted_and_enforced(spark, open_table, tmp_path):
    with pytest.raises(ValueError, match="there is no table"):
        HistoryTable.open(spark, str(tmp_path), "NOTES")
    open_table().merge(make_df(spark, ROW_SCHEMA, []))
    assert HistoryTable.open(spark, str(tmp_path), "NOTES").definition == NOTES
    with pytest.raises(ValueError, match="was created as"):
        HistoryTable(
            spark,
            str(tmp_path),
            "NOTES",
            TableDefinition(NOTES.fields, keys=("content",)),
        ).read()


def test_rejects_definitions_without_keys_or_with_reserved_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one key column"):
        HistoryTable(spark, str(tmp_path), "NOTES", TableDefinition(NOTES.fields))
    with pytest.raises(ValueError, match="reserved"):
        HistoryTable(
            spark,
            str(tmp_path),
            "NOTES",
            TableDefinition((Field("Delivery", "long"),), ("Delivery",)),
        )
