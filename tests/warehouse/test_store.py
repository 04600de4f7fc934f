from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadledger.warehouse.store import ConcurrentWriteError, Store
from tests.support import SimulatedFailure, collect_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.append("numbers", txn.write(spark.range(2)))
    return store


def ids(store: Store, table_name: str = "numbers", **options) -> list[int]:
    """Return the table's sorted IDs, using a new Store to simulate a reader in another process."""
    return sorted(
        row.id
        for row in Store(store.spark, store.folder.root)
        .read(table_name, **options)
        .collect()
    )


def test_changes_are_visible_only_after_commit(spark, store):
    with store.transaction() as txn:
        txn.append("numbers", txn.write(spark.range(1, 3)))
        assert ids(store) == [0, 1]
    assert ids(store) == [0, 1, 1, 2]


def test_failed_transaction_rolls_back_without_orphan_files(spark, store):
    with pytest.raises(SimulatedFailure), store.transaction() as txn:
        txn.replace("numbers", txn.write(spark.range(9)))
        raise SimulatedFailure
    assert (ids(store), store.unused_folders()) == ([0, 1], [])


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.append("numbers", slow_txn.write(spark.range(5, 6)))
        with Store(spark, store.folder.root).transaction() as fast_txn:
            fast_txn.append("numbers", fast_txn.write(spark.range(7, 8)))
    assert (ids(store), store.unused_folders()) == ([0, 1, 7], [])


def test_head_returns_latest_commit(spark, store):
    for i in range(12):
        with store.transaction() as txn:
            txn.commit.notes["number"] = i
        assert Store(spark, store.folder.root).head().notes == {"number": i}


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="cannot add rows"), store.transaction() as txn:
        txn.append("numbers", txn.write(spark.range(1).toDF("other")))


def test_discard_rejects_data_from_another_transaction(store):
    with pytest.raises(
        ValueError, match="not written by this transaction"
    ), store.transaction() as txn:
        txn.discard(store.head().tables["numbers"])
    assert ids(store) == [0, 1]


def test_replace_parts_overwrites_only_matching_partitions(spark, store):
    for df in (spark.range(0, 30, 5), spark.range(11, 13)):
        with store.transaction() as txn:
            txn.replace_parts("tens", df, F.floor(F.col("id") / 10))
    assert ids(store, "tens") == [0, 5, 11, 12, 20, 25]
    assert ids(store, "tens", parts={"2"}) == [20, 25]
    assert [Path(folder).name for folder in store.unused_folders()] == ["_part=1"]
    with pytest.raises(ValueError, match="kept in parts"):
        store.consolidate("tens")


def test_consolidate_preserves_rows_and_earlier_snapshots(spark, store):
    with store.transaction() as txn:
        txn.append("numbers", txn.write(spark.range(1)))
    snapshot_df = store.read("numbers")
    store.consolidate("numbers")
    assert len(store.read("numbers").inputFiles()) == 1
    assert (
        collect_rows(store.read("numbers"))
        == collect_rows(snapshot_df)
        == Counter([(0,), (0,), (1,)])
    )


def test_folder_count_stays_bounded_after_small_or_empty_appends(
    spark, store, monkeypatch
):
    monkeypatch.setattr("loadledger.warehouse.store._FOLDERS_PER_TIDYING", 3)
    for i in range(2, 9):
        with store.transaction() as txn:
            txn.append("numbers", txn.write(spark.range(i, i + 1)))
            txn.append("nothing", txn.write_unless_empty(spark.range(0)))
        assert len(store.head().tables["numbers"].folders) < 3
    assert (ids(store), store.head().tables["nothing"].folders) == (list(range(9)), ())
