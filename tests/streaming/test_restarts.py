"""Streams fed incrementally and restarted after a worst-case failure must match the result of a single batch."""

import os
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators.versions import OPEN_BATCH_ID
from loadledger.orders import FEED
from loadledger.plans import streams_sql
from loadledger.plans.datasets import FAKEDATA, FAKEDATA_FOLDER, RECORDS
from loadledger.schemas import TableDefinition
from loadledger.sources.landing import LandingTable
from loadledger.sources.tables import read_table, stream_table, table_path
from loadledger.streaming import loads
from loadledger.streaming.metrics import start_latest_values, start_period_statistics
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.store import Store
from tests.support import (
    assert_matches_sql,
    multiset,
    collect_rows,
    run_sql,
    write_texts,
)


def in_thirds(table: pa.Table) -> list[pa.Table]:
    return [table.take(list(range(offset, table.num_rows, 3))) for offset in range(3)]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "STORE"))


@pytest.fixture
def feed(spark, tmp_path, hostile_dir, store):
    """Stream a table's first chunk, clear the checkpoint commit log to force a replay, then restart with the rest.

    The remaining chunks are backdated by a month to simulate backfilled files.
    """

    def run_with_restart(
        table_name: str,
        start_query: Callable[[DataFrame], StreamingQuery],
        split: Callable = in_thirds,
    ) -> None:
        source_dir = Path(table_path(str(tmp_path), table_name))
        source_dir.mkdir()
        first_chunk, *remaining_chunks = split(
            pq.read_table(table_path(hostile_dir, table_name))
        )
        pq.write_table(first_chunk, source_dir / "0.parquet")
        start_query(
            stream_table(spark, str(tmp_path), table_name, bytes_per_trigger=1)
        ).awaitTermination()
        for path in Path(store.folder.path("checkpoint/commits")).iterdir():
            path.unlink()
        for i, chunk in enumerate(remaining_chunks, 1):
            pq.write_table(chunk, source_dir / f"{i}.parquet")
            os.utime(source_dir / f"{i}.parquet", (time.time() - 30 * 86400 + i,) * 2)
        query = start_query(
            stream_table(spark, str(tmp_path), table_name, bytes_per_trigger=1)
        )
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == list(
            range(len(remaining_chunks) + 1)
        )

    return run_with_restart


def test_replayed_and_resent_deliveries_are_merged_exactly_once(
    spark, tmp_path, hostile_dir, feed
):
    def split_with_overlap(records: pa.Table) -> list[pa.Table]:
        return [
            records.filter(pc.field("delivery") <= 7),
            records.filter(pc.field("delivery") >= 5),
        ]

    def open_table() -> HistoryTable:
        return HistoryTable(spark, str(tmp_path), "STORE", RECORDS)

    feed(
        "test_records",
        lambda stream_df: loads.start_history_load(stream_df, open_table()),
        split_with_overlap,
    )
    assert_matches_sql(
        open_table().read().drop(DIGEST_COLUMN),
        hostile_dir,
        streams_sql.STREAM_HISTORY_LOAD,
    )
    assert collect_rows(open_table().batch_log(), "batch_status") == {("DONE",): 12}
    assert ("late_for_delivery",) not in collect_rows(
        open_table().quarantine(), "reason"
    )


def test_late_rows_of_merged_delivery_are_quarantined(spark, tmp_path, feed):
    def make_split_delivery(records: pa.Table) -> list[pa.Table]:
        rows = [{"id": record_id, "col1": 1, "delivery": 1} for record_id in range(6)]
        return [
            pa.Table.from_pylist(chunk, records.schema)
            for chunk in (rows[:3], rows[3:], rows[3:])
        ]

    table = HistoryTable(spark, str(tmp_path), "STORE", RECORDS)
    feed(
        "test_records",
        lambda stream_df: loads.start_history_load(stream_df, table),
        make_split_delivery,
    )
    assert collect_rows(table.read(), "id") == {(0,): 1, (1,): 1, (2,): 1}
    late_rows = {
        (1, "late_for_delivery", f'{{"id":{record_id},"col1":1}}'): 1
        for record_id in (3, 4, 5)
    }
    assert collect_rows(table.quarantine(), "batch_id", "reason", "raw") == late_rows


def test_running_stream_without_delivery_numbers_loads_each_micro_batch_separately(
    spark, tmp_path
):
    table = HistoryTable(
        spark, str(tmp_path), "PAIRS", TableDefinition.from_code("s1", 0, 8)
    )
    folder = write_texts(tmp_path / "in", {"1.csv": "1,a"})
    query = loads.start_history_load(
        spark.readStream.csv(folder, table.definition.source_schema), table, "0 seconds"
    )
    try:
        query.processAllAvailable()
        Path(write_texts(tmp_path, {"2.csv": "1,b"}), "2.csv").rename(
            tmp_path / "in" / "2.csv"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(table.read().drop(DIGEST_COLUMN)) == {
        (1, 1, 1, "a"): 1,
        (2, OPEN_BATCH_ID, 1, "b"): 1,
    }


@pytest.mark.parametrize("most_listed_paths", [1000, 0], ids=["filtered", "joined"])
def test_notified_files_are_staged_exactly_once(
    spark, hostile_dir, store, feed, monkeypatch, most_listed_paths
):
    monkeypatch.setattr(
        "loadledger.sources.landing.MOST_LISTED_PATHS", most_listed_paths
    )
    landing = LandingTable.read(spark, hostile_dir)
    feed(
        "file_notices",
        lambda df: loads.start_notified_ingest(
            df, landing, FAKEDATA_FOLDER, FAKEDATA, store
        ),
    )
    assert collect_rows(store.read("stage")) == multiset(
        run_sql(hostile_dir, streams_sql.STREAM_NOTIFIED_INGEST)
    )
    unmatched_notices = run_sql(
        hostile_dir,
        "FROM file_notices ANTI JOIN landing_files ON file_location = file_path",
    )
    assert set(collect_rows(store.read("set_aside"))) == set(
        multiset(unmatched_notices)
    )


def test_feed_rows_are_routed_exactly_once(hostile_dir, store, feed):
    feed("order_feed", lambda stream_df: loads.start_feed_validation(stream_df, store))
    assert_matches_sql(
        store.read("totals"), hostile_dir, streams_sql.STREAM_FEED_VALIDATION
    )
    routed_counts = {
        (delivery, "accepted"): count
        for (delivery,), count in collect_rows(store.read("stage"), "delivery").items()
    }
    routed_counts |= collect_rows(store.read("quarantine"), "delivery", "outcome")
    assert routed_counts == {
        (row.delivery, row.outcome): row.row_count
        for row in store.read("totals").collect()
    }


def test_feed_quarantine_preserves_raw_values(store, feed):
    def make_invalid_batch(orders: pa.Table) -> list[pa.Table]:
        return [pa.Table.from_pylist([raw_row | {"delivery": 4}], orders.schema)]

    raw_row = dict.fromkeys(FEED.names) | {
        "item_type": " tea",
        "units_sold": "  ",
        "unit_cost": "",
        "order_id": "n/a",
    }
    feed(
        "order_feed",
        lambda stream_df: loads.start_feed_validation(stream_df, store),
        make_invalid_batch,
    )
    assert store.read("quarantine").toArrow().to_pylist() == [
        {"delivery": 4, "outcome": "bad_number", "as_sent": raw_row}
    ]


def test_restart_with_missing_checkpoint_raises(spark, hostile_dir, store):
    with store.transaction() as txn:
        txn.commit.notes["micro_batch"] = 3
    with pytest.raises(ValueError, match="lost its checkpoint"):
        loads.start_feed_validation(
            stream_table(spark, hostile_dir, "order_feed"), store
        )


def test_period_statistics_handle_out_of_order_points(hostile_dir, store, feed):
    feed("metric_points", lambda points_df: start_period_statistics(points_df, store))
    assert_matches_sql(
        store.read("period_statistics"),
        hostile_dir,
        streams_sql.STREAM_METRIC_PERIOD_STATS,
    )


def test_hours_without_new_points_are_not_rewritten(store, feed):
    def split_by_hour(points: pa.Table) -> list[pa.Table]:
        first_day = points.filter(pc.day(pc.field("ts")) == 10)
        return [first_day.filter(pc.hour(pc.field("ts")) == hour) for hour in (2, 3)]

    feed(
        "metric_points",
        lambda points_df: start_period_statistics(points_df, store),
        split_by_hour,
    )
    assert len(store.head().tables["period_statistics"].folders) == 2
    assert store.unused_folders() == []


def test_late_point_does_not_overwrite_newer_period(spark, hostile_dir, store, feed):
    job_runs_df = read_table(spark, hostile_dir, "job_runs")
    feed(
        "metric_points",
        lambda points_df: start_latest_values(points_df, job_runs_df, store),
    )
    columns = (
        "job_run_id",
        "metric_name",
        "job_name",
        "period_start",
        "sample_count",
        "metric_value",
    )
    assert_matches_sql(
        store.read("latest_values").select(*columns),
        hostile_dir,
        streams_sql.STREAM_RUN_METRICS_UPSERT,
    )
