"""Tests for scheduled loads from a directory on disk. The malformed files are synthetic test data."""

import os
from collections import Counter
from datetime import UTC, datetime

from loadledger.jobs.nightly import file_ledger, load_nightly
from loadledger.jobs.sales import read_orders
from loadledger.orders import ORDERS
from loadledger.sources.landing import LandingFolder
from loadledger.warehouse.history_table import HistoryTable
from tests.support import collect_rows, write_texts


def test_nightly_run_loads_unprocessed_files_regardless_of_age(spark, tmp_path):
    def write_landing_file(path: str, text: str, day: int, hour: int) -> None:
        write_texts(tmp_path / "in", {path: text})
        os.utime(
            tmp_path / "in" / path,
            (datetime(2024, 3, day, hour, tzinfo=UTC).timestamp(),) * 2,
        )

    def run_load(day: int, hour: int = 0) -> list[int]:
        entries = load_nightly(
            table,
            landing,
            lambda pending_files: read_orders(pending_files, "csv"),
            datetime(2024, 3, day, hour),
        )
        return [entry["batch_id"] for entry in entries]

    table = HistoryTable(spark, str(tmp_path), "SALES", ORDERS, track_files=True)
    landing = LandingFolder(spark, str(tmp_path / "in"), "^([0-9]+)/")
    write_landing_file("7/a.csv", "Order ID,Region\n1,x\n2,x\nbad,x", 2, 23)
    write_landing_file("7/headless.csv", "1,x\n2,x", 2, 5)
    write_landing_file("8/b.csv", "Order ID,Region\n1,y\n2,x", 3, 0)
    assert run_load(3) == [1]
    write_landing_file("5/moved.csv", "Order ID,Region\n3,x", 1, 0)
    assert (run_load(3, 23), run_load(4), run_load(9)) == ([], [2], [])

    assert collect_rows(file_ledger(table, landing)) == Counter(
        [
            ("7/a.csv", 7, 1, 3, 1, 2, 0, 1),
            ("7/headless.csv", 7, 1, 1, 1, 0, 0, 0),
            ("8/b.csv", 8, 2, 2, 0, 1, 1, 1),
            ("5/moved.csv", 5, 2, 1, 0, 1, 0, 1),
        ]
    )
    file_lineage = collect_rows(table.read(), "orderid", "source_file")
    table.compact()
    assert collect_rows(table.read(), "orderid", "source_file") == file_lineage
    table.roll_back(1)
    assert run_load(9) == [2]
