"""Tests for replaying repaired files. The malformed files are synthetic test data."""

from collections import Counter

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.jobs.ingest import read_text_files
from loadledger.jobs.repairs import replay_repairs
from loadledger.operators.versions import OPEN_BATCH_ID
from loadledger.schemas import TableDefinition
from loadledger.sources.landing import LandingFolder
from loadledger.sources.tables import SCHEMAS
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.store import Store
from tests.support import make_df, collect_rows, write_texts

PRICES = TableDefinition.from_code("d1", key_count=0, max_length=8)


def test_replay_repairs_loads_only_new_records_and_is_idempotent(spark, tmp_path):
    files = {"1/a.csv": "id,price\n1,1.5\n2,2,5\n3,?", "2/b.csv": "id,price\n1,9"}
    originals = LandingFolder(spark, write_texts(tmp_path / "in", files), "^([0-9]+)/")
    table = HistoryTable(spark, str(tmp_path), "PRICES", PRICES)
    report_store = Store(spark, str(tmp_path / "reports"))
    table.load_files(originals, lambda landing: read_text_files(landing, "csv", PRICES))
    repaired_files_df = make_df(
        spark,
        SCHEMAS["repaired_files"],
        [
            (1, "fix.csv", "1/a.csv", 2, None, 'id,price\n01,"1.50"\n2,2.5\n3,?'),
            (2, "fix.csv", "1/a.csv", 3, None, "id,price\n2,2.5\n3,4\n3,4"),
            (3, "early.csv", "2/b.csv", 2, None, "id,price\n7,7"),
            (4, "orphan.csv", None, 3, None, "id,price\n8,8"),
        ],
    )

    assert [
        entry["batch_id"]
        for entry in replay_repairs(table, originals, repaired_files_df, report_store)
    ] == [3, 4]
    assert replay_repairs(table, originals, repaired_files_df, report_store) == []
    expected = [
        (1, 1, 1, 1.5),
        (2, OPEN_BATCH_ID, 1, 9),
        (3, OPEN_BATCH_ID, 2, 2.5),
        (4, OPEN_BATCH_ID, 3, 4),
        (4, OPEN_BATCH_ID, 3, 4),
    ]
    assert collect_rows(table.read().drop(DIGEST_COLUMN)) == Counter(expected)
    assert collect_rows(table.quarantine().where("batch_id > 2")) == {
        (3, "bad_number", "fix.csv", 4, "3,?"): 1
    }
    assert collect_rows(report_store.read("copies")) == Counter(
        [(1, "fix.csv", 1, 1, 1), (2, "fix.csv", 2, 1, 0)]
    )
    unmatched_repairs = collect_rows(
        report_store.read("unmatched"), "repair_id", "problem"
    )
    assert unmatched_repairs == Counter(
        [(3, "not_later_than_original"), (4, "no_original")]
    )
