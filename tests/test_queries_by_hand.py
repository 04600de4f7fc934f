"""Test named queries against hand-computed results, using small synthetic inputs with one row per rule."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from loadledger.operators.versions import OPEN_BATCH_ID
from loadledger.plans.catalog import named_queries
from loadledger.sources.tables import SCHEMAS
from loadledger.warehouse.store import Store
from tests.hostile_tables import write_table
from tests.support import collect_rows

APRIL = datetime(2024, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables given as space-separated column names followed by rows. Omitted columns are null."""

    def run_query(query_name: str, *columns: str, **tables: list) -> Counter:
        for name, (header, *rows) in tables.items():
            records = [dict(zip(header.split(), row, strict=True)) for row in rows]
            write_table(
                tmp_path,
                name,
                [
                    tuple(map(record.get, SCHEMAS[name].split()[::2]))
                    for record in records
                ],
            )
        return collect_rows(named_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def at(minute: int) -> datetime:
    return datetime(2024, 3, 17, 2) + timedelta(minutes=minute)


def test_batch_log_open_appends_to_persisted_log(run, spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "store"))
    monkeypatch.setattr("loadledger.plans.batches.scratch_store", lambda *_: store)
    log = [
        ("A", 1, "DONE"),
        ("A", 5, "INITIALIZED"),
        ("A", 5, "INITIALIZED"),
        ("a", 2, "DONE"),
    ]
    opened_rows = run(
        "batch_log_open", batch_log=["tablename batch_id batch_status", *log]
    )
    next_ids = {"A": 6, "a": 3, "FIRST_LOAD": 1}
    assert opened_rows == Counter(
        (table, batch_id, APRIL, APRIL, None, "INITIALIZED")
        for table, batch_id in next_ids.items()
    )
    existing_rows = Counter(
        (table, batch_id, None, None, None, status) for table, batch_id, status in log
    )
    assert collect_rows(store.read("batch_log")) == opened_rows + existing_rows


def test_batch_log_close_updates_all_rows_of_latest_open_batch(run):
    unchanged = [
        ("A", 1, "INITIALIZED", None),
        ("A", 3, "DONE", at(1)),
        ("B", 1, "initialized", None),
    ]
    log = [
        "tablename batch_id batch_status end_ts",
        *unchanged,
        ("A", 2, "INITIALIZED", None),
        ("A", 2, "DONE", at(0)),
    ]
    assert run("batch_log_close", *log[0].split(), batch_log=log) == Counter(
        unchanged + [("A", 2, "DONE", APRIL)] * 2
    )


def test_batch_log_audit(run):
    log = [
        "tablename batch_id start_ts end_ts batch_status",
        *[("A", 1, at(0), at(10), "DONE")] * 2,
        ("A", 1, at(5), None, "INITIALIZED"),
        ("A", 4, at(10), None, "INITIALIZED"),
        ("B", 7, at(1), at(2), "INITIALIZED"),
        ("B", 8, at(1), at(2), "INITIALIZED"),
    ]
    assert run("batch_log_audit", batch_log=log) == Counter(
        [("A", 3, 1, 1, 1, 2, 1), ("B", 2, None, 2, 0, 0, 0)]
    )


def test_as_of_time_uses_latest_batch_completed_by_timestamp(run):
    log = [
        "tablename batch_id end_ts batch_status",
        ("OTHER", 9, at(0), "DONE"),
        ("ORDER_HISTORY", 3, at(3), "DONE"),
    ]
    log += [
        ("ORDER_HISTORY", 4, at(0), "INITIALIZED"),
        ("ORDER_HISTORY", 5, None, "DONE"),
    ]
    history = [
        "batchid_in batchid_out orderid",
        (1, 1, 1),
        (1, 2, 2),
        (2, OPEN_BATCH_ID, None),
        (2, OPEN_BATCH_ID, None),
        (3, OPEN_BATCH_ID, 2),
    ]
    assert run("history_as_of_time", batch_log=log, order_history=history) == {}
    log += [("ORDER_HISTORY", 2, at(2), "DONE")] * 2
    assert run("history_as_of_time", "as_of_batch", "orderid", batch_log=log) == {
        (2, 2): 1,
        (2, None): 2,
    }


def test_field_changes_require_one_old_and_one_new_version(run):
    history = [
        "batchid_in batchid_out orderid region unitssold unitprice",
        *[(1, 1, 1, "", 5, Decimal("0.5"))] * 2,
        (2, OPEN_BATCH_ID, 1, None, 5, Decimal(-12)),
        *[(1, 1, 2, region, 1, None) for region in "ab"],
        (2, OPEN_BATCH_ID, 2, "c", 1, None),
        (1, 1, None, "a", 1, None),
        (2, OPEN_BATCH_ID, None, "b", 1, None),
    ]
    expected = [(1, 2, "region", "", None), (1, 2, "unitprice", "0.5000", "-12.0000")]
    assert run("history_field_changes", order_history=history) == Counter(expected)


def test_history_integrity_audit(run):
    intervals = {
        1: [(1, 2), (3, OPEN_BATCH_ID)],
        2: [(1, 3), (3, OPEN_BATCH_ID)],
        3: [(1, 1), (5, OPEN_BATCH_ID), (4, 2)],
        4: [(1, OPEN_BATCH_ID), (1, OPEN_BATCH_ID)],
        5: [(3, 2)],
        None: [(1, 1)],
    }
    history = [
        "orderid batchid_in batchid_out",
        *(
            (order_id, *interval)
            for order_id in intervals
            for interval in intervals[order_id]
        ),
    ]
    expected = [
        (2, 2, 1, 0, 2, 0),
        (3, 3, 1, 1, 0, 3),
        (4, 2, 2, 0, 2, 0),
        (5, 1, 0, 1, 0, 0),
    ]
    assert run("history_integrity_audit", order_history=history) == Counter(expected)


def test_batch_totals(run):
    history = [
        "batchid_in batchid_out orderid totalrevenue",
        (1, 2, 1, 10),
        (1, 2, 1, 10),
        (3, OPEN_BATCH_ID, None, None),
    ]
    history += [(6, 4, 2, 99)]
    expected = [
        (1, 2, 0, 2, 1, 20),
        (3, 1, 2, 1, 0, 0),
        (5, 0, 1, 1, 0, 0),
        (6, 1, 0, 1, 0, 0),
    ]
    assert run("history_batch_totals", order_history=history) == Counter(expected)


def test_revenue_restatement(run):
    history = [
        "batchid_in batchid_out country orderdate totalrevenue totalprofit",
        (1, 12, "X", "2/29/2024", 10, 1),
        (13, OPEN_BATCH_ID, "X", "02/01/2024", 25, None),
        (1, 11, "gone", "1/1/2024", 5, 5),
        (12, OPEN_BATCH_ID, None, "2/29/2023", 7, 2),
        (13, OPEN_BATCH_ID, "x", " 1/1/2024", None, 3),
    ]
    assert run("revenue_restatement", order_history=history) == Counter(
        [
            ("X", "2024-02", 1, 1, 10, 25, 15, -1),
            (None, None, 1, 1, 7, 7, 0, 0),
            ("x", None, 0, 1, 0, 0, 0, 3),
        ]
    )


def test_merge_dry_run_queries(run):
    history = [
        "batchid_in batchid_out orderid region message_digest",
        (1, OPEN_BATCH_ID, 2, "a", None),
        (1, 3, 3, "a", "d"),
    ]
    history += [
        (batch_id, OPEN_BATCH_ID, order_id, "a", "d")
        for batch_id, order_id in enumerate([1, 4, 5, None, 6, 6])
    ]
    actions = [
        (1, "a", "skip"),
        (1, "a", "skip"),
        (2, "a", "insert_new"),
        (3, "a", "insert_new"),
    ]
    actions += [
        (4, "A", "insert_changed"),
        (5, "a", "reinsert"),
        (5, None, "insert_changed"),
        (5, "a", "reinsert"),
    ]
    actions += [(None, "a", "insert_null_key")]
    stage = ["orderid region", *(row[:2] for row in actions)]
    preview = run(
        "merge_preview",
        "orderid",
        "region",
        "action",
        order_history=history,
        order_stage=stage,
    )
    assert preview == Counter(actions)
    assert run("merge_rerun_churn") == Counter([(5, 3, 3), (None, 0, 1)])
    assert run("orders_missing_from_stage") == {(6, 2, 5, None): 1}


def test_delivery_diff_compares_distinct_values_per_key(run):
    deliveries = {
        1: [0.0, math.nan],
        2: [math.nan, -0.0, -0.0],
        4: [0.0],
        5: [1e-9],
        7: [math.nan, 0.0],
    }
    records = [
        "delivery id col1 col4",
        (1, None, 1, 0.0),
        *((d, 1, 1, value) for d in deliveries for value in deliveries[d]),
    ]
    expected = [
        (1, None, "new"),
        (2, 1, "unchanged"),
        (4, 2, "changed"),
        (5, 4, "changed"),
        (7, 5, "reverted"),
    ]
    assert run(
        "delivery_diff", "delivery", "previous_delivery", "status", test_records=records
    ) == Counter(expected)


def test_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(run):
    records = [
        "delivery id col1 col2 col4",
        (1, 1, 1, "a", 0.0),
        (1, 1, 1, "a", -0.0),
        (2, 1, 1, "b", 0.0),
    ]
    records += [(1, 1, 2, text, math.nan) for text in ("", None, None)] + [
        (1, 1, None, "a", 0.0)
    ] * 2
    assert run("duplicate_keys", test_records=records) == Counter(
        [(1, 1, 1, 2, 1, False), (1, 1, 2, 3, 2, True)]
    )


def test_csv_header_check(run):
    cases = {
        '\r\n"ID",Col 1,col_2,col3,col4\n1': (5, 0, 0, "ok"),
        "col1,id,col2,col3,col4": (5, 0, 0, "reordered"),
        "id,col1,col2,col3,col4,id": (6, 0, 0, "mismatch"),
        "id,,x,x": (4, 4, 3, "mismatch"),
        "1,2": (2, 5, 2, "no_header"),
        "\n": (0, 5, 0, "empty"),
    }
    files = ["file_path file_text", ("other/a.csv", "id"), ("plain/a.txt", "id")]
    files += [(f"plain/{i}.csv", text) for i, text in enumerate(cases)]
    expected = Counter(
        (f"plain/{i}.csv", *result) for i, result in enumerate(cases.values())
    )
    assert run("csv_header_check", landing_files=files) == expected


def test_format_reconcile_compares_typed_values_per_delivery(run):
    files = [
        "file_path delivery file_text",
        ("fakedata/a.csv", 1, "header\n+1,2,a,,1.50,-0.0,surplus\n3,x\n3,x\n4"),
        (
            "fakedata/b.json",
            1,
            '{"id":1,"col1":2,"col2":"a","col3":"","col4":15e-1,"col5":0}\n{"id":3,"col1":"7"}\n{',
        ),
        ("fakedata/c.json", 2, '{"id":4,"col2":5}'),
    ]
    actual = run(
        "format_reconcile",
        "delivery",
        "id",
        "col2",
        "csv_rows",
        "json_rows",
        landing_files=files,
    )
    assert actual == Counter(
        [(1, 3, None, 2, 1), (1, 4, None, 1, 0), (2, 4, None, 0, 1)]
    )


def test_json_schema_discovery_infers_fields_and_classifies_drift(run):
    files = [
        "file_path delivery file_text",
        (
            "fakedata/a.json",
            1,
            '{"n": "x", "n": 1, "gone": [1], "t": true}\n{}\n[{"n": 1}]',
        ),
        ("fakedata/b.json", 2, "broken"),
        (
            "fakedata/c.json",
            4,
            '{"\\u006e": 9223372036854775808, "new": null, "t": false}\n{"n": -0}',
        ),
        ("loose.json", 1, '[{"m": 1e3},\n{"m": "true"}]'),
    ]
    assert run("json_schema_discovery", landing_files=files) == Counter(
        [
            ("fakedata", 1, "n", 1, 0, 0, 1, 0, 0, 0, "long", "first"),
            ("fakedata", 1, "gone", 1, 0, 0, 0, 0, 0, 1, "nested", "first"),
            ("fakedata", 1, "t", 1, 0, 1, 0, 0, 0, 0, "boolean", "first"),
            ("fakedata", 4, "n", 0, 0, 0, 1, 1, 0, 0, "double", "retyped"),
            ("fakedata", 4, "gone", 2, 0, 0, 0, 0, 0, 0, "unknown", "dropped"),
            ("fakedata", 4, "new", 1, 1, 0, 0, 0, 0, 0, "unknown", "added"),
            ("fakedata", 4, "t", 1, 0, 1, 0, 0, 0, 0, "boolean", "same"),
            ("", 1, "m", 0, 0, 0, 0, 1, 1, 0, "mixed", "first"),
        ]
    )


def test_sales_rule_check_flags_each_violation(run):
    stage = [
        "orderid orderdate shipdate unitssold unitprice unitcost totalrevenue totalcost totalprofit",
        (1, "1/2/2024", "01/02/2024", 2, 5, 3, 10, 6, 4),
        (2, None, "1/1/2024", None, 5, 3, 11, None, 4),
        (3, "10/1/2024", "9/1/2024", 2, 5, 3, 11, 6, 5),
        (None, "2024-01-02", "1/1/2020", 2, 5, 3, 10, 7, 4),
    ]
    flags = (
        "revenue_wrong",
        "cost_wrong",
        "profit_wrong",
        "date_unreadable",
        "shipped_early",
    )
    expected = [
        (3, True, False, False, False, True),
        (None, False, True, True, True, False),
    ]
    assert run("sales_rule_check", "orderid", *flags, order_stage=stage) == Counter(
        expected
    )


def test_rounding_loss_rounds_half_away_from_zero(run):
    midpoint = Decimal("2.5")
    stage = [
        "country unitcost totalrevenue totalprofit",
        *[("X", 1, midpoint, -midpoint)] * 2,
        ("X", 1, 1, None),
    ]
    expected = [
        ("X", None, 3, 2, 6, 7, -5, -6),
        (None, None, 1, 1, None, None, None, None),
    ]
    assert run(
        "whole_number_rounding_loss", order_stage=[*stage, (None, midpoint, None, None)]
    ) == Counter(expected)


def test_feed_cast_rejects_lists_each_invalid_value(run):
    feed = [
        "order_id item_type region units_sold unit_cost",
        (" 1 ", "é" * 64, "x" * 128, " ", "+1.50"),
    ]
    feed += [("1.0", "x" * 65, "", "9" * 19, ".5")]
    actual = run(
        "feed_cast_rejects", "order_id", "field_name", "reason", order_feed=feed
    )
    reasons = dict.fromkeys(["order_id", "units_sold"], "bad_integer")
    reasons |= {"item_type": "too_long", "unit_cost": "bad_number"}
    assert actual == Counter(("1.0", *reject) for reject in reasons.items())


def test_workflow_run_routing(run):
    defaults = {
        "TestName": "t",
        "TestOutdir": "d",
        "TestFormat": "csv",
        "TestSource": "files",
        "TestTarget": "warehouse",
    }
    cases = {
        "merge": ({}, ("dcsv/baseline/", "t_CSV_PYTHON", 2, False)),
        "copy": (
            {"TestTarget": "files", "TestFormat": "json"},
            ("djson/baseline/", "t_json_Python/", 0, True),
        ),
        "incomplete": ({"TestName": "", "TestFormat": "xml"}, (None,) * 4),
        "bad_format": ({"TestFormat": "CSV", "TestSource": "queue"}, (None,) * 4),
        "unsupported": ({"TestSource": "warehouse"}, (None,) * 4),
    }
    runs = [
        "workflow_run_id run_properties",
        *((name, json.dumps(defaults | cases[name][0])) for name in cases),
    ]
    files = [
        "file_path",
        ("dcsv/baseline/a",),
        ("dcsv/baseline/deep/b",),
        ("dcsv/baseline",),
        ("x/dcsv/baseline/c",),
    ]
    expected = Counter((name, name, *result) for name, (_, result) in cases.items())
    assert run("test_run_routes", workflow_runs=runs, landing_files=files) == expected


def test_rejects_are_counted_per_file_and_reason(run):
    files = [
        "file_path delivery file_text",
        ("sales/a.csv", 1, "Order ID,Unit Cost\n1,2\n\nx,y\n3\n4,y\nz,1"),
    ]
    files += [("sales/b.csv", 2, "1,2\n3,4")]
    assert run("sales_file_rejects", landing_files=files) == Counter(
        [
            (1, "sales/a.csv", "bad_integer", 2, 4),
            (1, "sales/a.csv", "field_count", 1, 5),
            (1, "sales/a.csv", "bad_number", 1, 6),
            (2, "sales/b.csv", "header_lacks_orderid", 2, 1),
        ]
    )


def test_notices_are_reconciled_with_files(run):
    notices = [
        "message_id file_location sent_at",
        *[("m1", "a", at(2))] * 3,
        ("m2", "a", at(1)),
        ("m3", "B", at(3)),
    ]
    files = ["file_path modified_at", ("a", at(0)), ("b", at(9))]
    actual = run(
        "file_notice_reconcile",
        file_notices=[*notices, ("m4", None, at(0))],
        landing_files=files,
    )
    assert actual == Counter(
        [
            ("a", "announced", 2, 2, at(1), at(0)),
            ("b", "unannounced", 0, 0, None, at(9)),
            ("B", "missing", 1, 0, at(3), None),
        ]
    )


def test_arrival_delay_thresholds_are_exclusive(run):
    points = [
        "job_name ts received_at metric_value",
        ("j", at(0), at(999), math.nan),
        (None, at(1), at(0), 1.0),
    ]
    points += [("j", at(0), at(minutes), 1.0) for minutes in (5, 6, 180, 181)]
    assert run("metric_arrival_delays", metric_points=points) == Counter(
        [("j", 4, 3, 1, 10860), (None, 1, 0, 0, -60)]
    )
