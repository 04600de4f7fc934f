"""Tests for ingestion from directories on disk. The malformed files are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.jobs.generate import generate_data
from loadledger.jobs.ingest import RUNS_FOLDER, copy_csv, ingest
from loadledger.jobs.sales import export_sales, load_sales
from loadledger.jobs.screening import (
    BadRecordError,
    enforce_constraints,
    validate_and_write_records,
)
from loadledger.operators.versions import OPEN_BATCH_ID
from loadledger.orders import ORDERS
from loadledger.plans import loads_sql
from loadledger.schemas import TableDefinition
from loadledger.sources.landing import LandingFolder
from loadledger.sources.records import read_csv_by_position
from loadledger.warehouse.history_table import HistoryTable
from loadledger.warehouse.run_registry import JobRun, RunRegistry
from loadledger.warehouse.store import Store
from loadledger.workload import LoadTest
from tests.support import (
    assert_matches_sql,
    make_df,
    make_landing_table,
    collect_rows,
    run_sql,
    write_texts,
)

PAIRS = TableDefinition.from_code("s1", key_count=0, max_length=3)
ONE_BAD_LINE = {"pairs.csv": "id,col1\n1,a\n\nx,b\n"}


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_ingests_generated_data_into_both_targets_and_records_runs(
    spark, tmp_path, file_format
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for target in ("warehouse", "files"):
        load_test = LoadTest("small", input_dir, file_format, "l1s1d1b1", target=target)
        generated_df = generate_data(
            spark, 50, load_test.definition, input_dir, 2, file_format
        ).rows
        result = ingest(
            spark, load_test, output_dir, JobRun(f"to_{target}", job_run_id=target)
        )
        assert result.records_read == 50
        assert collect_rows(result.rows.to(generated_df.schema)) == collect_rows(
            generated_df
        )
        assert (tmp_path / "out" / load_test.destination).is_dir()
    runs = collect_rows(
        RunRegistry(spark, f"{output_dir}/{RUNS_FOLDER}").job_runs(),
        "job_name",
        "job_run_id",
        "run_state",
    )
    assert runs == Counter(
        (f"to_{target}", target, "SUCCEEDED") for target in ("warehouse", "files")
    )


def test_only_successful_run_ids_are_added_to_workflow_run_properties(spark, tmp_path):
    registry = RunRegistry(spark, str(tmp_path / RUNS_FOLDER))
    with registry.recording(JobRun("load", "w1", "good")):
        pass
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest(
            spark,
            LoadTest("t", str(tmp_path / "absent"), "csv", "s1"),
            str(tmp_path),
            JobRun("load", "w1", "bad"),
        )
    assert collect_rows(registry.job_runs(), "job_run_id", "run_state") == {
        ("good", "SUCCEEDED"): 1,
        ("bad", "FAILED"): 1,
    }
    properties_by_run = {"w1": '{"load":"old","a":"b"}', "w2": "?"}
    runs_df = make_df(
        spark,
        "workflow_run_id STRING, run_properties STRING",
        properties_by_run.items(),
    )
    assert collect_rows(registry.with_run_ids(runs_df)) == Counter(
        [("w1", '{"a":"b","load":"good"}'), ("w2", "?")]
    )


def test_copy_csv_counts_rows_and_writes_headers(spark, tmp_path):
    input_dir = write_texts(tmp_path / "in", ONE_BAD_LINE)
    assert (
        copy_csv(
            spark, input_dir, PAIRS.source_schema.json(), str(tmp_path / "out")
        ).records_read
        == 2
    )
    assert [path.read_text() for path in tmp_path.glob("out/*.csv")] == [
        "id,col1\n1,a\n,b\n"
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_sales_load_from_folder_matches_load_from_table(
    spark, tmp_path, sample_dir, file_format
):
    landing_files = run_sql(
        sample_dir, "FROM landing_files WHERE file_path LIKE 'sales/%'"
    ).to_pylist()
    files = {
        f"{file['delivery']}/{file['file_path']}": file["file_text"]
        for file in landing_files
    }
    table = HistoryTable(spark, str(tmp_path), "SALES", ORDERS)
    load_sales(
        spark,
        "",
        file_format,
        table,
        LandingFolder(spark, write_texts(tmp_path / "in", files), "^([0-9]+)/"),
    )
    reference_sql = {
        "csv": loads_sql.SALES_CSV_LOAD,
        "json": loads_sql.SALES_JSON_LOAD,
    }[file_format]
    assert_matches_sql(table.read().drop(DIGEST_COLUMN), sample_dir, reference_sql)
    rejected_rows = table.quarantine().collect()
    assert rejected_rows
    assert all(row.reason and row.file_path in files for row in rejected_rows)


def test_sales_parquet_load_reads_recursively_and_normalizes_column_names(
    spark, tmp_path
):
    files = {
        "drop1/a.parquet": {"Item Type": ["tea", "rice"], "Order Id": ["1", None]},
        "drop1/deep/er/b.parquet": {
            "ORDER_ID": [" 2"],
            "ITEM_TYPE": ["salt"],
            "Units_Sold": [" "],
        },
        "drop2/c.parquet": {"Order_Id": ["1", "x"], "Item_Type": ["mint", "oil"]},
        "drop2/keyless.parquet": {"Item_Type": ["soap"]},
    }
    for path, columns in files.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "in" / path)
    table = HistoryTable(spark, str(tmp_path), "SALES", ORDERS)
    load_sales(
        spark,
        "",
        "parquet",
        table,
        LandingFolder(spark, str(tmp_path / "in"), "drop([0-9]+)/"),
    )
    expected = [
        (1, 1, 1, "tea"),
        (1, OPEN_BATCH_ID, None, "rice"),
        (1, OPEN_BATCH_ID, 2, "salt"),
        (2, OPEN_BATCH_ID, 1, "mint"),
    ]
    assert collect_rows(
        table.read(), "batchid_in", "batchid_out", "orderid", "itemtype"
    ) == Counter(expected)
    expected_rejections = [
        ("drop2/c.parquet", "bad_integer"),
        ("drop2/keyless.parquet", "header_lacks_orderid"),
    ]
    assert collect_rows(table.quarantine(), "file_path", "reason") == Counter(
        expected_rejections
    )


def test_ingests_parquet_from_nested_delivery_partitions(spark, tmp_path):
    df = make_df(
        spark, "id BIGINT, col1 STRING, delivery INT", [(1, "a", 3), (1, "b", 8)]
    )
    df.write.partitionBy("delivery").parquet(str(tmp_path / "in" / "deep"))
    result = ingest(
        spark,
        LoadTest("t", str(tmp_path / "in"), "parquet", "s1", 0),
        str(tmp_path),
        JobRun("load"),
    )
    assert collect_rows(result.rows.drop(DIGEST_COLUMN)) == Counter(
        [(1, 1, 1, "a"), (2, OPEN_BATCH_ID, 1, "b")]
    )


def test_late_file_for_completed_delivery_is_quarantined_once(spark, tmp_path):
    def write_and_load(files: dict[str, str]) -> None:
        load_sales(
            spark,
            "",
            "csv",
            table,
            LandingFolder(spark, write_texts(tmp_path / "in", files), "drop([0-9]+)/"),
        )

    table = HistoryTable(spark, str(tmp_path), "SALES", ORDERS)
    write_and_load({"drop1/a.csv": "Order ID\n1"})
    write_and_load({"drop1/late.csv": "Order ID\n2", "drop2/b.csv": "Order ID\n3"})
    version_before_rerun = table.store.head().version
    write_and_load({})
    assert table.store.head().version == version_before_rerun
    assert collect_rows(table.read(), "batchid_in", "orderid") == Counter(
        [(1, 1), (2, 3)]
    )
    assert collect_rows(table.quarantine()) == {
        (1, "late_for_delivery", "drop1/late.csv", None, '{"orderid":2}'): 1
    }


def test_json_load_quarantines_blank_lines_and_copy_preserves_raw_nested_values(
    spark, tmp_path
):
    nested_json = '[1, 2.50, {"k" : "\\u00e9"}]'
    line = f'{{"id": 1, "col1": {nested_json}}}'
    input_dir = write_texts(tmp_path / "in", {"a.json": f"{line}\n\n  \n"})
    output_dir = str(tmp_path)
    copy_result = ingest(
        spark,
        LoadTest("t", input_dir, "json", "s1", target="files"),
        output_dir,
        JobRun("copy"),
    )
    assert collect_rows(copy_result.rows) == {(1, nested_json): 1}
    assert (
        ingest(
            spark, LoadTest("t", input_dir, "json", "s1"), output_dir, JobRun("load")
        ).records_read
        == 2
    )
    rejected_rows = collect_rows(
        HistoryTable.open(spark, output_dir, "t_JSON_PYTHON").quarantine(),
        "reason",
        "line_no",
        "raw",
    )
    assert rejected_rows == Counter(
        [("not_text", 1, line), ("malformed_json", 3, "  ")]
    )


def test_export_supports_partitioned_output(spark, tmp_path):
    feed_df = make_df(
        spark, "id STRING, col1 STRING, delivery INT", [(" 1", "a", 1), ("x", "b/c", 1)]
    )
    exported_df = export_sales(
        feed_df, PAIRS.source_schema.json(), str(tmp_path), folder_keys=["col1"]
    )
    assert collect_rows(exported_df) == Counter([(1, "a"), (None, "b/c")])
    assert len(list(tmp_path.glob("col1=*"))) == 2


@pytest.mark.parametrize(
    ("on_bad", "good"),
    [
        ("quarantine", [(1, "a")]),
        ("drop", [(1, "a")]),
        ("null", [(1, "a"), (None, "b")]),
    ],
)
def test_validation_applies_bad_record_policy(spark, tmp_path, on_bad, good):
    store = Store(spark, str(tmp_path))
    validate_and_write_records(
        read_csv_by_position(make_landing_table(spark, ONE_BAD_LINE), PAIRS.names),
        PAIRS,
        store,
        on_bad,
    )
    assert collect_rows(store.read("good"), *PAIRS.names) == Counter(good)
    assert store.unused_folders() == []
    if on_bad == "quarantine":
        assert collect_rows(store.read("quarantine"), "rejection.*") == {
            ("bad_integer", "pairs.csv", 4, "x,b"): 1
        }


def test_validation_raises_on_bad_record_with_fail_policy(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(BadRecordError, match="x,b"):
        validate_and_write_records(
            read_csv_by_position(make_landing_table(spark, ONE_BAD_LINE), PAIRS.names),
            PAIRS,
            store,
            "fail",
        )
    assert store.head().tables == {}


def test_constraints_route_each_row_to_exactly_one_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    enforce_constraints(
        make_df(
            spark, "id BIGINT, col1 STRING", [(1, "😀😀😀"), (1, None), (None, "abcd")]
        ),
        PAIRS,
        store,
    )
    assert collect_rows(store.read("good")) == Counter([(1, "😀😀😀"), (1, None)])
    assert collect_rows(store.read("bad")) == {
        (None, "abcd", "id_null,col1_too_long"): 1
    }
