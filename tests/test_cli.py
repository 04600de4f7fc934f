import json
from collections import Counter

import pytest

from loadledger.cli import main
from loadledger.plans.catalog import named_queries
from loadledger.plans.merges_sql import STAGE_MERGE_RESTART
from loadledger.schemas import TableDefinition
from loadledger.sources.tables import table_path
from tests.support import assert_matches_sql, collect_rows, write_texts

PAIR_SCHEMA = TableDefinition.from_code(
    "l1s1", key_count=1, max_length=64, legacy=True
).source_schema.json()


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_queries_command_lists_all_queries_with_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("queries").splitlines())
    assert list(descriptions) == list(named_queries())
    assert "dry run" in run("queries", "merge_preview")


def test_query_command_prints_results(run, sample_dir):
    assert "unsupported" in run("query", "landing_inventory", sample_dir)


def test_generated_data_can_be_ingested(run, tmp_path):
    run("generate", tmp_path / "in", "--rows", 25, "--schema", "l1s2d2", "--files", 2)
    output = run(
        "ingest",
        tmp_path / "in",
        tmp_path / "out",
        "--name",
        "five",
        "--schema",
        "l1s2d2",
    )
    assert output.endswith("read 25 records into five_CSV_PYTHON\n")


def test_copy_csv_with_explicit_schema(run, tmp_path):
    folder = write_texts(tmp_path / "in", {"a.csv": "id,note\n1,a\n2,b"})
    assert (
        run("copy-csv", folder, tmp_path / "out", "--schema", PAIR_SCHEMA)
        == "read 2 records\n"
    )


@pytest.mark.parametrize("schema", ["l1s1", PAIR_SCHEMA], ids=["code", "document"])
def test_load_documents_accepts_schema_code_or_json(run, tmp_path, schema):
    folder = write_texts(
        tmp_path / "in",
        {"a.json": '[{"Column_1": 1, "Column_2": "a"},\n{"Column_2": "no key"}]'},
    )
    entry = json.loads(
        run("load-documents", folder, tmp_path, "PAIRS", "--schema", schema)
    )
    assert (entry["rows_inserted"], entry["rows_rejected"]) == (1, 1)


def test_stream_resumes_from_checkpoint(run, tmp_path, hostile_dir):
    for _ in range(2):
        assert "accepted" in run(
            "stream", "stream_feed_validation", hostile_dir, tmp_path
        )
    assert len(list(tmp_path.glob("commits/*.json"))) == 1


def test_sales_can_be_loaded_rolled_back_and_read(run, spark, tmp_path):
    files = {
        "drop1/a.csv": "Order ID,Country\n1,Tuvalu",
        "drop5/a.csv": "country,order_id\nNauru,1",
    }
    folder = write_texts(tmp_path / "in", files)
    entries = run(
        "load-sales", folder, tmp_path, "--delivery-pattern", "drop([0-9]+)/"
    ).splitlines()
    assert [json.loads(entry)["delivery"] for entry in entries] == [1, 5]
    assert "Tuvalu" in run("read", tmp_path, "SALES_CSV", "--as-of", 1)
    run("roll-back", tmp_path, "SALES_CSV", 1)
    run("read", tmp_path, "SALES_CSV", "--output", tmp_path / "current")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "current")), "orderid", "country"
    ) == Counter([(1, "Tuvalu")])


def test_staged_orders_can_be_merged_into_exported_history(
    run, spark, tmp_path, hostile_dir
):
    stage, history, log = (
        table_path(hostile_dir, name)
        for name in ("order_stage", "order_history", "batch_log")
    )
    run(
        "merge-orders",
        stage,
        tmp_path,
        "--exported-history",
        history,
        "--exported-log",
        log,
        "--undo-unfinished",
    )
    run(
        "read",
        tmp_path,
        "ORDER_HISTORY",
        "--view",
        "versions",
        "--output",
        tmp_path / "all",
    )
    versions_df = spark.read.parquet(str(tmp_path / "all")).drop("message_digest")
    assert_matches_sql(versions_df, hostile_dir, STAGE_MERGE_RESTART)


def test_invalid_input_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "ingest",
            tmp_path,
            tmp_path,
            "--name",
            "five",
            "--schema",
            "l1",
            "--source",
            "queue",
        )
    assert exc_info.value.code == 2
    assert "cannot load from 'queue'" in capsys.readouterr().err
