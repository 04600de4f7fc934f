"""Test Spark's built-in readers and writers with the library's format options. The malformed files are synthetic."""

from collections import Counter

import pytest
from pyspark import SparkContext
from pyspark.sql.types import StructType

from loadledger.sources.files import (
    FORMATS,
    read_written_files,
    read_files,
    repartition_small_scan,
    write_files,
    write_if_absent,
)
from tests.hostile_tables import TEXTS
from tests.support import make_df, get_physical_plan, collect_rows, write_texts

SCHEMA = StructType().add("id", "long").add("price", "double")
DECIMAL_COMMA = {"prices.csv": "id,price\r\n1,1.25\r\n2,1,5\r\n"}


@pytest.mark.parametrize("file_format", FORMATS)
def test_text_round_trips(spark, tmp_path, file_format):
    df = make_df(
        spark, "id BIGINT, text STRING", enumerate(text for text in TEXTS if text != "")
    )
    write_files(df, str(tmp_path), file_format, file_count=2)
    assert len(list(tmp_path.glob("part-*"))) == 2
    assert collect_rows(
        read_written_files(spark, str(tmp_path), file_format, df.schema)
    ) == collect_rows(df)


@pytest.mark.parametrize(
    ("on_bad", "expected"),
    [
        ("null", [(1, 1.25), (2, 1.0)]),
        ("drop", [(1, 1.25)]),
        ("quarantine", [(1, 1.25, None), (2, 1.0, "2,1,5")]),
    ],
)
def test_malformed_record_handling_follows_on_bad_mode(
    spark, tmp_path, on_bad, expected
):
    df = read_files(
        spark, write_texts(tmp_path, DECIMAL_COMMA), "csv", SCHEMA, on_bad=on_bad
    )
    assert collect_rows(df) == Counter(expected)


def test_malformed_record_raises_in_fail_mode(spark, tmp_path):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(
            spark, write_texts(tmp_path, DECIMAL_COMMA), "csv", SCHEMA, on_bad="fail"
        ).collect()


def test_header_schema_mismatch_raises(spark, tmp_path):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_files(
            spark,
            write_texts(tmp_path, {"swapped.csv": "price,id\n1,2\n"}),
            "csv",
            SCHEMA,
        ).collect()


def test_recursive_csv_read_without_schema_returns_strings(spark, tmp_path):
    input_dir = write_texts(
        tmp_path,
        {"a.csv": "Unit Price\n007\n", "deep/down/b.csv": 'Unit Price\n"1,5"\n'},
    )
    df = read_files(spark, input_dir, "csv", recursive=True)
    assert (df.dtypes, collect_rows(df)) == (
        [("Unit Price", "string")],
        Counter([("007",), ("1,5",)]),
    )


def test_reads_multiline_json(spark, tmp_path):
    input_dir = write_texts(
        tmp_path, {"a.json": '[\n{"id": 1,\n"price": 2.5},\n{"id": 2}\n]'}
    )
    assert collect_rows(
        read_files(spark, input_dir, "json", SCHEMA, multiline=True)
    ) == Counter([(1, 2.5), (2, None)])


def test_write_if_absent_skips_directory_containing_any_file(spark, tmp_path):
    (tmp_path / "empty" / "inner").mkdir(parents=True)
    assert write_if_absent(spark.range(1), str(tmp_path / "empty"), "csv")
    assert not write_if_absent(
        spark.range(1), write_texts(tmp_path / "used", {"deep/_marker": ""}), "csv"
    )
    assert [path.name for path in (tmp_path / "used").iterdir()] == ["deep"]


@pytest.mark.parametrize(
    ("megabytes", "shuffled"), [(0, False), (6, True), (30, False)]
)
def test_repartitions_only_when_scan_would_leave_most_cores_idle(
    spark, tmp_path, monkeypatch, megabytes, shuffled
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    with (tmp_path / "data").open("wb") as file:
        file.truncate(megabytes * 2**20)
    assert (
        "Exchange"
        in get_physical_plan(
            repartition_small_scan(spark.read.text(str(tmp_path)), str(tmp_path))
        )
    ) == shuffled


def test_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown file format 'xml'"):
        read_files(spark, str(tmp_path), "xml")
