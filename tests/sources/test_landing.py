"""Tests for table- and folder-backed landing stores and their record readers. Malformed files are synthetic."""

import os
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadledger.operators.landing_checks import build_inventory
from loadledger.schemas import TableDefinition
from loadledger.skew import BROADCAST_SETTING
from loadledger.sources.landing import LandingFolder
from loadledger.sources.records import (
    read_csv_by_header,
    read_json_documents,
    read_json_documents_by_normalized_name,
)
from tests.support import (
    make_landing_table,
    get_physical_plan,
    collect_rows,
    settings,
    write_texts,
)

LINE_COLUMNS = ("file_path", "line_no", "line", "header", "is_header")


def unchanged(header):
    return header


def long_text(seed: int) -> str:
    rng = random.Random(seed)
    lines = [rng.choice(["", f"é{i},a\rb", "x" * 700]) for i in range(150)]
    return "\n" * 5000 + "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)


FILES = {
    "in/drop1/a b+c%20é.csv": long_text(1),
    "in/drop2/deep/site=3/b.csv": long_text(2) + "no end",
    "in/drop2/empty.csv": "",
    "in/drop2/only header.csv": "id",
    "in/stray.tmp": "x",
    "other/drop1/c.csv": "x",
}


def expected_lines() -> Counter:
    rows = Counter()
    for path, text in FILES.items():
        if path.startswith("in/") and path.endswith(".csv"):
            lines = [
                (line_no, line)
                for line_no, line in enumerate(re.split("\r?\n", text), 1)
                if line
            ]
            rows.update(
                (path, line_no, line, lines[0][1], line_no == lines[0][0])
                for line_no, line in lines
            )
    return rows


def test_landing_table_assigns_line_numbers_per_file(spark):
    lines_df = make_landing_table(spark, FILES).select("in/", ".csv").lines(unchanged)
    assert collect_rows(lines_df, *LINE_COLUMNS) == expected_lines()


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["at once", "in groups"])
def test_landing_folder_assigns_line_numbers_across_file_splits(spark, tmp_path, limit):
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_SETTING: limit,
    }
    with settings(spark, small_split_conf):
        lines_df = (
            LandingFolder(spark, write_texts(tmp_path / "a root", FILES))
            .select("in/", ".csv")
            .lines(unchanged)
        )
        assert collect_rows(lines_df, *LINE_COLUMNS) == expected_lines()
        assert "hashpartitioning" not in get_physical_plan(lines_df)


def test_split_size_change_between_scans_raises(spark, tmp_path):
    lines_df = LandingFolder(spark, write_texts(tmp_path, FILES)).lines()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}), pytest.raises(
        Exception, match="changed while"
    ):
        lines_df.collect()


def test_landing_folder_parses_delivery_from_path_and_skips_empty_files(
    spark, tmp_path
):
    landing = LandingFolder(
        spark, write_texts(tmp_path, FILES), "drop([0-9]+)/"
    ).select("in/", ".csv")
    first_delivery = landing.where(F.col("delivery") == 1)
    assert collect_rows(landing.files(), "delivery") == {(1,): 1, (2,): 2}
    assert collect_rows(first_delivery.files(), "file_path", "file_text") == {
        ("in/drop1/a b+c%20é.csv", long_text(1)): 1
    }


def test_landing_folder_supports_inventory_with_utc_timestamps(spark, tmp_path):
    folder = write_texts(tmp_path, {"in/a.csv": "id\n\né"})
    os.utime(tmp_path / "in" / "a.csv", (3600, 3600))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        inventory = collect_rows(build_inventory(LandingFolder(spark, folder).files()))
    assert inventory == {("in", "csv", None, 1, 0, 6, 6, 2, datetime(1970, 1, 1, 1)): 1}


def test_delivery_filter_prunes_files(spark, tmp_path):
    files = {"drop1/a.csv": "id\n1", "drop2/b.csv": "id\n2"}
    landing = LandingFolder(spark, write_texts(tmp_path, files), "drop([0-9]+)/").where(
        F.col("delivery") == 2
    )
    lines_df = landing.lines()
    (tmp_path / "drop1" / "a.csv").unlink()
    assert collect_rows(lines_df, "line") == Counter([("id",), ("2",)])


def test_path_without_delivery_number_raises(spark, tmp_path):
    landing = LandingFolder(
        spark, write_texts(tmp_path, {"loose.csv": "id"}), "drop([0-9]+)/"
    )
    with pytest.raises(Exception, match=r"no delivery number in loose\.csv"):
        landing.files().collect()


def test_csv_columns_are_mapped_by_per_file_header(spark):
    files = {
        "a": "Order ID,Note\n1,x\n2\n3,y,z",
        "b": "NOTE,extra,order_id,Note\nx,,4,y",
        "c": "5,x\n6,y",
    }
    mapping = {"Order ID": "id", "Note": "note"}
    columns = ("id", "note", "defect")
    assert collect_rows(
        read_csv_by_header(
            make_landing_table(spark, files), mapping, required=["Order ID"]
        ),
        *columns,
    ) == {
        ("1", "x", None): 1,
        ("2", None, "field_count"): 1,
        ("3", "y", "field_count"): 1,
        ("4", "x", None): 1,
        (None, None, "header_lacks_Order ID"): 2,
    }
    case_sensitive_df = read_csv_by_header(
        make_landing_table(spark, {"b": files["b"]}), mapping, case_sensitive=True
    )
    assert collect_rows(case_sensitive_df, *columns) == {(None, "y", None): 1}


def test_malformed_json_document_yields_one_record_with_raw_text(spark):
    files = {
        "a": '[{"id": 1, "col1": "x"}, {"ID": 2, "col1": 3}]',
        "b": '[{"id": 4},]',
        "c": "[]",
    }
    records_df = read_json_documents(
        make_landing_table(spark, files), TableDefinition.from_code("s1", 0, 8)
    )
    assert collect_rows(
        records_df, "file_path", "line_no", "id", "col1", "defect", "raw"
    ) == {
        ("a", 1, "1", "x", None, None): 1,
        ("a", 2, None, "3", "not_text", None): 1,
        ("b", None, None, None, "malformed_json", files["b"]): 1,
    }


def test_json_keys_match_by_normalized_name_in_any_order(spark):
    document = '[{"Order ID": "1", "note": ""}, {"NOTE": 12.50, "order_id": "2", "orderid": "3"}, {}]'
    records_df = read_json_documents_by_normalized_name(
        make_landing_table(spark, {"a": document}), ["orderid", "note"]
    )
    assert collect_rows(records_df, "orderid", "note") == Counter(
        [("1", None), ("2", "12.50"), (None, None)]
    )
