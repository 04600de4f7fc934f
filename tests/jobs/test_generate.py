import base64
import json
import math
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from loadledger.jobs.generate import (
    resolve_table_definition,
    write_change_batch,
    generate_data,
)
from loadledger.operators.generate import (
    ChangeFractions,
    generate_change_batch,
    generate_rows,
)
from loadledger.plans import generation
from loadledger.schemas import Field, TableDefinition
from tests.support import make_df, multiset, get_physical_plan, collect_rows, run_sql

SMALL_DEFINITION = TableDefinition.from_code("s1", key_count=0, max_length=1)


@pytest.mark.parametrize(
    ("query", "first_column", "max_length"),
    [
        (generation.fake_data_from_code, "id", 64),
        (generation.fake_data_from_schema, "column_1", 128),
        (generation.fake_data_from_column_count, "column_1", 64),
    ],
)
def test_generated_files_have_sequential_keys_and_high_cardinality_values(
    spark, any_dir, query, first_column, max_length
):
    row_count = run_sql(any_dir, "FROM test_records").num_rows
    columns = query(spark, any_dir).toArrow().to_pydict()
    assert sorted(columns[first_column]) == list(range(1, row_count + 1))
    for values in columns.values():
        assert len(set(values)) > 0.9 * row_count
        assert all(
            (
                1 <= len(value) <= max_length
                if isinstance(value, str)
                else math.isfinite(value)
            )
            for value in values
        )


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    definition = TableDefinition.from_code("l1s1d1b1", 1, 300)
    partitioned_df = generate_rows(spark, definition, 500, partitions=7)
    assert collect_rows(partitioned_df) == collect_rows(
        generate_rows(spark, definition, 500)
    )
    assert collect_rows(partitioned_df) != collect_rows(
        generate_rows(spark, definition, 500, seed=1)
    )
    assert "Exchange" not in get_physical_plan(partitioned_df)


def test_string_keys_are_unique_until_key_space_is_exhausted(spark):
    definition = TableDefinition(
        (Field("flag", "boolean"), Field("code", "string", max_length=1)),
        ("flag", "code"),
    )
    assert len(collect_rows(generate_rows(spark, definition, 35), "code")) == 35
    with pytest.raises(ValueError, match="can take 99 different values"):
        generate_rows(spark, definition, 99)


def test_generate_data_writes_requested_files_and_metadata_once(spark, tmp_path):
    output_dir = str(tmp_path / "baseline")
    assert generate_data(spark, 30, SMALL_DEFINITION, output_dir, file_count=3).written
    rerun_result = generate_data(spark, 99, SMALL_DEFINITION, output_dir)
    assert (rerun_result.written, rerun_result.rows.count()) == (False, 30)
    assert len(list(tmp_path.glob("baseline/*.csv"))) == 3
    [metadata] = [json.loads(path.read_text()) for path in tmp_path.glob("README*")]
    assert (metadata["rows"], metadata["columns"]) == (30, SMALL_DEFINITION.target_ddl)


def test_schema_takes_precedence_over_column_count():
    encoded_schema = base64.b64encode(
        StructType().add("only", "double").json().encode()
    ).decode()
    assert resolve_table_definition(8, encoded_schema, columns=9).names == ["only"]
    assert [field.kind for field in resolve_table_definition(8, columns=4).fields] == [
        "long",
        "string",
        "string",
        "double",
    ]
    with pytest.raises(ValueError, match="give a schema"):
        resolve_table_definition(8, columns=1, key_count=2)


def test_change_batch_keeps_updates_omits_and_inserts_expected_fractions(
    spark, any_dir
):
    latest_records_sql = "FROM test_records QUALIFY delivery = max(delivery) OVER (PARTITION BY id, col1)"
    base_rows = {row[:-1] for row in multiset(run_sql(any_dir, latest_records_sql))}
    keys = {row[:2] for row in base_rows if None not in row[:2]}
    unchanged_values = {row[:2] + row[3:] for row in base_rows}
    batch = list(collect_rows(generation.fake_change_batch(spark, any_dir)).elements())
    unchanged, updated, inserted = (
        [row[:-1] for row in batch if row[-1] == action]
        for action in ("keep", "update", "insert")
    )

    assert len({row[:2] for row in batch}) == len(batch)
    assert set(unchanged) <= base_rows
    assert all(
        row not in base_rows and row[:2] + row[3:] in unchanged_values
        for row in updated
    )
    assert (
        len({row[0] for row in inserted} - {row[0] for row in base_rows})
        == len(inserted)
        == len(keys) // 10
    )
    omitted_count = len(keys) - len(unchanged) - len(updated)
    assert [len(updated), omitted_count] == pytest.approx(
        [len(keys) / 10] * 2, abs=2 * math.sqrt(len(keys))
    )


def test_change_batch_is_order_independent_and_written_as_next_delivery(
    spark, tmp_path
):
    rows = [(key % 50, "uv"[key % 3 % 2], 4) for key in range(100)]
    base_df, reversed_df = (
        make_df(spark, "id BIGINT, col1 STRING, delivery INT", data)
        for data in (rows, rows[::-1])
    )
    fractions = ChangeFractions(update=1, omit=0, insert=0.58)
    changes_df = write_change_batch(
        base_df, SMALL_DEFINITION, str(tmp_path), fractions, seed=5
    )
    assert collect_rows(changes_df, "action") == {("update",): 50, ("insert",): 29}
    assert collect_rows(changes_df) == collect_rows(
        generate_change_batch(reversed_df, SMALL_DEFINITION, fractions, seed=5)
    )
    assert collect_rows(spark.read.parquet(str(tmp_path))) == Counter(
        (*row[:2], 5) for row in collect_rows(changes_df)
    )


def test_rejects_invalid_change_fractions():
    with pytest.raises(ValueError, match="no more than all keys"):
        ChangeFractions(update=0.6, omit=0.6)


def test_long_generated_strings_have_no_repeating_pattern(spark, tmp_path):
    texts = [
        row.col1
        for row in generate_data(
            spark, 50, resolve_table_definition(2000, "s1"), str(tmp_path / "d")
        ).rows.collect()
    ]
    assert 1800 < max(map(len, texts)) <= 2000
    assert all(text.count(text[:16]) == 1 for text in texts)
