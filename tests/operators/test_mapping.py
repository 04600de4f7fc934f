import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.types import DoubleType, LongType

from loadledger.operators.mapping import (
    ColumnMapping,
    apply_mapping,
    coerce_to_target,
    empty_like,
    normalise_names,
)
from loadledger.operators.validation import validate
from loadledger.schemas import TableDefinition
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def sales(spark):
    return make_df(
        spark,
        "`Item Type` STRING, `units.sold` STRING, unused STRING",
        [("Tea", "7", ""), ("Rope", "x", "")],
    )


def test_mapping_selects_renames_reorders_and_casts_columns(sales):
    mapping = [
        ColumnMapping("units.sold", "units", LongType()),
        ColumnMapping("Item Type", "item"),
    ]
    mapped_df = apply_mapping(sales, mapping)
    assert mapped_df.dtypes == [("units", "bigint"), ("item", "string")]
    assert collect_rows(mapped_df) == Counter([(7, "Tea"), (None, "Rope")])


def test_mapping_is_case_sensitive_by_default(sales):
    mapping = [ColumnMapping("ITEM TYPE", "item")]
    assert collect_rows(apply_mapping(sales, mapping)) == {(None,): 2}
    assert collect_rows(apply_mapping(sales, mapping, case_sensitive=False)) == Counter(
        [("Tea",), ("Rope",)]
    )
    with pytest.raises(ValueError, match="ambiguous"):
        apply_mapping(
            sales.toDF("Item Type", "item type", "unused"),
            mapping,
            case_sensitive=False,
        )


def test_missing_column_is_null_or_raises(sales):
    mapping = [ColumnMapping("price", "price", DoubleType())]
    assert apply_mapping(sales, mapping).dtypes == [("price", "double")]
    with pytest.raises(ValueError, match="price is missing"):
        apply_mapping(sales, mapping, missing="error")


def test_normalises_names_and_rejects_collisions(sales):
    assert normalise_names(sales.toDF("Item Type", "Units_Sold", "x")).columns == [
        "itemtype",
        "unitssold",
        "x",
    ]
    with pytest.raises(ValueError, match="distinct"):
        normalise_names(sales.toDF("Item Type", "item_type", "x"))


def test_empty_like_preserves_schema(sales):
    assert (empty_like(sales).schema, empty_like(sales).collect()) == (sales.schema, [])


def test_coercion_to_integer_rounds_fractional_values(spark):
    df = make_df(
        spark,
        "id BIGINT, col1 DOUBLE",
        [(1, 255.5), (2, -0.4), (3, math.nan), (4, None)],
    )
    coerced_df = coerce_to_target(
        df, TableDefinition.from_code("d1", 0, 8).in_whole_numbers()
    )
    assert collect_rows(coerced_df) == Counter(
        [(1, 256, False), (2, 0, False), (3, None, True), (4, None, False)]
    )


def test_rejection_reason_is_first_failed_check(spark):
    reasons = {
        ("1", "😀😀", "1.00005", "true"): None,
        (None, "abc", "x", "x"): "null_key",
        ("x", "abc", "x", "x"): "bad_integer",
        ("1", "abc", "x", "x"): "bad_number",
        ("1", "abc", None, "x"): "bad_boolean",
        ("1", "abc", None, None): "too_long",
    }
    df = make_df(spark, "id STRING, col1 STRING, col2 STRING, col3 STRING", reasons)
    validated = (
        validate(df, TableDefinition.from_code("s1d1b1", 0, 2))
        .select("*", "rejection.reason")
        .collect()
    )
    assert [row.reason for row in validated] == list(reasons.values())
    assert validated[0][1:5] == (1, "😀😀", Decimal("1.0001"), True)
    assert validated[-1].rejection.raw == '{"id":"1","col1":"abc"}'
