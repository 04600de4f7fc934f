import hashlib
import math
from decimal import Decimal
from itertools import product

import pytest

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators.versions import with_digest
from loadledger.plans.quality import row_digest
from loadledger.sources.tables import read_table
from tests.support import make_df, collect_rows


def compute_digests(spark, schema_ddl: str, rows: list[tuple]) -> list[str]:
    return [
        row[DIGEST_COLUMN]
        for row in with_digest(make_df(spark, schema_ddl, rows)).collect()
    ]


def test_similar_rows_have_distinct_digests(spark):
    texts = [
        None,
        "",
        " ",
        "|",
        "||",
        "1",
        "1|",
        "1|1",
        "0|",
        "a",
        "A",
        "é",
        "é",
        "null",
    ]
    rows = list(product(texts, [None, 0, 1], [None, 0, 1], texts, texts))
    assert len(
        set(
            compute_digests(
                spark, "a STRING, b BIGINT, c BIGINT, d STRING, e STRING", rows
            )
        )
    ) == len(rows)


def test_digest_normalizes_signed_zero_and_nan(spark):
    zero, negative_zero, nan, negative_nan = compute_digests(
        spark, "x DOUBLE", [(0.0,), (-0.0,), (math.nan,), (-math.nan,)]
    )
    assert zero == negative_zero != nan == negative_nan


def test_encoding_stays_compatible_with_stored_digests(spark):
    actual = compute_digests(
        spark,
        "a STRING, b BIGINT, c DECIMAL(30,4), d BOOLEAN",
        [("té", None, Decimal("1.5"), True)],
    )
    assert actual == [hashlib.sha256("3|té|||1.5000||true|".encode()).hexdigest()[:32]]


def test_rejects_nested_columns(spark):
    with pytest.raises(ValueError, match="cannot digest column tags"):
        with_digest(make_df(spark, "tags ARRAY<STRING>", []))


def test_staged_orders_share_a_digest_iff_equal(spark, any_dir):
    digest_df = row_digest(spark, any_dir)
    staged_rows = collect_rows(read_table(spark, any_dir, "order_stage"))
    assert collect_rows(digest_df.drop(DIGEST_COLUMN)) == staged_rows
    assert (
        len(collect_rows(digest_df))
        == len(collect_rows(digest_df, DIGEST_COLUMN))
        == len(staged_rows)
    )
