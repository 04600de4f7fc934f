from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadledger.functions.digest import DIGEST_COLUMN
from loadledger.operators.merge import merge_batches, get_rerun_rows
from loadledger.operators.versions import OPEN_BATCH_ID, with_digest
from loadledger.skew import HOT_KEY_SETTING
from tests.merge_model import merge_sequentially, random_batches
from tests.support import make_df, collect_rows, settings

VERSION_SCHEMA = "batchid_in BIGINT, batchid_out BIGINT, key BIGINT, content STRING"
NO_DIGEST = "left without a digest"

# Each case is (initial versions, contents staged in batch 5, expected versions). A version is (in, out, content).
CASES = {
    "unchanged": ([(1, OPEN_BATCH_ID, "a")], ["a", "a"], [(1, OPEN_BATCH_ID, "a")]),
    "changed": (
        [(1, OPEN_BATCH_ID, "a")],
        ["b"],
        [(1, 4, "a"), (5, OPEN_BATCH_ID, "b")],
    ),
    "changed to null": (
        [(1, OPEN_BATCH_ID, "")],
        [None],
        [(1, 4, ""), (5, OPEN_BATCH_ID, None)],
    ),
    "new": ([], ["a"], [(5, OPEN_BATCH_ID, "a")]),
    "new twice": ([], ["a", "a"], [(5, OPEN_BATCH_ID, "a"), (5, OPEN_BATCH_ID, "a")]),
    "not sent": ([(1, OPEN_BATCH_ID, "a")], [], [(1, OPEN_BATCH_ID, "a")]),
    "reverted": (
        [(1, 1, "a"), (2, OPEN_BATCH_ID, "b")],
        ["a"],
        [(1, 1, "a"), (2, 4, "b"), (5, OPEN_BATCH_ID, "a")],
    ),
    "conflicting": (
        [(1, OPEN_BATCH_ID, "a")],
        ["a", "b"],
        [(1, 4, "a"), (5, OPEN_BATCH_ID, "a"), (5, OPEN_BATCH_ID, "b")],
    ),
    "conflict settled": (
        [(1, OPEN_BATCH_ID, "a"), (1, OPEN_BATCH_ID, "b")],
        ["b"],
        [(1, 4, "a"), (1, OPEN_BATCH_ID, "b")],
    ),
    "no digest": (
        [(1, OPEN_BATCH_ID, NO_DIGEST)],
        [NO_DIGEST],
        [(1, OPEN_BATCH_ID, NO_DIGEST), (5, OPEN_BATCH_ID, NO_DIGEST)],
    ),
}


def run_merge(
    spark,
    versions: list[tuple],
    batches: dict[int, list[tuple]],
    keys=("key",),
    **options
) -> Counter:
    history_df = with_digest(make_df(spark, VERSION_SCHEMA, versions))
    history_df = history_df.withColumn(
        DIGEST_COLUMN,
        F.when(~F.col("content").eqNullSafe(NO_DIGEST), F.col(DIGEST_COLUMN)),
    )
    stage_df = with_digest(
        make_df(
            spark,
            VERSION_SCHEMA,
            [
                (batch_id, OPEN_BATCH_ID, *row)
                for batch_id, rows in batches.items()
                for row in rows
            ],
        )
    )
    return collect_rows(
        merge_batches(
            history_df, stage_df, keys, range(min(batches), max(batches) + 1), **options
        ).drop(DIGEST_COLUMN)
    )


@pytest.fixture(scope="module")
def merged_cases(spark) -> Counter:
    versions, staged_rows = [], []
    for key, (initial_versions, contents, _) in enumerate(CASES.values()):
        versions += [
            (batch_in, batch_out, key, content)
            for batch_in, batch_out, content in initial_versions
        ]
        staged_rows += [(key, content) for content in contents]
    return run_merge(spark, versions, {5: staged_rows})


@pytest.mark.parametrize("case", CASES)
def test_single_key_merge(merged_cases, case):
    case_key = list(CASES).index(case)
    actual = [
        (batch_in, batch_out, content)
        for batch_in, batch_out, key, content in merged_cases.elements()
        if key == case_key
    ]
    assert Counter(actual) == Counter(CASES[case][2])


@pytest.mark.parametrize("summary_bytes", [0, None], ids=["broadcast", "shuffled"])
def test_multi_batch_merge_matches_sequential_merge(spark, summary_bytes):
    history = merge_sequentially([], random_batches(range(1, 3), seed=1))
    batches = random_batches(range(3, 8), seed=2)
    assert run_merge(spark, history, batches, summary_bytes=summary_bytes) == Counter(
        merge_sequentially(history, batches)
    )


@pytest.mark.parametrize("hot_key_rows", ["2", "1000"], ids=["hot keys", "no hot keys"])
def test_long_batch_series_matches_sequential_merge(spark, hot_key_rows):
    history = merge_sequentially([], random_batches(range(1, 3), seed=3))
    batches = random_batches(range(3, 23), seed=4)
    unchanged = [(1, OPEN_BATCH_ID, 7, NO_DIGEST)]
    with settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        assert run_merge(spark, history + unchanged, batches) == Counter(
            merge_sequentially(history, batches) + unchanged
        )


def test_rerun_rows_include_only_conflicting_and_null_keys(spark):
    rerun_rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a")]
    stable_rows = [(2, "a"), (2, "a"), (3, None)]
    stage_df = with_digest(
        make_df(spark, "key BIGINT, content STRING", rerun_rows + stable_rows)
    )
    assert collect_rows(
        get_rerun_rows(stage_df, ["key"]).drop(DIGEST_COLUMN)
    ) == Counter(rerun_rows)


def test_null_keys_never_match(spark):
    actual = run_merge(
        spark, [(1, OPEN_BATCH_ID, None, "a")], {2: [(None, "a"), (None, "b")]}
    )
    assert actual == Counter(
        [
            (1, OPEN_BATCH_ID, None, "a"),
            (2, OPEN_BATCH_ID, None, "a"),
            (2, OPEN_BATCH_ID, None, "b"),
        ]
    )


def test_full_snapshot_closes_open_versions_of_missing_keys(spark):
    unchanged = [
        (1, OPEN_BATCH_ID, 1, "a"),
        (1, OPEN_BATCH_ID, None, "a"),
        (1, OPEN_BATCH_ID, 3, NO_DIGEST),
    ]
    actual = run_merge(
        spark,
        [*unchanged, (1, OPEN_BATCH_ID, 2, "a")],
        {5: [(1, "a")]},
        close_unsent=True,
    )
    assert actual == Counter([*unchanged, (1, 4, 2, "a")])
    with pytest.raises(ValueError, match="one at a time"):
        run_merge(spark, [], {1: [], 2: []}, close_unsent=True)


def test_rejects_empty_key_list(spark):
    with pytest.raises(ValueError, match="at least one key"):
        run_merge(spark, [], {1: []}, keys=())
