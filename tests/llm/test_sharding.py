import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadledger.llm.histogram_sort import Histogram, key_with_tiebreak
from loadledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_extra_columns,
)
from tests.support import make_df, get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def texts():
    """Return a skewed corpus in which a third of the texts are identical."""
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS[:-1],
        *(random_text(rng, rng.randint(1, 20)) for _ in range(4000)),
        *["a hot text " * 5] * 2000,
    ]


@pytest.mark.parametrize(
    "task_bytes", [10**9, 9000], ids=["a task per shard", "several per shard"]
)
def test_shards_are_balanced_ranges_with_contiguous_slots(spark, texts, task_bytes):
    rows = collect_by_id(
        assign_shards(documents(spark, texts), 7, task_bytes=task_bytes)
    )
    assert [rows[n]["size"] for n in range(len(texts))] == [
        len((text or "").encode()) + 8 for text in texts
    ]
    sorted_rows = sorted(
        rows.values(), key=lambda row: (row["sort_key"], row["doc_id"])
    )
    counts = Counter()
    sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in sorted_rows:
        assert row["slot"] == counts[row["shard"]]
        counts[row["shard"]] += 1
        sizes[row["shard"]] += row["size"]
        shards_by_text[row["text"]].add(row["shard"])
    assert [row["shard"] for row in sorted_rows] == sorted(counts.elements())
    assert sizes == pytest.approx(dict.fromkeys(range(7), sizes.total() / 7), rel=0.005)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[-1]
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        assign_shards(
            make_df(spark, "doc_id BIGINT, text STRING", enumerate("abcdef")), 3
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_files_are_in_slot_order(spark, texts, tmp_path):
    write_shards(documents(spark, texts), str(tmp_path / "out"), 2, task_bytes=50_000)
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_handles_small_input_with_duplicate_null_and_oversized_rows(spark):
    rows = [(1, "same"), (1, "same"), (None, None), (None, None), (2, "long " * 10**6)]
    sharded_df = assign_shards(
        with_extra_columns(
            make_df(spark, "doc_id BIGINT, text STRING", rows), "shard", "key"
        ),
        24,
    )
    assignments = collect_rows(sharded_df, "shard", "slot")
    assert len(assignments) == 5
    assert all(
        0 <= shard < 24 and (slot == 0 or (shard, slot - 1) in assignments)
        for shard, slot in assignments
    )
    assert collect_rows(sharded_df, "key") == {("clutter",): 5}
    assert assign_shards(documents(spark, []), 24).count() == 0


@pytest.mark.parametrize("hot_id", [None, 0])
def test_skewed_rows_with_identical_id_and_text_are_split_across_shards(
    spark, texts, hot_id
):
    rows = [
        (hot_id if text == texts[-1] else i, text, i) for i, text in enumerate(texts)
    ]
    docs = with_extra_columns(
        make_df(spark, "doc_id BIGINT, text STRING, number INT", rows)
    ).repartition(3)
    sharded_df = assign_shards(docs, 7, task_bytes=20_000)
    assert sharded_df.columns == [*docs.columns, "size", "sort_key", "shard", "slot"]
    actual = collect_by_id(sharded_df, "number")
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in actual.values():
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert len(actual) == len(rows) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sizes == pytest.approx(dict.fromkeys(range(7), sizes.total() / 7), rel=0.005)


def test_tiebreak_preserves_order_of_extreme_keys_and_splits_ties(spark):
    keys = [-(2**63)] * 50 + [2**63 - 1] * 50
    df = make_df(spark, "number INT, key BIGINT", enumerate(keys)).withColumn(
        "size", F.lit(1)
    )
    targets = [(20, 0), (70, 0)]
    coarse_histogram = Histogram(df)
    coarse_histogram.cuts(targets)
    assert coarse_histogram.ties(targets) == [keys[0], keys[-1]]
    cuts = Histogram(
        df.withColumn("key", key_with_tiebreak(F.col("key"), F.col("number"), 60))
    ).cuts(targets)
    assert [(cut.key >> 60, cut.rows) for cut in cuts] == [
        (keys[0], 20),
        (keys[-1], 70),
    ]


def test_cut_points_have_exact_counts_for_extreme_and_skewed_keys(spark):
    keys = [-(2**63), *range(1000), *[500] * 300, 2**63 - 1]
    histogram = Histogram(
        make_df(spark, "key BIGINT, size BIGINT", [(key, 2) for key in keys])
    )
    cuts = histogram.cuts(
        [(0, 0), (202, 0), (1100, 0), (1500, 0), (histogram.total, 0)]
    )
    assert [cut.key for cut in cuts] == [-(2**63), 100, 500, 501, 2**63 - 1]
    assert all(
        cut.size == 2 * cut.rows == 2 * sum(key < cut.key for key in keys)
        for cut in cuts
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]], ids=["no rows", "odd rows"]
)
def test_written_shards_match_assignments(spark, tmp_path, texts):
    docs = with_extra_columns(documents(spark, texts), "shard")
    columns = ("doc_id", "text", "size", "shard", "slot")
    written_df = write_shards(docs, str(tmp_path / "shards"), 5)
    assert collect_rows(written_df, *columns) == collect_rows(
        assign_shards(docs, 5), *columns
    )
