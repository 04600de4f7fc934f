"""Tests for the physical plan properties that let queries scale to large and skewed tables."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from loadledger.operators.history import build_change_feed
from loadledger.operators.merge import (
    find_expiring_versions,
    merge_batches,
    preview_merge,
    estimate_summary_bytes,
)
from loadledger.operators.validation import accept_all, reject_null_or_duplicate_keys
from loadledger.operators.versions import OPEN_BATCH_ID, with_digest
from loadledger.plans.catalog import named_queries
from loadledger.schemas import Field, TableDefinition
from loadledger.session import CHECKPOINT_SETTING, scratch_folder
from loadledger.skew import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    fits_broadcast,
    skew_join,
    repeat_rows,
)
from tests.support import make_df, get_physical_plan, collect_rows, settings

# Lower the thresholds so a few thousand rows behave as gigabytes of data would under the defaults.
SMALL_TASK_SETTINGS = {
    HOT_KEY_SETTING: "1000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
# Plan fragment that identifies the strict parse applied to every JSON string.
STRICT_PARSE = "from_json(StructField(parts"
KEYED_DEFINITION = TableDefinition(
    (Field("key", "long"), Field("content", "long")), keys=("key",)
)


def largest_task_share(df) -> float:
    rows_per_partition = collect_rows(
        df.select(F.spark_partition_id(), F.xxhash64("*") % 1)
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.fixture(scope="module")
def versions(spark):
    """Build a skewed history in which a third of the rows are duplicates of a single row."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    batch_cols = F.lit(2).cast("bigint").alias("batchid_in"), F.lit(OPEN_BATCH_ID).cast(
        "bigint"
    ).alias("batchid_out")
    return with_digest(
        spark.range(0, 30_000, 1, 12).select(
            *batch_cols, key.alias("key"), (key % 7).alias("content")
        )
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: merge_batches(df, df, ["key"], range(2, 3)), id="merge"
        ),
        pytest.param(lambda df: preview_merge(df, df, ["key"]), id="preview"),
        pytest.param(
            lambda df: find_expiring_versions(
                df, df.replace(0, 1, "content"), ["key"], 3
            ),
            id="expiry",
        ),
        pytest.param(
            lambda df: build_change_feed(
                df.replace(OPEN_BATCH_ID, 1, "batchid_out"), ["key"]
            ),
            id="change feed",
        ),
        pytest.param(
            lambda df: reject_null_or_duplicate_keys(
                accept_all(df), KEYED_DEFINITION, "batchid_in"
            ),
            id="repeated keys",
        ),
    ],
)
def test_duplicate_rows_do_not_cause_partition_skew(spark, versions, operator):
    with settings(spark, SMALL_TASK_SETTINGS):
        assert largest_task_share(operator(versions)) < 0.1


def test_skew_join_splits_hot_key_unlike_plain_join(spark, versions):
    skewed_df = versions.withColumn(
        "unique", F.sha1(F.monotonically_increasing_id().cast("string"))
    )
    counts_df = versions.groupBy("key").count()
    with settings(spark, SMALL_TASK_SETTINGS):
        assert largest_task_share(skewed_df.join(counts_df, "key", "left")) > 1 / 3
        assert largest_task_share(skew_join(skewed_df, counts_df, ["key"])) < 0.1


def test_skew_join_distributes_null_keys_across_partitions(spark, versions):
    df = spark.range(0, 30_000, 1, 12).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    with settings(
        spark, SMALL_TASK_SETTINGS | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        assert (
            largest_task_share(
                skew_join(df, versions.distinct(), ["key"], spread_nulls_by="id")
            )
            < 0.1
        )


def test_merge_preview_hashes_each_side_once(spark, sample_dir, written_plans):
    preview_df = named_queries()["merge_preview"](spark, sample_dir)
    assert (
        "".join([*written_plans, get_physical_plan(preview_df, "formatted")]).count(
            "sha2"
        )
        == 2
    )


def test_repeat_rows_handles_counts_above_block_size(spark):
    counts_df = make_df(
        spark, "times BIGINT", [(None,), (0,), (1,), (2**16,), (2**17 + 1,)]
    )
    result_df = repeat_rows(counts_df, F.col("times")).groupBy("times").count()
    assert collect_rows(result_df) == {
        (times, times): 1 for times in (1, 2**16, 2**17 + 1)
    }


def test_merging_small_staging_table_does_not_shuffle_full_rows(spark, versions):
    with settings(spark, SMALL_TASK_SETTINGS):
        plan = get_physical_plan(
            merge_batches(versions, versions, ["key"], range(2, 3), summary_bytes=1000),
            "formatted",
        )
    shuffled_columns = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled_columns
    assert not any("content#" in columns for columns in shuffled_columns)


def test_broadcast_size_estimate_includes_key_length(spark):
    short_keys_df, long_keys_df = (
        make_df(spark, "key STRING", [("k" * length,)] * 10) for length in (1, 1000)
    )
    with settings(spark, {BROADCAST_SETTING: "5000"}):
        assert fits_broadcast(
            spark,
            short_keys_df.agg(estimate_summary_bytes(["key"], batches=1)).first()[0],
        )
        assert not fits_broadcast(
            spark,
            long_keys_df.agg(estimate_summary_bytes(["key"], batches=1)).first()[0],
        )
        assert not fits_broadcast(spark, None)


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="differ in type"):
        skew_join(
            make_df(spark, "key INT", []), make_df(spark, "key BIGINT", []), ["key"]
        )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        ("history_current", "EqualTo(batchid_out,999999999)"),
        ("history_as_of_batch", "LessThanOrEqual(batchid_in,12)"),
        ("sales_csv_scan", "StringStartsWith(file_path,sales/)"),
        ("metric_configured_series", "EqualTo(metric_namespace,Etl)"),
        ("custom_counter_sum", "EqualTo(metric_name,CUSTOM_1)"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, query, pushed):
    assert pushed in get_physical_plan(
        named_queries()[query](spark, sample_dir), "formatted"
    )


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        ("file_notice_reconcile", "file_text"),
        ("test_run_routes", "file_text"),
        ("history_integrity_audit", "country"),
        ("orders_missing_from_stage", "country"),
        ("metric_period_stats", "received_at"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, query, unread):
    assert unread not in get_physical_plan(
        named_queries()[query](spark, sample_dir), "formatted"
    )


@pytest.mark.parametrize(
    ("query", "costly"),
    [
        ("sales_csv_scan", "replace(file_text"),
        ("format_reconcile", STRICT_PARSE),
        ("schema_code_columns", STRICT_PARSE),
        ("test_run_routes", STRICT_PARSE),
        ("merge_rerun_churn", "sha2"),
    ],
)
def test_expensive_expressions_are_not_duplicated_in_filters(
    spark, sample_dir, query, costly
):
    assert (
        get_physical_plan(named_queries()[query](spark, sample_dir), "formatted").count(
            costly
        )
        == 1
    )


def resolve_scratch_folder(spark, checkpoint_dir: str) -> str:
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_overrides), settings(
        spark, {CHECKPOINT_SETTING: checkpoint_dir}
    ):
        return scratch_folder(spark, "loads")


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert resolve_scratch_folder(spark, "hdfs://shared/scratch/").startswith(
        "hdfs://shared/scratch/loads-"
    )


def test_scratch_folder_falls_back_to_temp_dir_only_in_local_mode(spark, monkeypatch):
    sc, checkpoint_dirs = spark.sparkContext, [None]
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: checkpoint_dirs[-1])
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(sc, "master", "yarn")
    with pytest.raises(ValueError, match="folder that all executors share"):
        resolve_scratch_folder(spark, "")
    monkeypatch.setattr(sc, "master", "local[2]")
    assert resolve_scratch_folder(spark, "").startswith(tempfile.gettempdir())
