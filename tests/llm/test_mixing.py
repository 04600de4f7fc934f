import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadledger.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tests.llm.corpus import collect_by_id, with_extra_columns
from tests.support import make_df, collect_rows, settings

DOC_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def targets(spark, sizes, weights):
    targets_df = compute_source_targets(
        make_df(spark, "source STRING, source_size BIGINT", sizes.items()), weights, 3
    )
    return {row.source: row.target for row in targets_df.collect()}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sizes = dict.fromkeys([None, "😀", "￿", "a", "Z"], 90)
    assert targets(spark, sizes, (1, 2, 3)) == {
        "Z": 50,
        "a": 100,
        "￿": 150,
        "😀": 50,
        None: 100,
    }


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 500, "b": 110, "c": 10, "d": 380, "e": 0}
    assert targets(spark, sizes, (1, 2, 3)) == {
        "a": 320,
        "b": 330,
        "c": 30,
        "d": 320,
        "e": 0,
    }
    assert targets(spark, {"a": 10, "b": 900, None: 90}, {"a": 1, None: 1}) == {
        "a": 30,
        "b": 0,
        None: 270,
    }


def test_source_totals_are_within_half_a_document_of_target_regardless_of_query_plan(
    spark,
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", "tiny", None], [40, 25, 20, 1, 14], k=3000)
    docs = make_df(
        spark,
        DOC_SCHEMA,
        [(n, source, "w\t" * rng.randint(0, 40)) for n, source in enumerate(sources)],
    )
    rows = collect_by_id(plan_mix(docs, (1, 2, 3), fan_in=8))
    sampled_words = Counter()
    for row in rows.values():
        rate = row["target"] / row["source_size"]
        assert (
            row["copies"]
            in ((math.floor(rate), math.ceil(rate)) if row["size"] else (0,))
            and row["copies"] <= 3
        )
        sampled_words[row["source"], row["target"]] += row["size"] * row["copies"]
    assert len(sampled_words) == 5 and all(
        abs(total - target) <= 20 for (_, target), total in sampled_words.items()
    )
    with settings(
        spark,
        {
            "spark.loadledger.maxBroadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert collect_by_id(plan_mix(docs.repartition(7), (1, 2, 3), fan_in=8)) == rows


def test_sampling_rate_is_independent_of_document_length(spark):
    id_col = F.col("id")
    docs = spark.range(24_000).select(
        id_col.alias("doc_id"),
        (id_col % 2).alias("source"),
        F.repeat(F.lit("w "), 1 + 9 * (id_col % 3)).alias("text"),
    )
    rates = (
        plan_mix(docs, (3, 17)).groupBy("source", "size").agg(F.avg("copies")).collect()
    )
    assert len(rates) == 6
    for source, _, rate in rates:
        assert rate == pytest.approx({"0": 0.3, "1": 1.7}[source], abs=0.025)


def test_distinct_texts_with_same_id_are_sampled_individually(spark):
    docs = make_df(
        spark,
        DOC_SCHEMA,
        [(0, source, f"text {number}") for source in "ab" for number in range(100)],
    )
    assert collect_rows(mix_sources(docs, (3, 17)), "source") == {
        ("a",): 30,
        ("b",): 170,
    }


def test_upsampling_repeats_rows_unchanged(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (1, "a", None),
        (None, None, "y"),
        (2, "b", "z " * 10**6),
        (3, "a", ""),
    ]
    docs = with_extra_columns(
        make_df(spark, DOC_SCHEMA, rows), "copies", "ticket", "size"
    )
    mixed_df = mix_sources(docs, {"a": 1, None: 1})
    assert mixed_df.columns == docs.columns
    assert collect_rows(mixed_df, "doc_id", "source", "text") == {
        rows[0]: 6,
        rows[3]: 3,
    }


def test_empty_input(spark):
    assert mix_sources(make_df(spark, DOC_SCHEMA, []), (1, 2, 3)).count() == 0
