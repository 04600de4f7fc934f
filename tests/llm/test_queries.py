"""Test the named corpus queries on the sample tables. Tokenizer- and page-based queries are tested with their modules."""

import re
import zlib
from collections import Counter

import pytest

from loadledger.llm import queries, queries_sql
from loadledger.llm.tables import read_corpus
from tests.llm.corpus import collect_by_id
from tests.llm.test_quality import reference_counts
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return collect_by_id(read_corpus(spark, sample_dir, "documents"))


def test_near_duplicate_classes_match_reference_sql(spark, sample_dir):
    classes_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(classes_df, sample_dir, queries_sql.NEAR_DUPLICATE_CLASSES)


def test_benchmark_hits_match_reference_sql(spark, sample_dir):
    hits_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(
        hits_df.select(hits_df.columns[:6]), sample_dir, queries_sql.BENCHMARK_HITS
    )


def test_quality_verdicts_match_reference_counts(spark, sample_dir, docs):
    actual = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    assert actual.keys() == docs.keys()
    assert all(
        actual[doc_id].items() >= reference_counts(doc["text"]).items()
        for doc_id, doc in docs.items()
    )


def test_shards_are_balanced_within_one_document_without_python_udfs(
    spark, sample_dir, docs, written_plans
):
    actual = collect_by_id(queries.shard_assignment(spark, sample_dir))
    shard_sizes = Counter()
    for doc_id, doc in docs.items():
        content, row = doc["text"].encode(), actual[doc_id]
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 8,
            zlib.crc32(content),
            "bytes",
        )
        shard_sizes[row["shard"]] += row["size"]
    max_doc_size = max(row["size"] for row in actual.values())
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(24), shard_sizes.total() / 24), abs=max_doc_size
    )
    assert "Python" not in "".join(written_plans)


def test_source_mix_meets_targets_within_half_a_document_without_python_udfs(
    spark, sample_dir, docs, written_plans
):
    actual = collect_by_id(queries.source_mix(spark, sample_dir))
    sampled_words = Counter()
    for doc_id, doc in docs.items():
        assert actual[doc_id]["size"] == len(re.findall(r"[^ \t-\r]+", doc["text"]))
        sampled_words[doc["source"], actual[doc_id]["target"]] += actual[doc_id][
            "taken"
        ]
    sizes = [row["size"] for row in actual.values()]
    assert sum(target for _, target in sampled_words) == pytest.approx(sum(sizes))
    assert all(
        abs(n_words - target) <= max(sizes) / 2
        for (_, target), n_words in sampled_words.items()
    )
    assert "Python" not in "".join(written_plans)
