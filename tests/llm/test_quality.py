import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadledger.llm.quality import fit_log_ratios, score_quality, filter_by_quality
from loadledger.llm.queries import fit_quality_model
from loadledger.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_extra_columns,
)
from tests.support import make_df, get_physical_plan, collect_rows, settings

ZERO_WEIGHTS = np.zeros(64)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    noisy_texts = [
        "".join(rng.choices("ab#é  \n\x0b", k=rng.randint(0, 400))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        *noisy_texts[:5],
        random_text(rng, 300_000, 30),
    ]
    actual = collect_by_id(score_quality(documents(spark, texts), ZERO_WEIGHTS))
    for doc_id, text in enumerate(texts):
        expected = reference_counts(text or "")
        assert actual[doc_id].items() >= expected.items()
        assert actual[doc_id]["kept"] != expected["base_failed"]


def test_repeated_word_ratio_of_exactly_20_percent_passes(spark):
    repeated = ["a b c d e", "x", "a b c d e"]
    unique = [f"w{i}" for i in range(39)]
    actual = collect_by_id(
        score_quality(
            documents(
                spark, [" ".join(repeated + unique), " ".join(repeated + unique[1:])]
            ),
            ZERO_WEIGHTS,
        )
    )
    assert [(actual[n]["n_repeat_words"], actual[n]["kept"]) for n in (0, 1)] == [
        (10, True),
        (10, False),
    ]


def test_score_is_mean_smoothed_log_ratio(spark):
    docs = documents(spark, ["good good", "bad good"])
    actual = collect_by_id(
        score_quality(
            docs,
            fit_log_ratios(
                docs, make_df(spark, "doc_id BIGINT", [(0,), (0,), (None,)])
            ),
        )
    )
    good_weight, trusted_only_weight, raw_only_weight = np.log(
        [3 / 2.5, 2 / 1.5, 1 / 1.5]
    )
    assert actual[0]["score"] == pytest.approx(
        (2 * good_weight + trusted_only_weight) / 3
    )
    assert actual[1]["score"] == pytest.approx((good_weight + 2 * raw_only_weight) / 3)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predictions_match_held_out_labels(spark, data_root, scale):
    docs, labels = (
        read_corpus(spark, str(data_root / scale), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = score_quality(docs, fit_quality_model(docs, labels.where(~is_held_out)))
    outcomes = collect_rows(
        scored_df.join(labels.where(is_held_out), "doc_id").where("NOT base_failed"),
        "quality",
        "kept",
    )
    assert set(outcomes) == {(0, False), (1, True)}


def test_weights_match_with_and_without_broadcast_join(spark):
    rng = random.Random(2)
    docs = documents(spark, [random_text(rng, 50) for _ in range(30)])
    with settings(
        spark,
        {
            "spark.loadledger.maxBroadcastBytes": "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        weights = fit_log_ratios(docs, docs.where("doc_id < 9"))
    assert weights.any() and np.array_equal(
        weights, fit_log_ratios(docs.coalesce(1), docs.where("doc_id < 9"))
    )


def test_filter_preserves_passing_rows_and_evaluates_udf_once(spark):
    text = random_text(random.Random(3), 30)
    rows = [(1, text), (1, text), (None, text), (2, None)]
    docs = with_extra_columns(
        make_df(spark, "doc_id BIGINT, text STRING", rows), "kept"
    )
    filtered_df = filter_by_quality(docs, fit_log_ratios(docs, docs.limit(0)))
    assert collect_rows(filtered_df) == collect_rows(docs.where("text IS NOT NULL"))
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert dict(score_quality(docs, ZERO_WEIGHTS).dtypes)["kept"] == "boolean"


def test_empty_input(spark):
    docs = documents(spark, [])
    assert score_quality(docs, fit_log_ratios(docs, docs)).count() == 0
