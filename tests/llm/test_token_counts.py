import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loadledger.llm import ragged
from loadledger.llm.prefix_bpe import PrefixTokenCounter
from loadledger.llm.queries import COUNTING_MODEL, document_token_counts
from loadledger.llm.tables import read_corpus
from loadledger.llm.token_counts import (
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
    with_prefix_counts,
)
from loadledger.llm.tokenizing import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(COUNTING_MODEL))


def test_prefix_counts_match_sentencepiece(library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    texts = [text[:300] for text in EDGE_CASE_TEXTS[1:]] + [
        " " * 200,
        "=" * 150 + "-" * 150,
        "ab" * 100,
        "�﻿\x01",
    ]
    texts += [
        "".join(rng.choices(pieces, k=12)).replace("▁", rng.choice(["", " ", "  "]))
        for _ in range(300)
    ]
    texts += [random_text(rng, 60).replace(" ", "") for _ in range(5)]
    counts = ragged.to_lists(
        *PrefixTokenCounter(read_tokenizer(COUNTING_MODEL)).count(pa.array(texts))
    ).to_pylist()
    for text, actual in zip(texts, counts, strict=True):
        assert actual == [
            len(library.encode(text[:length])) for length in range(len(text) + 1)
        ], text


def test_handles_edge_case_duplicate_and_very_long_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(random.Random(2), 500_000),
        "a" * 200_000,
    ]
    docs = with_prefix_counts(
        with_extra_columns(documents(spark, texts), "prefix_counts"), COUNTING_MODEL
    )
    counts = F.col("prefix_counts")
    actual = collect_by_id(
        docs.select(
            "doc_id",
            total_tokens(counts).alias("all"),
            tokens_in_prefix(counts, 7).alias("seven"),
        )
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        assert actual[doc_id]["all"] == len(library.encode(text))
        assert actual[doc_id]["seven"] == len(library.encode(text[:7]))
    assert with_prefix_counts(documents(spark, []), COUNTING_MODEL).count() == 0


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(spark, library):
    texts = ["the international understanding of it", "😀😀😀😀", "short", ""]
    actual = collect_by_id(
        truncate_to_budget(documents(spark, texts), COUNTING_MODEL, 3)
    )
    assert actual[0]["text"] == "the international understanding"
    for doc_id, text in enumerate(texts):
        max_length = max(
            length
            for length in range(len(text) + 1)
            if len(library.encode(text[:length])) <= 3
        )
        assert actual[doc_id]["text"] == text[:max_length]
        assert actual[doc_id]["n_tokens"] == len(library.encode(text[:max_length]))


def test_document_token_counts_match_sentencepiece(spark, sample_dir, library):
    actual = collect_by_id(document_token_counts(spark, sample_dir))
    for doc_id, doc in collect_by_id(
        read_corpus(spark, sample_dir, "documents")
    ).items():
        n_tokens = len(library.encode(doc["text"]))
        row = actual.pop(doc_id)
        assert row["n_bytes"] == len(doc["text"].encode())
        assert (row["n_tokens"], row["over_limit"]) == (n_tokens, n_tokens > 4096)
    assert not actual
