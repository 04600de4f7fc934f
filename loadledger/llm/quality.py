"""Document quality scoring by the n-gram likelihood ratio between trusted text and the full corpus.

Two multinomials over hashed unigrams and bigrams are fitted in a single scan: one on the trusted documents and one
on all documents. A document's score is its log-likelihood ratio under the two, divided by its n-gram count.
Ordinary prose scores near 0. Text dominated by n-grams that trusted documents lack scores far below 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm import ragged
from loadledger.llm.words import NOT_SPACE, TokenizedTexts, build_byte_mask, mix64
from loadledger.llm.workers import (
    with_computed_columns,
    filter_by_text,
    prepare_executors,
    split_batches,
)
from loadledger.skew import broadcast_if_small

_QUALITY_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, score DOUBLE"""

_SYMBOL = build_byte_mask(rb"[#*$%&|<>]")
_IN_LINE = build_byte_mask(rb"[^\n]")
_STARTS_WORD_CHARACTER = NOT_SPACE & build_byte_mask(rb"[^\x80-\xBF]")
# Tokenize punctuation separately so it maps to the same feature regardless of the adjacent word.
_TOKEN_CLASSES = NOT_SPACE.astype(np.uint8) + build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_score`` is in nats: at -0.7, the typical n-gram is half as likely in trusted text as in the corpus.
    """

    min_score: float = -0.7
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def fit_log_ratios(
    docs: DataFrame, trusted_df: DataFrame, num_buckets: int = 2**16
) -> np.ndarray:
    """Return each hash bucket's log probability ratio between the documents in ``trusted_df`` and the full corpus.

    The tables are joined on ``doc_id``; null IDs are never trusted and ``trusted_df`` is deduplicated. Corpus counts
    are scaled to the size of the trusted text before add-one smoothing is applied to both, so a small trusted sample
    gives log ratios near 0 instead of noise, and an empty one gives exactly 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, num_buckets), np.int64)
        for batch in split_batches(batches, "text"):
            is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
            for bucket_ids, offsets in _ngram_buckets(batch["text"], num_buckets):
                raw += np.bincount(bucket_ids, minlength=num_buckets)
                target += np.bincount(
                    bucket_ids[np.repeat(is_trusted, np.diff(offsets))],
                    minlength=num_buckets,
                )
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw[seen], "target": target[seen]}
        )

    prepare_executors(docs.sparkSession)
    trusted_ids_df = broadcast_if_small(
        trusted_df.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    joined_df = docs.select("doc_id", F.col("text").cast("string")).join(
        trusted_ids_df, "doc_id", "left"
    )
    counts_df = joined_df.select("text", "trusted").mapInArrow(
        count_ngrams, "bucket BIGINT, raw BIGINT, target BIGINT"
    )
    totals = (
        counts_df.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = (
        np.bincount(totals["bucket"].to_numpy(), totals[name], num_buckets)
        for name in ("raw", "target")
    )
    return np.log1p(target) - np.log1p(raw * (target.sum() / max(raw.sum(), 1)))


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``score`` and a ``kept`` flag computed from each row's full ``text``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in windows that occur more than once). Lines and windows are compared by 64-bit hash.
    ``base_failed`` is true if there are too few words or too many repeated words; otherwise the document is kept if
    its score is at least ``min_score``.

    Null or empty text gets 0 for all counts and the score, and is not kept. Rows are scored independently, so duplicate
    rows get identical results and empty input gives empty output. Existing columns are preserved unless an output
    column has the same name.
    """
    return with_computed_columns(
        docs,
        "text",
        lambda texts: _compute_quality_metrics(texts, log_ratios, rules),
        _QUALITY_SCHEMA,
    )


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, unchanged."""
    return filter_by_text(
        docs,
        "text",
        lambda texts: _compute_quality_metrics(texts, log_ratios, rules)["kept"],
    )


def _compute_quality_metrics(
    texts: pa.Array, log_ratios: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    content, offsets = ragged.from_binary(texts)
    words = TokenizedTexts.of(texts)
    repeat_counts = _count_repeated_words(words, rules.repeat_window)
    failed = (words.counts < rules.min_words) | (
        100 * repeat_counts > rules.max_repeat_percent * words.counts
    )
    score = _scores(texts, log_ratios)
    return {
        "n_words": words.counts,
        "word_chars": ragged.segment_sums(
            _STARTS_WORD_CHARACTER.take(content), offsets
        ),
        "n_symbols": ragged.segment_sums(_SYMBOL.take(content), offsets),
        "n_dup_lines": _count_duplicate_lines(
            TokenizedTexts.of(texts, _IN_LINE), words
        ),
        "n_repeat_words": repeat_counts,
        "base_failed": failed,
        "kept": ~failed & (score >= rules.min_score),
        "score": score,
    }


def _ngram_buckets(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    tokens = TokenizedTexts.of(texts, _TOKEN_CLASSES)
    for width in (1, 2):
        ngrams = tokens.windows(width)
        yield ((ngrams.hashes >> 32) * np.uint64(num_buckets) >> 32).view(
            np.int64
        ), ngrams.offsets


def _scores(texts: pa.Array, log_ratios: np.ndarray) -> np.ndarray:
    total, count = np.zeros((2, len(texts)))
    for bucket_ids, offsets in _ngram_buckets(texts, len(log_ratios)):
        total += ragged.segment_sums(log_ratios[bucket_ids], offsets, np.float64)
        count += np.diff(offsets)
    return total / np.maximum(count, 1)


def _count_repeated_words(words: TokenizedTexts, width: int) -> np.ndarray:
    windows = words.windows(width)
    starts = windows.starts[
        np.concatenate(
            _find_duplicate_pairs(windows.hashes, ragged.segment_ids(windows.offsets))
        )
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(width):
        is_repeated[starts + offset] = True
    return ragged.segment_sums(is_repeated, words.offsets)


def _count_duplicate_lines(lines: TokenizedTexts, words: TokenizedTexts) -> np.ndarray:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_ids = ragged.segment_ids(lines.offsets)[has_word]
    _, duplicates = _find_duplicate_pairs(lines.hashes[has_word], text_ids)
    return np.bincount(text_ids[duplicates], minlength=len(words.counts))


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal hashes per text and return two index arrays: each group without its last, and without its first."""
    keys = hashes ^ mix64(text_ids.view(np.uint64))
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    return order[:-1][is_duplicate], order[1:][is_duplicate]
