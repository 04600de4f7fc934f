"""Token counts for every prefix of each text, used for token budgets and truncation without re-encoding.

Counts are not monotonic: an extra character can complete a longer piece and lower the count.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm import ragged
from loadledger.llm.prefix_bpe import PrefixTokenCounter
from loadledger.llm.tokenizing import read_tokenizer
from loadledger.llm.workers import with_computed_columns

_SLICE_BYTES = 2 * 2**20


def with_prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``prefix_counts``, where index i is the SentencePiece BPE token count of the first i code points of ``text``.

    BOS and EOS tokens are not counted, and special token names are treated as plain text, as in SentencePiece. A null
    or empty text yields [0]. Long texts are never truncated. Rows are processed independently, so duplicate rows get
    equal counts and empty input gives empty output. Other columns are preserved, and an existing ``prefix_counts``
    column is replaced.
    """
    model = read_tokenizer(model_file)

    def count_prefix_tokens(texts: pa.Array) -> dict:
        return {
            "prefix_counts": ragged.to_lists(*_get_prefix_counter(model).count(texts))
        }

    return with_computed_columns(
        docs, "text", count_prefix_tokens, "prefix_counts ARRAY<INT>", _SLICE_BYTES
    )


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1).cast("bigint")


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    return F.get(counts, F.least(F.lit(n_chars), F.size(counts) - 1).cast("int")).cast(
        "bigint"
    )


def max_chars_within_budget(counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens. ``budget`` must be non-negative."""
    position_from_end = F.array_position(
        F.transform(F.reverse(counts), lambda count: count <= budget), True
    )
    return F.size(counts) - F.when(total_tokens(counts) <= budget, 1).otherwise(
        position_from_end
    )


def truncate_to_budget(docs: DataFrame, model_file: str, budget: int) -> DataFrame:
    """Truncate each ``text`` to its longest prefix of at most ``budget`` tokens and add that prefix's ``n_tokens``."""
    counts = F.col("prefix_counts")
    truncated = with_prefix_counts(docs, model_file).withColumn(
        "text", F.left("text", max_chars_within_budget(counts, budget))
    )
    return truncated.withColumn(
        "n_tokens", tokens_in_prefix(counts, F.length("text"))
    ).drop("prefix_counts")


@lru_cache(maxsize=1)
def _get_prefix_counter(model: bytes) -> PrefixTokenCounter:
    return PrefixTokenCounter(model)
