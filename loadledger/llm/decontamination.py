"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array per shard. A binary
search for every suffix of every benchmark item then finds its longest exact match and all occurrences of that match.
Words are compared by value rather than by hash, and documents are never shuffled.

The benchmark is broadcast in blocks based on its measured size. Most benchmarks fit in one block; each additional
block costs another scan of the documents.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm import ragged
from loadledger.llm.suffix_array import SENTINEL, Matches, SuffixArray
from loadledger.llm.words import TokenizedTexts, build_byte_mask
from loadledger.llm.workers import (
    with_computed_columns,
    filter_by_text,
    prepare_executors,
    split_batches,
    make_temp_column_name,
)

WINDOW_WORDS = 10
BLOCK_BYTES = 8 * 2**20

_SHARD_BYTES = 4 * 2**20
_WORD_BYTE = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_NO_MATCH = np.iinfo(np.int64).max


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with overlaps between their ``text`` and the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are indexed from 0.
    An overlap is ``window`` or more consecutive words of an item, or all of a shorter item. The added columns are:

    - ``n_words`` and ``hit_words``: the word count and the sorted indices of the words inside an overlap;
    - ``item_ids``: the distinct ids of the matched items, as lexicographically sorted strings;
    - ``longest``: ``n_words``, ``doc_word``, ``item_id`` and ``item_word`` of the longest overlap, or null.

    Texts that are null or contain no words never match, in either table. Items with a null id count towards
    ``hit_words`` but are omitted from ``item_ids``. Items are deduplicated, duplicate documents get identical results,
    and ties for the longest overlap go to the last in the document. An empty benchmark matches nothing, and empty
    ``docs`` produces empty output. Existing columns are preserved unless an added column has the same name.
    """
    schema = """
        n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>,
        longest STRUCT<n_words: BIGINT, doc_word: BIGINT, item_id: STRING, item_word: BIGINT>"""
    first_block, *remaining_blocks = _blocks(benchmark, window, block_bytes)
    result = with_computed_columns(
        docs,
        "text",
        partial(_find_benchmark_overlaps, first_block),
        schema,
        _SHARD_BYTES,
    )
    previous_col = make_temp_column_name()
    for block in remaining_blocks:
        result = result.withColumn(
            previous_col, F.struct("hit_words", "item_ids", "longest")
        )
        result = with_computed_columns(
            result,
            "text",
            partial(_find_benchmark_overlaps, block),
            schema,
            _SHARD_BYTES,
        )
        result = result.withColumns(_merge_block_results(F.col(previous_col))).drop(
            previous_col
        )
    return result.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds an overlap, leaving the rest unchanged."""
    for block in _blocks(benchmark, window, block_bytes):
        docs = filter_by_text(docs, "text", partial(_is_clean, block), _SHARD_BYTES)
    return docs


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each item, with no minimum length.

    Returns ``item_id`` (as a string), ``item_word``, ``n_words``, ``doc_id`` and ``doc_word``. Ties are broken by
    smallest ``doc_id``, then earliest position. Suffixes whose first word is not in the corpus are omitted.
    """
    prepare_executors(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    schema = "item_id STRING, item_word BIGINT, n_words BIGINT, doc_id BIGINT, doc_word BIGINT"
    block_matches = [
        texts.mapInArrow(partial(_best_matches_in_partition, block), schema)
        for block in _blocks(benchmark, 1, block_bytes)
    ]
    sort_key = F.struct(
        -F.col("n_words"), F.col("doc_id").isNull(), "doc_id", "doc_word"
    )
    best_match = F.min_by(F.struct("n_words", "doc_id", "doc_word"), sort_key).alias(
        "best"
    )
    suffixes = reduce(DataFrame.union, block_matches).groupBy("item_id", "item_word")
    return suffixes.agg(best_match).select("item_id", "item_word", "best.*")


class _WordIdSequence:
    """The word ids of multiple texts concatenated into one array, with a ``SENTINEL`` after each text."""

    def __init__(self, numbers: np.ndarray, offsets: np.ndarray) -> None:
        self.words = np.insert(numbers, offsets[1:], SENTINEL)
        self.offsets = offsets + np.arange(len(offsets))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word index within that text."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


class _BenchmarkBlock:
    """A block of benchmark items, with words dictionary-encoded as ids starting at 1."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.take(pc.sort_indices(items["item_id"], null_placement="at_start"))
        words = TokenizedTexts.of(
            items["text"].combine_chunks(), _WORD_BYTE, lower=True
        )
        encoded = words.spelled().dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.items = _WordIdSequence(encoded.indices.to_numpy() + 1, words.offsets)
        # Minimum match length that counts as an overlap, for each start position.
        self.needed = np.repeat(np.minimum(words.counts, window), words.counts + 1)

    def shard(self, texts: pa.Array) -> _WordIdSequence:
        """Encode documents with this block's vocabulary. Unknown words cannot match, so they become sentinels."""
        words = TokenizedTexts.of(texts, _WORD_BYTE, lower=True)
        return _WordIdSequence(
            pc.index_in(words.spelled(), self.vocabulary).fill_null(-1).to_numpy() + 1,
            words.offsets,
        )


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    blocks = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == idx)
        for idx in range(n_blocks)
    )
    return [
        benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(block.toArrow(), window)
        )
        for block in blocks
    ]


def _merge_block_results(previous: Column) -> dict[str, Column]:
    return {
        "hit_words": F.sort_array(F.array_union("hit_words", previous["hit_words"])),
        "item_ids": F.array_union("item_ids", previous["item_ids"]),
        "longest": F.greatest("longest", previous["longest"]),
    }


def _find_occurrences(
    index: SuffixArray, matches: Matches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pattern's phrase id, the positions where the phrases occur, and per-phrase offsets into those.

    Identical patterns share a phrase id, so the number of positions never exceeds the shard's word count.
    """
    low, first_indices, phrase_ids = np.unique(
        matches.low, return_index=True, return_inverse=True
    )
    counts = matches.high[first_indices] - low
    return (
        phrase_ids,
        index.positions[ragged.ranges(low, counts)],
        ragged.lengths_to_offsets(counts),
    )


def _find_benchmark_overlaps(shared: Broadcast, texts: pa.Array) -> dict:
    block: _BenchmarkBlock = shared.value
    shard = block.shard(texts)
    index = SuffixArray(shard.words)
    # For each shard position, the length of the longest overlap starting there and its start position in the block.
    lengths, block_positions = np.zeros((2, len(shard.words)), np.int64)
    doc_item_pairs = [np.empty((2, 0), np.int64)]
    for length, *match_columns in index.search(block.items.words):
        matches = Matches(
            length,
            *(
                column[block.needed[match_columns[0]] <= length]
                for column in match_columns
            ),
        )
        if not len(matches.patterns):
            continue
        phrase_ids, positions, offsets = _find_occurrences(index, matches)
        last_pattern = np.zeros(len(offsets) - 1, np.int64)
        np.maximum.at(last_pattern, phrase_ids, matches.patterns)
        lengths[positions], block_positions[positions] = length, np.repeat(
            last_pattern, np.diff(offsets)
        )
        if (is_new := block.needed[matches.patterns] == length).any():
            items = pa.table(
                {
                    "phrase": phrase_ids[is_new],
                    "item": block.items.locate(matches.patterns[is_new])[0],
                }
            )
            locations = pa.table(
                {
                    "phrase": ragged.segment_ids(offsets),
                    "doc": shard.locate(positions)[0],
                }
            )
            pairs = _drop_duplicates(items).join(
                _drop_duplicates(locations),
                "phrase",
                join_type="inner",
                use_threads=False,
            )
            doc_item_pairs.append(
                np.stack([pairs["doc"].to_numpy(), pairs["item"].to_numpy()])
            )

    locations = np.arange(len(lengths))
    hits = np.flatnonzero(np.maximum.accumulate(locations + lengths) > locations)
    docs, items = np.unique(np.concatenate(doc_item_pairs, axis=1), axis=1)
    return {
        "n_words": np.diff(shard.offsets) - 1,
        "hit_words": ragged.to_lists(
            shard.locate(hits)[1].astype(np.int32), np.searchsorted(hits, shard.offsets)
        ),
        "item_ids": ragged.to_lists(
            block.ids.take(items), np.searchsorted(docs, np.arange(len(texts) + 1))
        ),
        "longest": _find_longest_overlaps(block, shard, lengths, block_positions),
    }


def _find_longest_overlaps(
    block: _BenchmarkBlock,
    shard: _WordIdSequence,
    lengths: np.ndarray,
    block_positions: np.ndarray,
) -> pa.Array:
    ranks = lengths * len(lengths) + np.arange(len(lengths))
    best_positions = np.maximum.reduceat(ranks, shard.offsets[:-1]) % len(lengths)
    is_clean = lengths[best_positions] == 0
    items, item_words = block.items.locate(block_positions[best_positions])
    fields = {
        "n_words": lengths[best_positions],
        "doc_word": best_positions - shard.offsets[:-1],
        "item_id": block.ids.take(pa.array(items, mask=is_clean)),
        "item_word": item_words,
    }
    return pa.StructArray.from_arrays(fields.values(), fields, mask=pa.array(is_clean))


def _is_clean(shared: Broadcast, texts: pa.Array) -> pa.Array:
    return _find_benchmark_overlaps(shared, texts)["longest"].is_null()


def _best_matches_in_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Track each suffix's best match across a partition's shards, so each task emits at most one row per suffix."""
    block: _BenchmarkBlock = shared.value
    lengths, doc_ids, doc_words = np.zeros((3, len(block.items.words)), np.int64)
    for batch in split_batches(batches, "text", _SHARD_BYTES):
        batch = batch.sort_by("doc_id")
        shard = block.shard(batch["text"])
        ids = batch["doc_id"].fill_null(_NO_MATCH).to_numpy()
        index = SuffixArray(shard.words)
        for matches in index.search(block.items.words):
            phrase_ids, positions, offsets = _find_occurrences(index, matches)
            docs, words = shard.locate(
                np.minimum.reduceat(positions, offsets[:-1])[phrase_ids]
            )
            best_lengths = lengths[matches.patterns]
            is_better = (best_lengths < matches.length) | (
                best_lengths == matches.length
            ) & (ids[docs] < doc_ids[matches.patterns])
            improved = matches.patterns[is_better]
            lengths[improved], doc_ids[improved], doc_words[improved] = (
                matches.length,
                ids[docs][is_better],
                words[is_better],
            )
    matched_suffixes = np.flatnonzero(lengths)
    items, item_words = block.items.locate(matched_suffixes)
    doc_id = pa.array(
        doc_ids[matched_suffixes], mask=doc_ids[matched_suffixes] == _NO_MATCH
    )
    columns = [
        block.ids.take(items),
        item_words,
        lengths[matched_suffixes],
        doc_id,
        doc_words[matched_suffixes],
    ]
    yield pa.record_batch(
        columns, names=["item_id", "item_word", "n_words", "doc_id", "doc_word"]
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
