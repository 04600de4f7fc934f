"""Write and read a corpus as Huffman-encoded token ids.

A token folder contains:

- ``documents/``: Parquet files whose name order matches ascending ``doc_id`` order. Each row has ``start`` (its
  offset in the global token stream), ``n_tokens``, the encoded ``bits``, and ``checkpoints``: the bit offset of each
  block of ``block_ids`` ids, so that blocks can be decoded independently;
- ``code.json``: ``block_ids`` and the code ``lengths`` per token id, which define the canonical Huffman code. It is
  written last, so a folder without it is incomplete.
"""

import json
import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadledger.llm import ragged
from loadledger.llm.histogram_sort import (
    Histogram,
    array_literal,
    key_with_tiebreak,
    range_partition_id,
)
from loadledger.llm.huffman import EncodedBatch, HuffmanCode, code_lengths
from loadledger.llm.tokenizing import Encoder, load_tokenizer, read_tokenizer
from loadledger.llm.workers import prepare_executors, split_batches
from loadledger.session import Workspace
from loadledger.sources.filesystem import Folder

_ENCODED_SCHEMA = "checkpoints ARRAY<BIGINT>, bits BINARY"
_TOKEN_FILE_SCHEMA = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, {_ENCODED_SCHEMA}"
_TEXT_SLICE_BYTES = 2 * 2**20
# Sort key tiebreakers: content bits order rows with the same doc_id, and repeat bits let duplicate rows span files.
_CONTENT_BITS, _REPEAT_BITS = 40, 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    max_bits: int = 20,
    block_ids: int = 256,
    file_ids: int = 2**25,
) -> None:
    """Tokenize the full ``text`` of every row, append ``eos_id``, and write a new token folder at ``path``.

    Texts are tokenized once. The Huffman code is optimal for the corpus token frequencies, with code lengths limited
    to ``max_bits``. Only encoded bytes are shuffled, and each output file holds about ``file_ids`` token ids.

    A null or empty text yields only ``eos_id``. Every row is written: rows with the same ``doc_id`` are contiguous,
    are ordered by a hash of their token ids and may span files, and rows with a null ``doc_id`` sort last. Empty input
    produces a folder with no documents. Columns other than ``doc_id`` and ``text`` are ignored. An existing token
    folder raises ``FileExistsError`` and is never overwritten.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    folder = Folder(spark, path)
    definition = read_tokenizer(tokenizer_file)
    if folder.exists("documents"):
        raise FileExistsError(folder.path("documents"))
    vocab_size = max(eos_id, *load_tokenizer(definition).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with Workspace(spark) as workspace:
        tokenized = workspace.keep(
            _tokenize(docs, definition, eos_id, id_dtype).withColumn(
                "key", _sort_key()
            ),
            "ids",
        )
        lengths = code_lengths(_count_ids(tokenized, vocab_size, id_dtype), max_bits)
        encoded = _encode(tokenized, id_dtype, lengths, block_ids)
        _sort_with_offsets(encoded, tokenized, file_ids).write.parquet(
            folder.path("documents")
        )
    folder.create_text(
        "code.json", json.dumps({"block_ids": block_ids, "lengths": lengths.tolist()})
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token folder into one row per document: ``doc_id``, ``start``, ``n_tokens`` and an ``ids`` array."""
    return _decode(spark, path, ragged.to_lists, "ARRAY<INT>")


def read_token_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but return ``ids`` as a binary column of little-endian uint32 values."""
    return _decode(
        spark,
        path,
        lambda ids, offsets: ragged.to_binary(ids.astype("<u4"), offsets),
        "BINARY",
    )


def _tokenize(
    docs: DataFrame, definition: bytes, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for batch in split_batches(batches, "text", _TEXT_SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"].fill_null(""))
            ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": ragged.to_binary(ids, offsets),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _sort_key() -> Column:
    nulls_last = F.coalesce("doc_id", F.lit(Decimal(2**63)))
    return key_with_tiebreak(
        key_with_tiebreak(nulls_last, F.col("ids"), _CONTENT_BITS),
        F.monotonically_increasing_id(),
        _REPEAT_BITS,
    )


def _count_ids(tokenized: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                ragged.from_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition_ids, "id BIGINT, count BIGINT"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode(
    tokenized: DataFrame, id_dtype: np.dtype, lengths: np.ndarray, block_ids: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths, block_ids)
        for batch in split_batches(batches, "ids"):
            ids, offsets = ragged.from_binary(batch["ids"], id_dtype)
            encoded = code.encode(ids, offsets)
            checkpoints = ragged.to_lists(
                encoded.checkpoints,
                ragged.lengths_to_offsets(code.block_counts(np.diff(offsets))),
            )
            bits = ragged.to_binary(encoded.content, encoded.offsets)
            yield batch.drop_columns("ids").append_column(
                "checkpoints", checkpoints
            ).append_column("bits", bits)

    return tokenized.mapInArrow(
        encode_batches, f"{tokenized.drop('ids').schema.toDDL()}, {_ENCODED_SCHEMA}"
    )


def _sort_with_offsets(
    encoded: DataFrame, tokenized: DataFrame, file_ids: int
) -> DataFrame:
    """Sort by ``doc_id`` and add ``start``, using the exact cumulative token count at each partition boundary."""
    key = F.col("key")
    histogram = Histogram(tokenized.select(key, F.col("n_tokens").alias("size")))
    n_files = max(1, math.ceil(histogram.total / file_ids))
    tokens_per_file = histogram.total / n_files
    boundaries = histogram.cuts(
        [(i * tokens_per_file, tokens_per_file / 4) for i in range(1, n_files)]
    )
    partitioned = encoded.withColumn(
        "file", range_partition_id(key, [boundary.key for boundary in boundaries])
    ).repartitionById(n_files, "file")
    start = (
        F.get(
            array_literal([0, *(boundary.size for boundary in boundaries)]),
            F.col("file"),
        )
        + _token_offset_in_file()
    )
    return partitioned.select(
        "doc_id", start.alias("start"), "n_tokens", "checkpoints", "bits"
    )


def _token_offset_in_file() -> Column:
    file_window = Window.partitionBy("file").orderBy("key", "bits", "n_tokens")
    cumulative_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")


def _decode(
    spark: SparkSession,
    path: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
    column_type: str,
) -> DataFrame:
    prepare_executors(spark)
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text("code.json"))
    lengths = np.array(metadata["lengths"], np.uint8)
    block_ids = metadata["block_ids"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths, block_ids)
        for batch in split_batches(batches, "bits"):
            encoded = EncodedBatch(
                *ragged.from_binary(batch["bits"]),
                batch["checkpoints"].flatten().to_numpy(),
            )
            offsets = ragged.lengths_to_offsets(batch["n_tokens"].to_numpy())
            ids = build_column(code.decode(encoded, offsets), offsets)
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )

    encoded_docs = spark.read.schema(_TOKEN_FILE_SCHEMA).parquet(
        folder.path("documents")
    )
    return encoded_docs.mapInArrow(
        decode_batches,
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {column_type}",
    )
