"""Named queries that run each corpus operator with production settings on a full table in a data directory."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.llm.decontamination import find_contamination
from loadledger.llm.html_extraction import extract_main_text
from loadledger.llm.jaccard_join import link_documents
from loadledger.llm.mixing import plan_mix
from loadledger.llm.personal_data import PATTERN_KINDS, find_personal_data, train_tagger
from loadledger.llm.quality import fit_log_ratios, score_quality
from loadledger.llm.sharding import write_shards
from loadledger.llm.tables import read_corpus
from loadledger.llm.token_counts import (
    max_chars_within_budget,
    total_tokens,
    with_prefix_counts,
)
from loadledger.llm.token_files import read_token_bytes, write_token_files
from loadledger.session import scratch_folder

NUM_SHARDS = 24
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_MODEL = "piece_bpe_32k.model"
OUTPUT_TOKENIZER = "byte_bpe_50k.json"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages", spread=True))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and longest match."""
    docs = read_corpus(spark, data_dir, "documents", spread=True)
    return find_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        *(
            F.col("longest")[name].alias(f"longest_{name}")
            for name in ("n_words", "doc_word", "item_id", "item_word")
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, quality score and ``kept`` flag."""
    docs = read_corpus(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    return score_quality(
        docs, fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    ).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly linked documents."""
    return link_documents(read_corpus(spark, data_dir, "documents", spread=True))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read them back and return each document's shard, slot and checksum.

    ``law`` names the balancing strategy. Balancing by bytes does not define where a document goes when a shard is
    added, so ``grown_shard`` is null.
    """
    sharded_df = write_shards(
        read_corpus(spark, data_dir, "documents"),
        scratch_folder(spark, "shards"),
        NUM_SHARDS,
    )
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", checksum, strategy, "shard", "slot", grown_shard
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many code points fit."""
    docs = with_prefix_counts(
        read_corpus(spark, data_dir, "documents", spread=True), COUNTING_MODEL
    )
    counts = F.col("prefix_counts")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        total_tokens(counts).alias("n_tokens"),
        (total_tokens(counts) > CONTEXT_TOKENS).alias("over_limit"),
        max_chars_within_budget(counts, CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as encoded token IDs, then read them back and return each one's location and checksum."""
    return write_and_index_tokens(
        read_corpus(spark, data_dir, "documents", spread=True)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source size and target in words, and the word count it contributes to the mix."""
    plan_df = plan_mix(read_corpus(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data_report(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern spans, and all spans with the tagger's listed last.

    The tagger is trained on ``labelled_df``. Spans are formatted as ``kind:start:end``.
    """
    spans = F.col("pattern_spans")
    counts = [
        F.size(spans) - F.size(F.array_remove(spans["kind"], kind))
        for kind in PATTERN_KINDS
    ]
    return find_personal_data(docs, train_tagger(labelled_df)).select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{kind}")
            for kind, count in zip(PATTERN_KINDS, counts, strict=True)
        ),
        F.sha2(_format_spans(spans), 256).alias("base_sha256"),
        _format_spans(F.concat(spans, "tagged_spans")).alias("spans"),
        F.size("tagged_spans").cast("bigint").alias("n_tagged"),
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the quality model, using documents labelled high quality and not labelled toxic as the trusted set."""
    return fit_log_ratios(
        docs, labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    )


def write_and_index_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token files (to scratch space by default) and decode them to get each document's location and CRC-32."""
    path = path or scratch_folder(docs.sparkSession, "tokens")
    write_token_files(docs, path, OUTPUT_TOKENIZER)
    return (
        read_token_bytes(docs.sparkSession, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
