"""Schemas and a reader for the corpus tables, each stored as a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.sources.files import repartition_small_scan
from loadledger.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # Binary (0/1) labels for a subset of the documents.
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    # Evaluation items that should not leak into training documents.
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    # One row per turn.
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` to repartition before expensive per-row work; see ``repartition_small_scan``.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_scan(df, path) if spread else df
