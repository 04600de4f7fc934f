"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder with the tables ``documents``, ``labels`` and
``benchmark``. Its result is written to shared scratch space as Parquet and read back as the next stage's ``docs``,
so losing an executor only requires recomputing part of one stage. All stages but the last return rows of ``docs``
unmodified and preserve its schema. Every stage processes texts of any length without truncation, and returns an empty
table for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loadledger.llm.decontamination import drop_contaminated
from loadledger.llm.jaccard_join import drop_near_duplicates
from loadledger.llm.mixing import mix_sources
from loadledger.llm.quality import filter_by_quality
from loadledger.llm.queries import (
    SOURCE_WEIGHTS,
    fit_quality_model,
    write_and_index_tokens,
)
from loadledger.llm.tables import read_corpus
from loadledger.session import Workspace, build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to trusted documents.

    Null or empty text counts as too short. The filter depends only on the text, so duplicate rows get the same result.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each cluster of exact or near duplicates.

    Identical rows count as duplicates, and ties on id are broken by a hash of the text. Texts that are null or contain
    no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark.

    Texts that are null or contain no words never match. The filter depends only on the text, so duplicate rows get
    the same result.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their ``doc_id``.

    A null source is treated as its own source. Texts that are null or contain no words are dropped. Rows with the
    same source, id and text get the same number of copies.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as encoded token ids, and return the index read back from the files.

    Null or empty text encodes to just the end token. Rows with the same id are contiguous, with null ids last.
    """
    return write_and_index_tokens(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write token files to ``output`` (default: scratch space)."""
    docs = read_corpus(spark, sf_dir, "documents", spread=True)
    *filter_stages, (final_name, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for stage_index, (name, stage) in enumerate(filter_stages):
            docs = workspace.keep(stage(spark, docs, sf_dir), name)
            if stage_index:
                workspace.discard(filter_stages[stage_index - 1][0])
        return materialize(final_stage(spark, docs, sf_dir, output), final_name)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    options = parser.parse_args()
    index = run(build_session(), options.data_dir, options.output)
    index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
