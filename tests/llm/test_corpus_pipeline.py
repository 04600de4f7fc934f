import random
from collections import Counter

import pytest

import corpus_pipeline
from loadledger.llm.tables import SCHEMAS, read_corpus
from loadledger.session import materialize
from tests.llm.corpus import random_text, with_extra_columns
from tests.support import make_df, collect_rows


def write_corpus(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, SCHEMAS[name], tables.get(name, [])).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus in which documents 0 to 59 are clean and each later one is designed to be dropped by one stage."""
    rng = random.Random(1)
    benchmark_text, texts = random_text(rng, 30), [
        random_text(rng, 200) for _ in range(59)
    ] + [random_text(rng, 3000)]
    low_quality = [random_text(rng, 400).replace(" ", "$$$ ") for _ in range(3)]
    texts += [
        *low_quality,
        None,
        "",
        "same again " * 50,
        texts[1],
        texts[2] + " and more",
        f"{random_text(rng, 90)} {benchmark_text}",
    ]
    docs = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    labels = [(n, 1, 0) for n in range(30)] + [(60, 0, 0), (31, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        spark,
        folder,
        documents=[*docs, docs[5]],
        labels=labels,
        benchmark=[(1, benchmark_text), (2, None)],
    )


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    docs, ids = (
        with_extra_columns(
            read_corpus(spark, corpus_dir, "documents"), "kept", "size", "start"
        ),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
    assert ids["quality_rules"] == Counter([*range(60), 5, 66, 67, 68])
    assert ids["jaccard_join"] == Counter([*range(60), 68])
    assert ids["decontamination"] == Counter(range(60))
    assert (
        set(ids["source_mixing"]) < set(range(60))
        and max(ids["source_mixing"].values()) > 1
    )
    assert ids["token_output"] == ids["source_mixing"]
    assert collect_rows(corpus_pipeline.run(spark, corpus_dir)) == collect_rows(docs)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", {1: 2, 2: 2, 3: 1, None: 2}),
        ("jaccard_join", {1: 1, 2: 2, 3: 1, 4: 1, 5: 2, None: 2}),
        ("decontamination", {1: 2, 2: 1, 3: 1, 4: 1, 5: 2, None: 3}),
        ("source_mixing", {1: 6, 2: 6, 3: 1, None: 6}),
        ("token_output", {1: 2, 2: 2, 3: 1, 4: 1, 5: 2, None: 3}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, name, kept
):
    rng = random.Random(2)
    duplicate, clean, contaminated, null_id_text, long_text = (
        random_text(rng, n) for n in (40, 40, 40, 40, 200_000)
    )
    rows = [
        (1, duplicate, "a"),
        (1, duplicate, "a"),
        (2, clean, None),
        (2, contaminated, None),
        (3, long_text, "b"),
        (4, "", "a"),
    ]
    rows += [
        (5, None, "a"),
        (5, None, "a"),
        (None, duplicate, "a"),
        (None, null_id_text, None),
        (None, None, None),
    ]
    colliding_columns = "kept score trusted node size copies text_hash ticket target longest key start ids bits".split()
    docs = with_extra_columns(
        make_df(spark, "doc_id BIGINT, text STRING, source STRING", rows),
        *colliding_columns,
    )
    folder = write_corpus(
        spark,
        tmp_path,
        labels=[(None, 1, 0), (1, None, None)],
        benchmark=[(None, contaminated)],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert collect_rows(result, "doc_id") == {
        (doc_id,): count for doc_id, count in kept.items()
    }
    assert name == "token_output" or set(collect_rows(result)) <= set(
        collect_rows(docs)
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
