import itertools
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loadledger.llm.components import connected_components
from loadledger.llm.cores import mark_cores
from loadledger.llm.jaccard_join import (
    JaccardJoinConfig,
    choose_size_boundary,
    drop_near_duplicates,
    link_documents,
)
from loadledger.session import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, with_extra_columns
from tests.support import make_df, collect_rows, settings

NO_BROADCAST_SETTINGS = {
    "spark.loadledger.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def brute_force(texts, config):
    width, sets = config.shingle_words, []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components, links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= config.threshold * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = [
                    low if component == high else component for component in components
                ]
    return set(zip(itertools.count(), map(len, sets), components, links))


def make_near_duplicate_clusters(seed):
    """Generate texts of varied lengths and edit each repeatedly, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "ÜNÏ", "ünï"]
    passage = random_text(rng, 60)
    for size in (2, 5, 8, 9, 12, 14, 20, 30, 45, 70, 120, 400):
        cluster = [random_text(rng, size).split()]
        for _ in range(40 if size == 120 else 12):
            words = list(rng.choice(cluster))
            position = rng.choice(
                [0, len(words), len(words) - 1, rng.randint(0, len(words))]
            )
            words[position : position + rng.randint(0, 2)] = random_text(
                rng, rng.randint(0, 2)
            ).split()
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    texts += [f"{passage} {random_text(rng, rng.randint(3, 25))}" for _ in range(40)]
    # Sets that differ only in their unique shingles: some link directly, others only through the base passage.
    texts += [
        passage,
        *(
            f"{passage} {f'serial{n} ' * 4}{'x y z w v' * (n % 2)}"
            for n in [*range(10), 0]
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(boundary=0, block_sets=3),
        JaccardJoinConfig(boundary=24, subset_size=3, block_sets=1),
        JaccardJoinConfig(
            shingle_words=2, threshold=Fraction(1, 2), boundary=9, block_sets=1
        ),
    ],
    ids=["by cost", "lists only", "triples", "low threshold"],
)
def test_links_and_components_match_brute_force(spark, join):
    texts = make_near_duplicate_clusters(join.block_sets + join.subset_size)
    with settings(spark, {} if join.boundary is None else NO_BROADCAST_SETTINGS):
        assert set(
            collect_rows(link_documents(documents(spark, texts), join))
        ) == brute_force(texts, join)


def test_handles_null_and_duplicate_ids_threshold_ties_and_long_texts(spark):
    long_text = random_text(random.Random(1), 200_000)
    four_shingles = "a b c d e f g h"
    five_shingles = "a b c d e f g h i"
    rows = [
        (7, four_shingles),
        (7, four_shingles),
        (None, five_shingles),
        (7, "other"),
        (None, "alone"),
        (3, long_text),
        (2, long_text + " more"),
    ]
    docs = with_extra_columns(
        make_df(spark, "doc_id BIGINT, text STRING", [*rows, (8, None), (8, None)]),
        "node",
        "text_hash",
    )
    assert collect_rows(link_documents(docs), "doc_id", "component_id", "n_links") == {
        (7, 7, 2): 2,
        (None, 7, 2): 1,
        (7, 7, 0): 1,
        (None, None, 0): 1,
        (3, 2, 1): 1,
        (2, 2, 1): 1,
        (8, 8, 0): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == {
        rows[0]: 1,
        rows[3]: 1,
        rows[4]: 1,
        rows[6]: 1,
        (8, None): 2,
    }


def test_templated_pages_avoid_pairwise_comparison(spark):
    page_text = F.concat(
        F.lit(random_text(random.Random(1), 40) + " number "), "id"
    ).alias("text")
    linked_df = link_documents(
        spark.range(20_000).select(F.col("id").alias("doc_id"), page_text),
        JaccardJoinConfig(block_sets=1),
    )
    assert collect_rows(linked_df, "component_id", "n_links") == {(0, 19_999): 20_000}


def edited_copies(rng, words, num_copies, num_edits):
    for _ in range(num_copies):
        copy = list(words)
        for position in rng.sample(range(len(words)), num_edits):
            copy[position] = f"edit{rng.randrange(50)}"
        yield " ".join(copy)


def test_large_near_duplicate_cluster_is_compared_only_with_outliers(
    spark, monkeypatch
):
    rng = random.Random(4)
    route_counts = []
    original_keep = Workspace.keep
    words = [f"w{number}" for number in range(300)]
    cluster = list(edited_copies(rng, words, 600, 3))
    texts = [
        *cluster,
        *cluster[:9],
        *edited_copies(rng, words, 4, 5),
        *edited_copies(rng, words, 2, 9),
    ]

    def keep_and_count_routes(workspace, df, name):
        materialized_df = original_keep(workspace, df, name)
        route_counts.extend([materialized_df.count()] if name == "routes" else [])
        return materialized_df

    monkeypatch.setattr(Workspace, "keep", keep_and_count_routes)
    config = JaccardJoinConfig(block_sets=16)
    assert set(
        collect_rows(link_documents(documents(spark, texts), config))
    ) == brute_force(texts, config)
    assert route_counts[0] < 2 * len(texts)


def test_core_contains_exactly_the_sets_guaranteed_to_link(spark):
    # Each pair is (shingles removed, shingles added) relative to a center set of 90 shingles.
    core_diffs = [(0, 0), (5, 5), (9, 0), (0, 11)]
    outlier_diffs = [(5, 6), (10, 0), (0, 12)]
    rows = [
        (
            1,
            min(index, 1),
            2,
            removed,
            added,
            90 - removed + added,
            list(range(removed, 90 + added)),
        )
        for index, (removed, added) in enumerate(core_diffs + outlier_diffs)
    ]
    row_without_center = (2, 1, 2, 1, 1, 90, list(range(1, 91)))
    schema = "cell BIGINT, part BIGINT, parts BIGINT, lacks INT, adds INT, size BIGINT, shingles ARRAY<BIGINT>"
    marked_df = mark_cores(
        make_df(spark, schema, [*rows, row_without_center]), Fraction(4, 5)
    )
    expected = {
        (*diff, diff in core_diffs): 1 for diff in (*core_diffs, *outlier_diffs, (1, 1))
    }
    assert collect_rows(marked_df, "lacks", "adds", "in_core") == expected


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(list_length):
        sets = spark.range(1, 400).selectExpr(
            "id AS size", "sequence(0, id div 5 + 1) AS prefix"
        )
        return choose_size_boundary(
            sets.withColumn("scan", F.size("prefix") * list_length), JaccardJoinConfig()
        )

    assert 0 < compute_boundary(2) < compute_boundary(8) < compute_boundary(30)


def test_long_chain_in_random_order_forms_one_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    links = make_df(
        spark,
        "node BIGINT, root BIGINT",
        [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)],
    )
    with Workspace(spark) as workspace:
        assert collect_rows(connected_components(links, workspace)) == {
            (node, 0): 1 for node in range(1, 300)
        }
