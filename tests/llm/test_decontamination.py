import random
import re

import numpy as np
import pytest

from loadledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from loadledger.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_extra_columns,
)
from tests.support import make_df, collect_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matches(doc_words, item_words):
    """Map each matching (document offset, benchmark item offset) pair to its match length in words."""
    lengths = {}
    for start in reversed(range(len(doc_words))):
        for item_start, word in enumerate(item_words):
            if word == doc_words[start]:
                lengths[start, item_start] = 1 + lengths.get(
                    (start + 1, item_start + 1), 0
                )
    return lengths


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, rng.randint(4, 30), 12)) for item_id in range(12)
    ]
    items += [(20, items[3][1]), items[4], (21, None), (22, "?!"), (23, "a " * 12)]
    items += [(None, "Ünï, ÇÖDÉ"), (24, "ünï çödé")]
    texts = [*EDGE_CASE_TEXTS, "x Ünï-ÇÖDÉ"]
    for _ in range(60):
        excerpts = [
            rng.choice(items[:12])[1].split()[rng.randint(0, 2) :][: rng.randint(8, 30)]
            for _ in "ab"
        ]
        texts.append(
            f"{random_text(rng, rng.randint(0, 9), 12)} {', '.join(excerpts[0]).upper()}\n{' '.join(excerpts[1])}"
        )
    return texts, items


@pytest.mark.parametrize(
    "block_bytes", [10**6, 500], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, corpus, block_bytes):
    texts, items = corpus
    docs = with_extra_columns(documents(spark, texts), "longest", "n_words")
    benchmark = make_df(spark, ITEM_SCHEMA, items)
    actual = collect_by_id(find_contamination(docs, benchmark, block_bytes=block_bytes))
    clean_ids = set()
    for doc_id, text in enumerate(texts):
        matches = [
            (length, start, "" if item_id is None else str(item_id), item_start)
            for item_id, item in items
            for (start, item_start), length in find_matches(
                tokenize(text), tokenize(item)
            ).items()
            if length >= min(10, len(tokenize(item)))
        ]
        row, longest = actual[doc_id], actual[doc_id]["longest"]
        assert row["n_words"] == len(tokenize(text))
        assert row["hit_words"] == sorted(
            {start + n for length, start, _, _ in matches for n in range(length)}
        )
        assert row["item_ids"] == sorted(
            {item_id for _, _, item_id, _ in matches} - {""}
        )
        assert (
            longest and tuple("" if v is None else v for v in longest.values())
        ) == max(matches, default=None)
        clean_ids |= set() if matches else {doc_id}
    clean_df = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert (
        0 < len(clean_ids) < len(texts)
        and set(collect_by_id(clean_df)) == clean_ids
        and clean_df.columns == docs.columns
    )


def test_finds_longest_match_per_suffix_across_shards(spark, corpus):
    texts, items = corpus
    best_matches = {}
    for item_id, item in items:
        for doc_id, text in enumerate(texts):
            for (start, item_start), length in find_matches(
                tokenize(text), tokenize(item)
            ).items():
                key = None if item_id is None else str(item_id), item_start
                best_matches[key] = min(
                    best_matches.get(key, (0,)), (-length, doc_id, start)
                )
    expected = {
        (*key, -length, doc_id, start): 1
        for key, (length, doc_id, start) in best_matches.items()
    }
    assert (
        collect_rows(
            find_longest_matches(
                documents(spark, texts),
                make_df(spark, ITEM_SCHEMA, items),
                block_bytes=900,
            )
        )
        == expected
    )


def test_finds_match_at_end_of_long_document_but_not_across_documents(spark):
    item = "q r s t u v w x y z"
    docs = documents(
        spark, [item[:9], item[9:], f"{random_text(random.Random(1), 900_000)} {item}"]
    ).coalesce(1)
    clean_df = drop_contaminated(
        docs.sortWithinPartitions("doc_id"), make_df(spark, ITEM_SCHEMA, [(1, item)])
    )
    assert set(collect_by_id(clean_df)) == {0, 1}


def test_empty_tables(spark):
    assert collect_rows(
        find_contamination(documents(spark, ["a"]), make_df(spark, ITEM_SCHEMA, [])),
        "longest",
    ) == {(None,): 1}
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "symbols", [[0, 1], [0, *[1] * 40], [0, *[1, 2] * 9], range(50)]
)
def test_suffixes_are_sorted_up_to_sentinel(symbols):
    words = [*random.Random(1).choices(symbols, k=600), 0]
    suffixes = [
        words[start : words.index(0, start)]
        for start in SuffixArray(np.array(words)).positions
    ]
    assert suffixes == sorted(
        words[start : words.index(0, start)] for start, word in enumerate(words) if word
    )
