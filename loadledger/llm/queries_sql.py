"""Brute-force DuckDB SQL reference implementations of corpus queries, used to verify results in tests."""

import string

_LOWERCASE_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *, array_to_string(list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING), ' ') AS shingle
        FROM words
    ) WHERE place = 0 OR place + 5 <= n
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def _lowercase_words_sql(table: str) -> str:
    return rf"""(SELECT *, coalesce(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
        FROM {table})"""


# Omits the longest-match columns.
BENCHMARK_HITS = f"""
WITH windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, words[place:place + 9] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM {_lowercase_words_sql("benchmark")})
    WHERE len(words) > 0
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM {_lowercase_words_sql("documents")})
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT *, words[1:width] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS width FROM windows))
    JOIN windows USING (phrase) WHERE len(phrase) = width
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM {_lowercase_words_sql("documents")}) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
