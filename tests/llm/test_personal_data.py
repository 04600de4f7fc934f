"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from loadledger.llm.crf import LinearChainCRF
from loadledger.llm.personal_data import (
    SPANS_TYPE,
    find_personal_data,
    pattern_spans,
    redact_personal_data,
    train_tagger,
)
from loadledger.llm.queries import personal_data_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_extra_columns,
)
from tests.support import make_df, collect_rows

LABELLED_SCHEMA = f"text STRING, spans {SPANS_TYPE}"
CARD = "4111 1111 1111 1111"


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                int(c)
                for i, d in enumerate(extract_digits(match)[::-1])
                for c in str(d * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def make_examples(seed, count):
    """Yield labelled (text, spans) examples. Only the preceding word distinguishes a secret key from a commit ID."""
    rng = random.Random(seed)
    for _ in range(count):
        key = f"{rng.getrandbits(128):032x}"
        number = f"{rng.randrange(10**9):09}"
        kind, context_word, value = rng.choice(
            [
                ("secret", "token ", key),
                (None, "commit ", key),
                ("ssn", "", f"{number[:3]}-{number[3:5]}-{number[5:]}"),
                (None, "", f"{number[:4]}-{number[4:6]}-{number[7:]}"),
            ]
        )
        prefix = f"{random_text(rng, rng.randint(0, 6))} {context_word}"
        text = f"{prefix}{value}{rng.choice(['', ',', '.'])} {random_text(rng, rng.randint(0, 6))}"
        yield text, [(kind, len(prefix), len(prefix + value))] if kind else []


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        make_df(spark, LABELLED_SCHEMA, [*make_examples(1, 300), (None, None)])
    )


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(1)
    parts = [
        *"@@..-+ (é😀\n_٣",
        "a",
        "b.c",
        "1",
        "25",
        "0256",
        "1.2.",
        "007.",
        "+1 (555) ",
        "555-0100",
        CARD,
        "a@b.c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    assert [pattern_spans(text) for text in texts] == [
        reference_spans(text) for text in texts
    ]
    assert {span.kind for text in texts for span in pattern_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_viterbi_decoding_matches_brute_force():
    rng = np.random.default_rng(1)
    model = LinearChainCRF(rng.normal(size=(2, 3, 5)), rng.normal(size=(3, 3)))
    offsets = np.array([0, 4, 5, 5, 11, 15])
    features = rng.integers(0, 5, (2, 15))

    def score(start, labels):
        emission_score = sum(
            model.weights[t, label, features[t, start + n]]
            for n, label in enumerate(labels)
            for t in (0, 1)
        )
        return emission_score + sum(
            model.transitions[pair] for pair in itertools.pairwise((0, *labels, 0))
        )

    best_labels = []
    for start, end in itertools.pairwise(offsets):
        best_labels += max(
            (score(start, labels), labels)
            for labels in itertools.product(range(3), repeat=end - start)
        )[1]
    assert model.decode(features, offsets).tolist() == best_labels


def test_tagger_predicts_correct_spans_on_held_out_examples(tagger):
    texts, spans = zip(*make_examples(2, 500), strict=True)
    assert tagger.spans(pa.array(texts)) == list(spans)


def test_handles_edge_case_duplicate_and_long_texts(spark, tagger):
    long_line = f"{random_text(random.Random(3), 30_000)} 😀 123-45-6789"
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 10**6 + "@ " + "1" * 10**5 + ".1.1.1",
        long_line,
        long_line,
    ]
    actual = collect_by_id(
        find_personal_data(
            with_extra_columns(documents(spark, texts), "tagged_spans"), tagger
        )
    )
    ssn_spans = [{"kind": "ssn", "start": len(long_line) - 11, "end": len(long_line)}]
    spans = [
        actual[n]["pattern_spans"] + actual[n]["tagged_spans"]
        for n in range(len(texts))
    ]
    assert spans == [[]] * (len(texts) - 2) + [ssn_spans, ssn_spans]
    assert find_personal_data(documents(spark, []), tagger).count() == 0
    assert tagger.spans(pa.array(["", " "])) == [[], []]


def test_redacts_overlapping_spans_once(spark, tagger):
    docs = documents(spark, [f"é a@1.2.3.4, 123-45-6789, and {CARD}."])
    assert collect_rows(redact_personal_data(docs, tagger), "text") == {
        ("é <EMAIL>, <SSN>, and <CARD>.",): 1
    }


@pytest.mark.parametrize(
    "count, tagged", [(200, ",ssn:0:11"), (0, "")], ids=["trained", "no examples"]
)
def test_report_sorts_spans_by_kind_and_start(spark, count, tagged):
    docs = documents(
        spark, ["123-45-6789 so 😀 +1 555 0100 at 10.0.0.1 or b@c.de and f@g.hi"]
    )
    row = personal_data_report(
        docs, make_df(spark, LABELLED_SCHEMA, make_examples(1, count))
    ).first()
    regex_spans = "email:44:50,email:55:61,ip:32:40,phone:17:28"
    assert row[1:7] == (
        2,
        1,
        0,
        1,
        sha256(regex_spans.encode()).hexdigest(),
        regex_spans + tagged,
    )
