"""Test strict JSON parsing against Python's ``json`` module. All inputs, including malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from loadledger.functions import json_text
from tests.hostile_tables import BROKEN_JSON
from tests.support import evaluate

VALID = [
    '{"a": "x", "b": -12.50e+3, "c": [1, "two", {"d": null}], "e": true}',
    '[{"a": "~q\\"\\u00e9\\\\"}, {"b": 0},\n{}]',
    ' {"guard": "", "parts": [[{}]], "corrupt": "1~"} ',
]
INJECTION_PAYLOADS = [
    '{}],[{"guard":""}]]}',
    '[{}],[{"a":""}]]} x',
    '{}],[{"a":""}]],"parts":[[{}',
    '{}]],"parts":[[{}',
]
INJECTION_PAYLOADS += [
    '{}]],"parts":[[{"a":"","guard":""}],[{}',
    '{}],[{"a":"","guard":""}],[{}',
    '{}],[{}]],"x":[[{}',
]


def damaged(originals: list[str], count: int = 3000) -> list[str]:
    rng, texts = random.Random(1), []
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *"\"',:{}[]\\0-.e~ \t\x01"])
                + text[position + rng.randrange(3) :]
            )
        texts.append(text)
    return texts


def count_objects(text: str, allow_array: bool) -> int | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    objects = value if allow_array and isinstance(value, list) else [value]
    return len(objects) if all(isinstance(item, dict) for item in objects) else None


@pytest.mark.parametrize("names", [(), ("a", "b")], ids=["maps", "structs"])
@pytest.mark.parametrize("allow_array", [False, True], ids=["object", "array"])
def test_accepts_same_inputs_as_strict_parser(spark, names, allow_array):
    texts = VALID + BROKEN_JSON + INJECTION_PAYLOADS + damaged(VALID)
    counts = evaluate(
        spark,
        lambda text: F.array_size(json_text.parse_objects(text, names, allow_array)),
        texts,
    )
    assert [
        text
        for text, count in zip(texts, counts, strict=True)
        if count != count_objects(text, allow_array)
    ] == []


def test_parse_record_fast_path_matches_full_parser(spark):
    def extract_values(record):
        readers = json_text.as_string, json_text.as_token, json_text.as_text
        return F.when(
            record.isNotNull(),
            F.array([read(record[name]) for name in names for read in readers]),
        )

    names = ["a", "b c", "é"]
    typical_records = [
        '{"a":"x~","b c":-1.50e3,"\\u00e9":null}',
        '{ "a": "", "b c": true, "\\u00e9": "null" }',
    ]
    texts = typical_records + BROKEN_JSON + damaged(typical_records)
    expected = evaluate(
        spark, lambda text: extract_values(json_text.parse_object(text, names)), texts
    )
    assert (
        evaluate(
            spark,
            lambda text: extract_values(json_text.parse_record(text, names)),
            texts,
        )
        == expected
    )


def test_preserves_value_types_and_numeric_literals(spark):
    def extract_value(text):
        value = json_text.parse_objects(text, ["v"])[0]["v"]
        return F.array(
            json_text.as_string(value),
            json_text.as_token(value),
            json_text.as_text(value),
        )

    assert evaluate(
        spark,
        extract_value,
        [f'{{"v": {value}}}' for value in ('"5"', "12.50", "1E400", "true", "null")],
    ) == [
        ["5", "~5", "5"],
        [None, "12.50", "12.50"],
        [None, "1E400", "1E400"],
        [None, "true", "true"],
        [None, None, None],
    ]


def test_parse_properties_keeps_last_duplicate_key_and_raw_nested_json(spark):
    nested = '{"~k" : ["~", "1~",\n1.50, "\\"~\\u00e9]"],"2~":{ }}'
    texts = [
        f'{{"a": "1", "b": "", "a": "2", "c": "3", "c": null, "d": {nested}}}',
        "{}",
        "[{}]",
        None,
    ]
    assert evaluate(spark, json_text.parse_properties, texts) == [
        {"a": "2", "b": "", "d": nested},
        {},
        None,
        None,
    ]


def test_large_document_is_not_truncated(spark):
    document = json.dumps([{"text": '\\"' * 100_000}] + [{"flag": True}] * 50_000)
    assert evaluate(
        spark,
        lambda text: F.size(json_text.parse_objects(text, allow_array=True)),
        [document],
    ) == [50_001]
