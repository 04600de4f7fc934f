"""Strict JSON parsing with ``from_json`` that preserves each value's JSON type.

On its own ``from_json`` ignores trailing content, does not distinguish ``5`` from ``"5"`` and converts numbers
through a double. Each value is therefore tagged before parsing::

    {"name": "tea", "price": 12.50}   becomes   {"name": "~tea", "price": "12.50~"}

The text is then placed between two sentinels: objects with an untagged value, which no input can produce. Both are
parsed at their expected positions only if the text was exactly one value. Parsed objects contain tagged values; decode
them with ``as_string``, ``as_token`` or ``as_text``.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from loadledger.functions.columns import bind, first_matching_label
from loadledger.functions.numbers import PLAIN_NUMBERS

_WHITESPACE = r"[ \t\r\n]*+"
# Java runs a greedy quantifier on a character class in a tight loop, but not a possessive one, and only builds a lookup
# table for classes without ranges. Backtracking into these quantifiers fails immediately, so matching stays linear.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(0x20))
_STRING_BODY = r'(?:[^"\\]+|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_KEY = rf'"{_STRING_BODY}"{_WHITESPACE}:'
# Captures everything up to the next string or number value, then the value itself.
_NEXT_VALUE = rf'\G((?:[^"0-9-]+|{_KEY})*+)(?:"({_STRING_BODY})"|({_NUMBER})(?={_WHITESPACE}[,\]}}]))'
_KEY_OR_TAGGED_VALUE = rf'({_KEY})|(")~({_STRING_BODY}")|"([^"~]++)~"'
# A string without escapes, or a number, boolean or null.
_PLAIN_VALUE = rf'(?:"([^"\\{_CONTROL_CHARS}]*)"|({_NUMBER}|true|false|null))'
# A single bracket, or the content between two brackets.
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_BODY}")++'
_MAX_FIELDS_PER_PATTERN = 100
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def has_content(text: Column) -> Column:
    """Check whether the text contains any non-whitespace character."""
    return text.startswith("{") | text.rlike(r"\S")


def parse_objects(
    text: Column, names: Sequence[str] = (), allow_array: bool = False
) -> Column:
    """Parse text into an array of objects, returning null unless it is exactly one strict JSON object.

    With ``allow_array``, a single array containing only objects is also accepted. If ``names`` is given, each object
    is a struct of those fields, and duplicate keys keep the last value. Otherwise it is a map of all entries in order.
    """
    sentinel_key = names[0] if names else "guard"
    envelope_schema = (
        StructType()
        .add("parts", ArrayType(ArrayType(_object_type(names))))
        .add("corrupt", StringType())
    )

    is_array = text.rlike(rf"\A{_WHITESPACE}\[") if allow_array else F.lit(False)
    opening, closing = (F.when(is_array, "").otherwise(bracket) for bracket in "[]")
    sentinel = json.dumps([{sentinel_key: ""}])
    envelope = F.concat(
        F.lit(f'{{"parts":[{sentinel},'),
        opening,
        _tag_values(text),
        closing,
        F.lit(f",{sentinel}]}}"),
    )

    def extract_objects_if_valid(parsed: Column) -> Column:
        parts = parsed["parts"]
        leading, objects, trailing = (F.get(parts, index) for index in range(3))
        has_sentinels = (F.get(leading, 0)[sentinel_key] == "") & (
            F.get(trailing, 0)[sentinel_key] == ""
        )
        is_single_value = parsed["corrupt"].isNull() & has_sentinels
        has_only_objects = (is_array | (F.size(objects) == 1)) & F.forall(
            objects, F.isnotnull
        )
        return F.when(is_single_value & has_only_objects, objects)

    return bind(
        F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
        extract_objects_if_valid,
    )


def parse_object(text: Column, names: Sequence[str] = ()) -> Column:
    """Parse a single object with ``parse_objects``, keeping nested values verbatim instead of re-serializing them."""

    def preserve_nested_text(parsed: Column) -> Column:
        has_nested = F.exists(
            (
                F.array([parsed[name] for name in names])
                if names
                else F.map_values(parsed)
            ),
            _is_nested,
        )
        return F.when(
            has_nested,
            F.from_json(_quote_nested(_tag_values(text)), _object_type(names)),
        ).otherwise(parsed)

    return F.transform(parse_objects(text, names), preserve_nested_text)[0]


def parse_record(text: Column, names: Sequence[str]) -> Column:
    """Parse a single JSON object into the same struct as ``parse_object``, returning null for any other input.

    Machine-generated records nearly always contain all of ``names``, in order and with plain values. A regex fast path
    handles these several times faster than the JSON parser, which is the fallback for everything else.
    """
    fallback = parse_object(text, names)
    if len(names) > _MAX_FIELDS_PER_PATTERN:
        return fallback
    members = f"{_WHITESPACE},{_WHITESPACE}".join(
        f"{re.escape(json.dumps(name))}:{_WHITESPACE}{_PLAIN_VALUE}" for name in names
    )
    pattern = rf"\A(?:(\{{){_WHITESPACE}{members}{_WHITESPACE}\}}\z|(?s:.*))"
    replacement = "$1" + "".join(
        f"\n${2 * index + 1}~${2 * index}" for index in range(1, len(names) + 1)
    )

    def build_record(parts: Column) -> Column:
        values = [
            F.nullif(parts[index], F.lit("null~")).alias(name)
            for index, name in enumerate(names, 1)
        ]
        return F.when(parts[0] == "{", F.struct(values)).otherwise(fallback)

    return bind(
        F.split(F.regexp_replace(text, pattern, replacement), "\n"), build_record
    )


def parse_properties(text: Column) -> Column:
    """Parse a JSON object into a map of untagged strings, returning null if it is malformed.

    Duplicate keys keep the last value, and entries whose value is JSON null are dropped.
    """

    def untag_map(tagged: Column) -> Column:
        non_null_entries = F.map_filter(
            deduplicate_map_keys(tagged), lambda _, value: value.isNotNull()
        )
        return F.transform_values(non_null_entries, lambda _, value: as_text(value))

    return bind(parse_object(text), untag_map)


def is_string(tagged: Column) -> Column:
    """Check whether a tagged value is a JSON string."""
    return tagged.startswith("~")


def as_string(tagged: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return F.when(is_string(tagged), F.substr(tagged, F.lit(2)))


def as_token(tagged: Column) -> Column:
    """Return the raw token of a JSON number or boolean. Other values yield text that parses as neither."""
    return F.rtrim(tagged, F.lit("~"))


def as_text(tagged: Column) -> Column:
    """Return the contents of a JSON string, or the JSON text of any other value."""
    return F.coalesce(
        as_string(tagged),
        F.regexp_replace(as_token(tagged), _KEY_OR_TAGGED_VALUE, "$1$2$3$4"),
    )


def infer_json_type(tagged: Column) -> Column:
    """Classify a value as ``null``, ``string``, ``nested``, ``boolean``, ``long`` (plain 64-bit integer) or ``double``."""
    type_conditions = {
        "null": tagged.isNull(),
        "string": is_string(tagged),
        "nested": _is_nested(tagged),
        "boolean": tagged.isin("true", "false"),
        "long": PLAIN_NUMBERS.long(as_token(tagged)).isNotNull(),
    }
    return first_matching_label(type_conditions, "double")


def deduplicate_map_keys(map_col: Column) -> Column:
    """Deduplicate a parsed map, keeping the last entry for each key."""
    keys, size = F.map_keys(map_col), F.size(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, size), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == size
    return F.when(has_unique_keys, map_col).otherwise(
        F.map_from_entries(F.filter(F.map_entries(map_col), is_last_occurrence))
    )


def _object_type(names: Sequence[str]) -> DataType:
    string_type = StringType()
    return (
        StructType([StructField(name, string_type) for name in names])
        if names
        else MapType(string_type, string_type)
    )


def _tag_values(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_VALUE, '$1"$3~$2"')


def _is_nested(tagged: Column) -> Column:
    return tagged.startswith("[") | tagged.startswith("{")


def _quote_nested(text: Column) -> Column:
    """Encode each nested array or object in a well-formed JSON object as a JSON string of its raw text."""

    def append_token(acc: Column, token: Column) -> Column:
        prev_depth = acc["depth"]
        depth = prev_depth + F.when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        escaped = F.regexp_replace(F.to_json(F.array(token)), r'\A\["|"\]\z', "")
        encoded = (
            F.when((prev_depth == 1) & (depth == 2), F.concat(F.lit('"'), token))
            .when((prev_depth == 2) & (depth == 1), F.concat(token, F.lit('"')))
            .when(depth > 1, escaped)
        )
        return F.struct(
            depth.alias("depth"),
            F.concat(acc["text"], encoded.otherwise(token)).alias("text"),
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_BRACKET_OR_CONTENT), 0),
        initial_state,
        append_token,
    )["text"]
