"""PII detection using regular expressions for formats that can be validated and a trained tagger for the rest.

The tagger is a linear-chain conditional random field (CRF) over word shapes. It learns its entity types from a small
table of labelled examples, such as keys, account numbers, or phone numbers without a country code.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.crf import LinearChainCRF
from loadledger.llm.word_shapes import N_SHAPES, Tokens
from loadledger.llm.workers import with_computed_columns

PATTERN_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An entity type and its half-open range ``[start, end)`` of code points in a text."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Tagger:
    """A BIO sequence tagger. Label 0 is outside; entity type k uses 2k + 1 for begin and 2k + 2 for inside."""

    kinds: tuple[str, ...]
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, sorted by start. Each line is decoded as one sequence, regardless of length."""
        tokens = Tokens(texts)
        labels = self.model.decode(tokens.features(), tokens.lines)
        kind_ids = (labels - 1) // 2
        is_inside = np.append(
            (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)), False
        )
        is_inside[tokens.lines] = False
        first = np.flatnonzero((labels > 0) & ~is_inside[:-1])
        last = np.flatnonzero((labels > 0) & ~is_inside[1:])
        text_ids = (
            np.searchsorted(tokens.text_bounds, tokens.starts[first], "right") - 1
        )
        offsets = tokens.text_bounds[text_ids]
        rows = np.column_stack(
            [
                text_ids,
                kind_ids[first],
                tokens.starts[first] - offsets,
                tokens.ends[last] - offsets,
            ]
        )
        spans = [[] for _ in range(len(texts))]
        for text_id, kind_id, start, end in rows.tolist():
            spans[text_id].append(Span(self.kinds[kind_id], start, end))
        return spans


def train_tagger(labelled_df: DataFrame, max_rows: int = 20_000) -> Tagger:
    """Train a tagger on roughly sentence-length examples with columns ``text`` and ``spans`` (``SPANS_TYPE``).

    Larger tables are sampled down to the ``max_rows`` rows with the lowest hashes. The result is independent of row
    order. Null text and spans are treated as empty, and a tagger trained without spans detects nothing.
    """
    examples = labelled_df.select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("spans").cast(SPANS_TYPE)
    )
    examples = examples.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    tokens = Tokens(examples["text"].combine_chunks())
    spans = [
        (span["kind"], offset + span["start"], min(offset + span["end"], limit))
        for offset, limit, text_spans in zip(
            tokens.text_bounds, tokens.text_bounds[1:], examples["spans"].to_pylist()
        )
        for span in text_spans or ()
        if span and None not in span.values()
    ]
    kinds = tuple(sorted({kind for kind, _, _ in spans}))
    labels = np.zeros(len(tokens.starts), np.intp)
    for kind, start, end in spans:
        span_labels = labels[slice(*tokens.starts.searchsorted([start, end]))]
        span_labels[:1], span_labels[1:] = (
            2 * kinds.index(kind) + 1,
            2 * kinds.index(kind) + 2,
        )
    return Tagger(
        kinds, LinearChainCRF.fit(tokens.features(), labels, tokens.lines, N_SHAPES)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` and ``tagged_spans`` columns with the PII detected in each row's full ``text``.

    ``pattern_spans`` holds the output of the function of the same name. ``tagged_spans`` holds the tagger's spans,
    sorted by kind and start, excluding any that overlap a pattern span. Null or empty text has no spans. Rows are
    processed independently, so duplicate rows get identical spans and empty input gives empty output. Existing
    columns are preserved unless an output column has the same name.
    """
    return with_computed_columns(
        docs,
        "text",
        partial(_find_all_spans, tagger),
        f"pattern_spans {SPANS_TYPE}, tagged_spans {SPANS_TYPE}",
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with its kind, e.g. ``<EMAIL>``. Null text becomes empty."""

    def redact(texts: pa.Array) -> dict:
        rows = zip(
            texts.to_pylist(), *_find_all_spans(tagger, texts).values(), strict=True
        )
        return {
            "text": [
                _redact_spans(text, regex_spans + tagged_spans)
                for text, regex_spans, tagged_spans in rows
            ]
        }

    return with_computed_columns(docs, "text", redact, "text STRING")


def pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, in that order, then by start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped entirely: IP octets
    must be at most 255, cards need 16 to 19 digits that pass the Luhn check, and phone numbers need 8 to 15 digits.
    """
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in detectors:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_all_spans(tagger: Tagger, texts: pa.Array) -> dict[str, list[list[Span]]]:
    regex_spans = [[] for _ in range(len(texts))]
    tagged_spans = [sorted(spans) for spans in tagger.spans(texts)]
    for index in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
        text = texts[index].as_py()
        regex_spans[index], is_matched = pattern_spans(text), np.zeros(len(text), bool)
        for span in regex_spans[index]:
            is_matched[span.start : span.end] = True
        tagged_spans[index] = [
            span
            for span in tagged_spans[index]
            if not is_matched[span.start : span.end].any()
        ]
    return {"pattern_spans": regex_spans, "tagged_spans": tagged_spans}


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backward for the local part. A forward search would be quadratic on long words."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"<{span.kind.upper()}>"
        position = max(position, span.end)
    return "".join(parts) + text[position:]
