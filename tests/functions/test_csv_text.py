import csv
import io
import random

from loadledger.functions.csv_text import first_line, split_fields, split_lines
from loadledger.functions.names import find_name_positions
from tests.support import evaluate


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\\ré😀', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(2000)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(record)
        lines.append(buffer.getvalue())
    assert evaluate(spark, split_fields, lines) == [
        [field or None for field in record] for record in records
    ]


def test_unbalanced_quotes_are_treated_as_literals(spark):
    # Synthetic malformed lines.
    assert evaluate(spark, split_fields, ['5" nail,x', '"open,x', '",x']) == [
        ['5" nail', "x"],
        ['"open', "x"],
        ['"', "x"],
    ]


def test_long_quoted_field_is_not_truncated(spark):
    assert evaluate(spark, split_fields, ['"' + 'a,""' * 200_000 + '",b']) == [
        ['a,"' * 200_000, "b"]
    ]


def test_only_lf_and_crlf_are_line_terminators(spark):
    assert evaluate(spark, split_lines, ["a\r\n\nb\rc d\n"]) == [
        ["a", "", "b\rc d", ""]
    ]
    assert evaluate(spark, first_line, ["\r\n\na\rb\r\nc", "a", "\n\r\n", ""]) == [
        "a\rb",
        "a",
        None,
        None,
    ]


def test_header_lookup_returns_first_normalized_or_exact_match(spark):
    header = ["ITEM_TYPE,,Größe,Item Type"]
    column_names = ["Item Type", "GRÖßE", "absent"]
    assert evaluate(
        spark,
        lambda line: find_name_positions(split_fields(line), column_names),
        header,
    ) == [[0, 2, -1]]
    assert evaluate(
        spark,
        lambda line: find_name_positions(split_fields(line), column_names, True),
        header,
    ) == [[3, -1, -1]]
