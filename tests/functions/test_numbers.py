import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

from loadledger.functions.numbers import (
    PLAIN_NUMBERS,
    SALES_NUMBERS,
    parse_boolean,
    parse_count,
    round_double,
)
from loadledger.schemas import AMOUNT_DECIMAL_TYPE, INTEGER_DECIMAL_TYPE
from tests.support import evaluate


def round_to_four_places(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=40))


def assert_parses(spark, parser, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, parser, expected), strict=True)) == expected
    )


def test_round_double_uses_shortest_repr_at_every_magnitude(spark):
    rng = random.Random(1)
    numbers = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 26) for _ in range(20_000)]
    numbers += [float(f"{number:.{rng.randrange(16)}e}") for number in numbers]
    numbers += [2.0**power for power in range(-20, 86)] + [
        2e23,
        1e23,
        2.00005,
        -2.00005,
        -0.0,
    ]
    numbers = [number for number in numbers if abs(number) < 1e26]
    rounded = evaluate(
        spark,
        lambda number: round_double(number, AMOUNT_DECIMAL_TYPE),
        numbers,
        "DOUBLE",
    )
    assert [
        pair
        for pair in zip(numbers, rounded, strict=True)
        if pair[1] != round_to_four_places(repr(pair[0]))
    ] == []


def test_round_double_returns_null_for_overflow_and_non_finite_values(spark):
    numbers = [math.nan, math.inf, -math.inf, 1e26, -3e30, None]
    assert (
        evaluate(
            spark,
            lambda number: round_double(number, AMOUNT_DECIMAL_TYPE),
            numbers,
            "DOUBLE",
        )
        == [None] * 6
    )


def test_parses_plain_integers(spark):
    valid = {
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid = dict.fromkeys([str(2**63), "7.0", " 7", "7\n", "1e2", "٧", "-", ""])
    assert_parses(spark, PLAIN_NUMBERS.long, valid | invalid)


def test_parses_plain_doubles(spark):
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x1p3", " 1", ".", "1e"]
    )
    assert_parses(
        spark,
        PLAIN_NUMBERS.double,
        {"1.": 1.0, "-.5": -0.5, "+1E-2": 0.01, "1e-999": 0.0} | invalid,
    )


def test_decimals_round_from_exact_input_digits(spark):
    texts = [
        "2.00005",
        "-2.00005",
        "2.000049999999999999999",
        "5e-5",
        "1234567890123456789.12345",
        "9.9e25",
    ]
    edge_cases = {
        "1e-2000000000": 0,
        "0e99": 0,
        "1e26": None,
        "1e2000000000": None,
        "9" * 27: None,
    }
    expected = {text: round_to_four_places(text) for text in texts} | edge_cases
    assert_parses(
        spark, lambda text: PLAIN_NUMBERS.decimal(text, AMOUNT_DECIMAL_TYPE), expected
    )


def test_sales_numbers_allow_only_space_padding(spark):
    assert_parses(
        spark,
        SALES_NUMBERS.long,
        {" 7 ": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "\t7": None, " ": None},
    )
    expected = {
        " 2.5": 3,
        "-2.5": -3,
        "2.49996": 2,
        "2.": None,
        ".5": None,
        "1e2": None,
        "1,000": None,
    }
    assert_parses(
        spark, lambda text: SALES_NUMBERS.decimal(text, INTEGER_DECIMAL_TYPE), expected
    )


def test_parses_counts_and_booleans(spark):
    assert_parses(
        spark,
        parse_count,
        {"007": 7, "9" * 9: 999_999_999, "1" * 10: None, "+7": None, "50k": None},
    )
    assert_parses(
        spark,
        parse_boolean,
        {"TRUE": True, "false": False, "yes": None, "1": None, " true": None},
    )
