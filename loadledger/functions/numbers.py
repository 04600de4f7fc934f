"""Strict number parsing, and rounding to the decimal scale of the target table.

Spark's built-in casts are too lenient for ingestion: they accept ``1d``, ``NaN`` and padded text.
"""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loadledger.functions.columns import full_match

# Exclusive upper bound on the magnitude of stored numbers.
_DECIMAL_LIMIT = 1e26
# Every double of at least this magnitude is an integer.
_DOUBLE_EXACT_INT_LIMIT = 2.0**53
_EXPONENT = "[eE][+-]?[0-9]+"


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark sorts above infinity."""
    return F.abs(number) < math.inf


def parse_count(text: Column) -> Column:
    """Parse one to nine digits as an INT, returning null for anything else."""
    return F.when(full_match(text, "[0-9]{1,9}"), text.try_cast("int"))


def parse_boolean(text: Column) -> Column:
    """Parse case-insensitive ``true`` or ``false`` as a BOOLEAN, returning null for anything else."""
    return F.when(full_match(text, "(?i)true|false"), text.try_cast("boolean"))


def round_double(number: Column, target_type: DecimalType) -> Column:
    """Round a double half-up from its shortest decimal form; null for NaN and for magnitudes of 1e26 or more."""
    magnitude = F.abs(number)
    direct_cast = F.when(
        magnitude < _DOUBLE_EXACT_INT_LIMIT, number.try_cast(target_type)
    )
    return direct_cast.when(
        magnitude < _DECIMAL_LIMIT, _shortest_whole_number(number).try_cast(target_type)
    )


@dataclass(frozen=True)
class NumberSyntax:
    """Accepted number formats. Text that does not match, or that overflows the target type, parses as null."""

    integer_pattern: str
    decimal_pattern: str
    exponents: bool = False

    def long(self, text: Column) -> Column:
        """Parse text as a 64-bit integer."""
        return F.when(full_match(text, self.integer_pattern), text.try_cast("bigint"))

    def double(self, text: Column) -> Column:
        """Parse text as the nearest double, returning null on overflow."""
        number = text.try_cast("double")
        is_valid = full_match(
            text, self.decimal_pattern + (f"(?:{_EXPONENT})?" if self.exponents else "")
        )
        return F.when(is_valid & is_finite(number), number)

    def decimal(self, text: Column, target_type: DecimalType) -> Column:
        """Parse text as a decimal, rounding half-up without converting through a double."""
        rounded = text.try_cast(target_type)
        fixed_point = F.when(full_match(text, self.decimal_pattern), rounded)
        if not self.exponents:
            return fixed_point
        # Handle extreme exponents by magnitude, since the cast would try to expand all the digits.
        magnitude = F.abs(text.try_cast("double"))
        underflow = F.when(magnitude < 0.1 ** (target_type.scale + 1), 0)
        scientific = underflow.when(magnitude <= _DECIMAL_LIMIT, rounded)
        return fixed_point.when(
            full_match(text, self.decimal_pattern + _EXPONENT), scientific
        )


# Machine-generated format: no padding, with an optional sign, decimal point and exponent.
PLAIN_NUMBERS = NumberSyntax(
    "[+-]?[0-9]+", r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", exponents=True
)

# Sales system format: optional space padding and at most 18 digits before the decimal point.
SALES_NUMBERS = NumberSyntax(
    " *[+-]?[0-9]{1,18} *", r" *[+-]?[0-9]{1,18}(?:\.[0-9]+)? *"
)


class _JsonNumbers(NumberSyntax):
    """Casts directly, since the JSON parser has validated the syntax and no non-numeric token casts to a number."""

    def long(self, text: Column) -> Column:
        return text.try_cast("bigint")

    def double(self, text: Column) -> Column:
        return text.try_cast("double")


# Format for parsed JSON tokens. Values that overflow a double become infinity.
JSON_NUMBERS = _JsonNumbers(*astuple(PLAIN_NUMBERS))


def _shortest_whole_number(number: Column) -> Column:
    """Return the decimal with the fewest significant digits that round-trips to the given large double.

    A cast uses the JVM's string representation, which has spurious digits in this range before Java 19: 2e23 prints as
    1.9999999999999998E23. Instead, rebuild the exact value from high and low parts that each fit in a long, then round
    it at increasing precision until it round-trips.
    """
    radix = 2**40
    exact = (number / radix).cast("bigint").cast("decimal(15,0)") * radix + (
        number % radix
    ).cast("bigint")

    def round_to_power_of_ten(exponent: Column) -> Column:
        unit = F.pow(F.lit(10), exponent).cast("decimal(12,0)")
        return F.bround(exact.cast("decimal(26,0)") / unit) * unit

    candidates = F.transform(F.sequence(F.lit(11), F.lit(0)), round_to_power_of_ten)
    return F.filter(candidates, lambda candidate: candidate.cast("double") == number)[0]
