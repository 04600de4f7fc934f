"""Normalize column names across sources, so that ``Item Type``, ``ITEM_TYPE`` and ``itemtype`` all match."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.columns import bind


def fold_name(name: str) -> str:
    """Lowercase a name and remove its spaces and underscores."""
    return name.lower().replace(" ", "").replace("_", "")


def casefold_names(names: Column, expected: Iterable[str]) -> Column:
    """Normalize an array of names just enough to compare them with the normalized ``expected`` names.

    Only letters in the expected names are lowercased, which avoids loading Unicode case tables on every executor.
    """
    letters = sorted(
        {
            letter
            for name in expected
            for letter in fold_name(name)
            if len(letter.upper()) == 1
        }
    )
    upper = "".join(letter.upper() for letter in letters)
    lower = "".join(letters)
    return F.transform(names, lambda name: F.translate(name, upper + " _", lower))


def find_name_positions(
    names: Column, expected: Sequence[str], case_sensitive: bool = False
) -> Column:
    """Return the first zero-based index of each ``expected`` name in the ``names`` array, or -1 if it is missing."""
    if not case_sensitive:
        names, expected = casefold_names(names, expected), [
            fold_name(name) for name in expected
        ]

    def find_positions(actual: Column) -> Column:
        return F.transform(
            F.lit(list(expected)),
            lambda name: F.array_position(actual, name).cast("int") - 1,
        )

    return bind(names, find_positions)
