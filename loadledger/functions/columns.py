"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null(data_type: DataType | str) -> Column:
    """Return a null literal of the given type."""
    return F.lit(None).cast(data_type)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return _tree_reduce(list(conditions) or [F.lit(False)], operator.or_)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return _tree_reduce(list(conditions) or [F.lit(True)], operator.and_)


def first_matching_label(
    conditions: Mapping[str | int, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the first key whose condition is true, falling back to ``otherwise``."""
    if not conditions:
        return F.lit(otherwise).cast("string")
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters do not recompute it. Select the result with an alias.

    Spark inlines an ordinary column's expression into each predicate that references it, but does not inline generators.
    """
    return F.explode(F.array(expr))


def elements_at(values: Column, indices: Column) -> Column:
    """Return the array elements at the zero-based ``indices``, with null for any that are out of bounds."""
    return bind(
        values, lambda array: F.transform(indices, lambda index: F.get(array, index))
    )


def _tree_reduce(
    conditions: list[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine conditions as a balanced tree. A linear chain over a thousand columns would overflow the JVM stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return combine(
        _tree_reduce(conditions[:middle], combine),
        _tree_reduce(conditions[middle:], combine),
    )
