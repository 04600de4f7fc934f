"""Catalog of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadledger.plans import (
    batches,
    copies,
    generation,
    history,
    landing,
    loads,
    merges,
    metrics,
    quality,
    runs,
    streams,
)

_QUERY_MODULES = (
    loads,
    merges,
    copies,
    generation,
    landing,
    quality,
    batches,
    history,
    metrics,
    runs,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
