"""Histogram sort: partition rows into balanced key ranges using exact counts and only built-in Spark functions.

Each pass computes the total size below a set of candidate boundaries (probes) across all partitions. A target split
is resolved once a probe is within its tolerance; otherwise the next pass subdivides the key range containing it.
Only the histogram is collected to the driver, and rows are shuffled once, after all split points are known.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probe budget per pass, divided among the unresolved key ranges with a guaranteed minimum for each.
_PROBES = 4096
_MIN_PROBES = 4

_WIDE_INTEGER = "decimal(38,0)"


class SplitPoint(NamedTuple):
    """A partition boundary at ``key``, with the number of ``rows`` below it and their total ``size``."""

    key: int
    rows: int
    size: int


@dataclass(frozen=True)
class _KeyRange:
    """A histogram bucket covering the keys from ``start`` to ``last`` inclusive. Both keys exist in the data."""

    start: SplitPoint
    last: int
    rows: int
    size: int


class Histogram:
    """An iteratively refined histogram of ``size`` by ``key``, two non-null integer columns of ``rows``.

    The key may come from ``key_with_tiebreak``. ``rows`` is scanned once per pass, so it should be a narrow,
    materialised table.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows.select("key", "size")
        self._gaps = self._count([])
        self.total = sum(key_range.size for key_range in self._gaps)

    def cuts(self, targets: Sequence[tuple[float, float]]) -> list[SplitPoint]:
        """Return a split point for each (cumulative size, tolerance) target, given in ascending order.

        Rows with the same key are never split and the largest key always falls in the last partition. If that puts
        a target out of tolerance, the nearest possible split point is used. Empty input has no split points.
        """
        if not self._gaps:
            return []
        while unresolved := {
            self._gap_at(size)
            for size, tolerance in targets
            if self._is_open(size, tolerance)
        }:
            n_buckets = max(
                _MIN_PROBES, max(_PROBES, _MIN_PROBES * len(targets)) // len(unresolved)
            )
            probes = {
                self._gaps[idx].start.key
                for size, _ in targets
                for idx in self._around(size)
            }
            for key_range in unresolved:
                min_key = key_range.start.key
                probes.update(
                    min_key + 1 + (key_range.last - min_key) * i // n_buckets
                    for i in range(1, n_buckets)
                )
            self._gaps = self._count(sorted(probes))
        return [self._nearest(size) for size, _ in targets]

    def ties(self, targets: Sequence[tuple[float, float]]) -> list[int]:
        """Return duplicate keys that put a split out of tolerance, at most one per target. Call after ``cuts``."""
        missed_ranges = (
            self._gap_at(size)
            for size, tolerance in targets
            if self._gaps and self._misses(size, tolerance)
        )
        return sorted(
            {key_range.last for key_range in missed_ranges if key_range.rows > 1}
        )

    def _around(self, size: float) -> range:
        """Return the indices of the key range containing cumulative ``size`` and of the next range, if any."""
        idx = max(
            0,
            bisect_right(self._gaps, size, key=lambda key_range: key_range.start.size)
            - 1,
        )
        return range(idx, min(idx + 2, len(self._gaps)))

    def _gap_at(self, size: float) -> _KeyRange:
        return self._gaps[self._around(size)[0]]

    def _nearest(self, size: float) -> SplitPoint:
        return min(
            (self._gaps[idx].start for idx in self._around(size)),
            key=lambda split: abs(split.size - size),
        )

    def _is_open(self, size: float, tolerance: float) -> bool:
        key_range = self._gap_at(size)
        return key_range.start.key < key_range.last and self._misses(size, tolerance)

    def _misses(self, size: float, tolerance: float) -> bool:
        return abs(self._nearest(size).size - size) > tolerance

    def _count(self, probes: Sequence[int]) -> list[_KeyRange]:
        buckets = self._rows.groupBy(
            range_partition_id(F.col("key"), probes).alias("bucket")
        )
        key_ranges, rows_below, size_below = [], 0, 0
        bucket_stats = buckets.agg(
            F.min("key"), F.max("key"), F.count("*"), F.sum("size")
        ).collect()
        for _, min_key, max_key, n_rows, size in sorted(bucket_stats):
            key_ranges.append(
                _KeyRange(
                    SplitPoint(int(min_key), rows_below, size_below),
                    int(max_key),
                    n_rows,
                    size,
                )
            )
            rows_below = rows_below + n_rows
            size_below = size_below + size
        return key_ranges


def range_partition_id(key: Column, boundaries: Sequence[int]) -> Column:
    """Return the number of ascending ``boundaries`` less than or equal to ``key``, using binary search."""
    boundary_array = array_literal(boundaries)
    strides = array_literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance(offset: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, offset + stride - 1) <= key, offset + stride
        ).otherwise(offset)

    return F.aggregate(strides, F.lit(0), advance)


def key_with_tiebreak(key: Column, tiebreak: Column, bits: int) -> Column:
    """Build a sort key that orders by ``key`` and breaks ties with up to 60 bits of a hash of ``tiebreak``."""
    return key.cast(_WIDE_INTEGER) * 2**bits + F.xxhash64(tiebreak).bitwiseAND(
        2**bits - 1
    )


def array_literal(values: Sequence[int]) -> Column:
    """Build an array that is a single literal in the query plan, regardless of its length."""
    element_type = (
        "bigint"
        if all(-(2**63) <= value < 2**63 for value in values)
        else _WIDE_INTEGER
    )
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
