"""Aggregate time series points over many overlapping windows without a range join between windows and points.

Time is bucketed into periods that evenly divide the window length. Each window consists of the tail of one period, a
fixed number of whole periods, and the head of another. Whole periods are aggregated once and reused across windows.
Heads and tails are running aggregates within a period, so each window function partition is limited to one period's
distinct timestamps for one series. No subtraction is used, so a large value outside a window cannot cause precision
loss in its sum.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.times import timestamp_ntz_literal, period_start, seconds
from loadledger.skew import fits_broadcast, skew_join, size_in_memory


class Measure(NamedTuple):
    """A per-point ``value`` and a ``combine`` aggregate that can also merge partial results: sum, max or min."""

    value: Column
    combine: Callable[[Column | str], Column] = F.sum


@dataclass(frozen=True)
class Lookback:
    """Lookback windows of ``length`` seconds over each ``series``, bucketed into periods of ``period`` seconds."""

    length: int
    period: int
    measures: Mapping[str, Measure]
    series: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not 0 < self.period <= self.length or self.length % self.period:
            raise ValueError(
                f"periods of {self.period} seconds do not divide a window of {self.length}"
            )

    def by_period(self, windows_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Aggregate the points in each window by series, ``window_end`` and ``period_start``.

        Both inputs need the series columns, plus ``window_end`` in ``windows_df`` and ``ts`` in ``points_df``. Windows
        are start-inclusive and end-exclusive. A period with no points in the window is omitted or has null measures.
        """
        windows_df = windows_df.select(*self.series, "window_end")
        points_df = self._within_reach(windows_df, points_df)
        windows_df = windows_df.distinct()
        values = [measure.value.alias(name) for name, measure in self.measures.items()]
        points_df = points_df.select(
            *self.series,
            "ts",
            period_start("ts", self.period).alias("period_start"),
            *values,
        )
        return self._whole_periods(windows_df, points_df).union(
            self._cut_periods(windows_df, points_df)
        )

    def totals(self, windows_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Aggregate the points in each window by series and ``window_end``. Empty windows have null measures."""
        return (
            self.by_period(windows_df, points_df)
            .groupBy(*self.series, "window_end")
            .agg(*self._combined())
        )

    def _within_reach(self, windows_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Filter points to the windows' time range, and to their series if the windows fit in a broadcast."""
        min_end, max_end, size = windows_df.agg(
            F.min("window_end"), F.max("window_end"), size_in_memory(windows_df)
        ).first()
        if min_end is None:
            return points_df.limit(0)
        ts = F.col("ts")
        points_df = points_df.where(
            (ts >= timestamp_ntz_literal(min_end) - seconds(self.length))
            & (ts < timestamp_ntz_literal(max_end))
        )
        if self.series and fits_broadcast(windows_df.sparkSession, size):
            return points_df.join(
                F.broadcast(windows_df.select(*self.series)),
                list(self.series),
                "left_semi",
            )
        return points_df

    def _whole_periods(self, windows_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Aggregate whole periods and join them to the windows that contain them.

        A window overlaps at most two spans of its own length, so the span serves as a join key to limit candidates.
        """
        length = seconds(self.length)
        window_end = F.col("window_end")
        span = F.col("span")
        periods_df = points_df.groupBy(*self.series, "period_start").agg(
            *self._combined()
        )
        periods_df = periods_df.withColumn(
            "span", period_start("period_start", self.length)
        )
        spans_df = windows_df.withColumn("span", period_start(window_end, self.length))
        spans_df = spans_df.withColumn("span", F.explode(F.array(span - length, span)))
        return (
            skew_join(spans_df, periods_df, [*self.series, "span"], "inner")
            .where(
                (F.col("period_start") > window_end - length)
                & (F.col("period_start") <= window_end - seconds(self.period))
            )
            .select(*self.series, "window_end", "period_start", *self.measures)
        )

    def _cut_periods(self, windows_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Compute running aggregates for the partial periods at the start and end of each window.

        Window boundaries are interleaved with the points, just before any points with the same timestamp.
        """
        window_end = F.col("window_end")
        boundaries_df = windows_df.withColumn(
            "ts", F.explode(F.array(window_end - seconds(self.length), window_end))
        )
        boundaries_df = boundaries_df.withColumn(
            "period_start", period_start("ts", self.period)
        )
        period_keys = [*self.series, "period_start"]
        aggregated_df = (
            points_df.groupBy(*period_keys, "ts")
            .agg(*self._combined())
            .join(boundaries_df, period_keys, "left_semi")
        )
        period_window = Window.partitionBy(period_keys).rowsBetween(
            Window.unboundedPreceding, 0
        )
        head_window = period_window.orderBy(F.asc("ts"), F.asc_nulls_last("window_end"))
        tail_window = period_window.orderBy(
            F.desc("ts"), F.desc_nulls_first("window_end")
        )
        is_end = F.col("ts") == window_end
        running_aggs = [
            F.when(is_end, combine(name).over(head_window))
            .otherwise(combine(name).over(tail_window))
            .alias(name)
            for name, (_, combine) in self.measures.items()
        ]
        timeline_df = aggregated_df.unionByName(boundaries_df, allowMissingColumns=True)
        return timeline_df.select(
            *self.series, "window_end", "period_start", *running_aggs
        ).where(window_end.isNotNull())

    def _combined(self) -> list[Column]:
        return [
            measure.combine(name).alias(name) for name, measure in self.measures.items()
        ]
