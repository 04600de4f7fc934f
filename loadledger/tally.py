"""Row metrics collected during a write, to avoid a second scan of the data."""

from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame, Observation


class RowMetrics:
    """Counts or sums over the DataFrame passed to ``watch``, available by key after the write.

    Call ``watch`` as the last step before the write. Spark counts each task in the final stage exactly once, even if
    it is retried, but makes no such guarantee for earlier stages.
    """

    def __init__(self, aggregations: Mapping[Hashable, Column]) -> None:
        self._names = {key: f"total_{index}" for index, key in enumerate(aggregations)}
        self._totals = [
            expr.alias(self._names[key]) for key, expr in aggregations.items()
        ]
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation attached that collects the metrics on the first write."""
        return df.observe(self._observation, *self._totals)

    def results(self) -> dict[Hashable, int]:
        """Return all metrics, defaulting to 0. Spark reports none when it optimizes away an empty DataFrame."""
        observed = self._observation.get
        return {key: observed.get(name) or 0 for key, name in self._names.items()}
