"""Streaming jobs that incrementally update the metric tables.

Each micro-batch is aggregated into partial statistics and merged into the affected table partitions. No state is held
in memory between batches. There is deliberately no watermark: one producer whose clock runs ahead would advance it and
make Spark drop on-time points from other producers, and results would depend on micro-batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadledger.functions.times import dashed_time, seconds
from loadledger.operators import metrics
from loadledger.skew import skew_join
from loadledger.streaming.microbatch import start_transactions
from loadledger.warehouse.store import Store, Transaction


def start_period_statistics(
    points_df: DataFrame,
    store: Store,
    max_delay: int = metrics.LOOKBACK_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``period_statistics``, partitioned by hour, from points received within ``max_delay`` seconds."""
    hour = F.left(dashed_time(F.col("period_start")), F.lit(len("yyyy-MM-dd-HH")))
    on_time_df = points_df.where(
        F.col("received_at") <= F.col("ts") + seconds(max_delay)
    )

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        updates_df = metrics.period_statistics(batch_df)
        _upsert(
            store,
            txn,
            "period_statistics",
            updates_df,
            hour,
            metrics.combine_statistics,
        )

    return start_transactions(on_time_df, store, upsert_batch, interval)


def start_latest_values(
    points_df: DataFrame,
    job_runs_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``latest_values``: the latest period's statistics for each job run and collected metric.

    The table is partitioned by run start date, so even late-arriving points map to their run's partition.
    """
    series_keys = (*metrics.RUN, "metric_name")
    group_keys = (*series_keys, "run_day")
    run_days_df = job_runs_df.select(
        *metrics.RUN, F.to_date("started_at").alias("run_day")
    )
    metric_value = metrics.get_configured_statistic(metrics.COLLECTED_METRICS)

    def combine_latest(df: DataFrame) -> DataFrame:
        latest_df = metrics.get_latest_statistics(
            metrics.combine_statistics(df, group_keys), group_keys
        )
        return latest_df.withColumn("metric_value", metric_value)

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        latest_df = metrics.get_latest_statistics(
            metrics.period_statistics(batch_df, series_keys), series_keys
        )
        updates_df = skew_join(latest_df, run_days_df, metrics.RUN, "inner").withColumn(
            "metric_value", metric_value
        )
        _upsert(
            store, txn, "latest_values", updates_df, F.col("run_day"), combine_latest
        )

    return start_transactions(
        metrics.filter_metric_points(points_df, metrics.COLLECTED_METRICS),
        store,
        upsert_batch,
        interval,
    )


def _upsert(
    store: Store,
    txn: Transaction,
    table: str,
    updates_df: DataFrame,
    partition_key: Column,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Combine ``updates_df`` with the existing rows of ``table``, overwriting only the affected partitions."""
    if table not in txn.commit.tables:
        txn.replace_parts(table, updates_df, partition_key)
        return
    staged = txn.write(updates_df)
    staged_df = store.scan(staged)
    partitions = {
        str(row[0]) for row in staged_df.select(partition_key).distinct().collect()
    }
    txn.replace_parts(
        table,
        combine(staged_df.union(store.read(table, partitions))).select(
            updates_df.columns
        ),
        partition_key,
    )
    txn.discard(staged)
