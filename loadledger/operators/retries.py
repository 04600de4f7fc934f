"""Resolve the retry chains of job runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.session import materialize
from loadledger.skew import skew_join
from loadledger.tally import RowMetrics

_HOPS_PER_PASS = 3


def trace_retries(job_runs: DataFrame) -> DataFrame:
    """Return each run's first attempt, attempt number, cumulative seconds, and whether earlier runs are missing.

    Uses pointer jumping: each run tracks a partial chain and extends it with the partial chain of the run it points to.
    Chains grow fourfold per pass, so n attempts take about log4(n) passes. Only unresolved chains are extended. If a
    pass resolves none, the remaining chains lead into a cycle and all four of their result columns are null.
    """
    chains = job_runs.select(
        "job_run_id",
        F.col("job_run_id").alias("first_run_id"),
        F.lit(1).cast("bigint").alias("attempts"),
        F.zeroifnull("execution_time").cast("bigint").alias("seconds"),
        F.lit(False).alias("broken"),
        F.col("previous_run_id").alias("next_id"),
    )
    is_resolved = F.isnull("next_id")
    resolved = chains.where(is_resolved)
    unresolved = chains.where(~is_resolved)
    while True:
        chain_lookup = resolved.union(unresolved).select(
            F.col("job_run_id").alias("next_id"), F.struct("*").alias("rest")
        )
        for _ in range(_HOPS_PER_PASS):
            unresolved = _extend_chains(unresolved, chain_lookup)
        row_metrics = RowMetrics(
            {
                "finished": F.count_if(is_resolved),
                "unfinished": F.count_if(~is_resolved),
            }
        )
        chains = materialize(row_metrics.watch(unresolved), "retry-chains")
        resolved = resolved.union(chains.where(is_resolved))
        unresolved = chains.where(~is_resolved)
        if 0 in row_metrics.results().values():
            break
    return resolved.union(unresolved).select(
        "job_run_id",
        F.when(is_resolved, F.col("first_run_id")).alias("first_run_id"),
        F.when(is_resolved, F.col("attempts")).cast("int").alias("attempt_no"),
        F.when(is_resolved, F.col("seconds")).alias("seconds_so_far"),
        F.when(is_resolved, F.col("broken")).alias("chain_broken"),
    )


def _extend_chains(chains: DataFrame, chain_lookup: DataFrame) -> DataFrame:
    is_predecessor_missing = F.isnotnull("next_id") & F.isnull("rest")
    return skew_join(
        chains, chain_lookup, ["next_id"], spread_nulls_by="job_run_id"
    ).select(
        "job_run_id",
        F.coalesce("rest.first_run_id", "first_run_id").alias("first_run_id"),
        (F.col("attempts") + F.zeroifnull("rest.attempts")).alias("attempts"),
        # A cycle can overflow this sum, but seconds are never reported for cyclic chains.
        F.try_add("seconds", F.zeroifnull("rest.seconds")).alias("seconds"),
        F.coalesce("rest.broken", F.col("broken") | is_predecessor_missing).alias(
            "broken"
        ),
        "rest.next_id",
    )
