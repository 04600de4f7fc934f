"""Job run registry, used by a workflow's metrics collector to look up the runs to measure."""

import json
import math
import statistics
import threading
import time
import uuid
from collections.abc import Container, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.columns import null
from loadledger.functions.json_text import parse_properties
from loadledger.functions.times import utc_now
from loadledger.operators.metrics import ELAPSED_TIME, HEAP_USAGE, NAMESPACE, Metric
from loadledger.sources.filesystem import Folder
from loadledger.sources.tables import empty_dataframe

_SAMPLING_SECONDS = 1
_RECORD_SCHEMA = """
    job_name STRING, workflow_run_id STRING, job_run_id STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
    execution_time INT, run_state STRING,
    readings ARRAY<STRUCT<metric_name: STRING, metric_type: STRING, metric_value: DOUBLE>>"""


@dataclass(frozen=True)
class JobRun:
    """One run of a named job, optionally part of a workflow run."""

    job_name: str
    workflow_run_id: str | None = None
    job_run_id: str = field(default_factory=lambda: f"jr_{uuid.uuid4().hex}")


class RunRegistry:
    """Stores job runs under ``root``, using one small file per recording to avoid contention between jobs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)

    def recording(self, run: JobRun) -> AbstractContextManager[dict[Metric, float]]:
        """Time the block and record it as SUCCEEDED or FAILED, along with any metrics added to the yielded dict.

        CPU load and disk usage are not recorded because they cannot be attributed to a job from within a session.
        """
        return self.recording_all([run])

    @contextmanager
    def recording_all(
        self, runs: Iterable[JobRun], finished: Container[JobRun] = ()
    ) -> Iterator[dict[Metric, float]]:
        """Like ``recording``, for multiple runs. Runs added to ``finished`` are SUCCEEDED even if the block fails."""
        metrics: dict[Metric, float] = {}
        started_at, start_time, run_state = utc_now(), time.monotonic(), "FAILED"
        try:
            with self._sampling_heap(metrics):
                yield metrics
            run_state = "SUCCEEDED"
        finally:
            elapsed = time.monotonic() - start_time
            metrics[ELAPSED_TIME] = elapsed * 1000
            common_fields = {
                "started_at": started_at.isoformat(),
                "ended_at": utc_now().isoformat(),
                "execution_time": math.ceil(elapsed),
                "readings": [
                    {
                        "metric_name": metric.name,
                        "metric_type": metric.type,
                        "metric_value": value,
                    }
                    for metric, value in metrics.items()
                ],
            }
            records = (
                asdict(run)
                | common_fields
                | {"run_state": "SUCCEEDED" if run in finished else run_state}
                for run in runs
            )
            self._folder.create_text(
                f"{uuid.uuid4().hex}.json", "\n".join(map(json.dumps, records))
            )

    def job_runs(self) -> DataFrame:
        """Return the recorded runs in the ``job_runs`` table schema."""
        previous_run_id = null("string").alias("previous_run_id")
        return self._records().select(
            "job_run_id",
            "job_name",
            previous_run_id,
            "started_at",
            "execution_time",
            "run_state",
        )

    def metric_points(self) -> DataFrame:
        """Return the recorded metrics in the ``metric_points`` table schema."""
        metrics_df = self._records().select("*", F.inline("readings"))
        return metrics_df.select(
            "job_run_id",
            "job_name",
            F.lit(NAMESPACE).alias("metric_namespace"),
            "metric_name",
            "metric_type",
            null("string").alias("extra_dimension"),
            F.col("ended_at").alias("ts"),
            F.col("ended_at").alias("received_at"),
            "metric_value",
        )

    def with_run_ids(self, workflow_runs_df: DataFrame) -> DataFrame:
        """Add each job's latest successful run ID to its workflow run's properties, keyed by job name.

        Only one ID per job is collected for each workflow run, regardless of the number of retries.
        """
        run_ids_df = (
            self._records()
            .where((F.col("run_state") == "SUCCEEDED") & F.isnotnull("workflow_run_id"))
            .groupBy("workflow_run_id", "job_name")
            .agg(F.max_by("job_run_id", "ended_at").alias("job_run_id"))
            .groupBy("workflow_run_id")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("job_name", "job_run_id"))
                ).alias("run_ids")
            )
        )
        existing_properties = F.coalesce(
            parse_properties(F.col("run_properties")), F.create_map()
        )
        other_properties = F.map_filter(
            existing_properties, lambda name, _: ~F.map_contains_key("run_ids", name)
        )
        merged_properties = F.coalesce(
            F.to_json(F.map_concat(other_properties, "run_ids")), "run_properties"
        )
        joined_df = workflow_runs_df.join(run_ids_df, "workflow_run_id", "left")
        return joined_df.withColumn("run_properties", merged_properties).drop("run_ids")

    def _records(self) -> DataFrame:
        if not self._folder.exists():
            return empty_dataframe(self._spark, _RECORD_SCHEMA)
        return self._spark.read.schema(_RECORD_SCHEMA).json(
            self._folder.root, mode="FAILFAST"
        )

    @contextmanager
    def _sampling_heap(self, metrics: dict[Metric, float]) -> Iterator[None]:
        """Record the driver JVM's mean heap usage during the block, as a fraction from 0 to 1."""
        runtime = self._spark._jvm.java.lang.Runtime.getRuntime()
        samples = []
        stop_event = threading.Event()

        def sample_heap() -> None:
            while not samples or not stop_event.wait(_SAMPLING_SECONDS):
                samples.append(
                    (runtime.totalMemory() - runtime.freeMemory()) / runtime.maxMemory()
                )
            metrics[HEAP_USAGE] = statistics.fmean(samples)

        sampler = threading.Thread(target=sample_heap, daemon=True)
        sampler.start()
        try:
            yield
        finally:
            stop_event.set()
            sampler.join()
