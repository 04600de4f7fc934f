"""Spark session setup and scratch storage shared by all executors."""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loadledger.sources.filesystem import WorkFolder

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders recompile generated code for each session, and each streaming query has its own session.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("loadledger").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the cluster's shared checkpoint directory."""
    path = f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    logger.info("using scratch folder %s", path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, prefix))


class Workspace:
    """Shared scratch storage for a job's intermediate tables, which are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = WorkFolder(spark, _scratch_root(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as an intermediate table that lasts until it is discarded or the ``with`` block exits."""
        return _write_and_read_back(df, self._folder.path(name))

    def keep_records(
        self, records: Iterable[Mapping], schema: str, name: str
    ) -> DataFrame:
        """Write records as JSON Lines and read them back as a DataFrame, matching fields to ``schema`` by name.

        Use this when there are too many records for a literal, which would be copied into every query plan.
        """
        self._folder.create_text(name, "\n".join(map(json.dumps, records)))
        return self._spark.read.schema(schema).json(
            self._folder.path(name), mode="FAILFAST"
        )

    def discard(self, name: str) -> None:
        """Delete an intermediate table that is no longer needed."""
        self._folder.remove(name)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None) or _fallback_checkpoint_folder(spark)
    ).rstrip("/")


def _fallback_checkpoint_folder(spark: SparkSession) -> str:
    """Return the SparkContext's checkpoint directory, defaulting to a temporary directory in local mode only.

    On a cluster, a local temporary directory would not be shared by the executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadledger-"))
    return sc.getCheckpointDir()
