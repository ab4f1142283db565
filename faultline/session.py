"""Session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall-clock dates and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (all of them session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    The session setting wins.  Only a local-mode session without one gets a
    fresh private folder; on a cluster a missing setting is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed folder name under the checkpoint folder (restartable jobs)."""
    return "/".join([checkpoint_dir(spark), *parts])


def output_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Where a job keeps its files for one folder of input tables."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return stable_path(spark, "outputs", job, tag)


def materialise(df: DataFrame) -> DataFrame:
    """Write a shared intermediate to the checkpoint folder and read it back.

    That cuts its lineage, and the planner then knows its size when it picks
    a join.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# What the jobs of the running Spark application share, by what it was made from.
_SHARED: dict[str, dict[Hashable, Any]] = {}
_STARTING = threading.Lock()


def remember(spark: SparkSession, key: Hashable, build: Callable[[], Any]) -> Any:
    """build() once per key and Spark application; a new application starts afresh."""
    application = spark.sparkContext.applicationId
    with _STARTING:
        if application not in _SHARED:
            _SHARED.clear()
            _SHARED[application] = {}
        shared = _SHARED[application]
    if key not in shared:
        shared[key] = build()
    return shared[key]


def local_session(app: str = "faultline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and command-line runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("FAULTLINE_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
