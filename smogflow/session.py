"""Spark session settings and the shared work folder.

Jobs that write intermediate or output datasets put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage (HDFS, S3A, a network mount) so that lost executors and restarted
drivers see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC keeps any timestamp rendering stable; AQE
# re-plans joins and partition counts from the sizes it measures at run time,
# which is how a join side is broadcast only after its size has been checked.
# RocksDB keeps the state of streams on disk, so that it may outgrow the heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "smogflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh private
    folder; a cluster session without the setting is an error, because a
    machine-local folder would vanish with the executor that wrote it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running smogflow jobs")
    local = tempfile.mkdtemp(prefix="smogflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/smogflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def ensure_session_defaults(spark: SparkSession) -> None:
    """Keep partition values such as run days as text when folders are discovered.

    Every other result is independent of session settings: dates and times
    are computed on UTC wall-clock values and day writes name their overwrite
    mode explicitly.
    """
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
