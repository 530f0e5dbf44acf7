"""Spark session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: business dates and timestamps are
# read and written in UTC, ANSI arithmetic makes decimal overflow an error
# instead of a silent NULL, and AQE re-plans joins, splits skewed partitions
# and coalesces small ones from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Streaming state (running sums per key, seen feed sequence numbers) lives
    # in RocksDB on local disk, checkpointed to shared storage, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_ROOT_KEY = "loanlens.output.root"


def build_session(master: str | None = None, app_name: str = "loanlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder is as durable as the session itself.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs")
    return found


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish snapshots, rejects and quarantines.

    ``loanlens.output.root`` wins; otherwise a ``loanlens`` folder inside the
    shared checkpoint folder is used, so outputs never land on a machine-local
    disk of a cluster node.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/loanlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"
