"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage output write below it, never to a
    machine-local temporary folder.  Raises when the session names none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = jdir.get() if jdir.isDefined() else None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for this session")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Settings the jobs are planned for on a large cluster.  They are suggestions
# applied by ``configure``; each can be overridden by the session's own conf.
CLUSTER_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones
    # (a department with a tenth of the rows, a teacher on 3% of events).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Broadcast only sides whose measured size is small; larger ones sort-merge.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Scan splits sized for executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Large streaming state (one row per event) lives in RocksDB, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder):
    """Apply :data:`CLUSTER_SETTINGS` to a ``SparkSession.builder`` and return it."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
