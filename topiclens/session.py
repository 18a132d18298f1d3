"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change results, not just speed. They are set at run time
# because the caller usually owns the session builder.
_RESULT_SETTINGS = {
    # Record times are UTC; hour buckets and printed times must not move.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects with a repeated key keep the last value, like most parsers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SPEED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Streaming state grows with the vocabulary and the record ids; keep it
    # on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the changes of each micro-batch instead of state snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this package assumes."""
    for k, v in _RESULT_SETTINGS.items():
        spark.conf.set(k, v)
    for k, v in _SPEED_SETTINGS.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            # Static on some deployments; the default still gives right results.
            pass
    return spark


def _checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and must be a shared file
    system. Only when it is unset (a local session, as in tests) do we make a
    private temporary folder and register it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="topiclens-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Core settings may be read-only at run time; the context's
            # checkpoint folder below is what later calls read.
            pass
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name`` under the
    checkpoint root.

    Each call gets a new name, so reruns never read stale state and nothing
    has to be deleted first.
    """
    root = _checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
