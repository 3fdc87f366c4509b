"""Session settings and the shared working folder.

Jobs that write intermediate tables (upserted tables, streaming checkpoints
and sinks) put them under the folder the cluster names in
``spark.checkpoint.dir``; on a cluster that folder is shared storage, never a
machine-local path.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "changeflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE stays on so that joins against small derived tables are turned into
    broadcast joins only when their measured size is below the threshold,
    and skewed shuffle partitions are split at run time.  Streaming state
    lives in RocksDB, so de-duplication positions and per-key values can
    outgrow executor memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: writing state to a machine-local folder would
    lose it when an executor goes away.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs that keep state"
        )
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The configured shared folder; a session on one machine without one gets a fresh local folder.

    On a cluster an unset folder is an error: executors do not share local
    folders.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise
        root = tempfile.mkdtemp(prefix="changeflow-")
        spark.sparkContext.setCheckpointDir(root)
        return checkpoint_root(spark)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job.

    When no shared root is configured (a single-machine run) a local one is
    set first; see :func:`ensure_checkpoint_root`.
    """
    return os.path.join(ensure_checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
