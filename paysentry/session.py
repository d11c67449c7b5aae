"""Spark session settings the engine relies on, and its shared work folder.

All event times are UTC. Jobs that write intermediate tables, stream
checkpoints or sink folders put them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster must be shared storage that
every executor and the driver can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the engine expects.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Rows go to Python in batches; long texts must not make one too large for a worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16777216",
    # Window state of the velocity stream grows with the number of active
    # users; RocksDB keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "paysentry", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings applied."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    if master:
        builder = builder.master(master)
    for key, value in {**ENGINE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable engine settings to an existing session."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A single-machine (``local``) session
    without it gets a fresh private folder, which is safe there because driver
    and executors share one file system.
    """
    context = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (context.getCheckpointDir() if context else None)
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write state"
            )
        root = tempfile.mkdtemp(prefix="paysentry-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the engine settings and make sure checkpoints have a home; returns the session."""
    apply_engine_conf(spark)
    checkpoint_root(spark)
    return spark


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/paysentry/{purpose}/{uuid.uuid4().hex}"
