"""Session construction and shared-state folders.

Jobs that cut lineage or keep streaming state need a folder that every
executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only when a session runs in local mode and names
none do we create one, so that tests and single-machine runs work.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "runwright",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators depend on.

    UTC day boundaries, and JSON objects whose repeated keys keep the last
    value, are part of the operators' semantics, so every job calls this.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session.  In local mode only, when
    it is unset, a fresh folder is created and registered; on a cluster an
    unset value is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="runwright-state-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def durable(df):
    """The same rows, written to the shared checkpoint folder and read from there.

    This cuts lineage for good: iterative jobs don't grow their plans, and a
    lost executor loses nothing.
    """
    root, context = checkpoint_root(df.sparkSession), df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def shared(df):
    """Persist a DataFrame that several branches of one plan read.

    Without it each branch recomputes the input from its scan (Spark only
    reuses a shuffle when both branches prune columns identically).  Memory
    and disk are used, so a large input spills instead of failing, and a lost
    executor's blocks are recomputed from lineage.
    """
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release(spark: SparkSession) -> None:
    """Drop every DataFrame a job persisted with :func:`shared` (call when the job is done)."""
    spark.catalog.clearCache()
