"""Spark session settings and the shared work folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions (the forum live thread is one key with a tenth of the rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (dedupe keys, windows, join buffers) lives in RocksDB on local disk
    # rather than on the JVM heap, and checkpoints write only the changes of each batch.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "newslens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be sized so one shuffle partition holds roughly 128-256 MB at the
    target data size; adaptive execution coalesces it down for small inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _default_file_system(context: SparkContext) -> str:
    return context._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Where no folder is configured,
    it takes a new one under ``/tmp`` of the session's default file system and sets it for the rest of the
    session. On a cluster whose default file system is each machine's own disk there is no such
    folder, and the setting is required.
    """
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext; the setting alone applies
        context = None
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is not None and not context.master.startswith("local") and _default_file_system(context).startswith("file:"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"/tmp/newslens-{uuid.uuid4().hex[:12]}"
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the work root for one run."""
    return posixpath.join(work_root(spark), "newslens", f"{name}-{uuid.uuid4().hex[:12]}")
