"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import datetime as dt
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are written against. ANSI mode stays on (Spark's
# default); the operators use try_divide and explicit NULL handling instead.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gridcast", extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their materialised tables, models and streaming checkpoints
    below it, so every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session has no shared folder to name; a fresh
        # local folder is then the shared folder.
        root = tempfile.mkdtemp(prefix="gridcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for one job's outputs."""
    return posixpath.join(checkpoint_root(spark), "gridcast", *parts)


def run_name(job: str) -> str:
    """``<job>/run-<UTC time>-<random>``: a folder of its own for one run of
    a job, so outputs read back by the run never include another run's."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
