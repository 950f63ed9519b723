"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import os
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Settings a job of this toolkit expects on a cluster.  Adaptive execution
# re-plans joins and shuffle sizes from runtime statistics, splits skewed join
# partitions and turns small shuffled sides into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # No web server from batch and streaming jobs; pass extra_conf to turn
    # the UI on for an interactive session.
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster reading on the order of 100 TB: scans
# split into 256 MB pieces; many shuffle partitions that adaptive execution
# coalesces toward 256 MB each; a join partition counts as skewed at five
# times the median and over 512 MB and is then split; broadcasts only below
# 64 MB of estimated (or, at runtime, measured) size.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def _submitted_conf() -> SparkConf:
    """Settings that ``spark-submit`` passed; none if the process was not submitted."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        SparkContext._ensure_initialized()
    return SparkConf()


def build_session(app_name: str = "lakeside", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  cluster: bool = False) -> SparkSession:
    """Create a session with the recommended settings, or return the running one.

    ``cluster=True`` adds ``CLUSTER_CONF``.  Both sets give way to settings from
    ``spark-submit``; ``shuffle_partitions`` and ``extra_conf`` override all.  A
    running session is returned as it is.
    """
    running = SparkSession.getActiveSession()
    if running is not None:
        return running
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    given = _submitted_conf()
    conf = {key: value for key, value in conf.items() if not given.contains(key)}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write intermediate tables and their outputs below it, so that every
    executor can read them and a lost executor loses nothing.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # sessions without a SparkContext (Spark Connect)
    found = context.getCheckpointDir() if context is not None else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found and context is not None:
            context.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/lakeside/{job}/{uuid.uuid4().hex}"
