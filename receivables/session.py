"""Session settings and shared work folders.

Jobs that write (bundles, history tables, streams, staged copies) put their
scratch output under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``. A job never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a receivables job wants on any cluster: adaptive execution to
# coalesce small shuffles and split skewed join partitions; broadcasts chosen
# only from sizes measured at run time (the planner's file-size estimate of a
# compressed table can be far below its size in memory), while the explicit,
# count-checked broadcast of the payers still applies; streaming state kept
# in RocksDB on local disk rather than on the executor heap, since the
# per-service state grows with the number of services.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "receivables", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied, plus any ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder, for one run's output."""
    return f"{checkpoint_root(spark)}/receivables/{purpose}-{uuid.uuid4().hex}"


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`new_work_dir` named in this run, once nothing reads it any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
