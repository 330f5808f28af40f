"""Session helpers.

The library never creates a session behind the caller's back; jobs take a
``SparkSession``. ``build_session`` is a convenience for scripts and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock, adaptive execution with
#: partition coalescing and skew-join splitting, Arrow for pandas transfers.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tickvault",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). Jobs that write state, streaming
    checkpoints or lineage-cutting tables put them under this folder so that
    they survive the loss of any executor. Only a local-mode session without
    a configured folder gets a scratch folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; it gets a
        # fresh scratch folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickvault-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that keep state")
    return root.rstrip("/")


#: Layout version of the state the jobs keep; a change of layout starts new
#: state instead of reading state written by another version.
STATE_VERSION = "v1"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the checkpoint root for one job's state."""
    return os.path.join(checkpoint_root(spark), "tickvault", STATE_VERSION, *parts)
