"""Session settings and shared work folders.

Jobs that write intermediate tables, sinks or streaming checkpoints put them in
the shared folder the cluster names in ``spark.checkpoint.dir``.  A local
session without that setting (a laptop or a test) gets a fresh folder of its
own; a cluster session without it is an error, because a machine-local folder
would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC record times, adaptive execution
# (runtime broadcast of small join sides, partition coalescing, skew splits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings the jobs assume; returns the session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and intermediate tables")
        root = tempfile.mkdtemp(prefix="eventrail-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one job run."""
    path = os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df):
    """Cut a wide intermediate's lineage by checkpointing it to the work root.

    The result is written once to the shared checkpoint folder (it survives
    the loss of executors) and read by every branch that uses it, instead of
    each branch recomputing its windows and joins.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
