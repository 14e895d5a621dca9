"""Session helpers: shared checkpoint folder and fresh output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder and register it with Spark.

    The folder is read from ``spark.checkpoint.dir``; on a cluster it names
    shared storage that every executor and the driver can reach.  Jobs cut
    long lineages and write their scratch tables there, never to a
    machine-local temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for "
            "checkpoints and scratch tables"
        )
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` if set; otherwise set it to ``fallback``.

    Meant for tests and single-machine runs, where no cluster setting exists.
    """
    if not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, fallback)
    return checkpoint_root(spark)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/snowform/{purpose}-{uuid.uuid4().hex}"
