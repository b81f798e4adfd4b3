"""Where jobs keep the tables and checkpoints they write.

Jobs write under the session's ``spark.checkpoint.dir`` (or the checkpoint
directory set on the SparkContext), which on a cluster must name a shared
folder that every executor can reach.  Only a local session without that
setting gets a fresh temporary folder, which is then registered as the
session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint root that no other run uses."""
    return f"{checkpoint_root(spark)}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"
