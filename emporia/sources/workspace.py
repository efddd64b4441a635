"""Shared folders for stage tables and streaming checkpoints.

Jobs write under the folder the session names in spark.checkpoint.dir, which
on a cluster is shared storage that survives the loss of any executor. Only
a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stage or streaming jobs")
    root = tempfile.mkdtemp(prefix="emporia-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "emporia", *parts, uuid.uuid4().hex)
