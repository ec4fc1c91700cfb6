"""Where jobs put the tables they write when the caller names no path.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach it and it survives the
loss of any one machine. Only a local session without that setting gets a
folder of its own, and it is registered as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """The cluster session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for local sessions."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="punctuality-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "punctuality", job, uuid.uuid4().hex)
