"""Shared-storage locations taken from the Spark session.

Jobs that write (the claim store, exports, cut lineage) use the folder the
cluster names in `spark.checkpoint.dir`, which every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, a local-mode session (one machine, so
    every executor sees its disk) gets a fresh temporary folder; a cluster
    session is refused, since a machine-local folder is not shared.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="caseload-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "caseload", f"{name}-{uuid.uuid4().hex}")
