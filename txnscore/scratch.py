"""Shared working folders for checkpoints, staged tables and saved models.

On a cluster the folder comes from the session's ``spark.checkpoint.dir``,
which must name shared storage. Only when the session has none (local runs
and tests) is a private folder created and registered as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="txnscore-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/txnscore/{name}-{uuid.uuid4().hex[:12]}"
