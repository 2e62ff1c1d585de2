"""Scratch space for jobs that write tables, under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach (HDFS,
object storage, a shared mount); written tables and streaming progress go there,
never to a machine-local temporary folder.  Each call gets a fresh subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path ``<checkpoint dir>/hotcube/<name>-<random>``."""
    return f"{shared_root(spark)}/hotcube/{name}-{uuid.uuid4().hex}"
