"""Shared working folders for jobs that persist intermediate or output tables.

Jobs that need a folder of their own (stream checkpoints, stage tables that
cut a long lineage) place it under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, so every executor sees it and it survives the loss
of any single machine. The setting is read from the session; it is never
replaced here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist tables need a "
            "shared folder visible to every executor"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/fraudlab/{job}-{uuid.uuid4().hex}"
