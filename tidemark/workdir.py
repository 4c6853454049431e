"""Where jobs keep the tables they store on the way.

Jobs that write intermediate or final tables put them under the shared folder
named by the session's ``spark.checkpoint.dir``, which is also where
``DataFrame.checkpoint`` cuts lineage.  On a cluster that folder must be set to
shared storage; only a local-mode session without the setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, made known to the SparkContext."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back.

    Later steps reread the files instead of repeating the work, and a lost
    executor costs only its own running tasks.  A join of two stored tables
    shuffles both sides, so adaptive execution can split a hot key.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
