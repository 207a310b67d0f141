"""Where jobs put the tables they write: a shared folder named by the cluster.

Jobs that write a processed zone, a landing area or a quarantine need a
location every executor can reach. It comes from the session's checkpoint
folder (``spark.checkpoint.dir``), which a cluster points at shared storage.
Only a local-mode session with no such setting gets a fresh temporary folder
of its own, as in tests; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set only for local sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "jobs can write their tables where every executor sees them"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="legworks-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/legworks/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for jobs that go over the same rows several times."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
