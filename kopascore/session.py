"""Where jobs keep durable intermediate state.

Lineage cuts, streaming checkpoints and job outputs that have no explicit
path go under the folder named by ``spark.checkpoint.dir``: on a cluster that
is a shared file system every executor can reach.  Only a local-mode session
without the setting gets a fresh private folder, so laptops and tests work
unconfigured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable state, from the session's settings."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder on shared storage "
            "that every executor can reach"
        )
    # A local session without the setting: one private folder per application.
    if sc.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="kopascore-")
    return _LOCAL_ROOTS[sc.applicationId]


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    path = os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Used before a result is read several times (iterative fits, order
    statistics): the upstream plan runs once, a lost executor recomputes from
    the written files instead of the whole lineage, and the planner sees the
    real size of the table when it decides whether to broadcast it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
