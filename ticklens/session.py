"""Where jobs put the tables, sinks and checkpoints they create.

On a cluster this is the shared folder named by ``spark.checkpoint.dir`` (or
set with ``SparkContext.setCheckpointDir``).  Only a local session without that
setting gets a fresh temporary folder, which is then also registered as the
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ticklens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def read_like(rows: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, written from rows like these.

    It may hold no file yet, as after a run in which nothing was accepted, so
    its schema comes from the rows and not from the files.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder now and continue from the written copy.

    Used for aggregated or decoded intermediates that feed several branches of
    a plan: without it, each branch would rescan and re-decode the input, since
    column pruning makes the branches differ and Spark cannot share them.  The
    checkpoint is reliable storage, so a lost executor does not lose it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
