"""Working folders for intermediate tables, under the cluster's shared checkpoint folder.

A job that reads one intermediate result many times writes it once as a
Parquet table and reads that back: every later branch then scans only the
columns it needs, and the lineage back to the raw JSON is cut, so a lost
executor costs a re-read of Parquet, not a re-parse of the feed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder the session names (spark.checkpoint.dir or setCheckpointDir).

    On a cluster the folder must be set, since every executor has to reach it.
    A local-mode session without one (a laptop, a test) gets a fresh folder
    of its own, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared checkpoint folder: set spark.checkpoint.dir or call sparkContext.setCheckpointDir"
            )
        folder = tempfile.mkdtemp(prefix="spikelake-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str = "spikelake") -> str:
    """A fresh folder path, unique to this run, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (never call it on a path from the data or a setting)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write `df` once as Parquet at `path` and return a DataFrame reading it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
