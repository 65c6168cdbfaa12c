"""Session-level settings shared by the jobs.

Durable intermediate results (written tables, streaming checkpoints, DataFrame checkpoints)
live under the shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder must
be visible to every executor, so it is read from the session and never replaced by a local
temporary folder.  Only a local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for durable intermediate data, from ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="chartprep-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared folder for one job's outputs.

    With ``fresh=True`` a new, unique sub-folder is returned, so that concurrent or repeated
    runs never read each other's files.
    """
    base = "/".join([shared_dir(spark), "chartprep", *parts])
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of partitions used where an explicit count is needed (range numbering)."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_parent(path: str) -> None:
    if is_local_path(path):
        os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet in the shared folder and read back.

    Later reads neither recompute the plan nor depend on an executor that may be lost; they read
    only the columns they use, and the planner knows the table's true size.
    """
    path = job_dir(df.sparkSession, "stored", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
