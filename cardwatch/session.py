"""Where jobs keep the tables they write.

Jobs write intermediate and final tables under the folder the cluster names
in ``spark.checkpoint.dir``, so every executor can read them back and a lost
executor never loses a written step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the SQL warehouse folder (the cluster's
    shared table location) is used instead and registered as the checkpoint
    folder, so ``DataFrame.checkpoint`` writes there too.  On a cluster a
    warehouse on local disk is refused: executors could not read each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cardwatch_checkpoints"
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/cardwatch/{job}/{uuid.uuid4().hex}"


def attempt(path: str) -> str:
    """A new folder beside ``path`` for one try at writing it, so no try replaces another's files."""
    return f"{path}-{uuid.uuid4().hex}"


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write was completed, in name order."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(str(status.getPath().getParent()) for status in found or [])


def written(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written as Parquet in a new folder of ``job`` and read back, so later steps never redo it."""
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
