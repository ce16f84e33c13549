"""Where jobs keep the tables and checkpoints they write.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session). In a local session without that
setting we fall back to a folder under the session's warehouse directory and
register it as the checkpoint folder; on a cluster it is an error.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SUBFOLDER = "usersnap"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's job outputs and checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/" + _SUBFOLDER


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of a job (never reused, never cleared)."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, with its lineage cut.

    A reliable checkpoint runs a second job to write the data; persisting
    first lets that job read the cached rows instead of recomputing them.
    The cache is released once the checkpoint is written.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame, purpose: str = "table") -> DataFrame:
    """`df` written as parquet to the shared folder and read back.

    This cuts the lineage like a checkpoint, runs the plan once, and gives the
    next plan the table's true size, so that small sides are broadcast and
    skewed partitions of large ones can be split.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
