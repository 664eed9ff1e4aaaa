"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from duecourse.storage.paths import SharedPath, escape_glob

# Unique per process, so everything under it was written by this process.
PROCESS_FOLDER = f"duecourse-{uuid.uuid4().hex}"


def scratch_root(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duecourse-"))
    return SharedPath(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path under this process's scratch folder."""
    return scratch_root(spark) / f"{PROCESS_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def _remove_scratch_folder(folder: SharedPath) -> None:
    folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[SharedPath]:
    """Yield a new scratch folder and delete it on exit."""
    folder = new_folder(spark, prefix)
    try:
        yield folder
    finally:
        _remove_scratch_folder(folder)


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables written by this process. DataFrames that read them can no longer be used."""
    _remove_scratch_folder(scratch_root(spark) / PROCESS_FOLDER)


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    root = scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.uri)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the scratch root to truncate its lineage, preserving partitioning and order."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_checkpoint(spark: SparkSession, rdd: RDD) -> Iterator[None]:
    """Mark ``rdd`` for checkpointing on its first action, and delete the checkpoint files on exit."""
    if rdd.isCheckpointed():
        raise ValueError("the records already have a checkpoint")
    _ensure_checkpoint_dir(spark)
    rdd.checkpoint()
    try:
        yield
    finally:
        if checkpoint_path := rdd.getCheckpointFile():
            _remove_scratch_folder(SharedPath(spark, checkpoint_path))


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in scratch space and read it back, so that it is computed only once.

    The result survives executor loss. Its size in bytes is known, so Spark broadcasts it in a join only if it
    is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it is a plain shuffle input, which adaptive
    query execution requires to optimize skewed joins.
    """
    folder = new_folder(df.sparkSession, prefix)
    df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder.uri))
