"""Reliable materialization in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared, fault-tolerant path"
        )
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so later reads never recompute it.

    A reliable checkpoint computes its input once to count it and again to
    write the files; persisting for the duration of the checkpoint makes the
    second pass read the first one's blocks instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Cut ``df`` from its lineage: written once to the checkpoint folder, read from there."""
    ensure_checkpoint_root(df.sparkSession)
    return materialize(df)


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a session that runs in one process may go without a configured
    folder: it gets a fresh local one. A cluster's executors could not read
    such a folder, so there the missing setting is an error.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gleaner-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the checkpoint folder and read from there.

    Unlike after a checkpoint, Spark knows its size and can broadcast it where small.
    """
    path = f"{ensure_checkpoint_root(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
