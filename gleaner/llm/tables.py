"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gleaner.sources.checkpoint import checkpoint_root
from gleaner.sources.package import ship_package


#: Rows sent to a Python worker at once. They hold whole texts, of which a worker
#: and the Arrow buffers of its executor must hold a batch.
BATCH_ROWS = 2000


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS`` where it is larger."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, under the folder that all executors share.

    Only a session on one machine may lack ``spark.checkpoint.dir``; it then
    gets a folder of its own.
    """
    context = spark.sparkContext
    if not (context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        if context.master == "local" or context.master.startswith("local["):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="gleaner-"))
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage, survives lost executors and keeps later readers from
    computing ``df`` again.
    """
    path = new_folder(df.sparkSession, name)
    use_small_batches(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
