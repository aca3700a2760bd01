"""Unbroken runs of equal rows in the order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.sources.checkpoint import stored


def unbroken_runs(rows: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """One row for each run of successive rows of a ``key`` that are equal in ``state``.

    ``rows`` have the key, ``fetched_at``, ``page_id`` (which order them) and
    ``state``. Returns the key, the first row's ``fetched_at`` and ``page_id``,
    ``last_fetched_at``, the number of ``rows`` and their ``state``. States A, A, B, A give
    three runs; null is a state of its own.

    One key may have more rows than fit a task. So rows are dealt into
    ``ranges`` of keys and times, runs are found within each, and then only the
    first and last run of every range are compared with their neighbours.
    """
    order = [key, "fetched_at", "page_id"]
    dealt = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    dealt = stored(dealt.withColumn("part", F.spark_partition_id()))

    within = Window.partitionBy(key, "part").orderBy("fetched_at", "page_id")
    changed = (F.row_number().over(within) == 1) | ~F.col("state").eqNullSafe(F.lag("state").over(within))
    numbered = dealt.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(within))
    runs = stored(numbered.groupBy(key, "part", "run").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("rows"),
        F.first("state").alias("state"),
    ))

    in_order = Window.partitionBy(key).orderBy("part")
    edges = runs.groupBy(key, "part").agg(
        F.max("run").alias("runs"), F.min_by(F.struct("state"), "run").alias("begin"), F.max_by(F.struct("state"), "run").alias("end")
    )
    goes_on = F.coalesce(F.col("begin").eqNullSafe(F.lag("end").over(in_order)) & (F.row_number().over(in_order) > 1), F.lit(False))
    edges = edges.withColumn("goes_on", goes_on).withColumn("fresh", ~F.col("goes_on") | (F.col("runs") > 1))
    # A chain is a run across ranges, numbered at the range where it begins as the last run.
    edges = edges.withColumn("chain", F.count_if("fresh").over(in_order)).select(key, "part", "runs", "goes_on", "chain")
    last = F.when(F.col("run") == F.col("runs"), F.col("chain"))
    first = F.when((F.col("run") == 1) & F.col("goes_on"), F.col("chain") - 1)
    chained = runs.join(edges, [key, "part"]).withColumn("chain", F.coalesce(last, first))
    alone = F.when(F.col("chain").isNull(), F.struct("part", "run")).alias("alone")
    whole = chained.groupBy(key, "chain", alone).agg(
        F.min("first").alias("first"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.sum("rows").alias("rows"),
        F.first("state").alias("state"),
    )
    return whole.select(key, "first.fetched_at", "first.page_id", "last_fetched_at", "rows", "state")
