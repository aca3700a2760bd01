"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.tables import stored


def _hang_on_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """One star step over links ``a > b``.

    Every node hangs its larger neighbours (``larger_only``), or else itself
    and its smaller neighbours, on the least node around it. The least node is
    found with map-side aggregation and joined back, so a node with very many
    links is never gathered in one task.
    """
    around = links.union(links.select("b", "a").toDF("a", "b")) if larger_only else links
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = around.join(least, "a")
    if larger_only:
        new = hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        new = hung.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
    return new.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links between integer nodes.

    Takes two columns of node ids and returns ``node, component``, where
    ``component`` is the least node that can be reached. Links with a null end
    are left out, and so are nodes without a link to another node. Alternates
    two star steps until the links no longer change; every round is written to
    the shared folder, so that lost executors cost one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    now, before = stored(now, "links"), None
    while True:
        mark = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        now = stored(_hang_on_least(_hang_on_least(now, True), False), "links")
