"""Exact nearest vectors by distributed histogram selection.

Every query is scored against every vector, in blocks. The scores themselves
are not kept: each round counts them in ranges of a global histogram per query
and narrows the range that holds the k-th highest, until that score is known.
A last pass takes the vectors that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.tables import read_table, stored

QUERY_BLOCK = 512
ROW_BLOCK = 2048
BINS = 256


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector`` with components floor(scale * x); rows with a component
    that is null, infinite or not a number are left out, as are null vectors."""
    x = F.col("embedding").cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    grid = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    return vectors.filter("vec_id is not null").filter(good).select(F.col("vec_id").cast("long"), grid.alias("vector"))


def blocks(rows: DataFrame, size: int, name: str, *more: str) -> tuple[DataFrame, int]:
    """Rows gathered in blocks of about ``size`` by a hash of their id."""
    n = -(-rows.count() // size)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int").alias(name)
    packed = rows.groupBy(block).agg(F.collect_list(F.struct("vec_id", "vector", *more)).alias(f"{name}_rows"))
    return packed, n


def matrix(rows: pa.StructScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; shorter vectors are filled up with zeros."""
    ids, lists = rows.field("vec_id").to_numpy(), rows.field("vector")
    if lists.null_count == 0 and len(lists.flatten()) == width * len(ids):
        return ids, lists.flatten().to_numpy().reshape(len(ids), width)
    out = np.zeros((len(ids), width))
    for i, x in enumerate(lists.to_pylist()):
        out[i, : len(x)] = x
    return ids, out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest integer inner products.

    Both tables have ``vec_id`` and ``embedding``. A query's own id is no
    candidate. Ties go to the smaller vec_id. With fewer than ``k`` candidates
    all are returned. Scores must stay below 2**53 to be exact.
    """
    rows = stored(whole_vectors(vectors, scale), "vectors")
    asked = stored(whole_vectors(queries, scale), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    most, width = rows.union(asked).agg(F.max(norm), F.max(F.size("vector"))).first()
    bound, width = int((most or 0) ** 2) + 1, int(width or 0)
    packed, _ = blocks(rows, ROW_BLOCK, "r")
    packed = stored(packed, "blocks")

    def scored(goal: DataFrame) -> DataFrame:
        """Each block of rows beside each block of queries."""
        by_query, n = blocks(goal, QUERY_BLOCK, "q", "low", "wanted")
        return packed.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(max(0, n - 1))))).join(by_query, "q")

    def each_query(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for r, q in zip(batch.column("r_rows"), batch.column("q_rows"), strict=True):
                ids, data = matrix(r.values, width)
                query_ids, query_data = matrix(q.values, width)
                scores = (query_data @ data.T).astype(np.int64)
                lows, wanted = (q.values.field(c).to_numpy() for c in ("low", "wanted"))
                for i, query in enumerate(query_ids):
                    other = ids != query
                    yield int(query), ids[other], scores[i][other], int(lows[i]), int(wanted[i])

    def histogram(span: int, width_of_bin: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: list[list[np.ndarray]] = [[], [], []]
            for query, _, score, low, wanted in each_query(batches):
                inside = score[(score >= low) & (score < low + span)]
                count = np.bincount((inside - low) // width_of_bin, minlength=1)
                above = np.cumsum(count[::-1])[::-1] - count
                bins = np.flatnonzero((count > 0) & (above < wanted))  # lower ones can't hold the k-th
                for x, y in zip(found, (np.full(len(bins), query), bins, count[bins]), strict=True):
                    x.append(y)
            if found[0]:
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in found]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "bin", "n"])

        return run

    goal = asked.select("vec_id", "vector", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("wanted"))
    span = 2 * bound + 1
    from_top = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    while span > 1:
        size = -(-span // BINS)
        counts = scored(goal).select("r_rows", "q_rows").mapInArrow(histogram(span, size), "vec_id long, bin long, n long")
        totals = counts.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(from_top) - F.col("n")
        reached = totals.withColumn("above", above).join(goal.select("vec_id", "wanted"), "vec_id")
        lowest = reached.filter("above < wanted").groupBy("vec_id").agg(F.min(F.struct("bin", "above")).alias("at"))
        goal = goal.join(lowest, "vec_id", "left").select(
            "vec_id",
            "vector",
            (F.col("low") + F.coalesce("at.bin", F.lit(0)) * size).alias("low"),
            (F.col("wanted") - F.coalesce("at.above", F.lit(0))).alias("wanted"),
        )
        goal, span = stored(goal, "goals"), size

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = [[], [], []]
        for query, ids, score, low, wanted in each_query(batches):
            tied = ids[score == low]
            kept = np.concatenate([ids[score > low], np.sort(tied)[:wanted]])
            value = np.concatenate([score[score > low], np.full(min(len(tied), wanted), low)])
            for x, y in zip(found, (np.full(len(kept), query), kept, value), strict=True):
                x.append(y)
        if found[0]:
            columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in found]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    best = scored(goal).select("r_rows", "q_rows").mapInArrow(take, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, against all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
