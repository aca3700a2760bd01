"""Whiten embeddings with distributed block matrices.

The centred vectors become the rows of a block matrix. Its transpose times
itself gives the scatter matrix, which has a row and a column per dimension and
is decomposed on the driver. The vectors times the scaled eigenvectors have
unit variance in every component and no correlation.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import read_table, stored

#: Entries count as whole numbers of one over this.
GRID = 64

#: Added to every entry on the grid; the covariance must not suffer from it.
SHIFT = 1_000_000

COMPONENTS = 32

BLOCK_ROWS = 1024

#: Entries of the blocks that one task multiplies.
TASK_ENTRIES = 1 << 22

#: Position within a partition, in monotonically_increasing_id.
PLACE_BITS = 33

RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id, x, part, place``: entries as long floor(64 * c) + 1000000, for whole finite vectors."""
    c = F.col("embedding").cast("array<double>")
    good = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    x = F.transform(c, lambda v: F.floor(v * GRID).cast("long") + SHIFT).alias("x")
    place = F.monotonically_increasing_id()
    return vectors.filter(good).select(
        F.col("vec_id").cast("long"), x, F.shiftright(place, PLACE_BITS).alias("part"), place.bitwiseAND((1 << PLACE_BITS) - 1).alias("place")
    )


def sums(rows: DataFrame, width: int) -> list[int]:
    """The exact sum of each dimension. Every batch is added up before Spark adds the batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = table_of(batch.column("x"), width).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total)], ["dimension", "total"])

    totals = rows.select("x").mapInArrow(run, "dimension int, total long")
    found = dict(totals.groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
    return [int(found[i]) for i in range(width)]


def table_of(lists: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; a shorter one goes on with zeros, as they are on the grid."""
    values, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    out = np.full((len(lists), width), SHIFT)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def centred(rows: DataFrame, n: int, total: list[int]) -> DataFrame:
    """Adds ``deviation``, the exact sum of (n * x - S)^2, and ``centred``, x - S / n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = table_of(batch.column("x"), len(total))
            reach = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) * n
            whole = np.int64 if 2 * reach < 1 << 63 else object  # Python's integers have no bound
            apart = x.astype(whole) * n - np.array(total, whole)
            if int(np.abs(apart).max(initial=0)) ** 2 * len(total) >= 1 << 63:
                apart = apart.astype(object)
            deviation = pa.array([Decimal(int(d)) for d in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            ends = pa.array(np.arange(0, x.size + 1, len(total), dtype=np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array((apart / n).astype(float).ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "part", "place")), deviation, lists], names)

    names = ["vec_id", "part", "place", "deviation", "centred"]
    return rows.mapInArrow(run, "vec_id long, part long, place long, deviation decimal(38,0), centred array<double>")


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``index``, the row's number over all partitions."""
    sizes = sorted(rows.groupBy("part").agg(F.max("place") + 1).collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(sizes, before, strict=False)], "part long, start long")
    return rows.join(F.broadcast(starts), "part").withColumn("index", F.col("start") + F.col("place")).drop("part", "place", "start")


def block_matrix(rows: DataFrame, column: str, n: int, width: int) -> BlockMatrix:
    """The vectors of ``column`` as rows, placed by ``index``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(column).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix. The long dimension is cut, so that no task multiplies all blocks."""
    parts = -(-matrix.numRows() * matrix.numCols() // TASK_ENTRIES)
    # PySpark's own multiply() lacks the argument for the number of cuts.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, matrix.numCols(), matrix.numCols()).toLocalMatrix().toArray()


def rows_of(matrix: BlockMatrix, column: str) -> DataFrame:
    """``index`` and an array of each row, without going through Python."""
    indexed = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return indexed.select("index", vector_to_array("vector").alias(column))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has ``vec_id`` and ``embedding``. Null vectors and those with
    a null or non-finite entry are left out; shorter ones are filled up with
    zeros. On the grid an entry must fit a long. Components are numbered by falling variance, of which each explains
    a share. ``deviation`` is a vector's summed squared distance from the mean,
    times n squared. A component without any variance has no whitened values
    (null). Rows may repeat a vec_id or lack it; each is one of the n vectors.

    ``identity_error`` tells how far the covariance of all whitened vectors is
    from the identity at most.
    """
    grid = stored(on_grid(vectors), "grid")
    n, width = grid.agg(F.count("*"), F.max(F.size("x"))).first()
    if not width:
        return vectors.sparkSession.createDataFrame([], RESULT)
    rows = stored(numbered(centred(grid, n, sums(grid, width))), "centred")
    matrix = block_matrix(rows, "centred", n, width)
    values, axes = np.linalg.eigh(scatter(matrix) / n)
    values, axes = values[::-1], axes[:, ::-1]
    varied = int((values > max(values[0], 0) * width * np.finfo(float).eps).sum())
    explained = (np.maximum(values, 0) / values.sum() if varied else np.zeros(width)).tolist()[:components]
    count = min(components, varied)
    error, white = 0.0, rows.select("index", F.array().cast("array<double>").alias("white"))
    if count:
        scaled = DenseMatrix(width, count, (axes[:, :count] / np.sqrt(values[:count])).ravel("F"))
        whitening = BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), scaled)], 1), width, count, width, count)
        white = stored(rows_of(matrix.multiply(whitening), "white"), "white")
        mean = white.select(F.posexplode("white")).groupBy("pos").agg(F.avg("col")).orderBy("pos").collect()
        apart = F.zip_with("white", F.lit([m for _, m in mean]), lambda w, m: w - m).alias("white")
        covariance = scatter(block_matrix(white.select("index", apart), "white", n, count)) / n
        error = float(np.abs(covariance - np.eye(count)).max())
    each = F.posexplode(F.lit(explained)).alias("k", "explained")
    return rows.join(white, "index").select("vec_id", "deviation", "white", each).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.get("white", "k").alias("whitened"),
        "explained",
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in up to 32 whitened components. A deviation beyond a long is null."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
