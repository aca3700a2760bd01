"""Draw a mixture of documents whose tokens match target shares.

Documents are counted in cells by source, language and topic. Iterative
proportional fitting scales the cells' tokens until the sums over each of the
three agree with its targets. What a cell gives, as a share of what it has, is
the probability with which each of its documents is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import read_table, stored
from gleaner.llm.words import U64, slices, split_words, sum_by_text

TOPICS = 8
DIMENSIONS = 16
BUCKETS = 4096
#: Shorter words say little about a topic.
TOPIC_WORD_BYTES = 5

MARGINS = ("source", "lang", "topic")

#: Share of all tokens to draw, and the power that evens out the natural shares.
SHARE = 0.8
POWER = 0.7

#: Fitting ends when a round moves at most this share of the tokens to draw.
TOLERANCE = 0.001

#: Fitting that has not ended after so many rounds is an error.
MOST_ROUNDS = 1000

#: Up to so many cells are fitted in memory; with more, each round is a Spark job.
CELLS_IN_MEMORY = 100_000


def word_vectors(docs: DataFrame) -> DataFrame:
    """``doc_id, source, lang, n_tokens, vector``: the number of words and the mean
    of the longer ones' hashed vectors. A null text has no words."""
    columns = "doc_id long, source string, lang string, n_tokens long, vector array<float>"
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.random.default_rng(0).normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        for batch in batches:
            for i, j in slices(batch.column(3)):
                part = batch.slice(i, j - i)
                words = split_words(part.column(3))
                count = np.diff(words.first)
                long = (words.end - words.start >= TOPIC_WORD_BYTES).astype(np.float32)[:, None]
                total = sum_by_text(table[words.hashes % U64(BUCKETS)] * long, words.first)
                mean = total / np.maximum(1, sum_by_text(long, words.first))
                ends = pa.array(np.arange(0, mean.size + 1, DIMENSIONS, dtype=np.int32))
                vectors = pa.ListArray.from_arrays(ends, pa.array(mean.astype(np.float32).ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(count.astype(np.int64)), vectors], names)

    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")]
    rows = docs.select(F.col("doc_id").cast("long"), *keys, F.col("text").cast("binary"))
    return rows.mapInArrow(run, columns)


def with_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens``; topics are k-means clusters over all documents."""
    rows = stored(word_vectors(docs), "vectors").withColumn("vector", array_to_vector("vector"))
    if rows.isEmpty():
        return rows.select("doc_id", "source", "lang", F.lit(0).alias("topic"), "n_tokens")
    model = KMeans(k=topics, seed=1, maxIter=10, initMode="random", featuresCol="vector", predictionCol="topic").fit(rows)
    return stored(model.transform(rows).select("doc_id", "source", "lang", "topic", "n_tokens"), "topics")


def evened_targets(cells: DataFrame, margin: str, power: float = POWER) -> DataFrame:
    """``margin, target``: shares of the margin's values, their natural ones raised to ``power``."""
    raised = stored(cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised")), "margin")
    return raised.join(F.broadcast(raised.agg(F.sum("raised").alias("total")))).select(
        margin, (F.col("raised") / F.col("total")).alias("target")
    )


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float) -> DataFrame:
    """Adds ``drawn`` to cells with ``tokens``: how many tokens each should give.

    ``targets`` has a table ``margin, target`` of shares for each margin column.
    A cell never gives more than it has; where a target asks for more than there
    is, the other cells keep to their targets. Values without a target give none.
    """
    now = cells.withColumn("drawn", F.col("tokens").cast("double"))
    for margin, target in targets.items():
        now = now.join(target.withColumnRenamed("target", f"{margin}_target"), margin, "left")
    now = stored(now.fillna(0.0, [f"{m}_target" for m in targets]), "cells")
    fit = fit_in_memory if now.count() <= CELLS_IN_MEMORY else fit_in_jobs
    return fit(now, list(targets), budget).select(*cells.columns, "drawn")


def fit_in_memory(cells: DataFrame, margins: list[str], budget: float) -> DataFrame:
    """Replaces ``drawn`` by the fitted tokens; each margin has a column of targets."""
    table = cells.toArrow()
    most = table["tokens"].to_numpy().astype(float)
    drawn = table["drawn"].to_numpy()
    places = [table[m].combine_chunks().dictionary_encode("encode").indices.to_numpy() for m in margins]
    wanted = [table[f"{m}_target"].to_numpy() * budget for m in margins]
    for _ in range(MOST_ROUNDS):
        before = drawn
        for place, want in zip(places, wanted, strict=True):
            total = np.bincount(place, drawn)[place]
            drawn = np.divide(drawn * want, total, out=np.zeros_like(drawn), where=total > 0)
        drawn = np.minimum(drawn, most)
        if np.abs(drawn - before).sum() <= TOLERANCE * budget:
            at = table.column_names.index("drawn")
            return cells.sparkSession.createDataFrame(table.set_column(at, "drawn", pa.array(drawn)), cells.schema)
    raise unsettled()


def fit_in_jobs(cells: DataFrame, margins: list[str], budget: float) -> DataFrame:
    """Like ``fit_in_memory``, for any number of cells."""
    now = cells
    for _ in range(MOST_ROUNDS):
        new = now.withColumn("before", F.col("drawn"))
        for margin in margins:
            total = new.groupBy(margin).agg(F.sum("drawn").alias("total"))
            wanted = F.col("drawn") * F.col(f"{margin}_target") * budget / F.nullif(F.col("total"), F.lit(0.0))
            new = new.join(total, margin).withColumn("drawn", F.coalesce(wanted, F.lit(0.0))).drop("total")
        new = stored(new.withColumn("drawn", F.least("drawn", F.col("tokens").cast("double"))), "cells")
        moved = new.agg(F.sum(F.abs(F.col("drawn") - F.col("before")))).first()[0] or 0.0
        now = new.drop("before")
        if moved <= TOLERANCE * budget:
            return now
    raise unsettled()


def unsettled() -> ArithmeticError:
    return ArithmeticError(f"the mixture did not settle in {MOST_ROUNDS} rounds of fitting")


def draw(docs: DataFrame, share: float = SHARE, power: float = POWER) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, probability, drawn`` of every document.

    The targets are evened out natural shares. Whether a document is drawn
    follows from a hash of its doc_id, so a repeated run draws the same ones and
    rows with one doc_id are drawn alike. Null sources and languages count as
    empty ones; a document without words is drawn like others of its cell.
    """
    rows = with_topics(docs)
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    budget = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    given = rake(cells, {m: evened_targets(cells, m, power) for m in MARGINS}, budget)
    chance = given.select(*MARGINS, F.coalesce(F.col("drawn") / F.nullif("tokens", F.lit(0)), F.lit(0.0)).alias("probability"))
    lot = F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(1 << 52)) / float(1 << 52)
    return rows.join(stored(chance, "chances"), list(MARGINS)).select(
        "doc_id", *MARGINS, "n_tokens", "probability", (lot < F.col("probability")).alias("drawn")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an evened out mixture, with the probability of each."""
    return draw(read_table(spark, folder, "documents")).filter("drawn").drop("drawn")


def keep_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are not drawn for the mixture. Rows without a doc_id stay."""
    others = draw(docs).filter("not drawn").select("doc_id").distinct()
    return docs.join(stored(others, "others"), "doc_id", "left_anti").select(docs.columns)
