"""SimHash fingerprints of documents from weighted terms, and search among them.

The terms are pairs of neighbouring words; longer words say more about a text
and weigh more. The hash of each term votes with its weight for or against
each of 64 bits. Fingerprints within a chosen distance are found with permuted
block tables: each table sorts the fingerprints by some of their blocks, which
two close fingerprints must share in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.hamming import hex64, pairs_within, whole_keys
from gleaner.llm.tables import read_table, stored
from gleaner.llm.words import mix, slices, split_words, vote

BITS = 64
START = np.uint64(0x5851F42D4C957F2D)


def term_prints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text of a binary column; 0 for a text without words."""
    found = [np.zeros(0, np.uint64)]
    for i, j in slices(texts):
        words = split_words(texts.slice(i, j - i))
        length = words.end - words.start
        before, weight = np.roll(words.hashes, 1), length + np.roll(length, 1)
        opens = words.first[:-1][np.diff(words.first) > 0]
        before[opens], weight[opens] = START, length[opens]
        terms = mix(words.hashes * np.uint64(3) + before)
        found.append(vote(terms, np.minimum(weight, 64), words.first))
    return np.concatenate(found)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def block_masks(radius: int, extra: int = 3) -> list[int]:
    """The bits that each table sorts by.

    Of ``radius + extra`` blocks, at most ``radius`` can differ between two
    close fingerprints, so they agree in ``extra`` whole blocks: one table for
    each choice of those.
    """
    edges = np.linspace(0, BITS, radius + extra + 1).astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, extra)]


def neighbour_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprint, near_fingerprints``: how many others lie within ``radius`` bits.

    Takes distinct fingerprints. A pair that several tables would find is
    counted in the first of them. Fingerprints without neighbours are left out.
    """
    masks = np.array(block_masks(radius), np.uint64)
    marks = mix(np.arange(1, len(masks) + 1, dtype=np.uint64))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for i, mask in enumerate(masks):
                key = (mix(prints & mask) ^ marks[i]).view(np.int64)
                table = np.full(len(key), i, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), batch.column(0), pa.array(table)], ["key", "fingerprint", "number"]
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, prints, number in whole_keys(batches, ["key", "fingerprint", "number"]):
            near = np.zeros(len(key), np.int64)
            bits = prints.view(np.uint64)
            for i, j in pairs_within(key, prints, radius):
                apart = bits[i] ^ bits[j]
                first = np.argmax((apart[:, None] & masks) == 0, axis=1) if len(i) else i
                new = (first == number[i]) & (number[i] == number[j])
                near += np.bincount(i[new], minlength=len(key)) + np.bincount(j[new], minlength=len(key))
            some = near > 0
            yield pa.RecordBatch.from_arrays([pa.array(prints[some]), pa.array(near[some])], ["fingerprint", "n"])

    rows = prints.select("fingerprint").mapInArrow(tables, "key long, fingerprint long, number int")
    found = rows.repartition("key").sortWithinPartitions("key").mapInArrow(count, "fingerprint long, n long")
    return found.groupBy("fingerprint").agg(F.sum("n").alias("near_fingerprints"))


def range_of(value: Column, bounds: list[int], low: int = 0) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(low)
    mid = len(bounds) // 2
    return F.when(value < bounds[mid], range_of(value, bounds[:mid], low)).otherwise(
        range_of(value, bounds[mid + 1 :], low + mid + 1)
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited copy and of the next document.

    The next document is that with the next larger doc_id; the last one is
    followed by the first. The edited copy has the last quarter of the text
    (rounded down) replaced by the beginning of the next one. Returns ``doc_id,
    n_chars, edited, fingerprint, edited_fingerprint, next_fingerprint``.

    A null text is empty. Rows without a doc_id are left out; rows that repeat
    one have the same next document.

    Documents are dealt out by ranges of doc_id; the first one of each range
    also goes to the range before it. So every document meets the next one
    while texts are moved once, and only the ranges' first ids reach the driver.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.filter("doc_id is not null")
    ids = docs.select("doc_id").repartitionByRange(n, "doc_id")
    ranges = ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first")).collect()
    firsts = sorted(r["first"] for r in ranges) or [0]
    part = F.col("part")
    before = F.when(F.col("doc_id") == firsts[0], len(firsts) - 1).otherwise(part - 1)
    own = F.struct(part, F.lit(False).alias("guest"))
    guest = F.struct(before.alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").isin(firsts), F.array(own, guest)).otherwise(F.array(own))
    ranged = docs.withColumn("part", range_of(F.col("doc_id"), firsts[1:]))
    dealt = ranged.select("doc_id", "text", F.inline(places)).repartitionById(len(firsts), F.col("part"))
    ordered = dealt.sortWithinPartitions("part", "guest", "doc_id").select("doc_id", "text", "guest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, str, int]] = []
        for batch in batches:
            prints = term_prints(batch.column(1).cast(pa.binary())).view(np.int64).tolist()
            ids, guests = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            rows, edited = [], []
            for doc_id, text, guest, own in zip(ids, batch.column(1), guests, prints, strict=True):
                text = text.as_py()
                if waiting and (guest or doc_id != waiting[0][0]):
                    for i, old, fingerprint in waiting:
                        cut = len(old) // 4
                        edited.append(old[: len(old) - cut] + text[:cut])
                        rows.append((i, len(old), fingerprint, own))
                    waiting = []
                if not guest:
                    waiting.append((doc_id, text, own))
            if rows:
                texts = pa.array(edited, pa.string())
                i, n_chars, fingerprint, following = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True))
                changed = pa.array(term_prints(texts.cast(pa.binary())).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [i, n_chars, texts, fingerprint, changed, following],
                    ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint"],
                )

    return ordered.mapInArrow(
        run,
        "doc_id long, n_chars long, edited string, fingerprint long, edited_fingerprint long, next_fingerprint long",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell an edited document from a different one.

    One row per document: its fingerprint and that of its edited copy, the
    likeness of its own to the edited copy's and to the next document's, and
    how many other fingerprints in the corpus are within three bits.
    """
    own = F.col("fingerprint")
    found = edited_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        own,
        "edited_fingerprint",
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )
    found = stored(found, "fingerprints")
    near = stored(neighbour_counts(found.select("fingerprint").distinct()), "neighbours")
    return found.join(near, "fingerprint", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hex64(own).alias("fingerprint"),
        hex64(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        F.coalesce("near_fingerprints", F.lit(0)).alias("near_fingerprints"),
    )
