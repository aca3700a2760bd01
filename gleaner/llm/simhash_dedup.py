"""Near-duplicate documents by SimHash and ball hashing.

The fingerprint of a document has a bit for each bit of XXH64 that is set in
over half of its word shingles. Two fingerprints within the radius meet in the
middle: each emits all values within half the radius, and the pair shares one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.components import components
from gleaner.llm.hamming import hex64, spanning_links
from gleaner.llm.tables import read_table, stored

BITS = 64
SEED = 42

#: XXH64 is summed in eight counters of a byte each, so at most 255 at a time.
COUNTER_ROWS = 255


def bits_set(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)  # by position in a byte, then by byte
    starts = np.arange(0, len(hashes), COUNTER_ROWS)
    for i in range(8):
        lanes = (hashes >> np.uint64(i)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts)
        counts[i] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts.T.ravel()


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*(islice(words, i, None) for i in range(min(shingle, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, SEED) for x in map(b" ".join, rows)], np.uint64)
    majority = bits_set(hashes) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit number) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py() or b"", shingle) for x in batch.column(1)]
            prints = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def ball_masks(radius: int, blocks: int = 4) -> list[tuple[int, int, list[int]]]:
    """(bits to keep, mark, flips) of each table of variants.

    With an even radius one table of all values within half of it is enough. An
    odd one leaves a differing bit over: of ``blocks`` equal blocks, one holds
    such a bit, and the table without that block finds the pair. The mark says
    which block is missing, in its place.
    """
    everything = (1 << BITS) - 1
    width = BITS // blocks
    dropped = [((1 << width) - 1) << (i * width) for i in range(blocks)] if radius % 2 else [0]
    tables = []
    for i, gone in enumerate(dropped):
        kept = [1 << b for b in range(BITS) if not gone >> b & 1]
        flips = {0}
        for _ in range(radius // 2):
            flips |= {f ^ b for f in flips for b in kept}
        tables.append((everything ^ gone, (i + 1) << (i * width) if gone else 0, sorted(flips)))
    return tables


def close_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius`` bits.

    Each fingerprint emits its variants, which are shuffled and sorted, so a
    variant's fingerprints lie side by side and are verified there.
    """
    tables = [
        (np.uint64(keep), np.uint64(mark), np.array(flips, np.uint64)) for keep, mark, flips in ball_masks(radius)
    ]

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for keep, mark, flips in tables:
                keys = (((prints & keep) | mark)[:, None] ^ flips).ravel().view(np.int64)
                rows = np.repeat(prints.view(np.int64), len(flips))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(rows)], ["key", "fingerprint"])

    emitted = prints.select("fingerprint").mapInArrow(variants, "key long, fingerprint long")
    by_key = emitted.repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(spanning_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the least doc_id that links lead to, itself
    included. Words are compared without regard to the case of A-Z. Equal
    fingerprints are searched once, however many documents share them. A null
    or empty text has fingerprint 0 and is linked like any other; a null
    doc_id keeps a null ``component_id`` unless its fingerprint has another id.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    links = close_links(distinct, radius)
    ends = distinct.select(F.col("fingerprint").alias("a"), F.col("least").alias("x"))
    ends2 = distinct.select(F.col("fingerprint").alias("b"), F.col("least").alias("y"))
    groups = components(links.distinct().join(ends, "a").join(ends2, "b").select("x", "y"))
    labels = distinct.join(groups, distinct["least"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "least").alias("component_id")
    )
    return found.join(stored(labels, "labels"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", hex64(F.col("fingerprint")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop every document but the first of each group of near copies.

    Rows without a doc_id stay; rows that repeat a doc_id stay or go together.
    """
    others = near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stored(others, "copies"), "doc_id", "left_anti").select(docs.columns)
