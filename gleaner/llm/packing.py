"""Pack documents into training sequences along a space-filling curve.

Every document becomes a vector of hashed words, projected to three dimensions.
Documents are sorted by their place on a Hilbert curve through that space, so
that similar ones are neighbours, and laid end to end into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.tables import read_table
from gleaner.llm.tokens import ID, encoder, tokenizer_path
from gleaner.llm.words import slices, split_words, sum_by_text

SEQUENCE = 2048
AXES = 3
AXIS_BITS = 16
BUCKETS = 1024
BATCH_BYTES = 2 << 20

#: Documents' mean vectors lie well within this distance of the origin on each axis.
REACH = 1.0

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of ``bits``-bit coordinates) on the Hilbert curve.

    Goes from the largest cubes to the smallest, turning the axes inside each
    cube as the curve does, and at last reads the Gray code off the coordinates.
    """
    x, one = points.astype(np.uint64).T.copy(), np.uint64(1)
    for b in range(bits - 1, 0, -1):
        high = one << np.uint64(b)
        below = high - one
        for axis in x:
            turned = (axis & high) > 0
            swapped = np.where(turned, np.uint64(0), (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, 0, -1):
        high = one << np.uint64(b)
        flips ^= np.where((x[-1] & high) > 0, high - one, np.uint64(0))
    x ^= flips
    key = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << one) | ((axis >> np.uint64(b)) & one)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of each text of a binary column; texts without words lie at the origin."""
    projection = np.random.default_rng(0).normal(0, 1, (BUCKETS, AXES)).astype(np.float32)
    found = [np.zeros(0, np.uint64)]
    for i, j in slices(texts):
        words = split_words(texts.slice(i, j - i))
        vectors = sum_by_text(projection[words.hashes % np.uint64(BUCKETS)], words.first)
        mean = vectors / np.maximum(1, np.diff(words.first))[:, None]
        cells = (np.clip(mean / REACH, -1, 1) + 1) / 2 * ((1 << AXIS_BITS) - 1)
        found.append(hilbert_key(cells, AXIS_BITS))
    return np.concatenate(found)


def along_curve(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` (as bytes) in partitions that follow the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(curve_keys(batch.column(1)).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, keys], ["doc_id", "text", "place"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    placed = rows.mapInArrow(run, "doc_id long, text binary, place long")
    # Copies have one place; the id and a hash of it split even a very large group of them.
    tie = F.xxhash64("doc_id")
    return placed.repartitionByRange("place", tie).sortWithinPartitions("place", tie).select("doc_id", "text")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence; ``ids`` holds its ids as little-endian unsigned
    32-bit numbers. ``end_id`` ends each document; a null text has no other id.

    A document that does not fit is cut and goes on in the next sequence, so
    only the last sequence of each partition is padded. ``sequence_id`` has the
    partition in its upper bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, at = encoder(tokenizer, keeps_space=False).encode, 0
        for batch in batches:
            for i, j in slices(batch.column(2), BATCH_BYTES):
                doc_ids, parts, texts = batch.slice(i, j - i).columns
                ids, tokens = encode(texts, end_id)
                ends = np.cumsum(tokens)
                # Documents and sequences both cut the row of all ids.
                begins = np.union1d(ends - tokens, np.arange(-at % length, len(ids), length))
                doc = np.searchsorted(ends, begins, "right")
                place = begins + at
                sizes = np.diff(begins, append=len(ids))
                raw = pa.py_buffer(ids)
                cuts = pa.py_buffer((np.append(begins, len(ids)) * ID.itemsize).astype(np.int32))
                numbers = [begins - (ends - tokens)[doc], sizes, tokens[doc], (parts[0].as_py() << 40) + place // length, place % length]
                columns = [doc_ids.take(pa.array(doc)), *map(pa.array, numbers), pa.Array.from_buffers(pa.binary(), len(begins), [None, cuts, raw])]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])
                at += len(ids)

    return along_curve(docs).select("doc_id", F.spark_partition_id().alias("part"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in packed sequences, with a checksum of their ids."""
    return pack_stage(spark, read_table(spark, folder, "documents"), folder)


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of ``docs``, each with the CRC-32 of its ids instead of the ids."""
    pieces = pack(docs, tokenizer_path("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
