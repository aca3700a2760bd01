"""Token ids of a corpus as Parquet files for selective reads.

Each document is a row with its ids as a list of integers. Rows are in
ascending doc_id order over all files. The writer uses version 2 pages, so that
lists of few distinct ids are dictionary encoded and others delta encoded, with
a set size for row groups and pages. Page indexes let a reader that wants some
documents, or only their lengths, skip the other pages and columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.fingerprints import range_of
from gleaner.llm.tables import new_folder, read_table
from gleaner.llm.tokens import ID, encoder, tokenizer_path
from gleaner.llm.words import slices

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
BATCH_BYTES = 2 << 20

COLUMNS = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every document with a byte-level tokenizer and write it to ``path``.

    ``end_id`` ends each document. A null text has no other id. Rows without a
    doc_id come first. ``part`` is the file's place in the order of files and
    ``part_start`` the number of ids before the document in its part. The order
    is made by ranges, on texts, so that each one is encoded once.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, start = encoder(tokenizer, keeps_space=True), 0
        for batch in batches:
            for i, j in slices(batch.column(2), BATCH_BYTES):
                doc_id, part, texts = batch.slice(i, j - i).columns
                ids, lengths = pieces.encode(texts, end_id)
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.view(np.int32)))
                columns = [doc_id, part, pa.array(start + ends - lengths), pa.array(lengths.astype(np.int32)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    encoded = ordered.select("doc_id", F.spark_partition_id().alias("part"), "text").mapInArrow(encode, COLUMNS)
    writer = encoded.write.option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
    writer.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before.

    Only the number of ids in each part, a row for each, reaches the driver.
    """
    tokens = spark.read.schema(COLUMNS).parquet(path)
    parts = sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = [0, *accumulate(n for _, n in parts)]
    place = range_of(F.col("part"), [p for p, _ in parts[1:]])
    start = F.get(F.array(*(F.lit(n).cast("long") for n in before)), place) + F.col("part_start")
    return tokens.select("doc_id", start.alias("start"), F.col("n_tokens").cast("long"), "ids")


def list_crc32(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of tokens with their ids.

    The checksum is taken over the ids as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.flatten().to_numpy().astype(ID, copy=False), np.cumsum(lists.value_lengths().to_numpy())
            crc = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    path = new_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return list_crc32(read_tokens(spark, path))
