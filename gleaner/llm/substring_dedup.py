"""Remove long passages that an earlier document has already.

A passage is a window of 50 words. Windows of all documents can't be compared
with each other, so they are dealt out by content: each has an anchor, the
least hash of the runs of eight words in it, and equal windows have equal
anchors. Only anchors that several documents share are looked into. Their
windows go to shards; each shard indexes its passages and searches the index
backwards for every window, to learn which document had it first.

Words are runs of anything but ASCII white space and are compared unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.fm_index import PassageIndex
from gleaner.llm.tables import read_table, stored
from gleaner.llm.words import U64, Words, mix, slices, split_words

WINDOW = 50
ANCHOR_WORDS = 8

#: Text in one index, unless the passages of a single anchor have more.
SHARD_BYTES = 8 << 20

#: Windows that one search handles after another; longer passages are searched in parts.
SEARCH_WINDOWS = 100

#: Documents with one anchor, beyond which its windows are dealt out by a second hash too.
HOT_DOCUMENTS = 256

NO_WORDS = hashlib.sha256(b"").hexdigest()


def sliding(values: np.ndarray, span: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``span`` neighbouring values."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = choose(values[:-step], values[step:])
        covered += step
    return values


def for_row(anchors: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Anchors as seen from one row of several, so that one lookup serves them all."""
    return anchors ^ mix(row.astype(U64) + U64(1))


def passages(words: Words, hot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: text, first word, end, anchor, and what it was before a split.

    ``hot`` has anchors (``for_row``) that too many documents share. Their
    windows also go by the greatest hash in them; equal ones agree in that as well.
    """
    n = len(words.hashes) - ANCHOR_WORDS + 1
    starts = len(words.hashes) - WINDOW + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, U64),) * 2
    runs = words.hashes[:n]
    for i in range(1, ANCHOR_WORDS):
        runs = runs * U64(0x9E3779B97F4A7C15) + words.hashes[i : i + n]
    runs, span = mix(runs), WINDOW - ANCHOR_WORDS + 1
    anchor = least = sliding(runs, span, np.minimum)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:starts]
    if hot is not None and len(hot):
        anchor = np.where(np.isin(for_row(least, text), hot), mix(least ^ sliding(runs, span, np.maximum)), least)
    inside = np.arange(starts) + WINDOW <= words.first[text + 1]
    new = np.ones(starts, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new)[1:], starts)[np.searchsorted(np.flatnonzero(new), begin)] - 1
    last = np.minimum(last, words.first[text[begin] + 1] - WINDOW)
    return text[begin], begin, last + WINDOW, anchor[begin], least[begin]


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, sha256, anchors``: the digest is that of the words joined by a space."""
    columns = "doc_id long, n_words long, sha256 string, anchors array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                part = batch.column(1).slice(i, j - i)
                words = split_words(part)
                text, _, _, anchor, _ = passages(words)
                ends = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                digests = [hashlib.sha256(b" ".join((t.as_py() or b"").split())).hexdigest() for t in part]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i),
                        pa.array(np.diff(words.first).astype(np.int64)),
                        pa.array(digests),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(anchor.view(np.int64))),
                    ],
                    ["doc_id", "n_words", "sha256", "anchors"],
                )

    return docs.mapInArrow(run, columns)


def shared_passages(docs: DataFrame) -> DataFrame:
    """The passages of ``doc_id, text, anchors, hot`` that have one of the given anchors; ``hot`` ones are split.

    Returns ``doc_id, anchor, begin, words``; ``begin`` counts the words before.
    """
    names = ["doc_id", "anchor", "begin", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                ids, texts, *lists = batch.slice(i, j - i).columns
                words, row = split_words(texts), np.arange(len(ids))
                wanted, hot = (for_row(x.flatten().to_numpy().view(U64), np.repeat(row, x.value_lengths().to_numpy())) for x in lists)
                text, begin, end, anchor, unsplit = passages(words, hot)
                some = np.flatnonzero(np.isin(for_row(unsplit, text), wanted))
                found = [words.text(begin[k], end[k]) for k in some]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(text[some])),
                        pa.array(anchor[some].view(np.int64)),
                        pa.array(begin[some] - words.first[text[some]]),
                        pa.array(found, pa.binary()),
                    ],
                    names,
                )

    return docs.select("doc_id", "text", "anchors", "hot").mapInArrow(run, "doc_id long, anchor long, begin long, words binary")


def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in tables of about ``SHARD_BYTES``, each anchor in one."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchors = batch.column(0).to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if size >= SHARD_BYTES and (cut or held[-1].column(0)[-1] != batch.column(0)[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        if len(batch):
            held.append(batch)
            size += pc.sum(batch.column(4)).as_py()
    if held:
        yield pa.Table.from_batches(held)


def first_owners(shard: pa.Table) -> pa.RecordBatch:
    """Index a shard's passages, search it for all their windows and report who had them first.

    Takes ``anchor, words, first, last, passage`` of distinct passages, where
    ``first`` and ``last`` are the least and greatest doc_id that have one.
    Returns ``anchor, passage, offset, n, owner``: runs of windows, as words,
    that document ``owner`` had before ``last``.
    """
    texts = shard.column("words").combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    words, first, last = split_words(texts), shard.column("first").to_numpy(), shard.column("last").to_numpy()
    count, row = np.diff(words.first), np.arange(len(texts))
    text = np.zeros(len(words.hashes) + len(texts), U64)
    begin = words.first[:-1] + row
    text[np.arange(len(words.hashes)) + np.repeat(row, count)] = words.hashes
    index = PassageIndex(text, np.repeat(first, count + 1), WINDOW)
    windows = count - WINDOW + 1
    parts = -(-windows // SEARCH_WINDOWS)
    of = np.repeat(row, parts)
    offset = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEARCH_WINDOWS
    end = begin[of] + np.minimum(offset + SEARCH_WINDOWS, windows[of]) + WINDOW - 1
    owner = index.matches(text, begin[of] + offset, end)
    of_place = np.repeat(row, count + 1)
    repeated = (owner >= 0) & (owner < last[of_place])
    new = repeated.copy()
    new[1:] &= ~repeated[:-1] | (owner[1:] != owner[:-1]) | (of_place[1:] != of_place[:-1])
    run = np.flatnonzero(new)
    length = np.add.reduceat(repeated, run) if len(run) else run
    passage = of_place[run]
    return pa.RecordBatch.from_arrays(
        [
            shard.column("anchor").combine_chunks().take(pa.array(passage)),
            shard.column("passage").combine_chunks().take(pa.array(passage)),
            pa.array(run - begin[passage]),
            pa.array(length.astype(np.int64) + WINDOW - 1),
            pa.array(owner[run]),
        ],
        ["anchor", "passage", "offset", "n", "owner"],
    )


def cut_words(docs: DataFrame) -> DataFrame:
    """``doc_id, n_removed, kept`` of ``doc_id, text, runs``: the words outside the runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                words = text.as_py().split()
                gone = np.zeros(len(words), bool)
                for r in runs.as_py():
                    gone[r["begin"] : r["begin"] + r["n"]] = True
                removed.append(int(gone.sum()))
                kept.append(b" ".join(words[k] for k in np.flatnonzero(~gone)).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_removed", "kept"]
            )

    return docs.select("doc_id", "text", "runs").mapInArrow(run, "doc_id long, n_removed long, kept string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, kept_sha256`` of every document.

    Removes each word covered by a window of 50 words that also occurs in a
    document with a smaller doc_id. Windows are judged on the texts as given.
    ``kept`` has the other words joined by a space, or null where nothing is
    removed; ``kept_sha256`` is the digest of the kept words in any case.

    Null texts have no words. Rows without a doc_id are left out; rows that
    repeat a doc_id must repeat its text. Documents with the same words are
    looked into once: all but the first lose every window.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).filter("doc_id is not null")
    read = stored(scan(docs), "scan")
    firsts = read.filter(F.col("n_words") >= WINDOW).groupBy("sha256").agg(F.min("doc_id").alias("first"))
    known = read.join(stored(firsts, "firsts"), "sha256", "left")

    anchors = known.filter("doc_id = first").select("doc_id", F.explode(F.array_distinct("anchors")).alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).filter("a < b")
    wanted = anchors.join(stored(shared.select("anchor", (F.col("n") > HOT_DOCUMENTS).alias("hot")), "shared"), "anchor")
    wanted = wanted.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("hot"), F.col("anchor"))).alias("hot"))
    suspects = stored(docs.join(stored(wanted, "wanted"), "doc_id"), "suspects")

    found = shared_passages(suspects).withColumn("passage", F.xxhash64("words"))
    found = stored(found, "passages")
    distinct = found.groupBy("anchor", "words", "passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    by_anchor = distinct.withColumn("n_bytes", F.octet_length("words")).repartition("anchor").sortWithinPartitions("anchor")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_anchors(batches):
            yield first_owners(shard)

    owners = by_anchor.select("anchor", "words", "first", "last", "n_bytes", "passage").mapInArrow(
        search, "anchor long, passage long, offset long, n long, owner long"
    )
    gone = found.drop("words").join(stored(owners, "owners"), ["anchor", "passage"]).filter("owner < doc_id")
    runs = gone.select("doc_id", F.struct((F.col("begin") + F.col("offset")).alias("begin"), "n").alias("run"))
    runs = stored(runs.groupBy("doc_id").agg(F.collect_set("run").alias("runs")), "runs")
    changed = cut_words(suspects.join(runs, "doc_id")).dropDuplicates(["doc_id"])

    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return known.join(changed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, "").otherwise(F.col("kept")).alias("kept"),
        F.when(copy, NO_WORDS).when(F.col("kept").isNotNull(), F.sha2("kept", 256)).otherwise(F.col("sha256")).alias("kept_sha256"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are left once repeated passages are gone."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
