"""How the sources of each language differ in their use of words.

The first pass counts exactly in how many documents of a language each term
occurs and keeps the common ones. These go into minimal perfect hashes, a shard
for each part of a language's terms, which every worker gets. The second pass
counts the kept terms of each source in dense arrays that the hashes index.
From the counts follow the sources that differ most and the terms that make one
stand out from its language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.perfect_hash import PerfectHash, hashes
from gleaner.llm.tables import read_table, stored
from gleaner.llm.words import slices, text_bytes

#: Documents of a language that a kept term must occur in.
LEAST_DOCUMENTS = 30

#: Added to every count, so that no share is zero.
SMOOTHING = 5

#: Shares are whole multiples of one over this.
UNITS = 1_000_000_000

TOP_TERMS = 50

SHARD_TERMS = 1 << 16
SLICE_BYTES = 4 << 20

#: Terms sent to workers at once. If there are more, the documents are read once for each portion.
BROADCAST_BYTES = 64 << 20

#: Counts that a worker holds before it passes them on.
DENSE_BYTES = 128 << 20

#: Terms whose shares are compared between all sources in one step, and shares held there.
BLOCK_TERMS = 1024
BLOCK_SHARES = 1 << 22

#: Letters in lower case (only A-Z are changed); zero for bytes that are in no term.
LETTERS = np.zeros(256, np.uint8)
LETTERS[128:] = np.arange(128, 256)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


def terms_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of a binary column in order, and the row of each.

    A term is a run of ASCII letters and characters beyond ASCII.
    """
    data, at = text_bytes(texts)
    letters = LETTERS[data]
    inside = letters > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])])
    return terms.dictionary_encode(), np.searchsorted(at, start, "right") - 1


def distinct(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of two lists of small numbers, and how often each occurs."""
    width = int(second.max(initial=0)) + 1
    pairs, count = np.unique(first.astype(np.int64) * width + second, return_counts=True)
    return pairs // width, pairs % width, count


def labelled(docs: DataFrame) -> DataFrame:
    """``lang, source, text`` with nulls as empty strings; the text as bytes."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*columns).withColumn("text", F.col("text").cast("binary"))


def common_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang, term`` of terms that occur in ``least`` documents of their language or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for i, j in slices(batch.column(1), SLICE_BYTES):
                terms, row = terms_of(batch.column(1).slice(i, j - i))
                row, term, _ = distinct(row, terms.indices.to_numpy())
                lang, term, count = distinct(codes[i:j][row], term)
                columns = [langs.dictionary.take(pa.array(lang)), terms.dictionary.take(pa.array(term)), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])

    found = labelled(docs).select("lang", "text").mapInArrow(run, "lang string, term binary, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("lang", "term")


def hashed(terms: DataFrame) -> DataFrame:
    """A perfect hash for each shard of a language's terms; ``terms`` are in the order of their numbers."""
    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).cast("int").alias("shards"))
    dealt = terms.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards").cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        table = PerfectHash.of(shard["term"].combine_chunks())
        sizes, bits = zip(*table.levels, strict=True)
        terms = pa.ListArray.from_arrays(pa.array([0, len(table.keys)], pa.int32()), table.keys)
        columns = [pa.array([sizes], pa.list_(pa.int32())), pa.array([bits], pa.list_(pa.binary())), terms, pa.array([table.equal], pa.int32())]
        first = shard.slice(0, 1).select(["lang", "shard", "shards"])
        return pa.table([*first.columns, *columns], [*first.column_names, "sizes", "bits", "terms", "equal"])

    columns = "lang string, shard int, shards int, sizes array<int>, bits array<binary>, terms array<binary>, equal int"
    return dealt.groupBy("lang", "shard").applyInArrow(build, columns)


def portions(shards: DataFrame) -> list[DataFrame]:
    """The shards in portions of at most ``BROADCAST_BYTES``, or of one shard."""
    size = F.aggregate("terms", F.lit(0).cast("long"), lambda n, t: n + F.length(t) + 8)
    ends, total = [], 0
    sizes = shards.select("lang", "shard", size.alias("size")).orderBy("lang", "shard").collect()
    for lang, shard, n in sizes:
        if not ends or total + n > BROADCAST_BYTES:
            ends.append([(lang, shard), None])
            total = 0
        ends[-1][1] = lang, shard
        total += n
    place = F.struct("lang", "shard")
    return [shards.filter(place.between(*(F.struct(F.lit(lang), F.lit(n)) for lang, n in pair))) for pair in ends]


def count_terms(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """``lang, source, shard, slot, n``: how often each source has each term of the shards.

    A worker passes its counts on when they take ``DENSE_BYTES``, so rows repeat.
    """
    tables: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
    parts = {}
    for lang, shard, n, sizes, bits, terms, equal in zip(*(c.combine_chunks() for c in shards.toArrow().columns), strict=True):
        levels = list(zip(sizes.as_py(), bits.as_py(), strict=True))
        tables[lang.as_py()][shard.as_py()] = PerfectHash(levels, terms.values, equal.as_py())
        parts[lang.as_py()] = n.as_py()
    shared = docs.sparkSession.sparkContext.broadcast((dict(tables), parts))
    names = ["lang", "source", "shard", "slot", "n"]

    def emit(counts: dict[tuple, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), dense in counts.items():
            slots = np.flatnonzero(dense)
            same = [pa.repeat(pa.scalar(x, t), len(slots)) for x, t in ((lang, pa.string()), (source, pa.string()), (shard, pa.int32()))]
            yield pa.RecordBatch.from_arrays([*same, pa.array(slots.astype(np.int32)), pa.array(dense[slots])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, parts = shared.value
        counts, held = {}, 0
        for batch in batches:
            langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
            for i, j in slices(batch.column(2), SLICE_BYTES):
                terms, row = terms_of(batch.column(2).slice(i, j - i))
                term_hashes = hashes(terms.dictionary)
                lang_of, source_of = (x.indices.to_numpy()[i:j][row] for x in (langs, sources))
                for code in np.unique(lang_of):
                    lang = langs.dictionary[int(code)].as_py()
                    if lang not in tables:
                        continue
                    mine = lang_of == code
                    source, term, n = distinct(source_of[mine], terms.indices.to_numpy()[mine])
                    used, at = np.unique(term, return_inverse=True)
                    shard_of = term_hashes[used].view(np.int64) % parts[lang]
                    for shard, table in tables[lang].items():
                        some = np.flatnonzero(shard_of == shard)
                        slot = np.full(len(used), -1)
                        slot[some] = table.numbers(terms.dictionary.take(pa.array(used[some])), term_hashes[used[some]])
                        slot = slot[at]
                        owners, first = np.unique(source, return_index=True)
                        for own, begin, end in zip(owners, first, [*first[1:], len(source)], strict=True):
                            known = np.flatnonzero(slot[begin:end] >= 0) + begin
                            if not len(known):
                                continue
                            key = lang, sources.dictionary[int(own)].as_py(), shard
                            if key not in counts:
                                if held + 8 * len(table.keys) > DENSE_BYTES:
                                    yield from emit(counts)
                                    counts, held = {}, 0
                                counts[key] = np.zeros(len(table.keys), np.int64)
                                held += 8 * len(table.keys)
                            counts[key][slot[known]] += n[known]
        yield from emit(counts)

    return labelled(docs).mapInArrow(run, "lang string, source string, shard int, slot int, n long")


def share(count: str, total: str) -> Column:
    """A smoothed count as a whole number of ``UNITS``; one at least. Exact for any long."""
    above = (F.col(count).cast("decimal(20,0)") + SMOOTHING) * F.lit(UNITS).cast("decimal(10,0)")
    return F.call_function("div", above, F.col(total).cast("decimal(38,0)")) + 1


def differences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, i, j, value``: summed absolute differences between the i-th and each later source.

    ``sources`` has an array of each language's sources with their ``rest``, the
    share of a term that a source lacks.
    """
    block = shares.groupBy("lang", "shard", F.expr(f"slot div {BLOCK_TERMS}").alias("block")).agg(
        F.collect_list(F.struct("place", "slot", "share")).alias("shares")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, shares, rest in zip(*batch.columns, strict=True):
                place, slot, share = (shares.values.field(c).to_numpy() for c in ("place", "slot", "share"))
                rest = rest.values.to_numpy()
                terms, column = np.unique(slot, return_inverse=True)
                total = np.zeros((len(rest), len(rest)), np.int64)
                step = max(1, BLOCK_SHARES // len(rest))
                for first in range(0, len(terms), step):
                    some = (column >= first) & (column < first + step)
                    table = np.repeat(rest[:, None], min(step, len(terms) - first), axis=1)
                    table[place[some], column[some] - first] = share[some]
                    for i, own in enumerate(table):
                        total[i, i + 1 :] += np.abs(table[i + 1 :] - own).sum(axis=1)
                i, j = np.triu_indices(len(rest), 1)
                columns = [pa.repeat(lang, len(i)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "i", "j", "value"])

    rest = F.transform("sources", lambda s: s["rest"]).alias("rest")
    found = block.join(sources.select("lang", rest), "lang").select("lang", "shares", "rest")
    sums = found.mapInArrow(run, "lang string, i int, j int, value long")
    return sums.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets the sources of a language apart.

    Part ``pair`` compares a source with every other one of its language: the
    summed differences of their terms' shares. Part ``term`` has up to ``top``
    terms of which the source has a greater share than its language. Shares
    are smoothed and counted in ``UNITS``; all numbers are exact.

    A null language, source or text counts as an empty one. A source without any
    kept term takes part with no occurrences, and one whose language keeps no
    term differs by 0 from the others. Every row counts as a document, also
    where it repeats another. Equal values rank by item.
    """
    docs = docs.select("lang", "source", "text")
    shards = stored(hashed(stored(common_terms(docs, least), "terms")), "shards")
    counted = [count_terms(docs, part) for part in portions(shards)]
    empty = docs.sparkSession.createDataFrame([], "lang string, source string, shard int, slot int, n long")
    counts = empty
    for part in counted:
        counts = counts.union(part)
    counts = stored(counts.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "counts")

    kept = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept"))
    groups = labelled(docs).select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["n", "kept"])
    groups = groups.select("lang", "source", "n", (F.col("n") + SMOOTHING * F.col("kept")).alias("total"), (SMOOTHING * F.col("kept")).alias("added"))
    rest = F.when(F.col("total") > 0, share("none", "total")).otherwise(0).cast("long").alias("rest")
    listed = groups.withColumn("none", F.lit(0)).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total", rest))).alias("sources"), (F.sum("n") + F.first("added")).alias("lang_total")
    )
    listed = stored(listed, "sources")
    placed = listed.select("lang", "lang_total", F.posexplode("sources").alias("place", "own"))
    placed = placed.select("lang", "lang_total", "place", "own.source", "own.total")
    shares = stored(counts.join(placed, ["lang", "source"]).withColumn("share", share("n", "total")), "shares")

    sums = differences(shares, listed)
    pairs = listed.select("lang", "sources", F.posexplode("sources").alias("x", "own"))
    pairs = pairs.select("lang", "x", "own", F.posexplode("sources").alias("y", "other")).filter("x != y")
    pairs = pairs.withColumns({"i": F.least("x", "y"), "j": F.greatest("x", "y")}).join(sums, ["lang", "i", "j"], "left")
    value = F.coalesce("value", F.lit(0).cast("long")).alias("value")
    pairs = pairs.select("lang", "own.source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), value)

    names = shards.select("lang", "shard", F.posexplode("terms").alias("slot", "item")).withColumn("item", F.col("item").cast("string"))
    whole = shares.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("lang_n"))
    above = shares.join(whole.join(names, ["lang", "shard", "slot"]), ["lang", "shard", "slot"])
    above = above.withColumn("value", F.col("share") - share("lang_n", "lang_total")).filter("value > 0")
    terms = above.select("lang", "source", F.lit("term").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    best = terms.withColumn("rank", rank).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).union(best)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """What sets the sources of each language apart, over all documents."""
    return audit(read_table(spark, folder, "documents"))
