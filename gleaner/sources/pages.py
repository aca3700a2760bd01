"""The page store: one row per stored HTTP response.

Pages are read with a declared schema (nothing is inferred from the files).
A re-fetched URL has several rows (snapshots); a replayed row repeats its
``page_id`` exactly. Jobs read every usable snapshot and remove replays on
their narrow results rather than shuffling page bodies: deduplicating by
``page_id`` before extraction would move every HTML body across the network.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.urls import host_of, web_host_of
from gleaner.sources.checkpoint import ensure_checkpoint_root

#: Size of the filter that ``likely_at`` makes.
FILTER_BITS = 1 << 20

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)


def read_pages(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read stored pages (Parquet or JSON lines) with the declared schema."""
    return spark.read.schema(PAGE_SCHEMA).format(fmt).load(path)


def is_usable() -> Column:
    """A successful response with a stored body."""
    return F.col("http_status").between(200, 299) & F.col("html").isNotNull()


def usable_pages(pages: DataFrame) -> DataFrame:
    """Successful responses with a body; every snapshot, replays not yet removed."""
    return pages.where(is_usable())


def on_site(pages: DataFrame, domains) -> DataFrame:
    """Pages whose host is one of ``domains`` or a subdomain of one.

    ``domains`` is a Python list; the test is a string comparison on the URL,
    so it runs in the scan stage before any body is parsed. A page store that
    carries a ``host`` column (for example partitioned by host) is tested on
    that column, which lets Spark skip whole partitions.
    """
    host = F.lower(F.col("host")) if "host" in pages.columns else host_of("url")
    cond = F.lit(False)
    for d in domains:
        d = d.lower()
        cond = cond | (host == d) | host.endswith("." + d)
    return pages.where(cond)


def likely_at(urls: DataFrame) -> Column:
    """A condition on pages that holds at every ``url`` of ``urls`` and at few others.

    It picks the pages to parse without a join that would move their bodies.
    The URLs set bits of a filter whose size is fixed, so beyond a million or
    so more pages pass, but none is missed. Join the exact URLs afterwards.
    """
    place = F.pmod(F.xxhash64("url"), F.lit(FILTER_BITS))
    word, bit = (place / 64).cast("int"), (place % 64).cast("int")
    marks = urls.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("mark"))
    words = [0] * (FILTER_BITS // 64)
    for at, mark in marks.groupBy("word").agg(F.bit_or("mark")).collect():
        words[at] = mark
    bits = F.get(F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>"), word)
    return F.call_function("shiftrightunsigned", bits, bit).bitwiseAND(F.lit(1)) == 1


# Checks a stored page must pass before jobs use it, in the order they are
# reported: a usable http(s) URL, a success status, a body, an HTML content type.
def ingest_reason() -> Column:
    host = web_host_of("url")
    return (
        F.when(host.isNull(), F.lit("bad_url"))
        .when(~F.col("http_status").between(200, 299), F.lit("status"))
        .when(F.col("html").isNull() | (F.col("html") == ""), F.lit("no_body"))
        .when(
            F.col("content_type").isNotNull() & ~F.lower(F.col("content_type")).startswith("text/html"),
            F.lit("not_html"),
        )
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Every page with ``host``, ``valid`` and the first failing check as ``reason``."""
    return (
        pages.withColumn("host", web_host_of("url"))
        .withColumn("reason", ingest_reason())
        .withColumn("valid", F.col("reason").isNull())
    )


def drop_replays(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``.

    Replays are exact copies, so any copy may stay. A narrow pass over the
    ids finds the repeated ones and picks, for each, the copy at the smallest
    (file, row index) of the scan. These are written to the checkpoint folder,
    so that Spark knows their size when it plans the join with the pages: it
    broadcasts them, and moves no body, as long as they are small enough.
    """
    try:
        located = pages.withColumn(
            "_loc", F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
        )
        located.schema
    except AnalysisException:
        # Not a file scan: no file positions to choose a copy by.
        return pages.dropDuplicates(["page_id"])
    chosen = (
        located.groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_keep"))
        .where("_n > 1")
        .select("page_id", "_keep")
    )
    path = f"{ensure_checkpoint_root(pages.sparkSession)}/replays-{uuid4().hex}"
    chosen.write.parquet(path)
    flagged = located.join(pages.sparkSession.read.schema(chosen.schema).parquet(path), "page_id", "left")
    kept = flagged.where(F.col("_keep").isNull() | (F.col("_loc") == F.col("_keep")))
    return kept.drop("_loc", "_keep")
