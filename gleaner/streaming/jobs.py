"""Structured Streaming versions of the contact and ingest jobs.

Pages arrive as files in a folder (Parquet with the page schema). Each job
keeps its progress and its memory (addresses already emitted, page ids
already seen) in a checkpoint folder, so a stopped and restarted job emits
nothing twice and loses nothing; the file sinks commit each micro-batch
exactly once. No watermark is used: "never emit an address twice" needs the
set of emitted addresses for as long as the job runs, which the state store
keeps (one small entry per distinct address or page id).
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gleaner.functions.dates import as_date
from gleaner.functions.patterns import EMAIL_FULL, linear
from gleaner.functions.urls import host_of
from gleaner.plans.contacts import board_rows
from gleaner.sources.checkpoint import ensure_checkpoint_root, stored
from gleaner.sources.config import Site, Tables
from gleaner.sources.ledger import drop_known, entries_of
from gleaner.sources.pages import PAGE_SCHEMA, is_usable, read_pages, validate_pages
from gleaner.sources.versions import Versions


def page_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stored pages arriving as Parquet files under ``folder``."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_writer, available_now: bool = True):
    q = query_writer.trigger(availableNow=True).start() if available_now else query_writer.start()
    if available_now:
        q.awaitTermination()
    return q


def new_contacts_stream(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Each address not in the ledger, once, as usable pages arrive."""
    found = pages.where(is_usable()).select(
        F.explode(F.regexp_extract_all("html", F.lit(linear(EMAIL_FULL)), 1)).alias("email")
    )
    return drop_known(found.dropDuplicates(["email"]), entries)


def run_new_contacts(pages: DataFrame, entries: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append new addresses to text files under ``out``; progress in ``checkpoint``."""
    writer = (
        new_contacts_stream(pages, entries)
        .writeStream.format("text")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def board_contacts_stream(pages: DataFrame, site: Site, entries: DataFrame, as_of) -> DataFrame:
    """New target-day addresses of the board's first rows, once each."""
    rows = board_rows(pages, site, keep=("page_id", "url")).where(F.col("posted") == as_date(as_of))
    found = rows.select(F.explode("emails").alias("email"))
    return drop_known(found.dropDuplicates(["email"]), entries)


def run_board_contacts(pages, site, entries, as_of, out: str, checkpoint: str, available_now: bool = True):
    writer = (
        board_contacts_stream(pages, site, entries, as_of)
        .writeStream.format("text")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, so it may outgrow an executor's memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_page_ingest(pages: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Validate pages as they arrive and add them to the clean pages or the quarantine at ``store``.

    ``pages`` comes from ``page_stream``. Only page ids and places of rows go
    through the stream's state and shuffle; it tells which row of each id came
    first. Each batch then reads its files again and writes all other rows but
    the replays. A batch repeated after a failure replaces what it had written,
    so no page is written twice or lost. Read the result with ``ingested_pages``.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    first = pages.select("page_id", *place).dropDuplicates(["page_id"])

    def write(batch: DataFrame, epoch: int):
        spark = batch.sparkSession
        chosen = stored(batch)
        files = [unquote(r["file"]) for r in chosen.select("file").distinct().collect()]
        if not files:
            return
        arrived = read_pages(spark, files)
        replays = stored(arrived.select(*place).join(chosen, ["file", "row"], "left_anti"))
        kept = validate_pages(arrived.select("*", *place)).join(replays, ["file", "row"], "left_anti").drop("file", "row")
        versions = Versions(spark, store)
        version = versions.new()
        kept.withColumn("part", F.lit(epoch)).write.partitionBy("part", "valid").parquet(versions.folder(version))
        versions.switch(version, [epoch], 1)

    with state_on_disk(pages.sparkSession):
        return _run(first.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def ingested_pages(spark: SparkSession, store: str) -> DataFrame:
    """All pages that ``run_page_ingest`` wrote, with ``host``, ``valid`` and ``reason`` (null for valid ones)."""
    versions = Versions(spark, store)
    schema = T.StructType([*PAGE_SCHEMA.fields, T.StructField("host", T.StringType()), T.StructField("reason", T.StringType())])
    folders = [f"{versions.folder(v)}/part={epoch}" for epoch, v in versions.current.items()]
    if not folders:
        return spark.createDataFrame([], schema.add("valid", T.BooleanType()))
    rows = spark.read.schema(schema.add("valid", T.BooleanType())).option("basePath", versions.data).parquet(*folders)
    return rows.drop("version", "part")


def host_counts_stream(pages: DataFrame) -> DataFrame:
    """Running responses and last fetch time per host; page ids count once."""
    distinct = pages.select("page_id", "fetched_at", host_of("url").alias("host")).dropDuplicates(["page_id"])
    return distinct.groupBy("host").agg(F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetch"))


def run_host_counts(pages: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append the complete counts after every micro-batch to the table at ``out``.

    Rows carry their ``epoch`` and a unique ``attempt``: a retried epoch adds
    a fresh attempt, and a failed attempt never commits its files. Readers
    take one committed attempt of the newest epoch (``read_latest_counts``).
    """

    def write(batch: DataFrame, epoch: int):
        tagged = batch.withColumn("epoch", F.lit(epoch).cast("bigint")).withColumn("attempt", F.lit(uuid.uuid4().hex))
        tagged.write.mode("append").parquet(out)

    writer = host_counts_stream(pages).writeStream.outputMode("complete").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def read_latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of the newest epoch written by ``run_host_counts``."""
    counts = spark.read.parquet(out)
    latest = counts.groupBy().agg(F.max(F.struct("epoch", "attempt")).alias("_l")).select("_l.epoch", "_l.attempt")
    return counts.join(latest, ["epoch", "attempt"], "left_semi").select("host", "responses", "last_fetch")


# ------------------------------------------------- runnable over a folder of tables


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming run under the session's checkpoint folder."""
    return f"{ensure_checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _pages_of(spark: SparkSession, folder: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of part files.
    return page_stream(spark, f"{folder}/[w]eb_pages.parquet")


def stream_new_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page table once through the new-contacts job; return what it emitted."""
    t = Tables(spark, folder)
    work = work_folder(spark, "stream-new-contacts")
    run_new_contacts(_pages_of(spark, folder), entries_of(t.contact_ledger), f"{work}/out", f"{work}/checkpoint")
    return spark.read.text(f"{work}/out").withColumnRenamed("value", "email")


def stream_inline_board_contacts(spark: SparkSession, folder: str, as_of="2024-01-15") -> DataFrame:
    t = Tables(spark, folder)
    site = t.main_site("inline_board")
    work = work_folder(spark, "stream-board-contacts")
    run_board_contacts(_pages_of(spark, folder), site, entries_of(t.contact_ledger), as_of, f"{work}/out", f"{work}/checkpoint")
    return spark.read.text(f"{work}/out").withColumnRenamed("value", "email")


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page table once through the ingest job; return the checks of what it wrote."""
    work = work_folder(spark, "stream-page-ingest")
    run_page_ingest(_pages_of(spark, folder), f"{work}/pages", f"{work}/checkpoint")
    return ingested_pages(spark, f"{work}/pages").select("page_id", "url", "host", "fetched_at", "valid", "reason")


def stream_host_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = work_folder(spark, "stream-host-counts")
    run_host_counts(_pages_of(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return read_latest_counts(spark, f"{work}/out")


# Equivalent SQL (DuckDB, tables as views): the final counts of the host stream.
STREAM_HOST_PAGE_COUNTS_SQL = """SELECT
  nullif(lower(regexp_extract(regexp_extract(url, '^[^:/?#]+://([^/?#]*)', 1),
    '^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1)), '') AS host,
  count(DISTINCT page_id) AS responses, max(fetched_at) AS last_fetch
FROM web_pages GROUP BY ALL"""
