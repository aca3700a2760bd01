"""Streaming jobs: batches, replays and restarts do not change the result."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import folder, spark_rows
from gleaner.plans.contact_jobs import inline_board_contacts
from gleaner.plans.page_reports import ingest_report
from gleaner.sources.config import Tables
from gleaner.sources.ledger import entries_of
from gleaner.streaming import jobs as S


def split_pages(spark, tables: str, out: str, parts: int):
    """Write the page table as ``parts`` files, replays spread over later files."""
    pages = Tables(spark, folder(tables)).web_pages
    numbered = pages.withColumn("_part", F.abs(F.hash("page_id", "fetched_at", F.rand(7))) % parts)
    for i in range(parts):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"part{i}"))


def arrive(src: str, dst: str, i: int):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(os.path.join(src, f"part{i}")):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, f"part{i}", name), os.path.join(dst, f"{i:03d}-{name}"))


def test_board_stream_equals_batch(spark, scratch):
    src, incoming = os.path.join(scratch, "parts"), os.path.join(scratch, "incoming")
    split_pages(spark, "sf0.01", src, 3)
    t = Tables(spark, folder("sf0.01"))
    site = next(s for s in t.sites() if s.shape == "inline_board")
    entries = entries_of(t.contact_ledger)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(3):
        arrive(src, incoming, i)
        S.run_board_contacts(S.page_stream(spark, incoming), site, entries, "2024-01-15", out, ckpt)
    emitted = [r.value for r in spark.read.text(out).collect()]
    assert len(emitted) == len(set(emitted))
    assert set(emitted) == {r.email for r in inline_board_contacts(spark, folder("sf0.01")).collect()}


def test_ingest_stream_writes_each_page_once(spark, scratch):
    src, incoming = os.path.join(scratch, "parts"), os.path.join(scratch, "incoming")
    split_pages(spark, "odd", src, 3)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    for i in range(3):
        arrive(src, incoming, i)
        S.run_page_ingest(S.page_stream(spark, incoming), store, ckpt)
    written = S.ingested_pages(spark, store)
    pages = Tables(spark, folder("odd")).web_pages
    assert spark_rows(written.select("page_id", "url", "host", "fetched_at", "valid", "reason")) == spark_rows(ingest_report(pages))
    assert spark_rows(written.select(pages.columns)) == spark_rows(pages.dropDuplicates(["page_id"]))


def test_ingest_repeats_a_failed_batch(spark, scratch, monkeypatch):
    src, incoming = os.path.join(scratch, "parts"), os.path.join(scratch, "incoming")
    split_pages(spark, "odd", src, 2)
    store, ckpt, switch = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt"), S.Versions.switch
    arrive(src, incoming, 0)
    S.run_page_ingest(S.page_stream(spark, incoming), store, ckpt)
    before = S.ingested_pages(spark, store).count()
    arrive(src, incoming, 1)

    def stop_late(self, *args):
        switch(self, *args)
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(S.Versions, "switch", stop_late)
        S.run_page_ingest(S.page_stream(spark, incoming), store, ckpt)
    S.run_page_ingest(S.page_stream(spark, incoming), store, ckpt)
    ids = [r.page_id for r in S.ingested_pages(spark, store).select("page_id").collect()]
    assert before < len(ids) == len(set(ids)) == Tables(spark, folder("odd")).web_pages.select("page_id").distinct().count()


def test_host_counts_stream_counts_replays_once(spark, scratch):
    src, incoming = os.path.join(scratch, "parts"), os.path.join(scratch, "incoming")
    split_pages(spark, "odd", src, 3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(3):
        arrive(src, incoming, i)
        S.run_host_counts(S.page_stream(spark, incoming), out, ckpt)
    got = spark_rows(S.read_latest_counts(spark, out))
    pages = Tables(spark, folder("odd")).web_pages
    from gleaner.functions.urls import host_of

    want = spark_rows(
        pages.select("page_id", "fetched_at", host_of("url").alias("host"))
        .dropDuplicates(["page_id"])
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetch"))
    )
    assert got == want
