"""Ledger reading, appending and compaction on storage."""

from __future__ import annotations

import os

import pytest

from conftest import folder
from gleaner.plans import contact_jobs as J
from gleaner.sources.config import Tables
from gleaner.sources.ledger import (
    append_to_ledger,
    compact_ledger,
    distinct_entries,
    entries_of,
    read_ledger_lines,
)
from gleaner.sources.versions import Versions


def seed_ledger(spark, tables: str, path: str):
    Tables(spark, folder(tables)).contact_ledger.select("line").write.text(path)


def test_missing_ledger_is_empty(spark, scratch):
    lines = read_ledger_lines(spark, os.path.join(scratch, "absent"))
    assert lines.count() == 0
    assert distinct_entries(lines).count() == 0


def test_entries_trim_white_space_and_keep_case(spark):
    # Ledger lines made up for the test: stray spaces, CR, blanks, a case variant.
    lines = spark.createDataFrame([(" a@x.org\r",), ("a@x.org",), ("",), ("  \t",), ("A@X.org",)], "line string")
    got = {(r.entry, r.lines) for r in distinct_entries(lines).collect()}
    assert got == {("a@x.org", 2), ("A@X.org", 1)}


def test_contact_job_twice_against_its_own_ledger(spark, scratch):
    path = os.path.join(scratch, "ledger")
    seed_ledger(spark, "sf0.01", path)
    t = Tables(spark, folder("sf0.01"))
    site = J.pick_site(t, "dated_search")

    def run():
        entries = entries_of(read_ledger_lines(spark, path))
        return append_to_ledger(J.run_site_job(t, site, entries, "2024-01-15"), path).count()

    assert run() > 0
    assert run() == 0


def test_compaction_writes_distinct_entries_and_keeps_the_source(spark, scratch):
    src, dst = os.path.join(scratch, "ledger"), os.path.join(scratch, "compacted")
    seed_ledger(spark, "odd", src)
    before = sorted(r.line for r in read_ledger_lines(spark, src).collect())
    out = compact_ledger(spark, src, dst)
    want = {r.entry for r in entries_of(read_ledger_lines(spark, src)).collect()}
    got = [r.email for r in out.collect()]
    assert sorted(got) == sorted(want)
    assert sorted(r.line for r in read_ledger_lines(spark, src).collect()) == before


def test_ingest_writes_each_page_once_without_shuffling_bodies(spark, scratch):
    from gleaner.plans.page_reports import clean_pages, ingest_pages, ingest_report, quarantined_pages
    from gleaner.sources.pages import drop_replays, read_pages

    pages = read_pages(spark, os.path.join(folder("odd"), "web_pages.parquet"))
    kept = drop_replays(pages)
    assert kept.count() == pages.select("page_id").distinct().count()
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, pages.dropDuplicates(["page_id"]).collect()))
    out = os.path.join(scratch, "ingested")
    report = ingest_pages(pages, out)
    clean, bad = clean_pages(spark, out), quarantined_pages(spark, out)
    ids = [r.page_id for r in clean.select("page_id").union(bad.select("page_id")).collect()]
    assert len(ids) == len(set(ids)) == report.count()
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, ingest_report(pages).collect()))
    assert "html" in clean.columns and "reason" in bad.columns
    assert bad.where("reason IS NULL").count() == 0


def test_daily_harvest_appends_once(spark, scratch):
    path = os.path.join(scratch, "ledger")
    seed_ledger(spark, "sf0.01", path)
    before = read_ledger_lines(spark, path).count()
    first = J.harvest_into_ledger(spark, folder("sf0.01"), path)
    emails = [r.email for r in first.collect()]
    assert emails and len(emails) == len(set(emails))
    assert read_ledger_lines(spark, path).count() == before + len(emails)
    assert J.harvest_into_ledger(spark, folder("sf0.01"), path).count() == 0


def file_lines(spark, path):
    return sorted(r.line for r in read_ledger_lines(spark, path).collect())


def test_compaction_replaces_the_lines_once_complete(spark, scratch):
    path = os.path.join(scratch, "ledger")
    # Ledger lines made up for the test.
    spark.createDataFrame([(" a@x.org\r",), ("a@x.org",), ("",), ("B@x.org",)], "line string").write.text(path)
    open_before = read_ledger_lines(spark, path)
    assert sorted(r.email for r in compact_ledger(spark, path).collect()) == ["B@x.org", "a@x.org"]
    assert file_lines(spark, path) == ["B@x.org", "a@x.org"]
    assert open_before.count() == 4  # a reader that began before still has the old lines
    append_to_ledger(spark.createDataFrame([("c@x.org",)], "email string"), path)
    append_to_ledger(spark.createDataFrame([("c@x.org",)], "email string"), path)
    assert len(file_lines(spark, path)) == 4
    compact_ledger(spark, path)
    assert file_lines(spark, path) == ["B@x.org", "a@x.org", "c@x.org"]


def test_failed_compaction_changes_nothing(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "ledger")
    spark.createDataFrame([("a@x.org",), ("a@x.org",)], "line string").write.text(path)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Versions, "switch", fail)
        compact_ledger(spark, path)
    assert file_lines(spark, path) == ["a@x.org", "a@x.org"]
    append_to_ledger(spark.createDataFrame([("b@x.org",)], "email string"), path)
    assert sorted(r.email for r in compact_ledger(spark, path).collect()) == ["a@x.org", "b@x.org"]


def test_lines_appended_during_compaction_are_kept(spark, scratch, monkeypatch):
    path, new = os.path.join(scratch, "ledger"), Versions.new
    spark.createDataFrame([("a@x.org",)], "line string").write.text(path)

    def append_first(self):
        append_to_ledger(self.spark.createDataFrame([("late@x.org",)], "email string"), path)
        return new(self)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Versions, "new", append_first)
        compact_ledger(spark, path)
    assert file_lines(spark, path) == ["a@x.org", "late@x.org"]


def test_compacting_an_absent_ledger(spark, scratch):
    path = os.path.join(scratch, "absent")
    assert compact_ledger(spark, path).count() == 0
    assert file_lines(spark, path) == []
