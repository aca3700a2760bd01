"""Unbroken runs, the compacted page store and the record history, against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import pytest

import brute as B
from conftest import folder
from gleaner.operators.runs import unbroken_runs
from gleaner.plans import listing_reports as L
from gleaner.plans.contact_jobs import dated_search_contacts
from gleaner.plans.page_reports import page_store_compact
from gleaner.sources.pages import read_pages


def runs_of(rows, state):
    """Lists of successive equal rows of one URL."""
    rows = sorted(rows, key=lambda r: (r["url"], r["fetched_at"], r["page_id"]))
    return [list(run) for _, run in groupby(rows, key=lambda r: (r["url"], *state(r)))]


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_runs_across_ranges(spark, ranges):
    rng, day = random.Random(2), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):  # one URL has most rows; ties in time are ordered by page_id
        url = rng.choice("aaaaaaaab")
        rows.append({"url": url, "fetched_at": day + dt.timedelta(hours=i // 3), "page_id": i, "state": rng.choice(["x"] * 12 + ["y", None])})
    got = unbroken_runs(spark.createDataFrame(rows, "url string, fetched_at timestamp, page_id long, state string"), "url", ranges)
    want = {(r[0]["url"], r[0]["fetched_at"], r[0]["page_id"], r[-1]["fetched_at"], len(r), r[0]["state"]) for r in runs_of(rows, lambda r: (r["state"],))}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(want)
    assert set(found) == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_compacted_store(spark, scratch, tables):
    pages = {p["page_id"]: p for p in B.load(folder(tables), "web_pages")}
    want = {
        (r[0]["page_id"], r[0]["url"], r[0]["http_status"], r[0]["fetched_at"], r[-1]["fetched_at"], len(r))
        for r in runs_of(pages.values(), lambda p: (p["http_status"], p["content_type"], p["html"]))
    }
    out = os.path.join(scratch, "web_pages.parquet")
    got = [tuple(r) for r in page_store_compact(spark, folder(tables), out).collect()]
    assert len(got) == len(want) < len(pages)
    assert {(*r[:3], *map(naive, r[3:5]), r[5]) for r in got} == {(*r[:3], *map(naive, r[3:5]), r[5]) for r in want}
    written = spark.read.parquet(out).collect()
    assert len(written) == len(got)
    assert all((r.html, r.content_type) == (pages[r.page_id]["html"], pages[r.page_id]["content_type"]) for r in written)


def test_jobs_find_the_same_in_the_compacted_store(spark, scratch):
    page_store_compact(spark, folder("sf0.01"), os.path.join(scratch, "web_pages.parquet"))
    for name in ("job_sites", "search_keywords", "contact_ledger"):
        spark.read.parquet(os.path.join(folder("sf0.01"), f"{name}.parquet")).write.parquet(f"{scratch}/{name}.parquet")
    before, after = (sorted(map(tuple, dated_search_contacts(spark, at).collect())) for at in (folder("sf0.01"), scratch))
    assert before == after


def naive(t):
    return t.replace(tzinfo=None) if t else t


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_record_history(spark, tables):
    fetched = {p["page_id"]: naive(p["fetched_at"]) for p in B.load(folder(tables), "web_pages")}
    records = [r.asDict() | {"fetched_at": fetched[r.page_id]} for r in L.office_directory_records(spark, folder(tables)).collect()]
    runs = runs_of(records, lambda r: [tuple(r[f]) for f in L.OFFICE_RECORD_PATHS])
    want = []
    for url, own in groupby(runs, key=lambda run: run[0]["url"]):
        own = list(own)
        ends = [run[0]["fetched_at"] for run in own[1:]] + [None]
        for i, (run, end) in enumerate(zip(own, ends, strict=True), 1):
            want.append((url, i, run[0]["fetched_at"], end, len(run), *(run[0][f] for f in L.OFFICE_RECORD_PATHS)))
    got = [(r[0], r[1], naive(r[2]), naive(r[3]), *r[4:]) for r in L.office_record_history(spark, folder(tables)).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert got


def test_record_that_changes_back_has_three_versions(spark, scratch):
    site = B.site_of(folder("odd"), "directory")
    url = site["start_urls"][0].rsplit("/", 1)[0] + "/office_detail.aspx?id=1"
    body = "<span id='lblDescription'>{}</span><p>{}</p>"
    fetches = [(1, 1, "A", "x"), (2, 2, "A", "other footer"), (3, 4, "A", "x"), (4, 3, "B", "x")]  # the last arrives late
    pages = [(0, site["start_urls"][0], dt.datetime(2024, 1, 1), 200, None, f"<a href='{url}'>office</a>")]
    pages += [(i, url, dt.datetime(2024, 1, day), 200, None, body.format(text, rest)) for i, day, text, rest in fetches]
    schema = read_pages(spark, os.path.join(folder("odd"), "web_pages.parquet")).schema
    spark.createDataFrame(pages, schema).write.parquet(f"{scratch}/web_pages.parquet")
    spark.read.parquet(os.path.join(folder("odd"), "job_sites.parquet")).write.parquet(f"{scratch}/job_sites.parquet")
    rows = sorted(L.office_record_history(spark, scratch).collect())
    assert [(r.version, r.description, r.valid_from.day, r.valid_to and r.valid_to.day, r.fetches) for r in rows] == [
        (1, ["A"], 1, 3, 2), (2, ["B"], 3, 4, 1), (3, ["A"], 4, None, 1)
    ]
