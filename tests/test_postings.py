"""The posting catalog and what follows from it, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

import brute as B
from conftest import folder
from gleaner.functions import html as H
from gleaner.plans import postings as P
from gleaner.plans.listing_health import listing_health_by_day

SHAPES = ("dated_search", "paged_search", "undated_search", "classifieds")
TOC = '//*[@id="toc_rows"]'
DETAIL = '//*[@id="pagecontainer"]/section/section[2]/div[2]'


def pick(page, path):
    return H.select(H.parse_html(page["html"]), path, page["html"])


def number(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?\d+", text.strip()) else None


def keyword_listings(site, at, kws):
    """Lookups {url: role} and (keyword, page url, href, date) of a keyword board."""
    looked, found = {}, []
    for url, k in B.seeds(site, kws).items():
        looked[url] = "entry"
        read = [url]
        if site["shape"] == "paged_search":
            texts = [B.first(pick(p, '//*[@id="main-content"]/div[3]/div/text()')) for p in at[url]]
            last = max([number(t.split()[-1]) or 0 for t in texts if t and t.split()], default=0)
            read = [f"{url}&page={i}" for i in range(1, last + 1)]
            looked |= dict.fromkeys(read, "results")
        for page in (p for u in read for p in at[u]):
            if site["shape"] == "undated_search":
                hrefs, dates = pick(page, '//*[@class="results_title"]/a/@href'), []
            elif site["shape"] == "paged_search":
                hrefs = pick(page, '//*[@id="main-content"]/div/div/div/h4/a/@href')
                texts = pick(page, '//*[@id="main-content"]/div[2]/div/div/div/footer/span/text()')
                dates = [B.parse_slash(d) for t in texts for d in B.SLASH.findall(t)]
            else:
                hrefs = pick(page, '//*[@id="resultswrapper"]/section/div/div/div/div/a/@href')
                texts = pick(page, '//*[@id="resultswrapper"]/section/div/div/div/div/span/text()')
                dates = [B.parse_dmy(m.group(1)) if (m := B.LABELLED.search(t)) else None for t in texts]
            last_date = dict(zip(hrefs, dates, strict=False))
            found += [(k, page["url"], h, last_date.get(h)) for h in hrefs]
    return looked, found


def regional_listings(site, at, kws, as_of):
    looked, found, regions = dict.fromkeys(site["start_urls"], "entry"), [], set()
    for page in (p for u in site["start_urls"] for p in at[u]):
        hosts = [B.host(B.resolve(page["url"], h)) for h in pick(page, '//*[@id="pagecontainer"]/section/div/div/ul/li/a/@href')]
        regions |= {h for h in hosts if B.within(h, site["allowed_domains"])}
    for url, k in ((u, k) for r in regions for u, k in B.seeds(site, kws, host=r).items()):
        looked[url] = "entry"
        read = []
        for page in at[url]:
            total = number(B.first(pick(page, TOC + "/div[1]/div/span[2]/span[3]/span/text()")))
            if total is not None and total <= 100:
                read.append((page, total))
            for offset in range(0, (total or 0) if (total or 0) > 100 else 0, 100):
                later = f"{url}&s={offset}" if offset else url
                looked.setdefault(later, "results")
                for own in at[later]:
                    m = re.search(r"(\d+)\D+(\d+)", B.first(pick(own, TOC + "/div[1]/div/span[2]/span[1]/text()")) or "")
                    read.append((own, int(m.group(2)) - int(m.group(1)) + 1 if m else 0))
        for page, n in read:
            root = H.parse_html(page["html"])
            for i in range(1, n + 1):
                href, date = (
                    B.first(H.select(root, f"{TOC}/div[2]/p[{i}]/{path}", page["html"])) for path in ("span[2]/a/@href", "span[2]/span/text()")
                )
                if href is not None:
                    found.append((k, page["url"], href, B.month_day(date, as_of)))
    return looked, found


def recovered(pages):
    out = set()
    for page in pages:
        for path in ("/p[3]/time/text()", "/p[2]/time/text()"):
            dates = [d for v in pick(page, DETAIL + path) for d in B.ISO.findall(v)]
            if dates:
                try:
                    out.add(dt.date(*map(int, dates[0].split("-"))))
                except ValueError:
                    pass
                break
    return out


def reply(url):
    return f"http://{B.host(url)}/reply/" + re.sub(r"^.*/|\..*$", "", B.URI.match(url).group(5))


def crawl(tables, as_of):
    """Per site: what its searches look up, and (keyword, posting url, date) of all listings."""
    at = defaultdict(list)
    for page in B.usable_pages(tables):
        at[page["url"]].append(page)
    for shape in SHAPES:
        site, kws = B.site_of(tables, shape), B.keywords(tables)
        looked, found = regional_listings(site, at, kws, as_of) if shape == "classifieds" else keyword_listings(site, at, kws)
        targets = [(k, B.resolve(base, href), date) for k, base, href, date in found]
        yield site, at, looked, [t for t in targets if B.within(B.host(t[1]), site["allowed_domains"])]


def catalog(tables, as_of):
    out, blocked = {}, {r["address"] for r in B.load(tables, "blocked_addresses")}
    for site, at, _, found in crawl(tables, as_of):
        for k, url, date in found:
            row = out.setdefault((site["site_id"], url), (set(), set(), set()))
            row[1].add(k)
            row[0].update([date] if date else recovered(at[url]) if site["shape"] == "classifieds" else [])
            if site["shape"] == "classifieds":
                row[2].update(v for p in at[reply(url)] if (v := B.first(pick(p, "//div/ul//input/@value"))) is not None)
                continue
            for page in at[url]:
                emails = B.NARROW.findall(page["html"])
                row[2].update(set(emails) - blocked if site["shape"] == "paged_search" else emails[:1])
    return {key: (max(dates, default=None), sorted(kws), sorted(emails)) for key, (dates, kws, emails) in out.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_catalog(spark, tables):
    got = P.posting_catalog(spark, folder(tables)).collect()
    want = catalog(folder(tables), dt.date(2024, 2, 10))
    assert len(got) == len(want) > 0
    assert {(r.site_id, r.url): (r.posted, r.keyword_ids, r.emails) for r in got} == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_keyword_yield(spark, tables):
    rows, ids = catalog(folder(tables), dt.date(2024, 2, 10)), {k["keyword_id"] for k in B.keywords(folder(tables))}
    finders = defaultdict(set)
    for _, kws, emails in rows.values():
        for email in emails:
            finders[email].update(kws)
    want = set()
    for site_id in {B.site_of(folder(tables), s)["site_id"] for s in SHAPES}:
        for k in ids:
            own = [emails for (s, _), (_, kws, emails) in rows.items() if s == site_id and k in kws]
            emails = {e for es in own for e in es}
            want.add((site_id, k, len(own), len(emails), sum(finders[e] == {k} for e in emails)))
    assert {tuple(r) for r in P.keyword_contact_yield(spark, folder(tables)).collect()} == want


def gaps(tables, day):
    wanted = {}
    for site, at, looked, found in crawl(tables, day):
        roles = [*((u, r) for u, r in looked.items())]
        for _, url, date in found:
            if site["shape"] == "classifieds":
                roles += [(url, "detail")] if date is None else []
                roles += [(reply(url), "reply")] if date == day or (date is None and day in recovered(at[url])) else []
            elif date == day or site["shape"] == "undated_search":
                roles.append((url, "detail"))
        for url, role in roles:
            if B.within(B.host(url), site["allowed_domains"]):
                key = site["site_id"], url
                wanted[key] = min(wanted.get(key, role), role, key=P.ROLES.index)
    board = B.site_of(tables, "inline_board")
    wanted |= {(board["site_id"], u): "entry" for u in board["start_urls"]}
    usable, newest = {p["url"] for p in B.usable_pages(tables)}, {}
    for p in B.load(tables, "web_pages"):
        newest[p["url"]] = max(newest.get(p["url"], (p["fetched_at"], -1)), (p["fetched_at"], p["page_id"], p["http_status"]))
    return {(s, u, role, newest[u][2] if u in newest else None) for (s, u), role in wanted.items() if u not in usable}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fetch_gaps(spark, tables):
    got = [tuple(r) for r in P.harvest_fetch_gaps(spark, folder(tables)).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == gaps(folder(tables), dt.date(2024, 1, 15))


def test_stored_gaps_do_not_return(spark, scratch):
    before = {r.url for r in P.harvest_fetch_gaps(spark, folder("odd")).collect()}
    pages = spark.read.parquet(os.path.join(folder("odd"), "web_pages.parquet"))
    # Empty bodies made up for the test stand for the fetched pages.
    fetched = spark.createDataFrame([(10**9 + i, u, dt.datetime(2024, 2, 11), 200, None, "") for i, u in enumerate(before)], pages.schema)
    pages.union(fetched).write.parquet(f"{scratch}/web_pages.parquet")
    for name in ("job_sites", "search_keywords"):
        spark.read.parquet(os.path.join(folder("odd"), f"{name}.parquet")).write.parquet(f"{scratch}/{name}.parquet")
    assert before
    assert not before & {r.url for r in P.harvest_fetch_gaps(spark, scratch).collect()}


def test_pages_are_parsed_once(spark, monkeypatch):
    plans, stored = [], P.stored
    monkeypatch.setattr(P, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    plans.append(P.posting_catalog(spark, folder("odd"))._jdf.queryExecution().executedPlan().toString())
    assert sum(p.count("ArrowEvalPython") for p in plans) == 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_harvest_outcomes(spark, tables):
    day, at = dt.date(2024, 1, 15), folder(tables)
    want, blocked, known = {}, {r["address"] for r in B.load(at, "blocked_addresses")}, B.entries(at)
    for site, pages, _, found in crawl(at, day):
        dates = defaultdict(set)
        for _, url, date in found:
            dates[url] |= {date} if date else {None, *recovered(pages[url])} if site["shape"] == "classifieds" else {None}
        for url, own in dates.items():
            undated = site["shape"] != "undated_search" and own == {None}
            if not (undated or day in own or site["shape"] == "undated_search"):
                continue
            snapshots, emails = pages[reply(url) if site["shape"] == "classifieds" else url], set()
            for p in snapshots:
                if site["shape"] == "classifieds":
                    emails.update(pick(p, "//div/ul//input/@value")[:1])
                else:
                    emails.update(B.NARROW.findall(p["html"])[: None if site["shape"] == "paged_search" else 1])
            open_ = emails - blocked if site["shape"] == "paged_search" else emails
            steps = [(undated, "undated"), (not snapshots, "not_fetched"), (not emails, "no_address"), (not open_, "blocked"), (open_ <= known, "known")]
            outcome = next((name for holds, name in steps if holds), "new")
            want[site["site_id"], url] = outcome, sorted(open_ - known) if outcome == "new" else []
    got = P.posting_harvest_outcomes(spark, at).collect()
    assert len(got) == len(want)
    assert {(r.site_id, r.url): (r.outcome, r.new_emails) for r in got} == want
    assert len({r.outcome for r in got}) > 2


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_listing_health(spark, tables):
    at, month = folder(tables), "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    slash, rows = r"\d{1,2}/\d{1,2}/\d{4}", '//*[@id="resultswrapper"]/section/div/div/div/div'
    main, cell = '//*[@id="main-content"]', TOC + "/div[2]/p/span[2]"
    layouts = {
        "dated_search": ("", rows + "/a/@href", rows + "/span/text()", rf"\d{{1,2}}-{month}-\d{{4}}"),
        "paged_search": ("&page=", main + "/div/div/div/h4/a/@href", main + "/div[2]/div/div/div/footer/span/text()", slash),
        "inline_board": ("", '//*[@id="mainContent"]/div', '//*[@id="mainContent"]/div/span/text()', slash),
        "classifieds": ("&s=", cell + "/a/@href", cell + "/span/text()", rf"{month}\s\d{{1,2}}"),
        "undated_search": ("", '//*[@class="results_title"]/a/@href', None, None),
    }
    want = defaultdict(lambda: [0] * 5)
    for shape, (more, links, texts, date) in layouts.items():
        site = B.site_of(at, shape)
        for p in B.usable_pages(at):
            if shape == "inline_board":
                hit = p["url"] in site["start_urls"]
            else:
                first = re.sub(re.escape(more) + r"\d+$", "", p["url"]) if more else p["url"]
                hit = B.within(B.host(p["url"]), site["allowed_domains"]) and first in B.seeds(site, B.keywords(at), host=B.host(p["url"]))
            if hit:
                found = pick(p, links)
                text = {"paged_search": main + "/div[3]/div/text()", "classifieds": TOC + "/div[1]/div/span[2]/span[3]/span/text()"}.get(shape)
                pager = B.first(pick(p, text)) if text else "0"
                last = number((pager.split() or [""])[-1] if shape == "paged_search" and pager else pager)
                row = want[site["site_id"], p["fetched_at"].date()]
                more_ = [1, not found, len(found), sum(bool(re.search(date, t)) for t in pick(p, texts)) if texts else 0, last is None]
                row[:] = [a + int(b) for a, b in zip(row, more_, strict=True)]
    got = {(r.site_id, r.fetch_day): list(r[2:]) for r in listing_health_by_day(spark, at).collect()}
    assert got == dict(want)
