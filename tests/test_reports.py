"""Listing, board, classifieds and link reports against plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from conftest import folder, spark_rows
from gleaner.plans import link_reports as L
from gleaner.plans import listing_reports as R

TABLES = ["sf0.01", "odd"]
AS_OF = dt.date(2024, 1, 15)


def rows(df):
    return set(spark_rows(df))


@pytest.mark.parametrize("tables", TABLES)
def test_zipped_listings(spark, tables):
    assert rows(R.zipped_listings(spark, folder(tables))) == brute.zipped_listings(folder(tables))


@pytest.mark.parametrize("tables", TABLES)
def test_unparsed_listing_dates(spark, tables):
    want = {(p, h, d) for p, h, _, d in brute.zipped_listings(folder(tables)) if brute.parse_dmy(d) is None}
    assert rows(R.unparsed_listing_dates(spark, folder(tables))) == want


@pytest.mark.parametrize("tables", TABLES)
def test_postings_per_day(spark, tables):
    f = folder(tables)
    pages = {p["page_id"]: p["url"] for p in brute.usable_pages(f)}
    per_day: dict = {}
    for pid, href, _, raw in brute.zipped_listings(f):
        d = brute.parse_dmy(raw)
        if d is not None:
            per_day.setdefault(d, set()).add(brute.resolve(pages[pid], href))
    assert rows(R.reelcall_postings_per_day(spark, f)) == {(d, len(u)) for d, u in per_day.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_paged_listing_pairs(spark, tables):
    assert rows(R.paged_listing_pairs(spark, folder(tables))) == brute.paged_listing_pairs(folder(tables))


@pytest.mark.parametrize("tables", TABLES)
def test_board_reports(spark, tables):
    f = folder(tables)
    assert rows(R.board_row_emails(spark, f)) == brute.board_row_emails(f)
    assert rows(R.board_date_matches(spark, f)) == brute.board_date_matches(f)
    assert rows(R.target_day_board_rows(spark, f)) == brute.target_day_board_rows(f, AS_OF)
    assert rows(R.target_day_board_rows(spark, f, days_back=3)) == brute.target_day_board_rows(f, AS_OF - dt.timedelta(days=3))
    assert rows(R.board_new_rows_per_snapshot(spark, f)) == brute.board_new_rows(f)


@pytest.mark.parametrize("tables", TABLES)
def test_board_backfill(spark, tables):
    f = folder(tables)
    known = brute.entries(f)
    first: dict = {}
    for pid, i, _, e, raw in brute.board_row_emails(f):
        d = brute.parse_slash(raw)
        if d is not None and dt.date(2024, 1, 1) <= d <= dt.date(2024, 1, 28) and e not in known:
            first[e] = min(first.get(e, d), d)
    assert rows(R.board_backfill_by_day(spark, f)) == set(first.items())


@pytest.mark.parametrize("tables", TABLES)
def test_classifieds_rows(spark, tables):
    f = folder(tables)
    assert rows(R.reply_urls(spark, f)) == brute.reply_urls(f)
    assert rows(R.bad_date_routes(spark, f)) == brute.bad_date_routes(f)
    assert rows(R.classifieds_row_dates(spark, f)) == brute.classifieds_row_dates(f, AS_OF)
    assert rows(R.detail_page_dates(spark, f)) == brute.detail_page_dates(f)
    assert rows(R.reply_form_address(spark, f)) == brute.reply_form_address(f)


@pytest.mark.parametrize("tables", TABLES)
def test_classifieds_listing_rows(spark, tables):
    f = folder(tables)
    toc = '//*[@id="toc_rows"]'
    want = set()
    for p in brute.usable_pages(f):
        if not brute.on_site(p, brute.site_of(f, "classifieds")):
            continue
        root = brute.H.parse_html(p["html"])
        v = brute.first(brute.H.select(root, toc + "/div[1]/div/span[2]/span[1]/text()", p["html"]))
        m = brute.re.search(r"(\d+)\D+(\d+)", v or "")
        if not m:
            continue
        for i in range(1, int(m.group(2)) - int(m.group(1)) + 2):
            row = toc + f"/div[2]/p[{i}]"
            href = brute.first(brute.H.select(root, row + "/span[2]/a/@href", p["html"]))
            raw = brute.first(brute.H.select(root, row + "/span[2]/span/text()", p["html"]))
            if href is not None or raw is not None:
                want.add((p["page_id"], i, href, raw))
    assert rows(R.classifieds_listing_rows(spark, f)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_seed_and_pager_reports(spark, tables):
    f = folder(tables)
    assert rows(R.count_routes(spark, f)) == brute.count_routes(f)
    assert rows(R.offset_page_urls(spark, f)) == brute.offset_page_urls(f)
    assert rows(R.classifieds_keyword_totals(spark, f)) == brute.classifieds_keyword_totals(f)
    assert rows(R.page_number_urls(spark, f)) == brute.page_number_urls(f)
    kws = brute.keywords(f)
    want = {(s["site_id"], k, u) for s in brute.sites(f)
            if s["search_template"] and "{kw}" in s["search_template"] and "{site}" not in s["search_template"]
            for u, k in brute.seeds(s, kws).items()}
    assert rows(R.keyword_seed_urls(spark, f)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_office_records(spark, tables, scratch):
    f = folder(tables)
    got = R.office_directory_records(spark, f)
    assert rows(got) == brute.office_records(f)
    R.write_records(got, scratch + "/records")
    assert rows(spark.read.schema(got.schema).json(scratch + "/records")) == rows(got)


@pytest.mark.parametrize("tables", TABLES)
def test_link_reports(spark, tables):
    f = folder(tables)
    links = brute.links(f)
    assert rows(L.page_links_report(spark, f)) == {(p, i, h) for p, _, i, h in links}
    want_resolved = {(p, i, h, brute.resolve(u, h), brute.host(brute.resolve(u, h))) for p, u, i, h in links}
    assert rows(L.resolved_links(spark, f)) == want_resolved
    fr = brute.frontier(f)
    assert rows(L.unique_frontier_urls(spark, f)) == {(u, min(ps), len(ps)) for u, ps in fr.items()}
    pages = brute.usable_pages(f)
    stored = {p["url"] for p in pages}
    follow = {(p["url"], p["page_id"], p["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)) for p in pages if p["url"] in fr}
    assert rows(L.follow_links(spark, f)) == follow
    sites = brute.sites(f)
    missing = {(u, s["site_id"], len(ps)) for u, ps in fr.items() if u not in stored
               for s in sites if brute.within(brute.host(u), s["allowed_domains"])}
    assert rows(L.missing_link_targets(spark, f)) == missing
    site_links = {(p, i, t, s["site_id"]) for p, i, _, t, h in want_resolved for s in sites if brute.within(h, s["allowed_domains"])}
    assert rows(L.site_links(spark, f)) == site_links


@pytest.mark.parametrize("tables", TABLES)
def test_broken_and_offsite_links(spark, tables):
    f = folder(tables)
    fr = brute.frontier(f)
    every = brute.load(f, "web_pages")
    by_url: dict = {}
    for r in every:
        by_url.setdefault(r["url"], []).append(r)
    want = set()
    for u, ps in fr.items():
        at = by_url.get(u, [])
        if at and not any(200 <= r["http_status"] <= 299 and r["html"] is not None for r in at):
            want.add((u, tuple(sorted({r["http_status"] for r in at})), len(ps)))
    assert rows(L.broken_link_targets(spark, f)) == want
    pages = {p["page_id"]: p for p in brute.usable_pages(f)}
    off: dict = {}
    for s in brute.sites(f):
        for pid, url, i, h in brute.links(f):
            if brute.within(brute.host(url), s["allowed_domains"]):
                th = brute.host(brute.resolve(url, h))
                if th is not None and not brute.within(th, s["allowed_domains"]):
                    off.setdefault((s["site_id"], th), []).append(pid)
    assert rows(L.offsite_links_report(spark, f)) == {(k[0], k[1], len(v), len(set(v))) for k, v in off.items()}
    assert pages


@pytest.mark.parametrize("tables", TABLES)
def test_allow_rule_links(spark, tables):
    f = folder(tables)
    site = brute.site_of(f, "directory")
    want = set()
    for pid, url, i, h in brute.links(f):
        t = brute.resolve(url, h)
        if brute.within(brute.host(url), site["allowed_domains"]) and brute.within(brute.host(t), site["allowed_domains"]) \
                and brute.re.search(site["allow_pattern"], t):
            want.add((pid, i, t))
    assert rows(L.allow_rule_links(spark, f)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_crawl_reach(spark, tables):
    assert rows(L.crawl_reach_from_seeds(spark, folder(tables))) == brute.crawl_reach(folder(tables))


@pytest.mark.parametrize("tables", TABLES)
def test_titles_and_results(spark, tables):
    f = folder(tables)
    want = {(p["page_id"], tuple(brute.H.select(brute.H.parse_html(p["html"]), "//title/text()", p["html"])))
            for p in brute.usable_pages(f)}
    assert rows(R.page_title_values(spark, f)) == want


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("tables", TABLES)
def test_posting_lifetimes(spark, tables):
    f = folder(tables)
    pages = brute.usable_pages(f)
    kws = brute.keywords(f)
    seen: dict = {}

    def add(site, page, href):
        seen.setdefault((site["site_name"], brute.resolve(page["url"], href)), set()).add((page["page_id"], _utc(page["fetched_at"])))

    for s in brute.sites(f):
        seed = brute.seeds(s, kws) if s["search_template"] and "{site}" not in s["search_template"] else {}
        for p in pages:
            if not brute.on_site(p, s):
                continue
            root = brute.H.parse_html(p["html"])
            if s["shape"] == "dated_search" and p["url"] in seed:
                wrap = '//*[@id="resultswrapper"]/section/div/div/div/div'
                for h in brute.zipped_last(brute.H.select(root, wrap + "/a/@href", p["html"]), brute.H.select(root, wrap + "/span/text()", p["html"])):
                    add(s, p, h)
            elif s["shape"] == "paged_search":
                m = brute.re.fullmatch(r"(.*)&page=\d+", p["url"])
                if m and m.group(1) in seed:
                    main = '//*[@id="main-content"]'
                    dates = [d for t in brute.H.select(root, main + "/div[2]/div/div/div/footer/span/text()", p["html"]) for d in brute.SLASH.findall(t)]
                    for h in brute.zipped_last(brute.H.select(root, main + "/div/div/div/h4/a/@href", p["html"]), dates):
                        add(s, p, h)
            elif s["shape"] == "undated_search" and p["url"] in seed:
                for h in brute.H.select(root, '//*[@class="results_title"]/a/@href', p["html"]):
                    add(s, p, h)
    for p, i, href, _ in brute.classifieds_p_rows(f):
        if href is not None:
            add(brute.site_of(f, "classifieds"), p, href)
    want = {(site, url, min(t for _, t in v), max(t for _, t in v), len(v)) for (site, url), v in seen.items()}
    assert rows(R.posting_lifetimes(spark, f)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_stale_seed_pages(spark, tables):
    f = folder(tables)
    pages = brute.usable_pages(f)
    cutoff = dt.datetime(2024, 1, 8)
    want = set()
    for s in brute.sites(f):
        t = s["search_template"]
        if t and "{kw}" in t and "{site}" not in t:
            for url, k in brute.seeds(s, brute.keywords(f)).items():
                times = [_utc(p["fetched_at"]) for p in pages if p["url"] == url]
                last = max(times) if times else None
                want.add((s["site_id"], k, url, last, last is None or last < cutoff))
    assert rows(R.stale_seed_pages(spark, f)) == want


@pytest.mark.parametrize("tables", TABLES)
def test_unified_listings_cover_every_layout(spark, tables):
    f = folder(tables)
    got = R.unified_listings(spark, f)
    assert got.columns == ["page_id", "pos", "href", "url", "date_raw", "posted", "site"]
    sites = {r.site for r in got.select("site").distinct().collect()}
    assert sites == {s["site_name"] for s in brute.sites(f) if s["shape"] != "directory"}
    assert got.groupBy("page_id", "pos", "site").count().where("count > 1").count() == 0
    zipped = brute.zipped_listings(f)
    dated = brute.site_of(f, "dated_search")["site_name"]
    assert {(r.page_id, r.href, r.pos, r.date_raw) for r in got.where(got.site == dated).collect()} == zipped


@pytest.mark.parametrize("tables", TABLES)
def test_shared_contact_postings(spark, tables):
    f = folder(tables)
    pages = brute.usable_pages(f)
    by_url: dict = {}
    for p in pages:
        by_url.setdefault(p["url"], set()).update(brute.re.findall(r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", p["html"]))
    listed = {(r.site, r.url) for r in R.unified_listings(spark, f).where("href IS NOT NULL").collect()}
    postings: dict = {}
    for site, url in listed:
        if url in by_url:
            postings.setdefault(site, {})[url] = by_url[url]
    want = set()
    for site, urls in postings.items():
        counts: dict = {}
        for u, emails in urls.items():
            for e in emails:
                counts[e] = counts.get(e, 0) + 1
        want.update((site, e, n, round(n / len(urls), 9)) for e, n in counts.items())
    assert rows(R.shared_contact_postings(spark, f)) == want
