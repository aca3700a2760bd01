"""Seeds, pagers, hits and freely chosen paths against plain-Python versions."""

from __future__ import annotations

import re

import pytest

import brute as B
from conftest import folder, spark_rows
from gleaner.functions import html as H
from gleaner.plans import listing_reports as R

TOC = '//*[@id="toc_rows"]/div[1]/div/span[2]'


def pick(page, path):
    return H.select(H.parse_html(page["html"]), path, page["html"])


def number(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?\d+", text.strip()) else None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_regional_site_seeds(spark, tables):
    at, hosts = folder(tables), set()
    site = B.site_of(at, "classifieds")
    for page in B.usable_pages(at):
        if page["url"] in site["start_urls"]:
            hosts |= {B.host(B.resolve(page["url"], h)) for h in pick(page, '//*[@id="pagecontainer"]/section/div/div/ul/li/a/@href')}
    want = {(h, k, url) for h in hosts if B.within(h, site["allowed_domains"]) for url, k in B.seeds(site, B.keywords(at), host=h).items()}
    got = spark_rows(R.regional_site_seeds(spark, at).select("region_host", "keyword_id", "url"))
    assert set(got) == want
    assert set(got.values()) == {1}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_result_counts(spark, tables):
    want = set()
    for page in B.usable_pages(folder(tables)):
        pair = re.search(r"(\d+)\D+(\d+)", B.first(pick(page, TOC + "/span[1]/text()")) or "")
        last = (B.first(pick(page, '//*[@id="main-content"]/div[3]/div/text()')) or "").split()
        row = number(B.first(pick(page, TOC + "/span[3]/span/text()"))), int(pair[2]) - int(pair[1]) + 1 if pair else None, number(last[-1] if last else None)
        if row != (None, None, None):
            want.add((page["page_id"], *row))
    assert set(spark_rows(R.result_counts(spark, folder(tables)))) == want
    assert want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_keyword_hit_counts(spark, tables):
    at, want = folder(tables), {}
    paths = {"dated_search": '//*[@id="resultswrapper"]/section/div/div/div/div/a/@href', "undated_search": '//*[@class="results_title"]/a/@href'}
    for site in B.sites(at):
        seeds = B.seeds(site, B.keywords(at)) if site["shape"] in paths else {}
        for page in B.usable_pages(at):
            if page["url"] in seeds:
                urls = {B.resolve(page["url"], h) for h in pick(page, paths[site["shape"]])}
                found = want.setdefault((site["site_id"], seeds[page["url"]]), set())
                found |= {u for u in urls if B.within(B.host(u), site["allowed_domains"])}
    got = spark_rows(R.keyword_hit_counts(spark, at).select("site_id", "keyword_id", "hits"))
    assert set(got) == {(*key, len(urls)) for key, urls in want.items()}


def test_chosen_paths(spark):
    """Expected values for one page are written by hand; the rest follows the reader."""
    page = "<title>A &amp; B</title><h1 id=x>one<b>two</b>three</h1><a href='?a&amp;b&copy=1'>l</a><input value=v>"
    row = spark.createDataFrame([(page,), (None,), ("",)], "html string").select(R.select_values("html", R.DEFAULT_SELECT_PATHS).alias("s")).collect()
    assert row[0].s.asDict() == {"titles": ["A & B"], "headings": ["one", "three"], "links": ["?a&b&copy=1"], "inputs": ["v"]}
    assert {tuple(map(len, r.s)) for r in row[1:]} == {(0, 0, 0, 0)}
    at = folder("odd")
    got = {r.page_id: (r.url, r.found) for r in R.select_values_report(spark, at, {"found": "//div/a/@href"}).collect()}
    assert got == {p["page_id"]: (p["url"], pick(p, "//div/a/@href")) for p in B.usable_pages(at)}
