"""The contact jobs: new addresses from job-board postings, one job per layout.

Every job follows the same dataflow over the page store:

    configuration -> seed URLs -> result pages -> (link, date) rows
      -> keep the target day -> detail pages -> addresses -> drop known ones

Following a link is a join on the exact URL. Addresses are matched in the
JVM on every page of the site and then joined to the wanted detail URLs as
narrow rows, so page bodies are never shuffled. HTML is parsed (in one Arrow
UDF per page) only where a layout has to be read: result pages, boards,
reply forms and detail-page dates.

Each job returns the new addresses; ``gleaner.sources.ledger.append_to_ledger``
appends them, after which a second run on the same input returns nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.dates import (
    all_matches_in,
    as_date,
    first_match_in,
    labelled_date_raw,
    parse_day_month_year,
    parse_iso,
    parse_month_day,
    parse_month_day_year,
)
from gleaner.functions.patterns import DATE_ISO, DATE_SLASH, EMAIL_DIGITS, EMAIL_NARROW, linear
from gleaner.functions.select import select_page, select_values
from gleaner.functions.urls import fill_template, form_encode, host_of, last_segment_id, resolve_url, within_domains
from gleaner.operators.emails import all_emails, drop_blocked, first_email
from gleaner.operators.listings import aligned_rows, zipped_pairs
from gleaner.operators.routing import target_date_filter
from gleaner.operators.seeds import (
    at_seeds,
    keyword_seeds,
    offset_fanout,
    page_number_fanout,
    template_regex,
    with_each_keyword,
)
from gleaner.sources.checkpoint import stored
from gleaner.sources.config import Site
from gleaner.sources.ledger import drop_known
from gleaner.sources.pages import likely_at, on_site, usable_pages

# Layout paths of the dated-search results: rows under the results wrapper.
DATED_ROWS = '//*[@id="resultswrapper"]/section/div/div/div/div'
# Layout paths of the paged-search results.
PAGED_MAIN = '//*[@id="main-content"]'
PAGED_PAGER = PAGED_MAIN + "/div[3]/div/text()"
PAGED_LINKS = PAGED_MAIN + "/div/div/div/h4/a/@href"
PAGED_DATES = PAGED_MAIN + "/div[2]/div/div/div/footer/span/text()"
NUMBERED_URL = r"^(.*)&page=([1-9]\d*)$"
# Layout of the single board page: one div per posting.
BOARD_CONTAINER = '//*[@id="mainContent"]'
BOARD_FIELDS = {"dates": "span/text()", "texts": "div/text()"}
# Layout of the undated-search results.
UNDATED_LINKS = '//*[@class="results_title"]/a/@href'
# Layout of the regional classifieds: site directory, result pager, rows,
# detail-page time stamps and the reply form.
CL_REGIONS = '//*[@id="pagecontainer"]/section/div/div/ul/li/a/@href'
CL_TOC = '//*[@id="toc_rows"]'
CL_TOTAL = CL_TOC + "/div[1]/div/span[2]/span[3]/span/text()"
CL_RANGE = CL_TOC + "/div[1]/div/span[2]/span[1]/text()"
CL_ROWS = CL_TOC + "/div[2]"
CL_ROW_FIELDS = {"hrefs": "span[2]/a/@href", "dates": "span[2]/span/text()"}
CL_DETAIL = '//*[@id="pagecontainer"]/section/section[2]/div[2]'
CL_DETAIL_P3 = CL_DETAIL + "/p[3]/time/text()"
CL_DETAIL_P2 = CL_DETAIL + "/p[2]/time/text()"
CL_REPLY_VALUE = "//div/ul//input/@value"


def _domains(site: Site):
    return F.array(*[F.lit(d) for d in site.allowed_domains]) if site.allowed_domains else F.array().cast(
        "array<string>"
    )


def site_pages(pages: DataFrame, site: Site) -> DataFrame:
    """Usable snapshots on the site's hosts (a URL filter before any parsing)."""
    return on_site(usable_pages(pages), site.allowed_domains)


def search_pages(pages: DataFrame, site: Site) -> DataFrame:
    """The site's pages at a URL of its search template, for any keyword."""
    return site_pages(pages, site).where(F.col("url").rlike(template_regex(site.search_template)))


def allowed_targets(df: DataFrame, site: Site, base: str = "url", href: str = "href") -> DataFrame:
    """Resolve ``href`` against ``base`` as ``target`` and keep allowed hosts."""
    df = df.withColumn("target", resolve_url(F.col(base), F.col(href)))
    return df.where(within_domains(host_of("target"), _domains(site)))


def _addresses_at(targets: DataFrame, found: DataFrame) -> DataFrame:
    """Addresses found on pages at the target URLs, with the smallest target.

    A semi join: repeated targets cannot multiply rows, so they are not
    deduplicated first.
    """
    hits = found.join(targets.select(F.col("target").alias("url")), "url", "left_semi")
    return hits.groupBy("email").agg(F.min("url").alias("source_url"))


# ---------------------------------------------------------------- dated search


def dated_search_listings(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """Zipped (link, date text) pairs of the keyword search pages, dates parsed."""
    pairs = zipped_pairs(search_pages(pages, site), DATED_ROWS + "/a/@href", DATED_ROWS + "/span/text()")
    return at_seeds(pairs, keyword_seeds(site, keywords)).withColumn("date_raw", labelled_date_raw("text")).withColumn(
        "posted", parse_day_month_year("date_raw")
    )


def dated_search(pages: DataFrame, site: Site, keywords: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """New addresses (first narrow match per detail page) of postings dated ``as_of``."""
    listings = dated_search_listings(pages, site, keywords).where(F.col("posted") == as_date(as_of))
    targets = allowed_targets(listings, site)
    found = first_email(site_pages(pages, site), EMAIL_NARROW, dedup=False)
    return drop_known(_addresses_at(targets, found), entries)


# ---------------------------------------------------------------- paged search


def paged_result_counts(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """The number of result pages that each stored seed page's pager states, as ``pages``."""
    pager = search_pages(pages, site).select(
        "page_id", "url", F.get(select_values("html", {"pager": PAGED_PAGER})["pager"], 0).alias("_first")
    )
    last_token = F.element_at(F.split(F.regexp_replace("_first", r"^\s+|\s+$", ""), r"\s+"), -1)
    counts = pager.select("page_id", "url", last_token.try_cast("int").alias("pages"))
    return at_seeds(counts, keyword_seeds(site, keywords))


def paged_result_pages(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """Numbered result-page URLs ``seed&page=i`` for i = 1..N of each seed page."""
    return page_number_fanout(paged_result_counts(pages, site, keywords), "pages")


def numbered_pages(pages: DataFrame, site: Site) -> DataFrame:
    """The site's pages at ``<search URL>&page=<number>``."""
    search_url = F.regexp_extract("url", NUMBERED_URL, 1)
    return site_pages(pages, site).where(search_url.rlike(template_regex(site.search_template)))


def paged_listings(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """Zipped (link, slash date) pairs of every numbered result page up to its seed's last.

    The seed and the number are read from the page's own URL, and only the
    parsed pairs are joined to the page counts.
    """
    pairs = zipped_pairs(
        numbered_pages(pages, site),
        PAGED_LINKS,
        PAGED_DATES,
        texts_to_values=lambda texts: all_matches_in(texts, DATE_SLASH),
    )
    counts = paged_result_counts(pages, site, keywords).groupBy(F.col("url").alias("_seed")).agg(
        F.max("pages").alias("_last")
    )
    pairs = pairs.withColumn("_seed", F.regexp_extract("url", NUMBERED_URL, 1))
    number = F.regexp_extract("url", NUMBERED_URL, 2).try_cast("int")
    pairs = pairs.join(counts, "_seed").where(number <= F.col("_last")).drop("_seed", "_last")
    return pairs.withColumnRenamed("text", "date_raw").withColumn("posted", parse_month_day_year("date_raw"))


def paged_search(
    pages: DataFrame, site: Site, keywords: DataFrame, entries: DataFrame, blocked: DataFrame, as_of
) -> DataFrame:
    """New, unblocked addresses (every narrow match) of postings dated ``as_of``."""
    listings = paged_listings(pages, site, keywords).where(F.col("posted") == as_date(as_of))
    targets = allowed_targets(listings, site)
    found = drop_blocked(all_emails(site_pages(pages, site), EMAIL_NARROW, dedup=False), blocked)
    return drop_known(_addresses_at(targets, found), entries)


# ---------------------------------------------------------------- inline board


def board_rows(pages: DataFrame, site: Site, keep=("page_id", "url", "fetched_at")) -> DataFrame:
    """Rows 1..row_limit of the board pages, with raw date, date and addresses."""
    boards = usable_pages(pages).where(F.col("url").isin(list(site.start_urls)))
    rows = aligned_rows(boards, BOARD_CONTAINER, "div", BOARD_FIELDS, site.row_limit, keep=keep)
    return (
        rows.withColumn("date_raw", first_match_in("dates", DATE_SLASH))
        .withColumn("posted", parse_month_day_year("date_raw"))
        .withColumn("emails", all_matches_in("texts", linear(EMAIL_DIGITS)))
    )


def inline_board(pages: DataFrame, site: Site, entries: DataFrame, as_of, days_back: int = 0) -> DataFrame:
    """New addresses printed in board rows dated ``as_of`` minus ``days_back``."""
    rows = target_date_filter(board_rows(pages, site), "posted", as_of, days_back)
    found = rows.select("page_id", F.explode("emails").alias("email"))
    firsts = found.groupBy("email").agg(F.min("page_id").alias("first_page_id"))
    return drop_known(firsts, entries)


# ---------------------------------------------------------------- undated search


def undated_search(pages: DataFrame, site: Site, keywords: DataFrame, entries: DataFrame) -> DataFrame:
    """New addresses (first narrow match) on every search hit; no date filter."""
    hits = search_pages(pages, site).select(
        "url", F.explode(select_values("html", {"h": UNDATED_LINKS})["h"]).alias("href")
    )
    targets = allowed_targets(at_seeds(hits, keyword_seeds(site, keywords)), site)
    found = first_email(site_pages(pages, site), EMAIL_NARROW, dedup=False)
    return drop_known(_addresses_at(targets, found), entries)


# ---------------------------------------------------------------- classifieds


def regional_hosts(pages: DataFrame, site: Site) -> DataFrame:
    """Distinct allowed region hosts linked from the site directory pages."""
    directory = usable_pages(pages).where(F.col("url").isin(list(site.start_urls)))
    links = directory.select("url", F.explode(select_values("html", {"r": CL_REGIONS})["r"]).alias("href"))
    links = links.withColumn("region_host", host_of(resolve_url(F.col("url"), F.col("href"))))
    return links.where(within_domains(F.col("region_host"), _domains(site))).select("region_host").distinct()


def regional_seeds(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """One search URL per region host and keyword (keywords are broadcast)."""
    return _regional_seed_urls(regional_hosts(pages, site), keywords, site)


def _regional_seed_urls(regions: DataFrame, keywords: DataFrame, site: Site) -> DataFrame:
    url = fill_template(
        F.lit(site.search_template),
        site=F.concat(F.lit("http://"), F.col("region_host")),
        kw=form_encode(F.col("keyword"), site.space_token or "+"),
    )
    return with_each_keyword(regions, keywords).select("region_host", "keyword_id", url.alias("url"))


def pager_values(pages: DataFrame, keep=("page_id", "url", "fetched_at")) -> DataFrame:
    """Total and row range read from each classifieds result page's pager."""
    sel = pages.select(*keep, select_values("html", {"total": CL_TOTAL, "range": CL_RANGE}).alias("_p"))
    total = F.regexp_replace(F.get("_p.total", 0), r"^\s+|\s+$", "").try_cast("int")
    first_range = F.get("_p.range", 0)
    a = F.regexp_extract(first_range, r"(\d+)\D+(\d+)", 1)
    b = F.regexp_extract(first_range, r"(\d+)\D+(\d+)", 2)
    range_rows = F.when(a != "", b.try_cast("int") - a.try_cast("int") + 1)
    return sel.select(*keep, total.alias("total"), range_rows.alias("range_rows"))


def classifieds_facts(pages: DataFrame, site: Site) -> DataFrame:
    """What the site's directory and result pages say, from one parse of each.

    Pager total and row range, result rows (first link and first date text of
    each) and the region links of directory pages. Posting and reply pages,
    most of the site, are left to the steps that know which ones they need.
    The result is narrow (no HTML) and is cut from its lineage.
    """
    result_page = template_regex(site.search_template).removesuffix("$") + r"(&s=\d+)?$"
    read = site_pages(pages, site).where(F.col("url").isin(list(site.start_urls)) | F.col("url").rlike(result_page))
    paths = {"total": CL_TOTAL, "range": CL_RANGE, "regions": CL_REGIONS}
    sel = read.select("page_id", "url", select_page("html", paths, rows=(CL_ROWS, "p", CL_ROW_FIELDS, None)).alias("_f"))
    first_range = F.get("_f.range", 0)
    a = F.regexp_extract(first_range, r"(\d+)\D+(\d+)", 1)
    b = F.regexp_extract(first_range, r"(\d+)\D+(\d+)", 2)
    facts = sel.select(
        "page_id",
        "url",
        F.regexp_replace(F.get("_f.total", 0), r"^\s+|\s+$", "").try_cast("int").alias("total"),
        F.when(a != "", b.try_cast("int") - a.try_cast("int") + 1).alias("range_rows"),
        F.transform(
            "_f._rows", lambda r: F.struct(F.get(r["hrefs"], 0).alias("href"), F.get(r["dates"], 0).alias("date_raw"))
        ).alias("rows"),
        F.col("_f.regions").alias("region_links"),
    )
    return stored(facts.dropDuplicates(["page_id"]))


def regional_hosts_from(facts: DataFrame, site: Site) -> DataFrame:
    links = facts.where(F.col("url").isin(list(site.start_urls))).select(
        "url", F.explode("region_links").alias("href")
    )
    links = links.withColumn("region_host", host_of(resolve_url(F.col("url"), F.col("href"))))
    return links.where(within_domains(F.col("region_host"), _domains(site))).select("region_host")


def classifieds_listing_pages(facts: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """Result pages to read and how many rows of each: (page_id, n).

    A seed page with up to ``page_step`` results is read in place for
    ``total`` rows; a larger one is read with its offset pages, each for the
    rows its own range states. A seed page without a total is dropped. Every
    snapshot goes by its own total or range.
    """
    step = int(site.page_step or 100)
    seeds = _regional_seed_urls(regional_hosts_from(facts, site), keywords, site).select("url")
    seed_facts = facts.join(seeds, "url", "left_semi").where(F.col("total").isNotNull())
    in_place = seed_facts.where(F.col("total") <= step).select("page_id", F.col("total").alias("n"))
    offsets = offset_fanout(seed_facts, "total", step).select(F.col("page_url").alias("url"))
    offset_pages = facts.join(offsets, "url", "left_semi").select("page_id", F.col("range_rows").alias("n"))
    return in_place.unionByName(offset_pages).where(F.col("n") >= 1).groupBy("page_id").agg(F.max("n").alias("n"))


def classifieds_rows(facts: DataFrame, site: Site, keywords: DataFrame, as_of) -> DataFrame:
    """Listing rows of the pages to read: (page_id, url, row_num, href, date_raw, posted)."""
    plan = classifieds_listing_pages(facts, site, keywords)
    read = facts.select("page_id", "url", "rows").join(plan, "page_id", "inner")
    rows = read.select("page_id", "url", "n", F.posexplode("rows").alias("pos", "row"))
    rows = rows.withColumn("row_num", (F.col("pos") + 1).cast("int")).where(F.col("row_num") <= F.col("n"))
    return rows.select(
        "page_id",
        "url",
        "row_num",
        F.col("row.href").alias("href"),
        F.col("row.date_raw").alias("date_raw"),
        parse_month_day(F.col("row.date_raw"), as_of).alias("posted"),
    )


def detail_dates(pages: DataFrame) -> DataFrame:
    """Posting dates read from detail pages: the first ISO date in the third
    paragraph's time, or in the second's when the third has none."""
    sel = pages.select(
        "page_id", "url", select_values("html", {"p3": CL_DETAIL_P3, "p2": CL_DETAIL_P2}).alias("_d")
    )
    p3 = first_match_in("_d.p3", DATE_ISO)
    p2 = first_match_in("_d.p2", DATE_ISO)
    return sel.select(
        "page_id",
        "url",
        parse_iso(F.coalesce(p3, p2)).alias("posted"),
        F.when(p3.isNotNull(), F.lit("p3")).when(p2.isNotNull(), F.lit("p2")).alias("source"),
    ).where(F.col("posted").isNotNull())


def classifieds(pages: DataFrame, site: Site, keywords: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """New reply addresses of postings dated ``as_of`` across regions and keywords."""
    day = as_date(as_of)
    facts = classifieds_facts(pages, site)
    rows = classifieds_rows(facts, site, keywords, as_of).where(F.col("href").isNotNull())
    rows = allowed_targets(rows, site)
    dated = rows.where(F.col("posted") == day).select("target")
    undated = rows.where(F.col("posted").isNull()).select(F.col("target").alias("url"))
    own = site_pages(pages, site)
    recovered = detail_dates(own.where(likely_at(undated))).where(F.col("posted") == day)
    recovered = recovered.join(undated, "url", "left_semi").select(F.col("url").alias("target"))
    targets = stored(dated.unionByName(recovered).distinct())
    replies = targets.select(
        F.concat(F.lit("http://"), host_of("target"), F.lit("/reply/"), last_segment_id("target")).alias("url")
    )
    value = F.get(select_values("html", {"v": CL_REPLY_VALUE})["v"], 0)
    values = own.where(likely_at(replies)).select("url", value.alias("email")).join(replies, "url", "left_semi")
    found = values.where(F.col("email").isNotNull()).select("email").distinct()
    return drop_known(found, entries)
