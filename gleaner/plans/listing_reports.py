"""Reports on the search, board and classifieds layouts: seeds, pagers, rows, dates.

Each report reads only the pages of the site whose layout it understands
(a URL filter in the scan stage), parses those pages once in an Arrow UDF,
and does everything else with JVM expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.functions.dates import (
    all_matches_in,
    labelled_date_raw,
    parse_day_month_year,
    parse_month_day,
    target_day,
)
from gleaner.functions.patterns import DATE_SLASH, EMAIL_FULL, linear
from gleaner.functions.select import select_page, select_values
from gleaner.functions.urls import (
    form_encode,
    host_of,
    resolve_url,
    url_path,
    within_domains,
)
from gleaner.operators.listings import aligned_rows, zipped_pairs
from gleaner.operators.routing import bad_date_route, count_route, reply_url_rewrite
from gleaner.operators.runs import unbroken_runs
from gleaner.operators.seeds import at_seeds, keyword_seeds, offset_fanout, template_regex
from gleaner.plans.contact_jobs import DEFAULT_AS_OF
from gleaner.plans.contacts import (
    BOARD_CONTAINER,
    CL_RANGE,
    CL_ROW_FIELDS,
    CL_ROWS,
    CL_TOTAL,
    DATED_ROWS,
    PAGED_DATES,
    NUMBERED_URL,
    PAGED_LINKS,
    PAGED_PAGER,
    UNDATED_LINKS,
    board_rows,
    dated_search_listings,
    detail_dates,
    numbered_pages,
    pager_values,
    paged_result_pages,
    regional_seeds,
    search_pages,
    site_pages,
)
from gleaner.sources.checkpoint import cut_lineage, stored
from gleaner.sources.config import Site, Tables
from gleaner.sources.ledger import drop_known, entries_of
from gleaner.sources.pages import usable_pages

# Paths of the office directory's record pages: field name -> path.
OFFICE_RECORD_PATHS = {
    "description": "//span[@id='lblDescription']/text()",
    "jurisdictiontype": "//span[@id='lblJurisdictionType']",
    "agency": "//span[@id='lblUmbrellaAgency']/text()",
    "contactinfo": "//span[@id='lblContact']/p/text()",
    "links": "//span[@id='lblContacts']/p/a/@href",
}
# General-purpose paths for the select_values report.
DEFAULT_SELECT_PATHS = {
    "titles": "//title/text()",
    "headings": "//h1/text()",
    "links": "//a/@href",
    "inputs": "//input/@value",
}
BACKFILL_FIRST_DAY = "2024-01-01"
BACKFILL_LAST_DAY = "2024-01-28"


def _site(t: Tables, shape: str) -> Site:
    return t.main_site(shape)


def _domains(site: Site):
    return F.array(*[F.lit(d) for d in site.allowed_domains])


# ---------------------------------------------------------------- seeds and pagers


def keyword_seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    """One search URL per keyword for every site whose template takes only a keyword."""
    t = Tables(spark, folder)
    out = None
    for s in t.sites():
        if s.keyword_only_template:
            part = keyword_seeds(s, t.search_keywords).select(
                F.lit(s.site_id).cast("bigint").alias("site_id"), "keyword_id", "url"
            )
            out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "site_id bigint, keyword_id bigint, url string")


def regional_site_seeds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return regional_seeds(t.web_pages, _site(t, "classifieds"), t.search_keywords)


def page_number_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered result-page URLs for each stored first search page."""
    t = Tables(spark, folder)
    fan = paged_result_pages(t.web_pages, _site(t, "paged_search"), t.search_keywords)
    return fan.select("page_id", F.col("page_number").cast("int"), F.col("page_url").alias("url")).dropDuplicates(
        ["page_id", "page_number"]
    )


def seed_totals(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """Regional search pages with their host, keyword and pager total.

    The host and encoded keyword are read back out of each page URL with the
    template's pattern, and the parsed totals are matched to the keywords by
    an equi-join, so no page is paired with every keyword.
    """
    rx = template_regex(site.search_template)
    order = [m.group(1) for m in re.finditer(r"\{(site|kw)\}", site.search_template)]
    totals = pager_values(search_pages(pages, site)).dropDuplicates(["page_id"])
    totals = totals.withColumn("host", F.regexp_extract("url", rx, order.index("site") + 1))
    totals = totals.withColumn("_kw", F.regexp_extract("url", rx, order.index("kw") + 1))
    kws = keywords.select(
        F.col("keyword_id").cast("bigint").alias("keyword_id"),
        form_encode(F.col("keyword"), site.space_token or "+").alias("_kw"),
    )
    return totals.where(within_domains(F.col("host"), _domains(site))).join(kws, "_kw").drop("_kw")


def count_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route each regional search page by its total: read in place or paginate."""
    t = Tables(spark, folder)
    site = _site(t, "classifieds")
    routed = count_route(seed_totals(t.web_pages, site, t.search_keywords), "total", int(site.page_step or 100))
    return routed.select("page_id", "url", "total", "route").dropDuplicates(["page_id"])


def offset_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Offset result-page URLs of regional search pages with more than one page of results."""
    t = Tables(spark, folder)
    site = _site(t, "classifieds")
    s = seed_totals(t.web_pages, site, t.search_keywords).select("page_id", "url", "total").dropDuplicates(["page_id"])
    fan = offset_fanout(s, "total", int(site.page_step or 100))
    return fan.select("page_id", F.col("result_offset").cast("int"), F.col("page_url").alias("url"))


def classifieds_keyword_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest result total per region host and keyword, and how many snapshots had one."""
    t = Tables(spark, folder)
    s = seed_totals(t.web_pages, _site(t, "classifieds"), t.search_keywords).where(F.col("total").isNotNull())
    return s.groupBy("host", "keyword_id").agg(
        F.max(F.struct("fetched_at", "page_id", "total")).alias("_l"), F.count(F.lit(1)).alias("snapshots")
    ).select("host", "keyword_id", F.col("_l.total").alias("latest_total"), "snapshots")


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def result_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Result sizes read from every page's pager: total, row range and last page number."""
    pages = usable_pages(Tables(spark, folder).web_pages)
    sel = pages.select(
        "page_id",
        select_values("html", {"total": CL_TOTAL, "range": CL_RANGE, "pager": PAGED_PAGER}).alias("_p"),
    )
    total = _strip(F.get("_p.total", 0)).try_cast("int")
    rng = F.get("_p.range", 0)
    a = F.regexp_extract(rng, r"(\d+)\D+(\d+)", 1)
    b = F.regexp_extract(rng, r"(\d+)\D+(\d+)", 2)
    range_rows = F.when(a != "", b.try_cast("int") - a.try_cast("int") + 1)
    last = F.element_at(F.split(_strip(F.get("_p.pager", 0)), r"\s+"), -1).try_cast("int")
    out = sel.select("page_id", total.alias("total"), range_rows.alias("range_rows"), last.alias("last_token"))
    return out.where(
        F.col("total").isNotNull() | F.col("range_rows").isNotNull() | F.col("last_token").isNotNull()
    ).dropDuplicates(["page_id"])


# ---------------------------------------------------------------- keyword search listings


def zipped_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Link and labelled-date pairs of the dated-search result pages."""
    t = Tables(spark, folder)
    pairs = dated_search_listings(t.web_pages, _site(t, "dated_search"), t.search_keywords)
    return pairs.select("page_id", "href", "pos", "date_raw")


def unparsed_listing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pairs whose date is missing or does not parse (a quarantine report)."""
    t = Tables(spark, folder)
    pairs = dated_search_listings(t.web_pages, _site(t, "dated_search"), t.search_keywords)
    return pairs.where(F.col("posted").isNull()).select("page_id", "href", "date_raw")


def postings_per_day(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    pairs = dated_search_listings(pages, site, keywords).where(F.col("posted").isNotNull())
    urls = pairs.select("posted", resolve_url(F.col("url"), F.col("href")).alias("target")).distinct()
    return urls.groupBy("posted").agg(F.count(F.lit(1)).alias("postings"))


def reelcall_postings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posting links per posted date on the dated-search site."""
    t = Tables(spark, folder)
    return postings_per_day(t.web_pages, _site(t, "dated_search"), t.search_keywords)


def keyword_hits(pages: DataFrame, site: Site, keywords: DataFrame, link_path: str) -> DataFrame:
    links = search_pages(pages, site).select(
        "url", F.explode_outer(select_values("html", {"h": link_path})["h"]).alias("href")
    ).join(keyword_seeds(site, keywords), "url")
    links = links.withColumn("target", F.when(F.col("href").isNotNull(), resolve_url(F.col("url"), F.col("href"))))
    ok = within_domains(host_of("target"), _domains(site))
    hits = links.select("keyword_id", F.when(ok, F.col("target")).alias("target")).distinct()
    return hits.groupBy("keyword_id").agg(F.count("target").alias("hits")).select(
        F.lit(site.site_id).cast("bigint").alias("site_id"), "keyword_id", "hits"
    )


def keyword_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings each keyword's stored search pages link to, per search site."""
    t = Tables(spark, folder)
    out = None
    for s in t.sites():
        path = {"dated_search": DATED_ROWS + "/a/@href", "undated_search": UNDATED_LINKS}.get(s.shape)
        if path:
            part = keyword_hits(t.web_pages, s, t.search_keywords, path)
            out = part if out is None else out.unionByName(part)
    return out


def numbered_listings(pages: DataFrame, site: Site, keywords: DataFrame, keep=("page_id", "url")) -> DataFrame:
    """Link and slash-date pairs of the site's stored numbered result pages, whatever its pagers state."""
    pairs = zipped_pairs(
        numbered_pages(pages, site), PAGED_LINKS, PAGED_DATES, lambda x: all_matches_in(x, DATE_SLASH), keep=keep
    )
    seeds = keyword_seeds(site, keywords).select(F.col("url").alias("_seed"))
    return pairs.withColumn("_seed", F.regexp_extract("url", NUMBERED_URL, 1)).join(seeds, "_seed", "left_semi").drop("_seed")


def paged_listing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Link and slash-date pairs of numbered result pages (``seed&page=n``, n >= 1)."""
    t = Tables(spark, folder)
    site = _site(t, "paged_search")
    pairs = numbered_listings(t.web_pages, site, t.search_keywords)
    return pairs.select(
        "page_id", "href", "pos", F.col("text").alias("date_raw"), F.try_to_date("text", "M/d/yyyy").alias("posted")
    )


# ---------------------------------------------------------------- board


def _board(t: Tables) -> tuple[DataFrame, Site]:
    site = _site(t, "inline_board")
    return board_rows(t.web_pages, site), site


def board_date_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every slash date in the board's row headings, per snapshot, in order."""
    t = Tables(spark, folder)
    site = _site(t, "inline_board")
    boards = usable_pages(t.web_pages).where(F.col("url").isin(list(site.start_urls)))
    sel = boards.select("page_id", select_values("html", {"d": BOARD_CONTAINER + "/div/span/text()"})["d"].alias("_d"))
    out = sel.select("page_id", F.posexplode(all_matches_in("_d", DATE_SLASH)).alias("pos", "date_raw"))
    return out.select("page_id", (F.col("pos") + 1).cast("int").alias("pos"), "date_raw").dropDuplicates(
        ["page_id", "pos"]
    )


def board_row_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every address in each of the first board rows, with the row's raw date."""
    rows, _ = _board(Tables(spark, folder))
    out = rows.select("page_id", "row_num", "date_raw", F.posexplode("emails").alias("pos", "email"))
    return out.select("page_id", "row_num", (F.col("pos") + 1).cast("int").alias("pos"), "email", "date_raw")


def target_day_board_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days_back: int = 0) -> DataFrame:
    """Board rows posted exactly on the target day (``as_of`` minus ``days_back``)."""
    rows, _ = _board(Tables(spark, folder))
    return rows.where(F.col("posted") == target_day(as_of, days_back)).select("page_id", "row_num", "posted")


def new_rows_per_snapshot(fetches: DataFrame, rows: DataFrame) -> DataFrame:
    """Per board fetch, rows read and rows whose markup no earlier fetch showed.

    ``fetches`` lists every board fetch (page_id, fetched_at), so a fetch with
    no rows reports zero. Row markup is keyed by its SHA-256 digest; the first
    fetch of each digest is found by aggregation and joined back on (digest,
    first page), so a row repeated on every snapshot is never gathered into
    one group of raw rows.
    """
    keyed = cut_lineage(
        rows.select("page_id", "fetched_at", "row_num", "digest")
    )
    firsts = keyed.groupBy("digest").agg(F.min(F.struct("fetched_at", "page_id")).alias("_f")).select(
        "digest", F.col("_f.page_id").alias("page_id"), F.lit(True).alias("_new")
    )
    marked = keyed.join(firsts, ["digest", "page_id"], "left")
    counts = marked.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("rows"), F.count("_new").cast("int").alias("new_rows")
    )
    return fetches.join(counts, "page_id", "left").select(
        "page_id", "fetched_at", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("new_rows", F.lit(0)).alias("new_rows")
    )


def board_new_rows_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    site = _site(t, "inline_board")
    fetches = usable_pages(t.web_pages).where(F.col("url").isin(list(site.start_urls)))
    return new_rows_per_snapshot(fetches.select("page_id", "fetched_at").distinct(), board_rows(t.web_pages, site))


def backfill(rows: DataFrame, entries: DataFrame, first_day=BACKFILL_FIRST_DAY, last_day=BACKFILL_LAST_DAY) -> DataFrame:
    """Replay the board job for each day of a span: each address's first qualifying day."""
    dated = rows.where(F.col("posted").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    found = dated.select("posted", F.explode("emails").alias("email"))
    firsts = found.groupBy("email").agg(F.min("posted").alias("added_on"))
    return drop_known(firsts, entries)


def board_backfill_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows, _ = _board(t)
    return backfill(rows, entries_of(t.contact_ledger))


# ---------------------------------------------------------------- classifieds


def classifieds_p_rows(pages: DataFrame, site: Site, keep=("page_id", "url")) -> DataFrame:
    """Every row (p element) of the site's result pages: href and raw date."""
    rows = aligned_rows(site_pages(pages, site), CL_ROWS, "p", CL_ROW_FIELDS, keep=keep)
    return rows.select(
        *keep, F.col("row_num").alias("pos"), F.get("hrefs", 0).alias("href"), F.get("dates", 0).alias("date_raw")
    )


def classifieds_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of regional result pages, limited to the row count the pager's range states."""
    t = Tables(spark, folder)
    site = _site(t, "classifieds")
    sel = site_pages(t.web_pages, site).select(
        "page_id", select_page("html", {"range": CL_RANGE}, rows=(CL_ROWS, "p", CL_ROW_FIELDS, None)).alias("_p")
    )
    rng = F.get("_p.range", 0)
    a = F.regexp_extract(rng, r"(\d+)\D+(\d+)", 1)
    b = F.regexp_extract(rng, r"(\d+)\D+(\d+)", 2)
    limited = sel.select(
        "page_id", F.when(a != "", b.try_cast("int") - a.try_cast("int") + 1).alias("n"), F.col("_p._rows").alias("_rows")
    ).where(F.col("n") >= 1)
    rows = limited.select("page_id", "n", F.posexplode("_rows").alias("pos", "row"))
    rows = rows.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        F.get("row.hrefs", 0).alias("href"),
        F.get("row.dates", 0).alias("date_raw"),
        "n",
    )
    rows = rows.where((F.col("pos") <= F.col("n")) & (F.col("href").isNotNull() | F.col("date_raw").isNotNull()))
    return rows.select("page_id", "pos", "href", "date_raw").dropDuplicates(["page_id", "pos"])


def classifieds_row_dates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Year-less row dates read in the run's year (or the year before when later)."""
    t = Tables(spark, folder)
    rows = classifieds_p_rows(t.web_pages, _site(t, "classifieds")).where(F.col("date_raw").isNotNull())
    return rows.select("page_id", "pos", "date_raw", parse_month_day("date_raw", as_of).alias("posted"))


def bad_date_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Route rows with a readable 'Mon d' date to the listing, others to the detail page."""
    t = Tables(spark, folder)
    rows = classifieds_p_rows(t.web_pages, _site(t, "classifieds")).where(F.col("href").isNotNull())
    routed = bad_date_route(rows)
    return routed.select("page_id", "pos", resolve_url(F.col("url"), F.col("href")).alias("detail_url"), "route")


def reply_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Posting id and reply-page URL for every classifieds listing row with a link."""
    t = Tables(spark, folder)
    rows = classifieds_p_rows(t.web_pages, _site(t, "classifieds")).where(F.col("href").isNotNull())
    rows = reply_url_rewrite(rows.withColumn("target", resolve_url(F.col("url"), F.col("href"))), "target")
    return rows.select("page_id", "pos", "href", "posting_id", "reply_url")


def reply_form_address(spark: SparkSession, folder: str) -> DataFrame:
    """The first input value of each classifieds reply page, taken as it is."""
    t = Tables(spark, folder)
    spages = site_pages(t.web_pages, _site(t, "classifieds")).where(url_path("url").startswith("/reply/"))
    sel = spages.select("page_id", "url", F.get(select_values("html", {"v": "//div/ul//input/@value"})["v"], 0).alias("input_value"))
    return sel.where(F.col("input_value").isNotNull()).dropDuplicates(["page_id"])


def detail_page_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return detail_dates(site_pages(t.web_pages, _site(t, "classifieds"))).dropDuplicates(["page_id"])


# ---------------------------------------------------------------- records and generic selection


def office_records(pages: DataFrame, site: Site, keep=("page_id", "url")) -> DataFrame:
    """One record per detail page linked from the directory index and allowed by its rule,
    with the page's ``keep`` columns."""
    index = usable_pages(pages).where(F.col("url").isin(list(site.start_urls)))
    links = index.select("url", F.explode(select_values("html", {"a": "//a/@href"})["a"]).alias("href"))
    targets = links.select(resolve_url(F.col("url"), F.col("href")).alias("url"))
    allowed = within_domains(host_of("url"), _domains(site))
    if site.allow_pattern:
        allowed = allowed & F.col("url").rlike(site.allow_pattern)
    details = site_pages(pages, site).where(allowed)
    sel = details.select(*keep, select_values("html", OFFICE_RECORD_PATHS).alias("_r"))
    records = sel.select(*keep, *[F.col("_r." + k).alias(k) for k in OFFICE_RECORD_PATHS])
    return at_seeds(records.dropDuplicates(["page_id"]), targets)


def office_directory_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return office_records(t.web_pages, _site(t, "directory"))


def record_history(records: DataFrame) -> DataFrame:
    """Every version of each record, numbered from 1, with the time it held.

    ``records`` have ``url, page_id, fetched_at`` and the record's lists. A
    version lasts as long as successive fetches bring the same lists.
    """
    fields = list(OFFICE_RECORD_PATHS)
    records = stored(records)
    state = F.sha2(F.to_json(F.struct(*fields)), 256).alias("state")
    runs = unbroken_runs(records.select("url", "fetched_at", "page_id", state), "url")
    in_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    versions = runs.select(
        "url",
        "page_id",
        F.row_number().over(in_time).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        F.col("rows").alias("fetches"),
    )
    return versions.join(records.select("page_id", *fields), "page_id").select("url", "version", "valid_from", "valid_to", "fetches", *fields)


def office_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every film office's record, one row for each version."""
    t = Tables(spark, folder)
    return record_history(office_records(t.web_pages, _site(t, "directory"), keep=("page_id", "url", "fetched_at")))


def write_records(records: DataFrame, path: str, fmt: str = "json") -> None:
    """Write records unchanged (JSON lines by default) to a new output folder."""
    records.write.mode("errorifexists").format(fmt).save(path)


def select_values_report(spark: SparkSession, folder: str, paths: dict | None = None) -> DataFrame:
    """Evaluate named paths on every usable page: one array column per path."""
    paths = paths or DEFAULT_SELECT_PATHS
    pages = usable_pages(Tables(spark, folder).web_pages)
    sel = pages.select("page_id", "url", select_values("html", paths).alias("_s"))
    return sel.select("page_id", "url", *[F.col("_s." + k).alias(k) for k in paths]).dropDuplicates(["page_id"])


def page_title_values(spark: SparkSession, folder: str) -> DataFrame:
    """The title text nodes of every usable page (empty list when none)."""
    pages = usable_pages(Tables(spark, folder).web_pages)
    sel = pages.select("page_id", select_values("html", {"titles": "//title/text()"})["titles"].alias("titles"))
    return sel.dropDuplicates(["page_id"])


def _listings_by_layout(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listing rows of every site layout with the result page's fetch time.

    Columns: page_id, fetched_at, pos, href, url (the result page), date_raw,
    posted, site. Keyword-search pairs, numbered result pages, board rows,
    classifieds rows and undated search hits are read with their layout's
    rules.
    """
    pages, kws = t.web_pages, t.search_keywords
    keep = ("page_id", "url", "fetched_at")
    cols = ["page_id", "fetched_at", "pos", "href", "url", "date_raw", "posted"]
    parts = []
    for s in t.sites():
        if s.shape == "dated_search":
            d = zipped_pairs(search_pages(pages, s), DATED_ROWS + "/a/@href", DATED_ROWS + "/span/text()", keep=keep)
            d = at_seeds(d, keyword_seeds(s, kws)).withColumn("date_raw", labelled_date_raw("text")).withColumn("posted", parse_day_month_year("date_raw"))
        elif s.shape == "paged_search":
            d = numbered_listings(pages, s, kws, keep)
            d = d.withColumn("date_raw", F.col("text")).withColumn("posted", F.try_to_date("text", "M/d/yyyy"))
        elif s.shape == "inline_board":
            d = board_rows(pages, s).select(
                "page_id", "fetched_at", F.col("row_num").alias("pos"), F.lit(None).cast("string").alias("href"),
                "url", "date_raw", "posted",
            )
        elif s.shape == "classifieds":
            d = classifieds_p_rows(pages, s, keep=keep).withColumn("posted", parse_month_day("date_raw", as_of))
        elif s.shape == "undated_search":
            h = search_pages(pages, s).select(
                *keep, F.posexplode(select_values("html", {"h": UNDATED_LINKS})["h"]).alias("pos", "href")
            )
            d = at_seeds(h, keyword_seeds(s, kws)).select(
                *keep, (F.col("pos") + 1).cast("int").alias("pos"), "href",
                F.lit(None).cast("string").alias("date_raw"), F.lit(None).cast("date").alias("posted"),
            )
        else:
            continue
        parts.append(d.select(*cols).withColumn("site", F.lit(s.site_name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["page_id", "pos", "site"])


def unified_listings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One listings table across the board layouts.

    Columns: page_id, pos, href, url (the link resolved against its page; the
    page itself for board rows), date_raw, posted, site.
    """
    rows = _listings_by_layout(Tables(spark, folder), as_of)
    target = F.when(F.col("href").isNotNull(), resolve_url(F.col("url"), F.col("href"))).otherwise(F.col("url"))
    return rows.select("page_id", "pos", "href", target.alias("url"), "date_raw", "posted", "site")


def posting_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """How long each posting stays listed: per site and posting URL (a result
    row's resolved link), the first and last fetch of a result page listing
    it and how many result snapshots list it."""
    rows = _listings_by_layout(Tables(spark, folder)).where(F.col("href").isNotNull())
    links = rows.select("site", resolve_url(F.col("url"), F.col("href")).alias("url"), "page_id", "fetched_at").distinct()
    return links.groupBy("site", "url").agg(
        F.min("fetched_at").alias("first_listed"),
        F.max("fetched_at").alias("last_listed"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def stale_seeds(pages: DataFrame, sites: list, keywords: DataFrame, as_of, max_age_days: int) -> DataFrame:
    """Keyword search URLs of keyword-only sites with their newest usable fetch,
    flagged ``stale`` when missing or fetched before ``as_of`` minus the age."""
    parts = []
    for s in sites:
        if s.keyword_only_template:
            parts.append(keyword_seeds(s, keywords).select(F.lit(s.site_id).cast("bigint").alias("site_id"), "keyword_id", "url"))
    if not parts:
        return pages.sparkSession.createDataFrame([], "site_id bigint, keyword_id bigint, url string, last_fetched timestamp, stale boolean")
    seeds = parts[0]
    for p in parts[1:]:
        seeds = seeds.unionByName(p)
    fetched = usable_pages(pages).join(seeds.select("url"), "url", "left_semi").groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched")
    )
    cutoff = F.to_timestamp(F.date_sub(F.to_date(F.lit(str(as_of))), int(max_age_days)))
    out = seeds.join(fetched, "url", "left")
    return out.select(
        "site_id", "keyword_id", "url", "last_fetched",
        (F.col("last_fetched").isNull() | (F.col("last_fetched") < cutoff)).alias("stale"),
    )


def stale_seed_pages(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, max_age_days: int = 7) -> DataFrame:
    """Search URLs to fetch again: missing from the store or older than the allowed age."""
    t = Tables(spark, folder)
    return stale_seeds(t.web_pages, t.sites(), t.search_keywords, as_of, max_age_days)


def shared_contacts(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Per site and address: on how many distinct postings it appears and what
    share of the site's stored postings that is.

    Postings are the resolved links of listing rows that have a usable stored
    page. Addresses are matched in the JVM on the posting pages; everything
    after the match is narrow, and counts are partial aggregations, so one
    agency address on a large share of postings is not gathered in one task.
    """
    postings = listings.where(F.col("href").isNotNull()).select(
        "site", resolve_url(F.col("url"), F.col("href")).alias("url")
    ).distinct()
    stored = usable_pages(pages).select(
        "url", F.explode_outer(F.regexp_extract_all("html", F.lit(linear(EMAIL_FULL)), 1)).alias("email")
    )
    found = postings.join(stored, "url", "inner").distinct()
    totals = found.groupBy("site").agg(F.countDistinct("url").alias("_all"))
    per = found.where(F.col("email").isNotNull()).groupBy("site", "email").agg(F.countDistinct("url").alias("postings"))
    return per.join(totals, "site").select(
        F.col("site").alias("site_name"), "email", "postings", (F.col("postings") / F.col("_all")).alias("share")
    )


def shared_contact_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that appear on many postings of a site (agency inboxes), with their share."""
    t = Tables(spark, folder)
    return shared_contacts(t.web_pages, _listings_by_layout(t))
