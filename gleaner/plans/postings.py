"""Every posting that keyword searches list, over all boards and days.

The boards' pages are read once: one parse takes what each page's layout has to
offer, and the addresses are matched in the same pass. What that leaves is
narrow. Result pages are joined to the keywords that lead to them, their links
become postings, and dates and addresses that stand on other pages join late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.dates import (
    all_matches_in,
    as_date,
    first_match,
    first_match_in,
    parse_day_month_year,
    parse_iso,
    parse_month_day,
    parse_month_day_year,
)
from gleaner.functions.patterns import DATE_ISO, DATE_LABELLED, DATE_SLASH, EMAIL_NARROW, linear
from gleaner.functions.select import select_by_layout
from gleaner.functions.urls import fill_template, form_encode, host_of, last_segment_id, resolve_url, within_domains
from gleaner.operators.seeds import keyword_seeds, offset_fanout, page_number_fanout, template_regex, with_each_keyword
from gleaner.plans.contacts import (
    CL_DETAIL_P2,
    CL_DETAIL_P3,
    CL_RANGE,
    CL_REGIONS,
    CL_REPLY_VALUE,
    CL_ROW_FIELDS,
    CL_ROWS,
    CL_TOTAL,
    DATED_ROWS,
    PAGED_DATES,
    PAGED_LINKS,
    PAGED_PAGER,
    UNDATED_LINKS,
)
from gleaner.sources.checkpoint import stored
from gleaner.sources.config import Site, Tables
from gleaner.sources.ledger import entries_of
from gleaner.sources.pages import is_usable, usable_pages

CATALOG_AS_OF = "2024-02-10"
HARVEST_AS_OF = "2024-01-15"

#: What a result page, directory, posting or reply page of each layout has to offer.
LAYOUTS = {
    "dated_search": {"links": DATED_ROWS + "/a/@href", "texts": DATED_ROWS + "/span/text()"},
    "paged_search": {"links": PAGED_LINKS, "texts": PAGED_DATES, "total": PAGED_PAGER},
    "undated_search": {"links": UNDATED_LINKS},
    "classifieds": {
        "links": CL_REGIONS,
        "total": CL_TOTAL,
        "range": CL_RANGE,
        "third": CL_DETAIL_P3,
        "second": CL_DETAIL_P2,
        "reply": CL_REPLY_VALUE,
    },
}
ROWS = {"classifieds": (CL_ROWS, "p", CL_ROW_FIELDS)}
SEARCHES = tuple(LAYOUTS)

#: Why a job looks up a URL; the first of these counts if several apply.
ROLES = ("entry", "results", "detail", "reply")

RANGE = r"(\d+)\D+(\d+)"


def union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def search_sites(tables: Tables) -> list[Site]:
    return [tables.main_site(shape) for shape in SEARCHES]


def with_site(pages: DataFrame, sites: list[Site]) -> DataFrame:
    """Each page with the ``site`` it belongs to, and whether its markup is needed (``parsed``).

    Postings of keyword boards are only searched for addresses; classifieds
    carry dates and reply addresses in their markup.
    """
    choices = []
    for site in sites:
        domains = F.array(*(F.lit(d) for d in site.allowed_domains)).cast("array<string>")
        search = F.col("url").rlike(template_regex(site.search_template).removesuffix("$") + r"(&page=\d+)?$")
        parsed = search | F.lit(site.shape == "classifieds")
        own = F.struct(F.lit(site.site_id).cast("bigint").alias("site_id"), F.lit(site.shape).alias("shape"), parsed.alias("parsed"))
        entry = F.col("url").isin(list(site.start_urls))
        choices.append(F.when(within_domains(host_of("url"), domains) | search | entry, own))
    return pages.withColumn("site", F.explode(F.array_compact(F.array(*choices))))


def read_boards(pages: DataFrame, sites: list[Site]) -> DataFrame:
    """What all usable pages of the sites offer: one narrow row a page, from one parse.

    ``links`` with ``dates`` by position (null if invalid), ``total`` (results,
    or result pages), ``range_rows``, ``rows`` of classifieds, ``recovered``
    (the date of a posting page), ``reply`` and ``emails``.
    """
    shape = F.col("site.shape")
    read = select_by_layout(F.when(F.col("site.parsed"), F.col("html")), shape, LAYOUTS, ROWS)
    emails = F.regexp_extract_all("html", F.lit(linear(EMAIL_NARROW)), 1)
    found = with_site(usable_pages(pages), sites).select(
        "page_id", "url", "site", read.alias("f"), F.when(shape != "classifieds", emails).alias("emails")
    )
    labelled = F.transform("f.texts", lambda t: parse_day_month_year(first_match(t, DATE_LABELLED)))
    slashed = F.transform(all_matches_in("f.texts", DATE_SLASH), parse_month_day_year)
    total = F.regexp_replace(F.get("f.total", 0), r"^\s+|\s+$", "")
    from_row, to_row = (F.regexp_extract(F.get("f.range", 0), RANGE, i).try_cast("int") for i in (1, 2))
    facts = found.select(
        "page_id",
        "url",
        "site.site_id",
        "f.links",
        F.when(shape == "dated_search", labelled).when(shape == "paged_search", slashed).alias("dates"),
        F.element_at(F.split(total, r"\s+"), -1).try_cast("int").alias("last_number"),
        total.try_cast("int").alias("total"),
        (to_row - from_row + 1).alias("range_rows"),
        F.transform("f._rows", lambda r: F.struct(F.get(r["hrefs"], 0).alias("href"), F.get(r["dates"], 0).alias("date"))).alias("rows"),
        parse_iso(F.coalesce(first_match_in("f.third", DATE_ISO), first_match_in("f.second", DATE_ISO))).alias("recovered"),
        F.get("f.reply", 0).alias("reply"),
        "emails",
    )
    return stored(facts.dropDuplicates(["page_id", "site_id"]))


def result_urls(facts: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """``keyword_id, url, role`` of every page that a site's searches start at or go on to."""
    own = facts.where(F.col("site_id") == site.site_id)
    if site.shape != "classifieds":
        seeds = keyword_seeds(site, keywords)
        entry = seeds.select("keyword_id", "url", F.lit("entry").alias("role"))
        if site.shape != "paged_search":
            return entry
        last = own.join(seeds, "url").groupBy("keyword_id", "url").agg(F.max("last_number").alias("last"))
        return entry.unionByName(page_number_fanout(last, "last").select("keyword_id", F.col("page_url").alias("url"), F.lit("results").alias("role")))
    regions = own.where(F.col("url").isin(list(site.start_urls))).select("url", F.explode("links").alias("href"))
    regions = allowed(regions.select(resolve_url(F.col("url"), F.col("href")).alias("url")), site)
    place = F.concat(F.lit("http://"), F.col("region"))
    url = fill_template(F.lit(site.search_template), site=place, kw=form_encode(F.col("keyword"), site.space_token or "+"))
    seeds = with_each_keyword(regions.select(host_of("url").alias("region")).distinct(), keywords)
    seeds = stored(seeds.select(F.col("keyword_id").cast("bigint"), url.alias("url")))
    totals = own.join(seeds, "url").groupBy("keyword_id", "url").agg(F.max("total").alias("total"))
    later = offset_fanout(totals, "total", int(site.page_step or 100)).where("result_offset > 0")
    return seeds.withColumn("role", F.lit("entry")).unionByName(
        later.select("keyword_id", F.col("page_url").alias("url"), F.lit("results").alias("role"))
    )


def allowed(rows: DataFrame, site: Site) -> DataFrame:
    """Rows whose ``url`` is on one of the site's hosts."""
    domains = F.array(*(F.lit(d) for d in site.allowed_domains)).cast("array<string>")
    return rows.where(within_domains(host_of("url"), domains))


def dated_links(facts: DataFrame) -> DataFrame:
    """``page_id, page_url, href, posted`` of every link; a repeated one has the date of its last partner."""
    partners = F.least(F.size("links"), F.size("dates"))
    links = facts.select("page_id", "url", partners.alias("partners"), "dates", F.posexplode("links").alias("pos", "href"))
    partner = F.when(F.col("pos") < F.col("partners"), F.struct("pos", F.get("dates", F.col("pos")).alias("date")))
    return links.groupBy("page_id", F.col("url").alias("page_url"), "href").agg(F.max(partner)["date"].alias("posted"))


def classifieds_links(facts: DataFrame, lookups: DataFrame, site: Site, as_of) -> DataFrame:
    """``keyword_id, page_url, href, posted`` of the rows that each result page states it has.

    A first page with more results than fit goes by its own range like the later ones.
    """
    step = int(site.page_step or 100)
    pages = facts.join(lookups, "url")
    large = pages.where("role = 'entry'").where(F.col("total") > step).select("keyword_id", "url").distinct()
    small = F.when((F.col("role") == "entry") & (F.col("total") <= step), F.col("total"))
    pages = pages.join(large.withColumn("large", F.lit(True)), ["keyword_id", "url"], "left")
    ranged = F.when((F.col("role") == "results") | F.col("large"), F.col("range_rows"))
    pages = pages.select("keyword_id", "url", "rows", F.greatest(small, ranged).alias("n"))
    rows = pages.select("keyword_id", F.col("url").alias("page_url"), "n", F.posexplode("rows").alias("pos", "row")).where("pos < n")
    return rows.select("keyword_id", "page_url", "row.href", parse_month_day(F.col("row.date"), as_of).alias("posted")).where("href is not null")


def listings(facts: DataFrame, lookups: dict[int, DataFrame], sites: list[Site], as_of) -> DataFrame:
    """``site_id, keyword_id, url, posted``: every posting link on a result page, as far as it stays on the site."""
    parts = []
    for site in sites:
        own = facts.where(F.col("site_id") == site.site_id)
        if site.shape == "classifieds":
            links = classifieds_links(own, lookups[site.site_id], site, as_of)
        else:
            read = lookups[site.site_id].where(F.col("role") == ("results" if site.shape == "paged_search" else "entry"))
            links = dated_links(own).join(read.select("keyword_id", F.col("url").alias("page_url")), "page_url")
        links = links.select("keyword_id", resolve_url(F.col("page_url"), F.col("href")).alias("url"), "posted")
        parts.append(allowed(links, site).withColumn("site_id", F.lit(site.site_id).cast("bigint")))
    return stored(union(parts).distinct())


def reply_url(url: str) -> Column:
    return F.concat(F.lit("http://"), host_of(url), F.lit("/reply/"), last_segment_id(url))


def taken(facts: DataFrame, sites: list[Site]) -> DataFrame:
    """``site_id, at, email``: what each site's job takes from all snapshots of a page."""
    paged, classifieds = (F.col("site_id").isin([s.site_id for s in sites if s.shape == shape]) for shape in ("paged_search", "classifieds"))
    emails = F.when(paged, F.col("emails")).when(classifieds, F.array("reply")).otherwise(F.slice("emails", 1, 1))
    return facts.select("site_id", F.col("url").alias("at"), F.explode(emails).alias("email")).where("email is not null").distinct()


def looked_at(postings: DataFrame, sites: list[Site]) -> DataFrame:
    """Adds ``at``: the page where the site's job looks for the posting's addresses."""
    replies = F.col("site_id").isin([s.site_id for s in sites if s.shape == "classifieds"])
    return postings.withColumn("at", F.when(replies, reply_url("url")).otherwise(F.col("url")))


def with_blocked(found: DataFrame, sites: list[Site], blocked: DataFrame) -> DataFrame:
    """Adds ``blocked``: whether the site drops blocked addresses and this is one."""
    drops = F.col("site_id").isin([s.site_id for s in sites if s.shape == "paged_search"])
    block = blocked.select(F.col("address").alias("email"), F.lit(True).alias("listed")).distinct()
    return found.join(block, "email", "left").withColumn("blocked", drops & F.col("listed").isNotNull()).drop("listed")


def catalog(pages: DataFrame, sites: list[Site], keywords: DataFrame, blocked: DataFrame, as_of=CATALOG_AS_OF) -> DataFrame:
    """``site_id, url, posted, keyword_ids, emails``: one row per posting that a site's searches list.

    ``posted`` is the latest valid date of its listings; where a classifieds
    row has none, the dates on the posting's own page count. ``as_of`` gives
    dates without a year theirs.
    """
    facts = read_boards(pages, sites)
    postings = stored(dated_postings(facts, all_listings(facts, sites, keywords, as_of)))
    found = with_blocked(taken(facts, sites), sites, blocked).where("not blocked")
    emails = looked_at(postings, sites).join(found, ["site_id", "at"]).groupBy("site_id", "url").agg(F.array_sort(F.collect_set("email")).alias("emails"))
    return postings.join(emails, ["site_id", "url"], "left").withColumn("emails", F.coalesce("emails", F.array().cast("array<string>")))


def all_listings(facts: DataFrame, sites: list[Site], keywords: DataFrame, as_of) -> DataFrame:
    return listings(facts, {s.site_id: result_urls(facts, s, keywords) for s in sites}, sites, as_of)


def dated_postings(facts: DataFrame, listed: DataFrame) -> DataFrame:
    """``site_id, url, posted, keyword_ids`` of every posting, with late dates from its own page."""
    late = facts.where("recovered is not null").groupBy("site_id", "url").agg(F.max("recovered").alias("recovered"))
    bare = F.max(F.col("posted").isNull()).alias("bare")
    postings = listed.groupBy("site_id", "url").agg(F.max("posted").alias("posted"), F.array_sort(F.collect_set("keyword_id")).alias("keyword_ids"), bare)
    posted = F.greatest("posted", F.when(F.col("bare"), F.col("recovered"))).alias("posted")
    return postings.join(late, ["site_id", "url"], "left").select("site_id", "url", posted, "keyword_ids")


def posting_catalog(spark: SparkSession, folder: str, as_of=CATALOG_AS_OF) -> DataFrame:
    """Every posting that keyword searches list, with its date, keywords and addresses."""
    t = Tables(spark, folder)
    return catalog(t.web_pages, search_sites(t), t.search_keywords, t.blocked_addresses, as_of)


def keyword_yield(postings: DataFrame, sites: list[Site], keywords: DataFrame) -> DataFrame:
    """``site_id, keyword_id, postings, addresses, exclusive`` for every site and keyword.

    An address is exclusive if all postings with it, on any site, are found by
    one keyword alone: then its least and greatest keyword are the same.
    """
    found = postings.select("site_id", "url", F.explode("keyword_ids").alias("keyword_id"), "emails")
    count = found.groupBy("site_id", "keyword_id").agg(F.count(F.lit(1)).alias("postings"))
    each = found.select("site_id", "keyword_id", F.explode("emails").alias("email")).distinct()
    reach = each.groupBy("email").agg((F.min("keyword_id") == F.max("keyword_id")).alias("alone"))
    gained = each.join(reach, "email").groupBy("site_id", "keyword_id").agg(
        F.count(F.lit(1)).alias("addresses"), F.count_if("alone").alias("exclusive")
    )
    ids = F.array(*(F.lit(s.site_id).cast("bigint") for s in sites))
    grid = keywords.select(F.explode(ids).alias("site_id"), F.col("keyword_id").cast("bigint"))
    key = ["site_id", "keyword_id"]
    return grid.join(count, key, "left").join(gained, key, "left").fillna(0)


def keyword_contact_yield(spark: SparkSession, folder: str) -> DataFrame:
    """How many postings and addresses each search keyword leads to, and which addresses only it finds."""
    t = Tables(spark, folder)
    return keyword_yield(posting_catalog(spark, folder), search_sites(t), t.search_keywords)


def on_day(facts: DataFrame, listed: DataFrame, sites: list[Site], as_of) -> DataFrame:
    """``site_id, url`` of the postings that the sites' jobs follow for a day."""
    undated, classifieds = (F.col("site_id").isin([s.site_id for s in sites if s.shape == shape]) for shape in ("undated_search", "classifieds"))
    bare = listed.where(classifieds & F.col("posted").isNull()).select("site_id", "url")
    recovered = bare.join(facts.where(F.col("recovered") == as_date(as_of)), ["site_id", "url"], "left_semi")
    return listed.where(undated | (F.col("posted") == as_date(as_of))).select("site_id", "url").unionByName(recovered).distinct()


def followed(facts: DataFrame, listed: DataFrame, sites: list[Site], as_of) -> DataFrame:
    """``site_id, url, role``: postings, and reply pages, that the jobs of one day look up."""
    classifieds = F.col("site_id").isin([s.site_id for s in sites if s.shape == "classifieds"])
    day = looked_at(on_day(facts, listed, sites, as_of), sites)
    role = F.when(classifieds, F.lit("reply")).otherwise(F.lit("detail")).alias("role")
    bare = listed.where(classifieds & F.col("posted").isNull()).select("site_id", "url", F.lit("detail").alias("role"))
    return day.select("site_id", F.col("at").alias("url"), role).unionByName(bare)


def fetch_gaps(pages: DataFrame, searched: list[Site], boards: list[Site], keywords: DataFrame, as_of=HARVEST_AS_OF) -> DataFrame:
    """``site_id, url, role, last_status``: URLs that the day's jobs look up and the store has no usable page for.

    ``searched`` sites are followed from their searches, ``boards`` are read at
    their entry pages only. ``last_status`` is that of the newest failed fetch.
    """
    facts = read_boards(pages, searched)
    lookups = {s.site_id: result_urls(facts, s, keywords) for s in searched}
    parts = [followed(facts, listings(facts, lookups, searched, as_of), searched, as_of)]
    for site in searched:
        parts.append(lookups[site.site_id].select(F.lit(site.site_id).cast("bigint").alias("site_id"), "url", "role"))
    entries = [(s.site_id, url, "entry") for s in [*boards, *searched] for url in s.start_urls]
    parts.append(pages.sparkSession.createDataFrame(entries, "site_id bigint, url string, role string"))
    every = union(parts)
    wanted = union([allowed(every.where(F.col("site_id") == s.site_id), s) for s in [*searched, *boards]])
    order = F.array_position(F.array(*(F.lit(r) for r in ROLES)), F.col("role"))
    wanted = wanted.groupBy("site_id", "url").agg(F.min_by("role", order).alias("role"))
    fetched = pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "http_status"))["http_status"].alias("last_status"), F.max(is_usable()).alias("usable")
    )
    return wanted.join(fetched, "url", "left").where(~F.coalesce("usable", F.lit(False))).select("site_id", "url", "role", "last_status")


def harvest_fetch_gaps(spark: SparkSession, folder: str, as_of=HARVEST_AS_OF) -> DataFrame:
    """What is still to be fetched before the day's contact harvest is complete."""
    t = Tables(spark, folder)
    return fetch_gaps(t.web_pages, search_sites(t), [t.main_site("inline_board")], t.search_keywords, as_of)


def harvest_outcomes(
    pages: DataFrame, sites: list[Site], keywords: DataFrame, blocked: DataFrame, entries: DataFrame, as_of=HARVEST_AS_OF
) -> DataFrame:
    """``site_id, url, outcome, new_emails`` of every posting that the day's jobs follow or can't date.

    The outcome is the first that applies: ``undated``, ``not_fetched``,
    ``no_address``, ``blocked``, ``known`` (all its addresses are in the ledger)
    or ``new``. An address on several postings is new on each of them.
    """
    facts = read_boards(pages, sites)
    listed = all_listings(facts, sites, keywords, as_of)
    follows = on_day(facts, listed, sites, as_of).withColumn("follows", F.lit(True))
    undated_site = F.col("site_id").isin([s.site_id for s in sites if s.shape == "undated_search"])
    undated = F.col("posted").isNull() & ~undated_site
    postings = dated_postings(facts, listed).join(follows, ["site_id", "url"], "left").where(F.col("follows") | undated)
    postings = stored(looked_at(postings.select("site_id", "url", undated.alias("undated")), sites))
    fetched = facts.select("site_id", F.col("url").alias("at"), F.lit(True).alias("fetched")).distinct()
    known = entries.select(F.col("entry").alias("email"), F.lit(True).alias("known")).distinct()
    found = with_blocked(taken(facts, sites), sites, blocked).join(known, "email", "left")
    counts = postings.join(found, ["site_id", "at"]).groupBy("site_id", "url").agg(
        F.count_if(~F.col("blocked")).alias("open"),
        F.array_sort(F.collect_set(F.when(~F.col("blocked") & F.col("known").isNull(), F.col("email")))).alias("new_emails"),
    )
    outcome = (
        F.when(F.col("undated"), "undated")
        .when(F.col("fetched").isNull(), "not_fetched")
        .when(F.col("open").isNull(), "no_address")
        .when(F.col("open") == 0, "blocked")
        .when(F.size("new_emails") == 0, "known")
        .otherwise("new")
    )
    every = postings.join(fetched, ["site_id", "at"], "left").join(counts, ["site_id", "url"], "left").withColumn("outcome", outcome)
    new = F.when(F.col("outcome") == "new", F.col("new_emails")).otherwise(F.array().cast("array<string>"))
    return every.select("site_id", "url", "outcome", new.alias("new_emails"))


def posting_harvest_outcomes(spark: SparkSession, folder: str, as_of=HARVEST_AS_OF) -> DataFrame:
    """Why the day's harvest gained what it did: one outcome for each posting."""
    t = Tables(spark, folder)
    entries = entries_of(t.contact_ledger)
    return harvest_outcomes(t.web_pages, search_sites(t), t.search_keywords, t.blocked_addresses, entries, as_of)
