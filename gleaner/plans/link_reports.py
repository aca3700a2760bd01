"""The link graph of the page store: links, frontier, following and reach.

Links are read once per page in an Arrow UDF (a tolerant HTML parse); all
resolution, host tests and graph steps are JVM expressions and joins on the
exact URL or on a domain name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.urls import fill_template, form_encode, host_of, resolve_url, within_domains
from gleaner.operators.dedup import url_dedup
from gleaner.operators.links import follow, page_links, usable_at, with_sites
from gleaner.sources.checkpoint import cut_lineage
from gleaner.sources.config import Site, Tables, sites_frame
from gleaner.sources.pages import is_usable, on_site, usable_pages


def links_of(pages: DataFrame) -> DataFrame:
    """Every ``a/@href`` of every usable page: (page_id, url, pos, href)."""
    return page_links(usable_pages(pages))


def resolved(pages: DataFrame) -> DataFrame:
    """Links made absolute: (page_id, page url, pos, href, target, target_host)."""
    links = links_of(pages)
    links = links.withColumn("target", resolve_url(F.col("url"), F.col("href")))
    return links.withColumn("target_host", host_of("target"))


def page_links_report(spark: SparkSession, folder: str) -> DataFrame:
    return links_of(Tables(spark, folder).web_pages).select("page_id", "pos", "href")


def resolved_links(spark: SparkSession, folder: str) -> DataFrame:
    r = resolved(Tables(spark, folder).web_pages)
    return r.select("page_id", "pos", "href", F.col("target").alias("url"), F.col("target_host").alias("host"))


def site_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links assigned to every site whose allowed domains contain their host."""
    t = Tables(spark, folder)
    r = resolved(t.web_pages).where(F.col("target_host").isNotNull())
    return with_sites(r, "target_host", sites_frame(spark, t.sites())).select(
        "page_id", "pos", F.col("target").alias("url"), "site_id"
    )


def frontier(pages: DataFrame) -> DataFrame:
    """Each distinct link target with the smallest linking page URL and parent count."""
    r = resolved(pages).select(F.col("target").alias("url"), F.col("url").alias("parent_url"))
    return url_dedup(r)


def unique_frontier_urls(spark: SparkSession, folder: str) -> DataFrame:
    return frontier(Tables(spark, folder).web_pages)


def follow_links(spark: SparkSession, folder: str) -> DataFrame:
    """Stored usable snapshots behind every link target: (url, page_id, fetched_at)."""
    pages = Tables(spark, folder).web_pages
    return follow(frontier(pages), pages)


def missing_targets(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Link targets within a site's domains with no usable stored page yet."""
    f = frontier(pages).withColumn("host", host_of("url"))
    stored = usable_at(pages).select(F.col("url").alias("_stored")).distinct()
    missing = f.join(stored, f["url"] == stored["_stored"], "left_anti")
    return with_sites(missing, "host", sites).select("url", "site_id", "parents")


def missing_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return missing_targets(t.web_pages, sites_frame(spark, t.sites()))


def broken_targets(pages: DataFrame) -> DataFrame:
    """Targets stored only as failures: their statuses and how many pages link there."""
    f = frontier(pages).select("url", "parents")
    at = pages.select("url", "page_id", "http_status", is_usable().alias("ok")).distinct()
    per_url = at.groupBy("url").agg(
        F.max(F.col("ok").cast("int")).alias("_ok"), F.array_sort(F.collect_set("http_status")).alias("statuses")
    )
    broken = per_url.where(F.col("_ok") == 0)
    return f.join(broken, "url", "inner").select("url", "statuses", "parents")


def broken_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    return broken_targets(Tables(spark, folder).web_pages)


def offsite_links(pages: DataFrame, sites: DataFrame, domains=None) -> DataFrame:
    """Links on a site's own pages to hosts outside its allowed domains, per target host.

    ``domains`` (every site's domains) narrows the pages to parse in the scan.
    """
    if domains:
        pages = on_site(pages, domains)
    links = links_of(pages).withColumn("page_host", host_of("url"))
    links = with_sites(links, "page_host", sites)
    links = links.withColumn("target_host", host_of(resolve_url(F.col("url"), F.col("href"))))
    off = links.where(F.col("target_host").isNotNull() & ~within_domains(F.col("target_host"), F.col("allowed_domains")))
    return off.groupBy("site_id", "target_host").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("page_id").alias("pages")
    )


def offsite_links_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    domains = [d for s in t.sites() for d in s.allowed_domains]
    return offsite_links(t.web_pages, sites_frame(spark, t.sites()), domains)


def allowed_rule_links(pages: DataFrame, site: Site) -> DataFrame:
    """Links on the site's pages within its domains that match its allow rule."""
    own = on_site(usable_pages(pages), site.allowed_domains)
    links = page_links(own).withColumn("target", resolve_url(F.col("url"), F.col("href")))
    domains = F.array(*[F.lit(d) for d in site.allowed_domains])
    keep = within_domains(host_of("target"), domains)
    if site.allow_pattern:
        keep = keep & F.col("target").rlike(site.allow_pattern)
    return links.where(keep).select("page_id", "pos", F.col("target").alias("url"))


def allow_rule_links(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    site = t.main_site("directory")
    return allowed_rule_links(t.web_pages, site)


def site_entry_urls(spark: SparkSession, sites: list, keywords: DataFrame) -> DataFrame:
    """Depth-0 URLs per site: entry URLs plus keyword seeds of keyword-only templates."""
    rows = [(s.site_id, u) for s in sites for u in s.start_urls]
    entries = spark.createDataFrame(rows, "site_id bigint, url string")
    for s in sites:
        if s.keyword_only_template:
            url = fill_template(F.lit(s.search_template), kw=form_encode(F.col("keyword"), s.space_token or "+"))
            entries = entries.unionByName(keywords.select(F.lit(s.site_id).cast("bigint").alias("site_id"), url.alias("url")))
    return entries.distinct()


LEVELS_PER_TABLE = 10


def reach(pages: DataFrame, sites: list, keywords: DataFrame) -> DataFrame:
    """Breadth-first reach of each site's crawl over stored pages and allowed links.

    Each level is one join of the newly reached URLs with the link edges; the
    loop ends when a level adds nothing. Every level is written once; the
    levels are rewritten as one table every ``LEVELS_PER_TABLE`` levels, so
    the plan does not grow with the depth.
    """
    spark = pages.sparkSession
    site_df = sites_frame(spark, sites)
    r = resolved(pages).where(F.col("target_host").isNotNull())
    edges = with_sites(r, "target_host", site_df).select("site_id", F.col("url").alias("src"), F.col("target").alias("dst"))
    edges = cut_lineage(edges.distinct())
    reached = cut_lineage(site_entry_urls(spark, sites, keywords).withColumn("depth", F.lit(0)))
    current = reached
    depth = 0
    while True:
        nxt = (
            current.select("site_id", F.col("url").alias("src"))
            .join(edges, ["site_id", "src"], "inner")
            .select("site_id", F.col("dst").alias("url"))
            .distinct()
            .join(reached.select("site_id", "url"), ["site_id", "url"], "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        current = nxt
        depth += 1
        reached = reached.unionByName(nxt)
        if depth % LEVELS_PER_TABLE == 0:
            reached = cut_lineage(reached)
    stored = usable_at(pages).select(F.col("url").alias("_s")).distinct().withColumn("stored", F.lit(True))
    out = reached.join(stored, reached["url"] == stored["_s"], "left")
    return out.select("site_id", "url", "depth", F.coalesce("stored", F.lit(False)).alias("stored"))


def crawl_reach_from_seeds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reach(t.web_pages, t.sites(), t.search_keywords)
