"""What the extraction still reads on result pages, by site and day.

A job board that changes its layout makes links, dates or pagers disappear long
before anyone misses the contacts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.select import select_values
from gleaner.functions.urls import form_encode
from gleaner.operators.seeds import template_regex
from gleaner.plans.contacts import (
    BOARD_CONTAINER,
    CL_ROWS,
    CL_TOTAL,
    DATED_ROWS,
    PAGED_DATES,
    PAGED_LINKS,
    PAGED_PAGER,
    UNDATED_LINKS,
    site_pages,
)
from gleaner.sources.config import Site, Tables
from gleaner.sources.pages import usable_pages

MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"


class Layout(NamedTuple):
    """Paths of a layout's links, date texts and pager, what a date looks like, and
    what a later result page adds to the URL of the first."""

    links: str
    texts: str | None = None
    date: str | None = None
    pager: str | None = None
    later: str = ""


LAYOUTS = {
    "dated_search": Layout(DATED_ROWS + "/a/@href", DATED_ROWS + "/span/text()", rf"\d{{1,2}}-{MONTH}-\d{{4}}"),
    "paged_search": Layout(PAGED_LINKS, PAGED_DATES, r"\d{1,2}/\d{1,2}/\d{4}", PAGED_PAGER, r"(?:&page=\d+)?"),
    "inline_board": Layout(BOARD_CONTAINER + "/div", BOARD_CONTAINER + "/div/span/text()", r"\d{1,2}/\d{1,2}/\d{4}"),
    "classifieds": Layout(
        CL_ROWS + "/p/span[2]/a/@href", CL_ROWS + "/p/span[2]/span/text()", rf"{MONTH}\s\d{{1,2}}", CL_TOTAL, r"(?:&s=\d+)?"
    ),
    "undated_search": Layout(UNDATED_LINKS),
}


def day_of(time: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def site_health(pages: DataFrame, site: Site, keywords: DataFrame) -> DataFrame:
    """``site_id, fetch_day, pages, empty_pages, links, dates, no_pager`` of one site's result pages."""
    layout = LAYOUTS[site.shape]
    if site.search_template:
        search = template_regex(site.search_template).removesuffix("$") + layout.later + "$"
        group = 2 if "{site}" in site.search_template else 1
        read = site_pages(pages, site).where(F.col("url").rlike(search)).withColumn("word", F.regexp_extract("url", search, group))
    else:
        read = usable_pages(pages).where(F.col("url").isin(list(site.start_urls))).withColumn("word", F.lit(""))
    paths = {"links": layout.links, "texts": layout.texts, "pager": layout.pager}
    found = read.select("page_id", "fetched_at", "word", select_values("html", {k: p for k, p in paths.items() if p}).alias("f"))
    dates = F.size(F.filter("f.texts", lambda t: t.rlike(layout.date))) if layout.texts else F.lit(0)
    last = F.element_at(F.split(F.regexp_replace(F.get("f.pager", 0), r"^\s+|\s+$", ""), r"\s+"), -1) if layout.pager else F.lit("0")
    if site.shape == "classifieds":
        last = F.regexp_replace(F.get("f.pager", 0), r"^\s+|\s+$", "")
    rows = found.select(
        "page_id", "word", day_of("fetched_at").alias("fetch_day"), F.size("f.links").alias("links"), dates.alias("dates"), last.try_cast("int").isNull().alias("no_pager")
    ).dropDuplicates(["page_id"])
    if site.search_template:
        rows = rows.join(keywords.select(form_encode(F.col("keyword"), site.space_token or "+").alias("word")).distinct(), "word", "left_semi")
    return rows.groupBy(F.lit(site.site_id).cast("bigint").alias("site_id"), "fetch_day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("links") == 0).alias("empty_pages"),
        F.sum("links").alias("links"),
        F.sum("dates").cast("bigint").alias("dates"),
        F.count_if("no_pager").alias("no_pager"),
    )


def listing_health_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Result pages, links, dates and pagers that are still read, per site and fetch day."""
    t = Tables(spark, folder)
    first, *rest = (site_health(t.web_pages, t.main_site(shape), t.search_keywords) for shape in LAYOUTS)
    for part in rest:
        first = first.unionByName(part)
    return first
