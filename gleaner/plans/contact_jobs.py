"""Runnable contact jobs over a folder of tables: ``job(spark, folder, ...)``.

The folder holds ``web_pages``, ``job_sites``, ``search_keywords``,
``contact_ledger`` and ``blocked_addresses`` as Parquet. A job picks its site
by page layout (``shape``) unless a site name or id is given, reads the
ledger once, and returns the new addresses without writing anything; append
them with ``gleaner.sources.ledger.append_to_ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.dates import as_date
from gleaner.plans.contacts import classifieds, dated_search, inline_board, paged_search, undated_search
from gleaner.sources.checkpoint import cut_lineage
from gleaner.sources.config import Site, Tables
from gleaner.sources.ledger import append_to_ledger, entries_of, read_ledger_lines

DEFAULT_AS_OF = "2024-01-15"
CONTACT_SHAPES = ("dated_search", "paged_search", "inline_board", "classifieds", "undated_search")


def pick_site(tables: Tables, shape: str, site_name: str | None = None) -> Site:
    """The named site, or else the main one of the given layout."""
    return tables.site(site_name) if site_name else tables.main_site(shape)


def run_site_job(tables: Tables, site: Site, entries: DataFrame, as_of=DEFAULT_AS_OF, days_back: int = 0) -> DataFrame:
    """The contact job the site's layout names, as ``email`` rows (plus details)."""
    pages, kws = tables.web_pages, tables.search_keywords
    if days_back and site.shape not in ("inline_board", "undated_search"):
        as_of = F.date_sub(as_date(as_of), days_back)
    if site.shape == "dated_search":
        return dated_search(pages, site, kws, entries, as_of)
    if site.shape == "paged_search":
        return paged_search(pages, site, kws, entries, tables.blocked_addresses, as_of)
    if site.shape == "inline_board":
        return inline_board(pages, site, entries, as_of, days_back)
    if site.shape == "classifieds":
        return classifieds(pages, site, kws, entries, as_of)
    if site.shape == "undated_search":
        return undated_search(pages, site, kws, entries)
    raise ValueError(f"site {site.site_name!r} has no contact job (layout {site.shape!r})")


def ledger_entries_for(tables: Tables, ledger: str | None = None) -> DataFrame:
    """Entries of the ledger at ``ledger`` (text), or of the folder's ``contact_ledger`` table."""
    if ledger is None:
        return entries_of(tables.contact_ledger)
    return entries_of(read_ledger_lines(tables.spark, ledger))


def _job(spark, folder, shape, site_name, as_of, days_back=0, ledger=None):
    t = Tables(spark, folder)
    return run_site_job(t, pick_site(t, shape, site_name), ledger_entries_for(t, ledger), as_of, days_back)


def dated_search_contacts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, site_name=None, ledger=None) -> DataFrame:
    """New addresses on keyword-search postings of the target day: (email, source_url)."""
    return _job(spark, folder, "dated_search", site_name, as_of, ledger=ledger).select("email", "source_url")


def paged_search_contacts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, site_name=None, ledger=None) -> DataFrame:
    """New, unblocked addresses on target-day postings of numbered result pages."""
    return _job(spark, folder, "paged_search", site_name, as_of, ledger=ledger).select("email", "source_url")


def inline_board_contacts(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days_back: int = 0, site_name=None, ledger=None
) -> DataFrame:
    """New addresses in the first board rows dated the target day: (email, first_page_id)."""
    return _job(spark, folder, "inline_board", site_name, as_of, days_back, ledger).select("email", "first_page_id")


def classifieds_reply_contacts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, site_name=None, ledger=None) -> DataFrame:
    """New reply addresses of target-day postings over all regions and keywords."""
    return _job(spark, folder, "classifieds", site_name, as_of, ledger=ledger).select("email")


def undated_search_contacts(spark: SparkSession, folder: str, site_name=None, ledger=None) -> DataFrame:
    """New addresses on every keyword-search hit, with no date filter."""
    return _job(spark, folder, "undated_search", site_name, None, ledger=ledger).select("email", "source_url")


def harvest(tables: Tables, as_of=DEFAULT_AS_OF, entries: DataFrame | None = None) -> DataFrame:
    """All contact jobs for one day against the ledger as it was before the run.

    One row per address: the name of the smallest site id whose job found it
    and how many sites found it. ``entries`` defaults to the folder's
    ``contact_ledger`` table.
    """
    if entries is None:
        entries = entries_of(tables.contact_ledger)
    entries = cut_lineage(entries.distinct())
    parts = []
    for site in tables.sites():
        if site.shape in CONTACT_SHAPES:
            found = run_site_job(tables, site, entries, as_of).select("email")
            parts.append(found.withColumn("site_id", F.lit(site.site_id)).withColumn("site_name", F.lit(site.site_name)))
    if not parts:
        return tables.spark.createDataFrame([], "email string, site_name string, sites int")
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    return every.groupBy("email").agg(
        F.min_by("site_name", "site_id").alias("site_name"),
        F.countDistinct("site_id").cast("int").alias("sites"),
    )


def daily_contact_harvest(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, ledger=None) -> DataFrame:
    """The daily run of every contact job: (email, site_name, sites)."""
    t = Tables(spark, folder)
    return harvest(t, as_of, ledger_entries_for(t, ledger))


def site_contacts_by_config(
    spark: SparkSession, folder: str, site_id: int = 1, as_of=DEFAULT_AS_OF, ledger=None, days_back: int = 0
) -> DataFrame:
    """Run the contact job named by one site's layout; no rows for an unknown
    site id or a layout without a contact job."""
    t = Tables(spark, folder)
    site = next((s for s in t.sites() if s.site_id == site_id), None)
    if site is None or site.shape not in CONTACT_SHAPES:
        return spark.createDataFrame([], "email string")
    return run_site_job(t, site, ledger_entries_for(t, ledger), as_of, days_back).select("email")


def harvest_into_ledger(spark: SparkSession, folder: str, ledger: str, as_of=DEFAULT_AS_OF, fmt: str = "text") -> DataFrame:
    """The daily run against a ledger on storage: the ledger is read once,
    before all jobs, and every address they return is appended once."""
    entries = entries_of(read_ledger_lines(spark, ledger, fmt))
    found = harvest(Tables(spark, folder), as_of, entries)
    return append_to_ledger(found, ledger, fmt=fmt)
