"""Site and keyword configuration, and the table folder jobs read from.

A site is configuration, not code: its page layout (``shape``), allowed
domains, entry URLs, search template, keyword space token, link allow rule,
board row limit and paging step. Configuration tables are tiny and fixed in
size, so jobs read a site's row on the driver and use its values as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gleaner.sources.ledger import read_ledger_lines
from gleaner.sources.package import ship_package
from gleaner.sources.pages import read_pages


MAIN_SITES = {
    "dated_search": "reelcall",
    "paged_search": "crewhub",
    "inline_board": "northreel",
    "classifieds": "gigslist",
    "undated_search": "stagecareers",
    "directory": "filmoffices",
}


@dataclass(frozen=True)
class Site:
    site_id: int
    site_name: str
    shape: str
    allowed_domains: tuple
    start_urls: tuple
    search_template: str | None
    space_token: str | None
    allow_pattern: str | None
    row_limit: int | None
    page_step: int | None

    @property
    def keyword_only_template(self) -> bool:
        t = self.search_template
        return t is not None and "{kw}" in t and "{site}" not in t


class Tables:
    """Lazily opened tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        ship_package(spark)
        self._sites: list[Site] | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def web_pages(self) -> DataFrame:
        return read_pages(self.spark, self.path("web_pages"))

    @property
    def contact_ledger(self) -> DataFrame:
        """Raw ledger lines; none where no ledger has been written yet."""
        return read_ledger_lines(self.spark, self.path("contact_ledger"), "parquet")

    @property
    def job_sites(self) -> DataFrame:
        return self.table("job_sites")

    @property
    def search_keywords(self) -> DataFrame:
        return self.table("search_keywords")

    @property
    def blocked_addresses(self) -> DataFrame:
        return self.table("blocked_addresses")

    def sites(self) -> list[Site]:
        """Site configuration, read once per folder object."""
        if self._sites is None:
            self._sites = load_sites(self.job_sites)
        return self._sites

    def site(self, name: str) -> Site:
        for s in self.sites():
            if s.site_name == name:
                return s
        raise KeyError(f"no site named {name!r}")

    def main_site(self, shape: str) -> Site:
        """The site that a layout's jobs and reports are about: the one in
        ``MAIN_SITES``, or the layout's site with the smallest id."""
        own = [s for s in self.sites() if s.shape == shape]
        if not own:
            raise KeyError(f"no site for layout {shape!r}")
        return next((s for s in own if s.site_name == MAIN_SITES.get(shape)), own[0])


def load_sites(job_sites: DataFrame) -> list[Site]:
    """Read the site configuration, a few lines a site written by hand, to the driver."""
    sites = []
    for r in job_sites.collect():
        sites.append(
            Site(
                site_id=int(r["site_id"]),
                site_name=r["site_name"],
                shape=r["shape"],
                allowed_domains=tuple(r["allowed_domains"] or ()),
                start_urls=tuple(r["start_urls"] or ()),
                search_template=r["search_template"],
                space_token=r["space_token"],
                allow_pattern=r["allow_pattern"],
                row_limit=r["row_limit"],
                page_step=r["page_step"],
            )
        )
    return sorted(sites, key=lambda s: s.site_id)


def sites_frame(spark: SparkSession, sites: list[Site]) -> DataFrame:
    """The given sites as a small DataFrame (site_id, allowed_domains)."""
    return spark.createDataFrame(
        [(s.site_id, list(s.allowed_domains)) for s in sites],
        "site_id bigint, allowed_domains array<string>",
    )
