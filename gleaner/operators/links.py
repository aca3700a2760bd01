"""Links read from pages, and link following as joins against the page store.

A crawler follows a link by fetching it; here the page store already holds
the fetched responses, so following a link is an equi-join on the exact URL
and "not fetched yet" is an anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.select import select_values
from gleaner.sources.pages import is_usable


def page_links(pages: DataFrame, path: str = "//a/@href", keep=("page_id", "url")) -> DataFrame:
    """One row per link value of ``path`` on each page, ``pos`` from 1.

    Replayed page rows give identical rows and are removed on the narrow
    result. ``posexplode_outer`` keeps the UDF evaluated once per page; the
    null position of a page without links is filtered out afterwards.
    """
    picked = pages.select(*keep, select_values("html", {"href": path}).alias("_sel"))
    exploded = picked.select(*keep, F.posexplode_outer("_sel.href").alias("pos", "href"))
    return (
        exploded.where(F.col("pos").isNotNull())
        .withColumn("pos", (F.col("pos") + 1).cast("int"))
        .dropDuplicates(["page_id", "pos"])
    )


def usable_at(pages: DataFrame) -> DataFrame:
    """Narrow (url, page_id, fetched_at) of usable pages, replays removed."""
    return pages.where(is_usable()).select("url", "page_id", "fetched_at").distinct()


def with_sites(df: DataFrame, host_col: str, sites: DataFrame) -> DataFrame:
    """Each row once per site whose allowed domains contain its host.

    A host is looked up by its own name and by each of its parent domains, so
    this is an equi-join. Domains within another domain of the same site are
    left out, which leaves one match a site.
    """
    lower = F.array_distinct(F.transform("allowed_domains", F.lower))
    outer = F.filter(
        lower, lambda d: ~F.exists(lower, lambda e: (d != e) & d.endswith(F.concat(F.lit("."), e)))
    )
    owned = sites.select("*", F.explode(outer).alias("_domain"))
    labels = F.split(F.lower(F.col(host_col)), r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    named = df.where(F.col(host_col).isNotNull()).select("*", F.explode(parents).alias("_domain"))
    return named.join(owned, "_domain").drop("_domain")


# Parts into which the snapshots of one URL are dealt when links are followed.
SNAPSHOT_PARTS = 8


def follow(frontier: DataFrame, pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Stored usable snapshots behind each frontier URL (exact match).

    One URL can hold a large share of all snapshots, so they are dealt into
    parts by page id and every target is looked up in each part.
    """
    targets = frontier.select(F.col(url_col).alias("url")).distinct()
    targets = targets.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SNAPSHOT_PARTS - 1))))
    snapshots = usable_at(pages).withColumn("_part", F.pmod(F.xxhash64("page_id"), F.lit(SNAPSHOT_PARTS)).cast("int"))
    return snapshots.join(targets, ["url", "_part"], "left_semi").drop("_part")
