"""Reports over the page store itself: crawl health, snapshots, duplicates, ingest.

Replayed rows repeat a ``page_id`` exactly, so they are removed on narrow
projections (no HTML) before counting. Per-URL and per-host aggregations use
partial aggregation, which keeps a URL that is re-fetched constantly from
landing in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.urls import host_of
from gleaner.operators.runs import unbroken_runs
from gleaner.sources.checkpoint import stored
from gleaner.sources.config import Tables
from gleaner.sources.pages import drop_replays, usable_pages, validate_pages
from gleaner.sources.versions import Versions

CURRENT_COLUMNS = ("url", "page_id", "fetched_at", "html")

#: Parts of a newly made current-pages table. A merge rewrites whole parts.
STORE_PARTS = 64


def host_status_counts(pages: DataFrame) -> DataFrame:
    """Per host and status: distinct responses, distinct URLs and empty bodies."""
    narrow = pages.select(
        "page_id",
        "http_status",
        "url",
        host_of("url").alias("host"),
        (F.col("html").isNull() | (F.col("html") == "")).alias("empty"),
    ).dropDuplicates(["page_id"])
    return narrow.groupBy("host", "http_status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.countDistinct("url").alias("urls"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_bodies"),
    )


def host_page_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return host_status_counts(Tables(spark, folder).web_pages)


def latest_snapshots(pages: DataFrame) -> DataFrame:
    """The newest usable snapshot of every URL and how many snapshots it has."""
    narrow = usable_pages(pages).select("url", "page_id", "fetched_at").distinct()
    return narrow.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("_l"), F.count(F.lit(1)).alias("snapshots")
    ).select("url", F.col("_l.page_id").alias("page_id"), F.col("_l.fetched_at").alias("fetched_at"), "snapshots")


def latest_page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return latest_snapshots(Tables(spark, folder).web_pages)


def newest_per_url(pages: DataFrame) -> DataFrame:
    """``url, last``: the greatest (fetched_at, page_id) of each URL's usable rows.

    Reads no bodies; a URL fetched constantly is reduced in each task first.
    """
    return usable_pages(pages).groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("last"))


def rows_at(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The pages that ``chosen`` (``url, last``) names, with their bodies, once each.

    The narrow choice is written first, so that Spark knows its size and moves
    no body where it is small.
    """
    wanted = stored(chosen.select(F.col("last.page_id").alias("page_id")))
    found = usable_pages(drop_replays(pages)).join(wanted, "page_id", "left_semi")
    return found.select(*CURRENT_COLUMNS)


def merge_into_store(spark: SparkSession, store: str, arriving: DataFrame, parts: int = STORE_PARTS) -> DataFrame:
    """Merge arriving fetches into the current-pages table stored at ``store``.

    A usable fetch replaces its URL's row if it is newer by (fetched_at,
    page_id), so repeated batches change nothing and their order doesn't
    matter. The table is split into ``parts`` by a hash of the URL, a number
    that holds from the first merge on; only parts with new rows are written
    again. A reader sees all of a merge or nothing. Returns the merged table.
    """
    versions = Versions(spark, store)
    parts = versions.parts or parts
    part = F.pmod(F.xxhash64("url"), F.lit(parts)).cast("int")
    known = read_parts(spark, versions).select("url", F.struct("fetched_at", "page_id").alias("known"))
    newer = newest_per_url(arriving).join(known, "url", "left").where(F.col("known").isNull() | (F.col("last") > F.col("known")))
    newer = stored(newer.select("url", "last", part.alias("part")))
    touched = sorted(r["part"] for r in newer.select("part").distinct().collect())
    if touched:
        kept = read_parts(spark, versions, touched).join(newer.select("url"), "url", "left_anti")
        merged = kept.select(*CURRENT_COLUMNS).unionByName(rows_at(arriving, newer)).withColumn("part", part)
        version = versions.new()
        merged.hint("rebalance", "part").write.partitionBy("part").parquet(versions.folder(version))
        versions.switch(version, touched, parts)
    return read_store(spark, store)


def read_parts(spark: SparkSession, versions: Versions, only: list[int] | None = None) -> DataFrame:
    """The current rows of a stored table, of some parts or all."""
    current = [(p, v) for p, v in sorted(versions.current.items()) if only is None or p in only]
    if not current:
        return empty_current(spark)
    folders = [f"{versions.folder(v)}/part={p}" for p, v in current]
    reader = spark.read.schema(empty_current(spark).schema).option("basePath", versions.data)
    return reader.parquet(*folders).select(*CURRENT_COLUMNS)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current-pages table that ``merge_into_store`` keeps at ``store``."""
    return read_parts(spark, Versions(spark, store))


def empty_current(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "url string, page_id bigint, fetched_at timestamp, html string")


def page_store_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The current page of every URL: all of the page store merged into the table at ``store``, or into an empty one."""
    pages = Tables(spark, folder).web_pages
    return merge_into_store(spark, store, pages) if store else rows_at(pages, newest_per_url(pages))


def response_runs(pages: DataFrame) -> DataFrame:
    """``page_id, url, http_status, fetched_at, last_fetched_at, fetches``: one row for each
    unbroken run of fetches of a URL that brought the same response.

    Bodies are compared by their digests and never shuffled.
    """
    response = F.struct("http_status", "content_type", F.sha2("html", 256).alias("body"), F.length("html").alias("length"))
    narrow = pages.select("page_id", "url", "fetched_at", response.alias("state")).dropDuplicates(["page_id"])
    runs = unbroken_runs(narrow, "url")
    return runs.select("page_id", "url", "state.http_status", "fetched_at", "last_fetched_at", F.col("rows").alias("fetches"))


def page_store_compact(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Successive equal fetches of a URL as one row with its time span.

    With ``store``, the compacted store is written there, content types and
    bodies included; only each run's first row is read for its body. The old
    store stays as it is.
    """
    pages = Tables(spark, folder).web_pages
    runs = response_runs(pages)
    if store is None:
        return runs
    runs = stored(runs)
    bodies = drop_replays(pages).join(runs.select("page_id", "last_fetched_at", "fetches"), "page_id")
    bodies.select(*pages.columns, "last_fetched_at", "fetches").write.mode("errorifexists").parquet(store)
    return runs


def duplicate_bodies(pages: DataFrame) -> DataFrame:
    """Bodies served at two or more distinct URLs.

    Bodies are grouped by their SHA-256 digest and length rather than by the
    text itself, so page bodies are never shuffled.
    """
    narrow = (
        usable_pages(pages)
        .where(F.col("html") != "")
        .select("page_id", "url", F.sha2("html", 256).alias("digest"), F.length("html").alias("length"))
        .distinct()
    )
    groups = narrow.groupBy("digest", "length").agg(
        F.min("page_id").alias("min_page_id"), F.countDistinct("url").alias("urls"), F.countDistinct("page_id").alias("pages")
    )
    return groups.where(F.col("urls") >= 2).select("min_page_id", "urls", "pages")


def duplicate_page_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_bodies(Tables(spark, folder).web_pages)


def html_length_quantiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile body length per host."""
    narrow = usable_pages(pages).select("page_id", host_of("url").alias("host"), F.length("html").alias("length"))
    narrow = narrow.dropDuplicates(["page_id"])
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return narrow.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), q.alias("_q")).select(
        "host",
        "pages",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_html_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return html_length_quantiles(Tables(spark, folder).web_pages)


def ingest_report(pages: DataFrame) -> DataFrame:
    """Validation of every distinct page: (page_id, url, host, fetched_at, valid, reason)."""
    checked = validate_pages(pages).select("page_id", "url", "host", "fetched_at", "valid", "reason")
    return checked.dropDuplicates(["page_id"])


def page_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The checks of every stored page. With ``store``, clean and failing pages are also written there."""
    pages = Tables(spark, folder).web_pages
    return ingest_pages(pages, store) if store else ingest_report(pages)


def ingest_pages(pages: DataFrame, out: str) -> DataFrame:
    """Split pages into a clean table (with HTML) and a quarantine with reasons.

    One pass writes both, partitioned by ``status``: ``out/status=clean``
    holds valid pages and ``out/status=quarantine`` the others with their
    ``reason`` (read them with ``clean_pages``/``quarantined_pages``).
    Replays are removed by ``page_id`` before writing, without shuffling
    bodies (see ``drop_replays``), so no page is written twice. Returns the
    validation report of what was written.
    """
    checked = validate_pages(drop_replays(pages))
    status = F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).drop("valid").write.mode("errorifexists").partitionBy("status").parquet(out)
    written = pages.sparkSession.read.parquet(out)
    return written.select(
        "page_id", "url", "host", "fetched_at", (F.col("status") == "clean").alias("valid"), "reason"
    )


def clean_pages(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("status") == "clean").drop("status", "reason")


def quarantined_pages(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("status") == "quarantine").drop("status")


# ---------------------------------------------------------------- equivalent SQL
# DuckDB statements over the tables registered as views under their names.

_HOST_SQL = (
    "nullif(lower(regexp_extract(regexp_extract(url, '^[^:/?#]+://([^/?#]*)', 1), "
    "'^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1)), '')"
)

HOST_PAGE_STATUS_COUNTS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM web_pages)
SELECT {_HOST_SQL} AS host, http_status, count(DISTINCT page_id) AS responses, count(DISTINCT url) AS urls,
       count(DISTINCT CASE WHEN html IS NULL OR html = '' THEN page_id END) AS empty_bodies
FROM d GROUP BY ALL"""

_USABLE = """u AS (SELECT DISTINCT page_id, url, fetched_at, html FROM web_pages
  WHERE http_status BETWEEN 200 AND 299 AND html IS NOT NULL)"""

LATEST_PAGE_SNAPSHOTS_SQL = f"""WITH {_USABLE}
SELECT url, page_id, fetched_at, snapshots FROM (
  SELECT url, page_id, fetched_at, count(*) OVER (PARTITION BY url) AS snapshots,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM u)
WHERE rn = 1"""

PAGE_STORE_MERGE_SQL = f"""WITH {_USABLE}
SELECT url, page_id, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM u)
WHERE rn = 1"""

DUPLICATE_PAGE_BODIES_SQL = f"""WITH {_USABLE}
SELECT min(page_id) AS min_page_id, count(DISTINCT url) AS urls, count(DISTINCT page_id) AS pages
FROM u WHERE html <> '' GROUP BY html HAVING count(DISTINCT url) >= 2"""

PAGE_INGEST_SQL = f"""WITH d AS (SELECT DISTINCT * FROM web_pages),
h AS (SELECT *, CASE WHEN regexp_matches(lower(url), '^https?://') THEN {_HOST_SQL} END AS host FROM d),
r AS (SELECT *, CASE
    WHEN host IS NULL THEN 'bad_url'
    WHEN http_status NOT BETWEEN 200 AND 299 THEN 'status'
    WHEN html IS NULL OR html = '' THEN 'no_body'
    WHEN content_type IS NOT NULL AND NOT starts_with(lower(content_type), 'text/html') THEN 'not_html'
  END AS reason FROM h)
SELECT page_id, url, host, fetched_at, reason IS NULL AS valid, reason FROM r"""
