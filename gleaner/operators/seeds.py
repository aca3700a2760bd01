"""Search URLs generated from configuration: keyword seeds and result paging."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.urls import fill_template, form_encode
from gleaner.sources.config import Site


#: Numbers that a page's fan-out makes at a time.
RUN = 10_000


def template_regex(template: str) -> str:
    """A regular expression matching URLs made from ``template``.

    ``{site}`` captures the host after ``http://`` and ``{kw}`` captures the
    encoded keyword, in template order.
    """
    out, pos = "^", 0
    for m in re.finditer(r"\{(site|kw)\}", template):
        out += re.escape(template[pos : m.start()])
        out += "http://([^/?#]+)" if m.group(1) == "site" else "([^&#]*)"
        pos = m.end()
    return out + re.escape(template[pos:]) + "$"


def at_seeds(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Rows read from pages stored exactly at a seed URL.

    Called on narrow rows, after parsing, so that no page body is shuffled
    however many keywords there are.
    """
    return rows.join(seeds.select("url"), "url", "left_semi").select(rows.columns)


def keyword_seeds(site: Site, keywords: DataFrame, region_host: Column | None = None) -> DataFrame:
    """One search URL per keyword (and region host) from the site's template.

    ``{kw}`` becomes the form-encoded keyword; ``{site}`` becomes
    ``http://`` plus ``region_host`` when given.
    """
    values = {"kw": form_encode(F.col("keyword"), site.space_token or "+")}
    if region_host is not None:
        values["site"] = F.concat(F.lit("http://"), region_host)
    url = fill_template(F.lit(site.search_template), **values)
    return keywords.select(F.col("keyword_id").cast("bigint").alias("keyword_id"), url.alias("url"))


def count_up(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Each row once for every number from 1 to ``count``, in runs of ``RUN`` numbers.

    A single array of all numbers could exhaust a task where a pager is corrupt.
    """
    runs = F.sequence(F.lit(0).cast("bigint"), F.floor((count - 1) / RUN))
    first = F.col("_run") * RUN + 1
    numbers = F.sequence(first, F.least(count.cast("bigint"), first + (RUN - 1)))
    counted = df.where(count >= 1).withColumn("_run", F.explode(runs)).withColumn(name, F.explode(numbers))
    return counted.drop("_run")


def page_number_fanout(df: DataFrame, count_col: str, url_col: str = "url") -> DataFrame:
    """``url&page=i`` for i = 1..N; a missing or non-positive N gives no rows."""
    return (
        count_up(df, F.col(count_col), "page_number")
        .withColumn("page_number", F.col("page_number").cast("int"))
        .withColumn("page_url", F.concat(F.col(url_col), F.lit("&page="), F.col("page_number").cast("string")))
    )


def offset_fanout(df: DataFrame, total_col: str, step: int, url_col: str = "url") -> DataFrame:
    """One URL per result offset 0, step, 2*step, ... below the total.

    Offset 0 is the page itself; later offsets append ``&s=<offset>``.
    Only totals above one page are paginated.
    """
    total = F.col(total_col)
    return (
        count_up(df.where(total > step), F.ceil(total / step), "_nth")
        .withColumn("result_offset", ((F.col("_nth") - 1) * step).cast("int"))
        .drop("_nth")
        .withColumn(
            "page_url",
            F.when(F.col("result_offset") == 0, F.col(url_col)).otherwise(
                F.concat(F.col(url_col), F.lit("&s="), F.col("result_offset").cast("string"))
            ),
        )
    )


def with_each_keyword(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each row of ``df`` once per configured keyword (``keyword_id``, ``keyword``).

    The keywords become a literal array that every row explodes, so the
    fan-out is a narrow projection rather than a join.
    """
    pairs = [
        F.struct(F.lit(int(r["keyword_id"])).cast("bigint").alias("keyword_id"), F.lit(r["keyword"]).alias("keyword"))
        for r in keywords.select("keyword_id", "keyword").collect()
    ]
    if not pairs:
        return df.withColumn("keyword_id", F.lit(None).cast("bigint")).withColumn("keyword", F.lit(None).cast("string")).limit(0)
    return df.withColumn("_kw", F.explode(F.array(*pairs))).select("*", "_kw.keyword_id", "_kw.keyword").drop("_kw")
