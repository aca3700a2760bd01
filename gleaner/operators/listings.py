"""Listing rows read from result pages: a link plus its posting date.

Two shapes occur on job boards:

* *zipped* lists: the links and the date texts of a result page are selected
  separately and paired by position up to the shorter list, so a row without
  a date shifts the later pairs, and a repeated link keeps its last pair;
* *aligned* rows: each row element (``container/row_tag[i]``) is read on its
  own, so a missing value only affects its own row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.select import select_rows, select_values


def zipped_pairs(
    pages: DataFrame,
    link_path: str,
    text_path: str,
    texts_to_values: Callable[[Column], Column] | None = None,
    keep=("page_id", "url"),
) -> DataFrame:
    """Pair link values with text values by position (``pos`` from 1).

    ``texts_to_values`` may turn the selected texts into the list that is
    paired (for example all date matches, flattened). One row per page and
    distinct link, from the link's last position.
    """
    sel = pages.select(*keep, select_values("html", {"href": link_path, "text": text_path}).alias("_sel"))
    values = F.col("_sel.text") if texts_to_values is None else texts_to_values(F.col("_sel.text"))
    sel = sel.select(*keep, F.col("_sel.href").alias("_hrefs"), values.alias("_texts"))
    n = F.least(F.size("_hrefs"), F.size("_texts"))
    pairs = F.slice(
        F.zip_with("_hrefs", "_texts", lambda h, t: F.struct(h.alias("href"), t.alias("text"))), 1, n
    )
    exploded = sel.select(*keep, F.posexplode_outer(pairs).alias("pos", "pair")).where(
        F.col("pos").isNotNull()
    )
    exploded = exploded.select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "pair.href", F.col("pair.text").alias("text")
    )
    # Last position of each link on a page; the same grouping drops replayed
    # pages (the page's other kept columns depend on page_id only).
    return exploded.groupBy(*keep, "href").agg(
        F.max("pos").alias("pos"), F.max_by("text", "pos").alias("text")
    )


def aligned_rows(
    pages: DataFrame,
    container: str,
    row_tag: str,
    fields: dict,
    limit: int | None = None,
    keep=("page_id", "url"),
) -> DataFrame:
    """One row per ``container/row_tag[i]``: ``row_num`` i, one array per field
    and ``digest`` (SHA-256 of the row element's source). Rows past ``limit`` are not read."""
    sel = pages.select(*keep, select_rows("html", container, row_tag, fields, limit).alias("_rows"))
    exploded = sel.select(*keep, F.posexplode_outer("_rows").alias("pos", "row")).where(
        F.col("pos").isNotNull()
    )
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("row_num"),
        *[F.col("row." + name).alias(name) for name in fields],
        F.sha2(F.get("row._markup", 0), 256).alias("digest"),
    ).dropDuplicates(["page_id", "row_num"])
