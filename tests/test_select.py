"""Values read from pages inside Spark: every row gets its own, in arrays of bounded size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from gleaner.functions.select import CHUNK_CHARS, CHUNK_PAGES, read_in_chunks, select_by_layout, select_page, select_rows


def test_a_batch_of_pages_is_answered_in_small_arrays():
    long, short = "x" * (CHUNK_CHARS // 4), "y"
    pages = [long] * 10 + [None, ""] + [short] * (2 * CHUNK_PAGES)
    arrays = list(read_in_chunks(iter([pa.array(pages[:7]), pa.array(pages[7:])]), lambda page: page[:1], pa.string()))
    assert [value for array in arrays for value in array.to_pylist()] == [(page or "")[:1] for page in pages]
    assert [len(array) for array in arrays[:2]] == [4, 4]
    assert max(map(len, arrays)) == CHUNK_PAGES


def test_values_stay_with_their_rows(spark):
    """One Arrow batch with more pages than an array of values holds; every fifth page is null, every seventh empty."""
    n = 3 * CHUNK_PAGES + 1
    number = F.col("id").cast("string")
    html = F.concat(F.lit("<div id='m'><p>"), number, F.lit("</p></div>"))
    pages = spark.range(0, n, 1, 1).withColumn("html", F.when(F.col("id") % 5 == 0, None).when(F.col("id") % 7 == 0, "").otherwise(html))
    rows = ("//*[@id='m']", "p", {"t": "text()"})
    read = pages.withColumn("kind", F.when(F.col("id") % 2 == 0, "even").otherwise("odd")).select(
        "id",
        select_page("html", {"t": "//p/text()"}, rows=(*rows, None)).alias("page"),
        select_rows("html", *rows).alias("rows"),
        select_by_layout("html", "kind", {"even": {"e": "//p/text()"}, "odd": {"o": "//p/text()"}}, {"odd": rows}).alias("layout"),
    )
    for r in read.collect():
        there = r.id % 5 and r.id % 7
        texts = [str(r.id)] if there else []
        listed = [(texts, [f"<p>{r.id}</p>"])] if there else []
        odd = r.id % 2
        assert r.page == (texts, listed) and r.rows == listed
        assert r.layout == ([] if odd else texts, texts if odd else [], listed if odd else [])
