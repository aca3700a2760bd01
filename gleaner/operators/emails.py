"""Contact addresses found in page sources.

All matching runs in the JVM (``regexp_extract``/``regexp_extract_all``), on
the raw HTML with markup and attribute values included. Results are narrow
rows, so replayed page rows are removed after matching instead of shuffling
page bodies first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.patterns import EMAIL_FULL, linear


def first_email(pages: DataFrame, pattern: str = EMAIL_FULL, keep=("page_id", "url"), dedup: bool = True) -> DataFrame:
    """The leftmost address in each page's source; pages without one give no row.

    ``dedup=False`` keeps replayed pages' repeated rows, for callers that only
    aggregate or semi-join the result and so need no extra shuffle.
    """
    email = F.nullif(F.regexp_extract("html", linear(pattern), 1), F.lit(""))
    found = pages.select(*keep, email.alias("email")).where(F.col("email").isNotNull())
    return found.dropDuplicates(["page_id"]) if dedup else found


def all_emails(pages: DataFrame, pattern: str = EMAIL_FULL, keep=("page_id", "url"), dedup: bool = True) -> DataFrame:
    """Every non-overlapping address in each page's source, ``pos`` from 1."""
    found = pages.select(
        *keep, F.posexplode(F.regexp_extract_all("html", F.lit(linear(pattern)), 1)).alias("pos", "email")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))
    return found.dropDuplicates(["page_id", "pos"]) if dedup else found


def first_inside(value, pattern: str):
    """First capture of ``pattern`` inside an address; null when none."""
    return F.nullif(F.regexp_extract(value, pattern, 1), F.lit(""))


def distinct_addresses(pages: DataFrame, pattern: str = EMAIL_FULL) -> DataFrame:
    """Each distinct address found in any page, as column ``email``.

    Matches are exploded and deduplicated map-side before the shuffle, so a
    page store where one address sits on a third of all pages still sends
    one row per address per task.
    """
    return (
        pages.select(F.explode(F.regexp_extract_all("html", F.lit(linear(pattern)), 1)).alias("email"))
        .distinct()
    )


def drop_blocked(contacts: DataFrame, blocked: DataFrame, col: str = "email") -> DataFrame:
    """Drop addresses equal (exactly, case-sensitively) to a blocked address."""
    block = blocked.select(F.col("address").alias("_blocked"))
    return contacts.join(block, contacts[col] == block["_blocked"], "left_anti")
