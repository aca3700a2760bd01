"""Deduplication of the frontier and of a run's contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions.urls import strip_fragment


def url_dedup(frontier: DataFrame, url: str = "url", stage: str | None = None, parent: str = "parent_url") -> DataFrame:
    """Visit each URL once (per stage): the fragment is removed, and the
    smallest parent URL and the number of distinct parents are kept.

    Parents are deduplicated map-side first, so a URL linked from a large
    share of pages does not gather its raw rows in one task.
    """
    keys = ([stage] if stage else []) + ["_u"]
    rows = frontier.select(*([stage] if stage else []), strip_fragment(F.col(url)).alias("_u"), parent).distinct()
    return rows.groupBy(*keys).agg(F.min(parent).alias(parent), F.count(F.lit(1)).alias("parents")).withColumnRenamed(
        "_u", url
    )


def run_dedup(
    contacts: DataFrame, email: str = "email", source: str = "source_url", pos: str = "pos", count_as: str | None = None
) -> DataFrame:
    """One row per address: its first sighting, the smallest (source, pos).

    ``count_as`` names an optional column counting the rows of each address,
    computed in the same partial aggregation.
    """
    aggs = [F.min(F.struct(source, pos)).alias("_f")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = contacts.groupBy(email).agg(*aggs)
    return out.select(
        email, F.col("_f." + source).alias(source), F.col("_f." + pos).alias(pos), *([count_as] if count_as else [])
    )
