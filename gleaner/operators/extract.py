"""Value operators over selected HTML values (arrays of strings)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.dates import all_matches_in


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_regex(values, pattern: str) -> Column:
    """Every capture of ``pattern`` in each selected value, flattened in order."""
    return all_matches_in(_col(values), pattern)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def result_count(values, mode: str) -> Column:
    """A size read from a pager's first value.

    ``total``: the value as an integer; ``last_token``: its last
    white-space-separated word as an integer; ``range``: ``b - a + 1`` for
    the first two digit runs ``a - b``. Null when missing or not a number.
    """
    first = F.get(_col(values), 0)
    if mode == "total":
        return _strip(first).try_cast("int")
    if mode == "last_token":
        return F.element_at(F.split(_strip(first), r"\s+"), -1).try_cast("int")
    if mode == "range":
        a = F.regexp_extract(first, r"(\d+)\D+(\d+)", 1)
        b = F.regexp_extract(first, r"(\d+)\D+(\d+)", 2)
        return F.when(a != "", b.try_cast("int") - a.try_cast("int") + 1)
    raise ValueError(f"unknown count mode {mode!r}")
