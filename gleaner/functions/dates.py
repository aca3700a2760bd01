"""Date expressions for the posting dates printed on job boards.

Dates are compared as parsed ``DateType`` values, never as text, so an
unpadded ``2/8/2014`` equals ``02/08/2014``. Every parser is a ``try_to_date``
(null on failure, never an error under ANSI mode) with English month names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleaner.functions.patterns import DATE_LABELLED


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date literal from ``datetime.date`` or ``'yyyy-MM-dd'`` text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def first_match(text, pattern: str) -> Column:
    """First capture of ``pattern`` in ``text``; null when nothing matches."""
    return F.nullif(F.regexp_extract(_col(text), pattern, 1), F.lit(""))


def first_match_in(values, pattern: str) -> Column:
    """First capture of ``pattern`` over an array of strings, value by value."""
    return F.get(all_matches_in(values, pattern), 0)


def all_matches_in(values, pattern: str) -> Column:
    """All captures of ``pattern`` in every value of an array, flattened in order."""
    return F.flatten(F.transform(_col(values), lambda v: F.regexp_extract_all(v, F.lit(pattern), 1)))


def labelled_date_raw(text) -> Column:
    """The token after a ``Label: `` prefix (``Posted: 15-Jan-2024``)."""
    return first_match(text, DATE_LABELLED)


def parse_day_month_year(raw) -> Column:
    """``15-Jan-2024`` (English month abbreviation)."""
    return F.try_to_date(_col(raw), "d-MMM-yyyy")


def parse_month_day_year(raw) -> Column:
    """``1/15/2024`` or ``01/15/2024``."""
    return F.try_to_date(_col(raw), "M/d/yyyy")


def parse_iso(raw) -> Column:
    """``2024-01-15`` or ``2024-1-5``."""
    return F.try_to_date(_col(raw), "yyyy-M-d")


def parse_month_day(raw, as_of) -> Column:
    """``Jan 15`` in the year of ``as_of``, or the year before when later.

    A day that does not exist in the chosen year (Feb 29 outside leap years)
    and any text that is not an English month abbreviation plus a one- or
    two-digit day gives null.
    """
    text = F.regexp_replace(_col(raw), r"^\s+|\s+$", "")
    ok = text.rlike(r"^[A-Z][a-z]{2} [0-9]{1,2}$")
    as_of = as_date(as_of)

    def in_year(year):
        return F.try_to_date(F.concat(year.cast("string"), F.lit(" "), text), "yyyy MMM d")

    # Month and day read in a leap year decide the year; the day must then
    # exist in that year.
    month_day = in_year(F.lit(2000))
    later = (F.month(month_day) > F.month(as_of)) | (
        (F.month(month_day) == F.month(as_of)) & (F.dayofmonth(month_day) > F.dayofmonth(as_of))
    )
    year = F.year(as_of) - F.when(later, 1).otherwise(0)
    return F.when(ok & month_day.isNotNull(), in_year(year))


def target_day(as_of, days_back: int = 0) -> Column:
    """The single day a run keeps: ``as_of`` minus ``days_back`` days."""
    return F.date_sub(as_date(as_of), int(days_back))
