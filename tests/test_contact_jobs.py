"""The contact jobs against plain-Python versions written from their definitions."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from conftest import folder, spark_rows
from gleaner.plans import contact_jobs as J

AS_OF = dt.date(2024, 1, 15)
TABLES = ["sf0.001", "sf0.01", "odd"]


def as_set(df):
    return set(spark_rows(df))


@pytest.mark.parametrize("tables", TABLES)
def test_dated_search(spark, tables):
    got = as_set(J.dated_search_contacts(spark, folder(tables)))
    assert got == brute.dated_search(folder(tables), AS_OF)


@pytest.mark.parametrize("tables", TABLES)
def test_undated_search(spark, tables):
    assert as_set(J.undated_search_contacts(spark, folder(tables))) == brute.undated_search(folder(tables))


@pytest.mark.parametrize("tables", TABLES)
def test_paged_search(spark, tables):
    got = as_set(J.paged_search_contacts(spark, folder(tables)))
    assert got == brute.paged_search(folder(tables), AS_OF)


@pytest.mark.parametrize("tables", TABLES)
@pytest.mark.parametrize("days_back", [0, 2])
def test_inline_board(spark, tables, days_back):
    got = as_set(J.inline_board_contacts(spark, folder(tables), days_back=days_back))
    assert got == brute.inline_board(folder(tables), AS_OF, days_back)


@pytest.mark.parametrize("tables", TABLES)
def test_classifieds(spark, tables):
    got = {r[0] for r in as_set(J.classifieds_reply_contacts(spark, folder(tables)))}
    assert got == brute.classifieds(folder(tables), AS_OF)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_harvest_is_union_of_jobs(spark, tables):
    f = folder(tables)
    by_site = {
        1: {e for e, _ in brute.dated_search(f, AS_OF)},
        2: {e for e, _ in brute.paged_search(f, AS_OF)},
        3: {e for e, _ in brute.inline_board(f, AS_OF)},
        4: brute.classifieds(f, AS_OF),
        5: {e for e, _ in brute.undated_search(f)},
    }
    names = {s["site_id"]: s["site_name"] for s in brute.sites(f)}
    want = set()
    for e in set().union(*by_site.values()):
        ids = sorted(i for i, found in by_site.items() if e in found)
        want.add((e, names[ids[0]], len(ids)))
    assert as_set(J.daily_contact_harvest(spark, f)) == want


def test_site_contacts_by_config(spark):
    f = folder("sf0.01")
    assert as_set(J.site_contacts_by_config(spark, f, site_id=5)) == {(e,) for e, _ in brute.undated_search(f)}
    assert as_set(J.site_contacts_by_config(spark, f, site_id=6)) == set()
    assert as_set(J.site_contacts_by_config(spark, f, site_id=999)) == set()
