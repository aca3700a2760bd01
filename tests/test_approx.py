"""Approximate reports stay within their stated error."""

from __future__ import annotations

import math
import re

import pytest

import brute
from conftest import folder
from gleaner.plans import page_reports as P

FULL = re.compile(r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, tables):
    f = folder(tables)
    lengths: dict = {}
    for p in brute.usable_pages(f):
        lengths.setdefault(brute.host(p["url"]), []).append(len(p["html"]))
    rows = {r.host: r for r in P.approx_html_length_quantiles(spark, f).collect()}
    assert set(rows) == set(lengths)
    for host, ls in lengths.items():
        ls.sort()
        n = len(ls)
        assert rows[host].pages == n
        for q, est in ((0.5, rows[host].p50), (0.9, rows[host].p90), (0.99, rows[host].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ls) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
