"""Jobs on tables stored as folders, without a ledger, with awkward pages and bare workers."""

from __future__ import annotations

import os
import subprocess
import sys
import time
from pathlib import Path

from pyspark.sql import functions as F

from gleaner.functions.patterns import EMAIL_DIGITS, EMAIL_FULL, EMAIL_NARROW, linear
from gleaner.functions.select import select_values
from gleaner.sources.config import Tables
from gleaner.streaming import jobs
from conftest import folder


def test_linear_patterns_match_the_same(spark):
    pages = Tables(spark, folder("sf0.01")).web_pages.where("html is not null")
    for pattern in (EMAIL_FULL, EMAIL_NARROW, EMAIL_DIGITS):
        both = [F.regexp_extract_all("html", F.lit(p), 1) for p in (pattern, linear(pattern))]
        assert pages.where(both[0] != both[1]).count() == 0


def test_long_runs_are_read_in_one_pass(spark):
    page = spark.range(1).select(F.concat(F.repeat(F.lit("a"), 1_000_000), F.lit(" b@c.de")).alias("html"))
    began = time.time()
    assert page.select(F.regexp_extract("html", linear(EMAIL_FULL), 1)).first()[0] == "b@c.de"
    assert time.time() - began < 20


def test_links_after_a_bad_marked_section(spark):
    page = spark.createDataFrame([("<p>a</p><![foo[ bar ]]><a href=x>y</a>",)], "html string")
    assert page.select(select_values("html", {"link": "//a/@href"}).alias("v")).first().v.link == ["x"]


def test_workers_without_the_package(tmp_path):
    code = f"""
import sys; sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from pyspark.sql import SparkSession
from gleaner.plans.link_reports import page_links_report
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("links", page_links_report(spark, {folder("sf0.001")!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert int(done.stdout.split("links ")[1]) > 0, done.stderr[-2000:]
