"""Small operators on rows built in the test (made-up URLs and addresses)."""

from __future__ import annotations

from pyspark.sql import functions as F

from gleaner.operators.dedup import run_dedup, url_dedup
from gleaner.operators.extract import result_count, select_regex


def test_result_count_modes(spark):
    df = spark.createDataFrame([(["  120 "],), (["Page 2 of 7"],), (["1 - 100"],), ([],), (["x"],)], "v array<string>")
    got = df.select(
        result_count("v", "total").alias("t"), result_count("v", "last_token").alias("l"), result_count("v", "range").alias("r")
    ).collect()
    assert [tuple(r) for r in got] == [(120, 120, None), (None, 7, 6), (None, 100, 100), (None, None, None), (None, None, None)]


def test_select_regex_flattens_in_order(spark):
    df = spark.createDataFrame([(["a 1/2/2024 b 3/4/2024", "none", "5/6/2024"],)], "v array<string>")
    assert df.select(select_regex("v", r"(\d{1,2}/\d{1,2}/\d{4})")).first()[0] == ["1/2/2024", "3/4/2024", "5/6/2024"]


def test_url_and_run_dedup(spark):
    frontier = spark.createDataFrame(
        [("http://a/x#top", "http://p2"), ("http://a/x", "http://p1"), ("http://a/x", "http://p1"), ("http://a/y", "http://p3")],
        "url string, parent_url string",
    )
    got = {tuple(r) for r in url_dedup(frontier).collect()}
    assert got == {("http://a/x", "http://p1", 2), ("http://a/y", "http://p3", 1)}
    contacts = spark.createDataFrame(
        [("a@x.org", "http://b", 2), ("a@x.org", "http://a", 5), ("a@x.org", "http://a", 3), ("b@x.org", "http://c", 1)],
        "email string, source_url string, pos int",
    )
    got = {tuple(r) for r in run_dedup(contacts, count_as="n").collect()}
    assert got == {("a@x.org", "http://a", 3, 3), ("b@x.org", "http://c", 1, 1)}
    assert run_dedup(contacts).columns == ["email", "source_url", "pos"]
    assert F is not None
