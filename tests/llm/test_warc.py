"""WARC archives give back every page exactly."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import re
import zlib

import pytest

from gleaner.llm import warc
from gleaner.llm.tables import new_folder

LONG = "ä€ WARC/1.1\r\n\r\n0\r\n\r\n" * 9000
ROWS = [(4, "http://a/ b", LONG), (2, None, None), (3, "u", ""), (9, "u", LONG), (7, "u", "<p>x"), (5, "u", "<p>x"), (5, "u", "<p>x"), (None, "u", "<p>x")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(ROWS, "page_id long, url string, html string")


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, pages):
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path)
    records = warc.read_records(spark, path)
    assert records.filter("segment > 1").count() > 5
    whole = warc.reassemble(records).collect()
    page_of = {r.record: r.page_id for r in whole}
    assert len(page_of) == len(ROWS)  # ids are unique, and references name existing records
    got = sorted(((r.page_id or 0, r.type, r.refers_to and page_of[r.refers_to], r.digest, r.payload) for r in whole), key=str)
    first = {LONG: 4, "": 2, "<p>x": 5}
    want = []
    for page_id, _, html in ROWS:
        text = html or ""
        revisit = page_id is not None and first[text] != page_id
        kind = "revisit" if revisit else "response"
        want.append((page_id or 0, kind, first[text] if revisit else None, digest(text), None if revisit else text.encode()))
    assert got == sorted(want, key=str)


def test_files_follow_the_format(spark, pages):
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path)
    for name in glob.glob(path.removeprefix("file:") + "/part-*"):
        with open(name, "rb") as file:
            data = file.read()
        while data:
            member = zlib.decompressobj(31)
            record = member.decompress(data)
            data = member.unused_data
            head, _, rest = record.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(x.split(": ", 1) for x in lines)
            assert version == "WARC/1.1"
            assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "WARC-Target-URI"} <= fields.keys()
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
            assert len(rest) == int(fields["Content-Length"]) + 4  # a member holds one record
            assert fields["WARC-Type"] == "continuation" or fields["Content-Type"].startswith("application/http")


# An archive as another program writes it, made up for the test.
FOREIGN = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <x:2>\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http; msgtype=response\r\n"
    b"WARC-Segment-Number: 1\r\nContent-Length: 20\r\n\r\nHTTP/1.1 200 OK\r\n\r\nh\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: continuation\r\nWARC-Record-ID: <x:3>\r\nWARC-Segment-Origin-ID: <x:2>\r\nWARC-Segment-Number: 2\r\n"
    b"WARC-Segment-Total-Length: 23\r\nContent-Length: 3\r\n\r\n\xff\x00i\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <x:4>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


@pytest.mark.parametrize("pack", [lambda r: b"".join(map(gzip.compress, r)), lambda r: gzip.compress(b"".join(r)), b"".join])
def test_archives_of_other_programs(spark, scratch, pack):
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(pack(FOREIGN))
    got = {r.record: (r.type, r.page_id, r.url, r.payload) for r in warc.reassemble(warc.read_records(spark, scratch)).collect()}
    assert got == {
        "<urn:uuid:1>": ("warcinfo", None, None, None),
        "<x:2>": ("response", None, "http://a.example/", b"h\xff\x00i"),
        "<x:4>": ("resource", None, None, b""),
    }


def test_report_of_a_table(spark, pages, scratch):
    pages.filter("page_id is not null").distinct().write.parquet(f"{scratch}/pages.parquet")
    got = {tuple(r) for r in warc.archived_pages(spark, scratch).collect()}
    first = {LONG: 4, "": 2, "<p>x": 5}
    want = set()
    for page_id, _, html in ROWS:
        if page_id is not None:
            text = html or ""
            original = first[text] if first[text] != page_id else None
            want.add((page_id, len(text.encode()), digest(text), "revisit" if original else "response", original))
    assert got == want


def test_lost_segment_is_an_error(spark, pages):
    path = new_folder(spark, "archives")
    warc.write_archives(pages, path)
    for lost in (2, 3):
        with pytest.raises(Exception, match="incomplete record"):
            warc.reassemble(warc.read_records(spark, path).filter(f"segment != {lost}")).count()


def test_small_payloads_are_always_stored(spark, pages):
    path = new_folder(spark, "archives")
    warc.write_archives(pages.filter("page_id in (5, 7, 4, 9)"), path, least_bytes=100)
    assert {r.page_id for r in warc.read_records(spark, path).filter("type = 'revisit'").collect()} == {9}


def test_no_pages(spark, pages):
    path = new_folder(spark, "archives")
    warc.write_archives(pages.limit(0), path)
    assert warc.reassemble(warc.read_records(spark, path)).count() == 0


def test_base32(spark):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([("x",)], "a string").select(warc.base32(F.sha1("a"))).first()
    assert row[0] == digest("x")


def test_broken_chunks():
    assert warc.unchunked(warc.chunked(b"abc" * 9000)) == b"abc" * 9000
    with pytest.raises(ValueError):
        warc.unchunked(b"2\r\nabc\r\n0\r\n\r\n")
