"""WARC archives of web pages: segmented records, and their reassembly.

Pages are written as HTTP responses with chunked bodies. A record over the
segment size is cut: its continuation records name the first one's id, their
number and, in the last, the length of the whole. A payload that another page
has already is written as a revisit record that refers to that page's record.
Every record is a gzip member of its own, as WARC readers expect. Reading takes
any archives, groups the segments of each record, puts them in order, checks the
length and undoes the chunked framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gleaner.llm.tables import new_folder, read_table, stored
from gleaner.sources.package import ship_package

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 2000

#: Compressed bytes that the reader unpacks at a time.
READ_BYTES = 64 << 10

END = b"\r\n\r\n"

#: A gzip member ends with its length in four bytes, lowest first. Records are short,
#: so the last byte is always this one, and the text writer can put it between rows.
MEMBER_END = "\0"

RECORDS = (
    "record string, type string, page_id long, url string, date string, refers_to string, digest string, "
    "content_type string, origin string, segment int, total long, block binary"
)


def cuts(data: bytes, size: int) -> list[bytes]:
    return [data[i : i + size] for i in range(0, len(data), size)]


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in [*cuts(payload, size), b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        at = line + 2 + size
        if not size:  # trailing fields may follow
            return b"".join(parts)
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2 : at])
        at += 2


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, row: int | None) -> str:
    """The id of a page's record; ``row`` tells further rows with the same page_id apart."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}:{row}')}>"


def page_records(page_id: int | None, row: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> Iterator[bytes]:
    """The WARC records of one page."""
    payload, record = (html or "").encode(), record_id(page_id, row)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    target = "".join((url or "about:blank").split())
    same = [f"WARC-Target-URI: {target}", f"WARC-Date: {date}"] + ([] if page_id is None else [f"Page-ID: {page_id}"])
    more = ["Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}"]
    if refers_to is None:
        kind = "response"
        block += chunked(payload)
    else:
        kind = "revisit"
        more.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        more.append(f"WARC-Refers-To: {record_id(refers_to, None)}")
    segments = cuts(block, SEGMENT_BYTES)
    for number, data in enumerate(segments, 1):
        own = record if number == 1 else f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{record}:{number}')}>"
        fields = ["WARC/1.1", f"WARC-Type: {kind if number == 1 else 'continuation'}", f"WARC-Record-ID: {own}", *same]
        fields += more if number == 1 else [f"WARC-Segment-Origin-ID: {record}"]
        if len(segments) > 1:
            fields.append(f"WARC-Segment-Number: {number}")
        if number == len(segments) > 1:
            fields.append(f"WARC-Segment-Total-Length: {len(block)}")
        fields.append(f"Content-Length: {len(data)}")
        yield "\r\n".join(fields).encode() + END + data + END


def first_with_payload(narrow: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload a page with a smaller id has."""
    large = narrow.filter(F.col("n") >= least_bytes)
    firsts = stored(large.groupBy("digest").agg(F.min("page_id").alias("refers_to")), "firsts")
    return large.join(firsts, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` as WARC files to the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest page_id is stored and the others are revisits of it. Null html is
    an empty payload. A page without an id is always stored. The field Page-ID
    carries the id; the date is that of writing. Each record is a gzip member,
    though Spark names the files ``.txt``.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 100):
                rows = zip(*(c.to_pylist() for c in batch.slice(i, 100).columns), strict=True)
                members = [gzip.compress(x, 6, mtime=0)[:-1] for r in rows for x in page_records(*r, date)]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    row = F.monotonically_increasing_id()
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    narrow = stored(pages.select("page_id", row.alias("row"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n")), "digests")
    # Of rows with the same page_id one has the page's own record id, which revisits name.
    repeated = narrow.groupBy("page_id").agg(F.count("*").alias("rows"), F.min("row").alias("main")).filter("rows > 1")
    rows = pages.select("page_id", row.alias("row"), "url", "html")
    rows = rows.join(stored(first_with_payload(narrow, least_bytes), "revisits"), "page_id", "left")
    rows = rows.join(stored(repeated.select("page_id", "main"), "repeated"), "page_id", "left")
    other = F.when(F.col("page_id").isNull() | (F.col("row") != F.col("main")), F.col("row"))
    rows = rows.select(F.col("page_id").cast("long"), other.alias("row"), "url", "html", "refers_to")
    values = rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    values.write.option("lineSep", MEMBER_END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def unpacked(data: bytes) -> bytes:
    """The content of a WARC file, gzipped in any number of members or plain."""
    if data[:2] != b"\x1f\x8b":
        return data
    whole, at, view = [], 0, memoryview(data)
    while at < len(data):
        member = zlib.decompressobj(31)
        while not member.eof:
            if at >= len(data):
                raise ValueError("a gzip member is cut short")
            part = view[at : at + READ_BYTES]
            whole.append(member.decompress(part))
            at += len(part) - len(member.unused_data)
        while at < len(data) and not data[at]:  # padding
            at += 1
    return b"".join(whole)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of an unpacked WARC file, as rows of ``RECORDS``."""
    at = 0
    while at < len(data):
        end = data.index(END, at)
        lines = data[at:end].decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        page, total, number = (fields.get(x) for x in ("page-id", "warc-segment-total-length", "warc-segment-number"))
        record = fields["warc-record-id"]
        at = end + len(END) + int(fields["content-length"])
        yield (
            record,
            fields["warc-type"].lower(),
            int(page) if page else None,
            fields.get("warc-target-uri", "").strip("<>") or None,
            fields.get("warc-date"),
            fields.get("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            fields.get("content-type"),
            fields.get("warc-segment-origin-id", record),
            int(number or 0),
            int(total) if total else None,
            data[end + len(END) : at],
        )
        at += len(END)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``; ``segment`` is 0 for whole ones.

    The files may come from any writer, gzipped or not; ``page_id`` is null
    for pages of others. A file is read whole by one task.
    """
    ship_package(spark)
    columns = [x.split() for x in RECORDS.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows = list(parse_archive(unpacked(file.as_py())))
                for i in range(0, len(rows), 100):
                    values = zip(*rows[i : i + 100], strict=True)
                    arrays = [pa.array(x, types[kind]) for x, (_, kind) in zip(values, columns, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, [name for name, _ in columns])

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def joined(record: str, segments: list[dict]) -> bytes:
    """The block of a record from its segments; an error if one is missing or the length is not the one announced."""
    whole = b"".join(s["block"] for s in segments)
    numbers = [s["segment"] for s in segments]
    if numbers != [0] and (numbers != list(range(1, len(numbers) + 1)) or segments[-1]["total"] != len(whole)):
        raise ValueError(f"incomplete record {record}")
    return whole


def payload_of(kind: str, content_type: str | None, block: bytes) -> bytes | None:
    """What was transferred: the body of an HTTP response, or a stored resource; None for other records."""
    if kind == "response" and (content_type or "").startswith("application/http"):
        head, _, body = block.partition(END)
        fields = [x.lower().replace(b" ", b"") for x in head.split(b"\r\n")]
        return unchunked(body) if any(x.startswith(b"transfer-encoding:") and x.endswith(b"chunked") for x in fields) else body
    return block if kind in ("response", "resource") else None


def reassemble(records: DataFrame) -> DataFrame:
    """``record, type, page_id, url, date, refers_to, digest, payload`` of every record, whole again.

    Only segmented records are moved, one group for each origin. Revisits and
    records about others have a null payload. A record with a missing segment
    or a wrong total length is an error.
    """
    columns = ["type", "page_id", "url", "date", "refers_to", "digest", "content_type"]
    segment = F.struct("segment", "total", "block")
    first = F.struct(*columns)
    parts = records.filter("segment > 0").groupBy(F.col("origin").alias("record")).agg(
        F.min_by(first, "segment").alias("first"), F.array_sort(F.collect_list(segment)).alias("segments")
    )
    whole = records.filter("segment = 0").select("record", first.alias("first"), F.array(segment).alias("segments"))
    every = whole.unionByName(parts).select("record", *(f"first.{c}" for c in columns), "segments")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (batch.column(c) for c in ("record", "type", "content_type", "segments"))
            payloads = [
                payload_of(kind.as_py(), content.as_py(), joined(record.as_py(), segments.as_py()))
                for record, kind, content, segments in zip(*cells, strict=True)
            ]
            kept = ["record", *columns[:-1]]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(payloads, pa.binary())], [*kept, "payload"])

    return every.mapInArrow(
        run, "record string, type string, page_id long, url string, date string, refers_to string, digest string, payload binary"
    )


@F.pandas_udf(StringType())
def base32(digests: pd.Series) -> pd.Series:
    """Upper-case base32 of hexadecimal digests."""
    return digests.map(lambda x: x and base64.b32encode(bytes.fromhex(x)).decode())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report what they hold.

    The payload of a revisit is that of the record it refers to; the digest is
    taken from the payload that was read, not from the record's header.
    """
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    payload = F.col("payload")
    found = stored(reassemble(read_records(spark, path)).select(
        "record",
        "page_id",
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32(F.sha1(payload)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").alias("original"),
    ), "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = found.filter("record_type = 'response'")
    originals = responses.select(F.col("record").alias("original"), "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to"))
    revisits = found.filter("record_type = 'revisit'").select("page_id", "record_type", "original").join(originals, "original")
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(columns).unionByName(revisits.select(columns))
