import gzip
import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from fraudlab.llm.warc import SEGMENT, archived_pages, chunk, page_records, parse_records, read_pages, read_records, reassemble, unchunk, write_archives
from tests.conftest import sf_dir
from tests.llm.corpus import sentence


def expected(rows):
    by_payload = defaultdict(list)
    for page, _, html in rows:
        by_payload[html or ""].append(-1 if page is None else page)
    out = []
    for html, pages in by_payload.items():
        data = html.encode()
        pages.sort()
        for n, page in enumerate(pages):
            again = n > 0 and len(data) >= 100
            out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", pages[0] if again else None))
    return sorted(out, key=str)


def odd_pages():
    """Pages invented for the test: missing and empty ones, repeated rows, look-alikes of record ends, segmented ones."""
    long = "é東😀" + sentence(1, 20_000)
    page = "<p>\r\n\r\nWARC/1.1\r\n0\r\n\r\n" + sentence(2, 30)
    return [(1, "http://a/", None), (2, None, ""), (3, "http://b/\r\nX: y", page), (3, "http://b/", page), (9, "u", page), (5, "u", long), (4, "u", long), (6, "", "short"), (7, "u", "short"), (8, "u", "x" * (3 * SEGMENT))]


def rows_of(df):
    return sorted((tuple(-1 if i == 0 and v is None else v for i, v in enumerate(r)) for r in df.collect()), key=str)


def test_odd_pages(spark, scratch):
    spark.createDataFrame(odd_pages(), "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert rows_of(archived_pages(spark, scratch)) == expected(odd_pages())


def test_pages_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir('sf0.01')}/pages.parquet").select("page_id", "url", "html").collect()]
    assert rows_of(archived_pages(spark, sf_dir("sf0.01"))) == expected(rows)


def test_payloads_come_back_whole(spark, scratch):
    pages = spark.createDataFrame(odd_pages(), "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/a")
    got = {r.page_id: bytes(r.payload) for r in read_pages(spark, f"{scratch}/a").where("record_type = 'response'").collect()}
    assert got[4].decode() == odd_pages()[5][2] and got[8] == b"x" * (3 * SEGMENT)
    with pytest.raises(PySparkException, match="segments missing"):
        reassemble(read_records(spark, f"{scratch}/a").where("number != 2")).collect()


@pytest.mark.parametrize("payload", [b"", b"a", "é".encode() * 9000, b"0\r\n\r\n" * 5000])
def test_framing_round_trip(payload):
    assert unchunk(chunk(payload)) == payload
    records = page_records(1, "u", payload, "d", 0, None)
    assert all(len(content) <= SEGMENT for r in records for _, content in parse_records(r + b"\r\n\r\n"))


def test_archives_from_elsewhere(spark, scratch):
    """Records made up for the test: ids by UUID, plain and chunked responses, segments, other types, each packed alone."""

    def record(kind, name, content, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID:<urn:uuid:{name}>", *more, f"content-length: {len(content)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + content + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    records = [
        record("warcinfo", "a", b"software: x"),
        record("request", "b", b"GET / HTTP/1.1\r\n\r\n"),
        record("response", "c", http + b"\r\n5\r\nplain", "WARC-Payload-Digest: sha1:ABC", "WARC-Target-URI: http://x/?a: b"),
        record("response", "d", http + b"transfer-encoding: Chunked\r\n\r\n3;x=y\r\nabc\r\n0\r\n\r\n"),
        record("response", "e", b"192.0.2.1"),
        record("resource", "f", b""),
        record("continuation", "h", b"two", "WARC-Segment-Origin-ID: <urn:uuid:g>", "WARC-Segment-Number: 2", "WARC-Segment-Total-Length: 6"),
        record("resource", "g", b"one", "WARC-Segment-Number: 1"),
    ]
    os.makedirs(f"{scratch}/foreign")
    with open(f"{scratch}/foreign/x.warc.gz", "wb") as f:
        f.write(b"".join(records))
    got = {r.origin.removeprefix("urn:uuid:"): r for r in read_pages(spark, f"{scratch}/foreign").collect()}
    assert {k: r.payload and bytes(r.payload) for k, r in got.items()} == {
        "a": None, "b": None, "c": b"5\r\nplain", "d": b"abc", "e": b"192.0.2.1", "f": b"", "g": b"onetwo"
    }
    assert got["c"].url == "http://x/?a: b" and got["c"].digest == "sha1:ABC" and all(r.page_id is None for r in got.values())


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).count() == 0
