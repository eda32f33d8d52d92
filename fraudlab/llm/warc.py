"""Web archives: writing pages as WARC records and putting them together again.

A page is stored as an HTTP response with chunked transfer framing. One that is
longer than a segment goes on in continuation records, which name the first
record as their origin and carry a number; the last has the total length. A
page whose payload an earlier page already has is stored as a revisit that
refers to it; of equal payloads the one with the smallest page id is kept.

Reading groups segments by origin, orders them by number, checks that none is
missing and that the lengths add up to the total, and decodes the framing.

Archives from elsewhere are read too. Record ids are any text; only ids that this
module wrote hold a page id. Chunks are decoded where the HTTP header names that
framing. Responses, resources and conversions have a payload, other records
none, and a payload that the server compressed stays compressed. Each file is
held in memory as it is stored and unpacked record by record.

A missing page text is an empty payload, a missing id is smaller than any
other, and repeated rows are records of their own. Archives are text files
written by Spark, compressed as a whole, and hold a fixed number of records.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab.llm.words import checkpointed, written

#: Longest content of a record in bytes.
SEGMENT = 32 << 10
CHUNK = 8 << 10
RECORDS_PER_FILE = 1000
#: Content that is unpacked before it is passed on.
BATCH_BYTES = 8 << 20
#: Shorter payloads aren't worth a revisit.
MIN_REVISIT = 100
END = b"\r\n\r\n"
DATE = "2024-01-01T00:00:00Z"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
FIELDS = "origin string, number int, total long, record_type string, page_id long, url string, digest string, refers_to string, content binary"


def _cut(data: bytes, size: int) -> list[bytes]:
    """Parts of at most ``size`` bytes that begin with whole characters."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[at:end])
        at = end
    return parts


def chunk(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in _cut(payload, CHUNK)) + b"0\r\n\r\n"


def unchunk(framed: bytes) -> bytes:
    """The payload inside chunked transfer framing; chunk extensions and trailers are passed over."""
    out, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = line + 2 + size
        if framed[at : at + 2] != b"\r\n":
            raise ValueError("a chunk isn't as long as it says")
        out.append(framed[line + 2 : at])
        at += 2


def _record(kind: str, record_id: str, content: bytes, **more: object) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE}
    fields |= {k.replace("_", "-"): v for k, v in more.items() if v is not None}
    fields["Content-Length"] = len(content)
    return b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items()).encode() + END + content


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, row: int, first: tuple | None) -> list[bytes]:
    """The records of one page, without their end marks; ``first`` is the id and row of the page that it revisits."""
    name = lambda page, at: f"urn:page:{'' if page is None else page}:{at}"
    own = name(page_id, row)
    about = {"WARC_Target_URI": re.sub(r"[\r\n]", " ", url) if url is not None else None, "WARC_Payload_Digest": f"sha256:{digest}", "Content_Type": "application/http;msgtype=response"}
    if first:
        return [_record("revisit", own, HTTP_HEADER, WARC_Refers_To=f"<{name(*first)}>", **about)]
    parts = _cut(HTTP_HEADER + chunk(payload), SEGMENT)
    if len(parts) == 1:
        return [_record("response", own, parts[0], **about)]
    out = [_record("response", own, parts[0], WARC_Segment_Number=1, **about)]
    for n, part in enumerate(parts[1:], 2):
        total = sum(map(len, parts)) if n == len(parts) else None
        out.append(_record("continuation", f"{own}:{n}", part, WARC_Segment_Origin_ID=f"<{own}>", WARC_Segment_Number=n, WARC_Segment_Total_Length=total))
    return out


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped WARC files in the new ``folder``."""
    html = F.coalesce("html", F.lit(""))
    rows = written(
        pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    )
    firsts = rows.where(F.octet_length("html") >= MIN_REVISIT).groupBy("digest").agg(F.min(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("digest", "first")
    joined = rows.join(firsts, "digest", "left").withColumn("first", F.when(F.col("first.row") != F.col("row"), F.col("first")))

    def run(batches):
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                first = r["first"] and (r["first"]["page_id"], r["first"]["row"])
                out += page_records(r["page_id"], r["url"], r["html"].encode(), r["digest"], r["row"], first)
            yield pa.RecordBatch.from_arrays([pa.array([x.decode() for x in out], pa.string())], ["record"])

    records = joined.select("page_id", "url", "html", "digest", "row", "first").mapInArrow(run, "record string")
    records.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip")


def parse_records(data: bytes | BinaryIO):
    """Every record of an uncompressed archive as header fields, their names in lower case, and content."""
    stream = io.BytesIO(data) if isinstance(data, bytes) else data
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record isn't as long as the one before it says")
        fields = {}
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        content = stream.read(size)
        if len(content) != size or stream.read(len(END)) != END:
            raise ValueError("a record isn't as long as it says")
        yield fields, content


def _row(fields: dict[str, str], content: bytes) -> dict[str, object]:
    bare = lambda key: fields[key].strip("<>") if key in fields else None
    number = lambda key: int(fields[key]) if key in fields else None
    origin = bare("warc-segment-origin-id") or bare("warc-record-id")
    page = re.match(r"urn:page:(-?\d+):", origin)
    return {
        "origin": origin,
        "number": number("warc-segment-number") or 0,
        "total": number("warc-segment-total-length"),
        "record_type": fields["warc-type"],
        "page_id": int(page[1]) if page else None,
        "url": bare("warc-target-uri"),
        "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "refers_to": bare("warc-refers-to"),
        "content": content,
    }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records and segments in the gzipped archives of ``folder``."""

    def run(batches):
        for batch in batches:
            for data in batch.column("content"):
                rows, held = [], 0
                for fields, content in parse_records(gzip.open(io.BytesIO(data.as_py()))):
                    rows.append(_row(fields, content))
                    held += len(content)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(ARROW_FIELDS))
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(ARROW_FIELDS))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(run, FIELDS)


_KINDS = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
ARROW_FIELDS = [(name, _KINDS[kind]) for name, kind in (f.split() for f in FIELDS.split(", "))]


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: those in one piece as they are, segmented ones put together by origin.

    Fails when a segment is missing or the parts don't have the stated total length.
    """
    part = F.struct("number", "content", "total", "record_type", "page_id", "url", "digest", "refers_to")
    parts = records.where("number > 0").groupBy("origin").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    content = F.aggregate("parts", F.lit(b""), lambda whole, p: F.concat(whole, p["content"]))
    first, last = F.get("parts", F.lit(0)), F.element_at("parts", -1)
    joined = parts.select("origin", *(first[c].alias(c) for c in ("record_type", "page_id", "url", "digest", "refers_to")), content.alias("content"), last["total"].alias("total"), (last["number"] == F.size("parts")).alias("complete"))
    right = F.col("complete") & (F.octet_length("content") == F.col("total"))
    checked = F.when(F.coalesce(right, F.lit(False)), F.col("content")).otherwise(F.raise_error(F.concat(F.lit("segments missing of "), "origin")).cast("binary"))
    names = ["origin", "record_type", "page_id", "url", "digest", "refers_to", "content"]
    return records.where("number = 0").select(*names).unionByName(joined.withColumn("content", checked).select(*names))


def payload_of(record_type: str, content: bytes) -> bytes | None:
    """What a record holds besides HTTP headers and framing."""
    if record_type in ("resource", "conversion"):
        return content
    if record_type != "response":
        return None
    if not content.startswith(b"HTTP/"):
        return content
    header, _, body = content.partition(END)
    return unchunk(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", header) else body


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """origin, record_type, page_id, url, digest, refers_to and payload of every record; a revisit has no payload."""

    def run(batches):
        for batch in batches:
            contents = batch.column("content").to_pylist()
            kinds = batch.column("record_type").to_pylist()
            payloads = [payload_of(k, c) for k, c in zip(kinds, contents, strict=True)]
            yield batch.drop_columns(["content"]).append_column("payload", pa.array(payloads, pa.binary()))

    whole = reassemble(read_records(spark, folder))
    return whole.mapInArrow(run, "origin string, record_type string, page_id long, url string, digest string, refers_to string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of the pages table, read the archives back and describe each page's payload."""
    root = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")).rstrip("/")
    folder = f"{root}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html"), folder)
    pages = read_pages(spark, folder)
    own = pages.select("origin", "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("size"), F.coalesce(F.sha2("payload", 256), "digest").alias("digest"))
    own = checkpointed(own)
    held = own.where("record_type = 'response'").select(F.col("origin").alias("refers_to"), F.col("size").alias("first_size"), F.col("page_id").alias("first_page"))
    wanted = own.where("record_type = 'revisit'").select("refers_to").distinct()
    joined = own.join(held.join(wanted, "refers_to", "left_semi"), "refers_to", "left")
    return joined.select(
        "page_id", F.coalesce("size", "first_size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", F.col("first_page").alias("refers_to")
    )
