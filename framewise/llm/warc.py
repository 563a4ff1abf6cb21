"""Web archives (WARC 1.1): written and read by Spark, large records in segments.

Each page becomes an HTTP response with a chunked body.  A block above the
segment size is split into one response record and continuation records.
Reading groups continuations by the record they continue, orders them by
segment number, verifies the total length and undoes the chunked framing.
A payload that an earlier page has already is written as a revisit without a body.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 14
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"
RECORD = "page_id long, url string, digest string, type string, refers_to long, segment int, total long, block binary"
PAGE = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload string"


def cut(data: bytes, size: int) -> list[bytes]:
    """Parts of at most ``size`` bytes (four at least) that don't split a UTF-8 character."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[at:end])
        at = end
    return parts


def chunked(payload: bytes) -> bytes:
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cut(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Payload of a chunked HTTP body; ValueError if its framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk doesn't end where its size says")
        parts.append(body[line + 2 : at])
        at += 2


def payload_of(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(fields: dict[str, object], block: bytes) -> str:
    named = {**fields, "WARC-Date": DATE, "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n{block.decode()}\r\n\r\n"


def page_urn(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def slices(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def page_records(segment_bytes: int):
    """mapInArrow function: pages with their digest and the page they revisit -> the text of their records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b)):
            values = []
            for row in batch.to_pylist():
                url = re.sub(r"[\r\n]+", " ", row["url"]) if row["url"] else None
                known = {"WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{row['digest']}"}
                urn = page_urn(row["page_id"])
                if row["refers_to"] is not None:
                    first = {"WARC-Type": "revisit", "WARC-Record-ID": urn, "WARC-Refers-To": page_urn(row["refers_to"])}
                    first["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    records = [record({**first, **known}, b"")]
                else:
                    block = HTTP_HEAD + chunked((row["html"] or "").encode())
                    parts = cut(block, segment_bytes)
                    first = {"WARC-Type": "response", "WARC-Record-ID": urn, "Content-Type": "application/http;msgtype=response"}
                    first["WARC-Segment-Number"] = 1 if len(parts) > 1 else None
                    records = [record({**first, **known}, parts[0])]
                    for n, part in enumerate(parts[1:], 2):
                        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"{urn[:-1]}:{n}>", "WARC-Segment-Origin-ID": urn}
                        more |= {"WARC-Segment-Number": n, "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}
                        records.append(record({**more, **known}, part))
                # The text writer ends each value with the line feed that is left out here.
                values += [r[:-1] for r in records]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string())], ["value"])

    return run


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 16, revisit_bytes: int = 100) -> None:
    """Write ``pages`` (page_id, url, html) as a folder of compressed WARC files.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it.  A null html is an
    empty payload.  A row without page_id never stands for others and is a
    response itself.  An empty table gives archives without records.
    """
    html = F.coalesce("html", F.lit(""))
    given = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    first = given.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("page_id").alias("n"))
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")
    marked = given.join(first.where("n > 1").drop("n"), "digest", "left").select("page_id", "url", "html", "digest", refers_to)
    records = marked.mapInArrow(page_records(segment_bytes), "value string")
    records.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: whole archive files -> one row per record."""

    def number(urn: bytes | None) -> int | None:
        found = re.match(rb"<urn:page:(-?\d+)", urn or b"")
        return int(found[1]) if found else None

    names = ["page_id", "url", "digest", "type", "refers_to", "segment", "total", "block"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            data, at, rows = content.as_py(), 0, []
            data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                lines = data[at:end].split(b"\r\n")
                if not lines[0].startswith(b"WARC/"):
                    raise ValueError("a record doesn't start where the one before ends")
                field = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in lines[1:])}
                at = end + 4 + int(field[b"content-length"])
                url, segment, total = (field.get(k) for k in (b"warc-target-uri", b"warc-segment-number", b"warc-segment-total-length"))
                rows.append((
                    number(field.get(b"warc-segment-origin-id") or field[b"warc-record-id"]),
                    url.decode() if url else None,
                    field[b"warc-payload-digest"].decode().removeprefix("sha256:"),
                    field[b"warc-type"].decode(),
                    number(field.get(b"warc-refers-to")),
                    int(segment) if segment else None,
                    int(total) if total else None,
                    data[end + 4 : at],
                ))
                at += 4
                if len(rows) == 500 or at >= len(data):
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
                    rows = []


def decode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: whole blocks -> payloads, checked against their digests."""
    for batch in batches:
        payloads = []
        for kind, digest, block in zip(*(batch.column(c).to_pylist() for c in ("type", "digest", "block")), strict=True):
            payload = None if kind == "revisit" else payload_of(block)
            if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError("a payload doesn't have the digest that its record names")
            payloads.append(None if payload is None else payload.decode())
        columns = [batch.column(c) for c in ("page_id", "url", "type", "refers_to", "digest")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(payloads, pa.string())], [c.split()[0] for c in PAGE.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page archived in ``path``: its record type, digest and payload (null for revisits).

    Raises an error for a record with missing segments, a wrong length, broken
    framing or a payload that doesn't match its digest.  Each file is parsed by one
    task and held in memory, as archives are written in files of a split's size.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    records = files.select("content").mapInArrow(parse_records, RECORD)
    whole = records.where("segment is null").mapInArrow(decode_payloads, PAGE)
    return whole.unionByName(reassembled(records.where("segment is not null")).mapInArrow(decode_payloads, PAGE))


def reassembled(segments: DataFrame) -> DataFrame:
    """Whole records from their segments; a record that was archived twice comes back twice."""
    parts = F.sort_array(F.collect_set(F.struct("segment", "block")))
    joined = segments.groupBy("page_id", "url", "digest").agg(
        F.max("refers_to").alias("refers_to"), F.max("total").alias("total"), parts.alias("parts"), F.count(F.lit(1)).alias("n")
    )
    block = F.aggregate("parts", F.lit(b""), lambda s, x: F.concat(s, x["block"]))
    joined = joined.withColumn("block", block)
    complete = (F.element_at("parts", -1)["segment"] == F.size("parts")) & (F.octet_length("block") == F.col("total"))
    checked: Column = F.when(complete, F.col("block")).otherwise(F.raise_error(F.lit("segments are missing or of a wrong length")))
    copies = F.explode(F.sequence(F.lit(1), F.call_function("div", F.col("n"), F.size("parts")).cast("int")))
    whole = joined.select("page_id", "url", "digest", F.lit("response").alias("type"), "refers_to", checked.alias("block"), copies)
    return whole.drop("col")
