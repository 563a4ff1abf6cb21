import hashlib
import random

import pytest
from pyspark.sql import functions as F

from framewise.llm.warc import chunked, read_archives, reassembled, unchunked, write_archives

PAGES = "page_id long, url string, html string, type string"


def test_pages_come_back_as_written(spark, scratch):
    rng = random.Random(2)
    big = "".join(rng.choice("aé\U0001f600\r\n <b>") for _ in range(60_000))
    marker = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello" * 9
    html = [big, big, "short", "short", None, "", marker, marker + "\n", "x" * 100, "x" * 100, "x" * 99, "x" * 99, big[:70_000], big]
    rows = [(i + 1, [None, "http://a/\r\nb", "http://é/"][i % 3], h, "clash") for i, h in enumerate(html)]
    rows += [(None, None, big + "!", "clash"), (None, "u", None, None), (1, None, big, "clash")]
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{scratch}/w", segment_bytes=10_000)
    got = read_archives(spark, f"{scratch}/w").collect()
    assert len(got) == len(rows)
    first = {}
    for page_id, _, text, _ in sorted(rows, key=lambda r: r[0] or 0):
        if page_id and len((text or "").encode()) >= 100:
            first.setdefault(text, page_id)
    texts = {i: h or "" for i, _, h, _ in rows if i}
    for r in got:
        if r.page_id:
            text = texts[r.page_id]
            revisited = first.get(text, r.page_id)
            assert r.payload_digest == hashlib.sha256(text.encode()).hexdigest()
            expected = ("response", None, text) if revisited == r.page_id else ("revisit", revisited, None)
            assert (r.record_type, r.refers_to, r.payload) == expected
    assert sorted(r.payload for r in got if r.page_id is None) == ["", big + "!"]
    assert {r.url for r in got if r.page_id in (2, 3)} == {"http://a/ b", "http://é/"}


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], PAGES), f"{scratch}/w")
    assert read_archives(spark, f"{scratch}/w").count() == 0


def test_missing_segments_and_broken_frames_are_errors(spark):
    rows = [(1, "u", "d", "response", None, 1, None, b"ab"), (1, "u", "d", "continuation", None, 3, 6, b"ef")]
    names = "page_id long, url string, digest string, type string, refers_to long, segment int, total long, block binary"
    with pytest.raises(Exception, match="segments are missing"):
        reassembled(spark.createDataFrame(rows, names)).collect()
    rows.insert(1, (1, "u", "d", "continuation", None, 2, None, b"cd"))
    parts = spark.createDataFrame(rows, names).orderBy(F.desc("segment"))
    assert [bytes(r.block) for r in reassembled(parts).collect()] == [b"abcdef"]
    assert unchunked(chunked(b"q" * 40_000)) == b"q" * 40_000
    with pytest.raises(ValueError):
        unchunked(b"3\r\nabcdef\r\n0\r\n\r\n")
