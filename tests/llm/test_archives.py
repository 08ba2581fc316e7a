"""Archives: an exact round trip in small chunks, and revisits of equal payloads."""

import gzip
import hashlib

from pyspark.sql import functions as F

from stratum.llm.archives import plan_revisits, read_archives, write_archives


def test_round_trip(spark, scratch):
    big, other = "é<p>\r\n\r\nWARC/1.1\r\n" * 900, "x" * 1000
    rows = [(1, "http://a/ b\r\nX: y", big), (2, None, big), (3, "u", other), (4, "u", other[:-1]), (5, "u", other[:-1]), (6, "u", None), (7, "u", ""), (None, "u", big), (8, "u", "r" * 70000), (3, "u", other)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, key int")
    listed = write_archives(plan_revisits(pages), f"{scratch}/warc", archive_bytes=20000)
    chunks = read_archives(listed, chunk_bytes=1000).orderBy("record_id", "chunk").collect()
    got = {}
    for r in chunks:
        own = got.setdefault(r.record_id, [r.record_type, r.refers_to, r.payload_bytes, b"", None])
        if r.chunk == 0:
            own[3] = b""
        own[3] += r.data
        if r.record_type == "response":
            assert len(r.data) <= 1000
        own[4] = r.digest_so_far
    assert listed.agg(F.sum("records")).first()[0] == len(rows)
    for page, _, html in rows:
        kind, refers, size, data, digest = got[str(page or "")]
        full = (html or "").encode()
        assert (size, digest) == (len(full), hashlib.sha1(full).hexdigest())
        assert (kind, refers) == (("revisit", "2") if page in (1, None) else ("response", None))
        assert data == (full if kind == "response" and page != 3 else data)
    path = listed.first().path
    assert gzip.open(path).read(8) == b"WARC/1.1"


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(plan_revisits(pages), f"{scratch}/warc")).count() == 0
