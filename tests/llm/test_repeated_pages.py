"""Archives of pages whose keys repeat or are missing, and of very long pages."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from skyfare.llm import web_archive


def digest(payload: str) -> str:
    return base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()


def test_no_payload_is_lost(spark):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [(1, "a"), (1, "b"), (5, "a"), (5, "a"), (None, "c"), (None, "a"), (7, None), (3, ""), (8, long), (2, long)]
    pages = spark.createDataFrame([(k, "http://x.org/", p) for k, p in rows], "page_id long, url string, html string")
    found = web_archive.archive_pages(pages, F.timestamp_seconds("page_id")).collect()
    expected = [(1, "a", 5), (1, "b", None), (5, "a", None), (5, "a", None), (None, "c", None), (None, "a", None),
                (7, "", None), (3, "", 7), (8, long, None), (2, long, 8)]
    expected = [(k, len(p.encode()), digest(p), "revisit" if r else "response", r) for k, p, r in expected]
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
