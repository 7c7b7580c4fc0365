"""Pages written to archives and read back, with odd rows."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from curbcast.llm.page_archives import archived_pages, page_captures, page_records
from curbcast.llm.warc import read_warc, write_warc


def test_of_equal_payloads_the_smallest_id_is_the_response(spark, tmp_path):
    rows = [
        (5, "https://a.example/x", "<p>één</p>"),
        (2, "https://a.example/y", "<p>één</p>"),
        # made-up url with a line break, which must not end its header
        (3, "https://a.example/z\r\nWARC-Type: metadata", "alone\r\n\r\nWARC/1.1"),
        (4, None, None),
        (9, "https://b.example/", ""),
        (7, "https://b.example/", "twice"),
        (7, "https://b.example/", "twice"),
        (None, "https://b.example/", "twice"),
    ]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "n_requests").collect()
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    first = {"<p>één</p>": 2, "alone\r\n\r\nWARC/1.1": 3, "": 4, "twice": 7}
    expected, seen = [], set()
    for page_id, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        html = html or ""
        own = html not in seen
        seen.add(html)
        expected.append((page_id, len(html.encode()), digest(html), "response" if own else "revisit", None if own else first[html], 1))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_short_payloads_are_archived_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_warc(page_records(pages.withColumn("name", F.lit("clash")), least_bytes=3), f"{tmp_path}/archives")
    found = page_captures(read_warc(spark, f"{tmp_path}/archives")).select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found)) == [(1, "response", None), (2, "response", None), (3, "response", None), (4, "revisit", 3)]


def test_an_empty_table_of_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
