"""Archiving of stored pages, each payload once, and reading the archives back.

Pages whose payload is archived already become revisit records that refer to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.warc import assemble_captures, payload_digest, read_warc, warc_record, write_warc
from curbcast.sources.store import checkpoint_root, checkpointer

DATE = "2024-01-01T00:00:00Z"
PAGE = "<urn:page:(-?[0-9]+):"


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """A response or revisit, a request and a metadata record of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and a null
    ``html`` is an empty payload.

    A page with the payload of another with a smaller page_id is a revisit of that,
    unless the payload has less than ``least_bytes``.
    Names follow from the rows alone, so they hold however often the pages are read;
    rows that repeat are numbered.
    """
    save = checkpointer(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.concat_ws(":", F.lit("urn:page"), page_id, F.xxhash64("url", html)).alias("name"))
    keys = pages.select("name", "page_id", payload_digest(F.col("html")).alias("digest"), F.octet_length("html").alias("bytes"))
    keys = save(keys.dropDuplicates(["name"]))
    order = F.struct(F.col("page_id").isNull(), "page_id", "name")
    firsts = keys.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(F.min(order).alias("first"))
    keys = keys.join(firsts, ["digest", "bytes"], "left").select("name", "digest", "bytes", F.col("first.name").alias("first"))
    numbered = F.row_number().over(Window.partitionBy("name").orderBy("url"))
    pages = pages.join(keys, "name").withColumn("name", F.concat_ws(":", "name", numbered)).withColumn("first", F.concat(F.col("first"), F.lit(":1")))
    name = lambda column, kind="": F.concat(F.lit("<"), column, F.lit(f"{kind}>"))
    common = {"WARC-Date": F.lit(DATE), "WARC-Target-URI": F.col("url")}
    main = common | {"WARC-Record-ID": name(F.col("name")), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest")}
    near = {"WARC-Concurrent-To": name(F.col("name"))}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    http = "application/http; msgtype="
    revisit = main | {"WARC-Refers-To": name(F.col("first")), "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}
    records = F.array(
        F.when(F.col("first") != F.col("name"), warc_record("revisit", http + "response", revisit, head)).otherwise(
            warc_record("response", http + "response", main, F.concat(head, "html"))
        ),
        warc_record("request", http + "request", common | near | {"WARC-Record-ID": name(F.col("name"), ":request")}, F.lit("GET / HTTP/1.1\r\n\r\n")),
        warc_record("metadata", "application/warc-fields", common | near | {"WARC-Record-ID": name(F.col("name"), ":metadata")}, F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string"))),
    )
    return pages.select(F.explode(records).alias("value"))


def page_captures(records: DataFrame) -> DataFrame:
    """The captures of pages, from records that were written by :func:`page_records`.

    One row per page: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type``, ``refers_to`` (of a revisit, the page that has its payload)
    and ``n_requests``.
    """
    fields = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    own = F.col("record_type") == "response"
    records = records.select(
        "record_id", "record_type", "concurrent_to", "refers_to", fields.alias("fields"), F.octet_length("payload").alias("bytes"),
        F.when(own, payload_digest(F.col("payload"))).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("digest"),
    )
    captures = assemble_captures(records)
    number = lambda column, pattern: F.regexp_extract(column, pattern, 1).try_cast("long")
    return captures.select(
        number(F.col("capture_id"), PAGE).alias("page_id"),
        F.when(F.col("capture.record_type") == "response", F.col("capture.bytes").cast("long"))
        .otherwise(number(F.col("metadata")[0]["fields"], "payload-bytes: ([0-9]+)")).alias("payload_bytes"),
        F.col("capture.digest").alias("payload_digest"),
        F.col("capture.record_type").alias("record_type"),
        number(F.col("capture.refers_to"), PAGE).alias("refers_to"),
        F.size("requests").alias("n_requests"),
    )


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and assemble the captures."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_warc(page_records(spark.read.parquet(f"{data_dir}/pages.parquet")), path)
    return page_captures(read_warc(spark, path))
