"""Web archives (WARC 1.1): writing captures, reading records and joining them to captures again."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.sources.store import checkpointer

LINE = "\r\n"
MAIN_TYPES = ("response", "revisit", "resource")
BATCH_BYTES = 8 << 20
RECORD = "record_id string, record_type string, target_uri string, date string, concurrent_to string, refers_to string, payload_digest string, headers map<string,string>, http_head string, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written; 20 bits at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_record(record_type: str, content_type: str, headers: dict[str, Column], block: Column) -> Column:
    """The text of a record; headers that are null are left out, and line breaks in them are blanks."""
    lines = [F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), LINE, "  ")) for name, value in headers.items()]
    return F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Type: {record_type}"),
        *lines,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.concat(F.lit(LINE), block),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write a column of record texts as gzipped archives, one per task, to a new folder.

    They are compressed for speed, which makes them somewhat larger.
    """
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record.

    WARC-Concurrent-To may repeat; its values are joined by blanks, which ids don't have.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]} {value}" if name == "warc-concurrent-to" and name in headers else value
        size = int(headers.get("content-length", 0))
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        yield headers, block


def read_warc(spark, path: str) -> DataFrame:
    """Read every record of the archives under ``path``, gzipped or plain.

    Files go whole to one task each, so they should have the usual size of archives,
    at most about 1 GB.  ``payload`` is the block without its HTTP head, which is in
    ``http_head``.  A file that breaks off or holds something else is an error.
    """
    schema = pa.schema(
        [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "date", "concurrent_to", "refers_to", "payload_digest")]
        + [("headers", pa.map_(pa.string(), pa.string())), ("http_head", pa.string()), ("payload", pa.binary())]
    )
    named = ("record-id", "type", "target-uri", "date", "concurrent-to", "refers-to", "payload-digest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for headers, block in parse_warc(stream):
                    head = None
                    if headers.get("content-type", "").startswith("application/http"):
                        head, _, block = block.partition(b"\r\n\r\n")
                        head = head.decode("utf-8", "replace")
                    rows.append((*(headers.get(f"warc-{name}") for name in named), list(headers.items()), head, block))
                    size += len(block) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def _capture_ids(records: DataFrame) -> DataFrame:
    """The capture of every record that is none itself: ``node`` (see :func:`_node`) and ``capture_id``.

    Links count in both directions.  A record belongs to a capture it is linked to, or
    else to that of a record it is linked to; captures that are present go first, then
    those that are only named, then the smallest id.
    """
    save = checkpointer(records.sparkSession)
    # only ids and links are looked at here, and the archives are read once for them
    listed = save(records.select(_node().alias("node"), "record_id", "concurrent_to", _is_main().alias("main")))
    named = listed.select("node", "main", F.explode(F.split(F.trim("concurrent_to"), " +")).alias("near")).where("near != ''")
    pairs = named.where("not main").select("node", "near").union(named.select("near", "node"))
    known = listed.groupBy(F.col("node").alias("near")).agg(F.when(F.max("main"), 0).otherwise(2).alias("rank"))
    pairs = save(pairs.join(known, "near", "left").select("node", "near", F.coalesce("rank", F.lit(1)).alias("rank")))
    choice = lambda rank, hops, name: F.struct(F.col(rank).alias("rank"), F.lit(hops).alias("hops"), F.col(name).alias("id"))
    own = listed.where("not main and record_id is not null").select("node", F.struct(F.lit(2).alias("rank"), F.lit(0).alias("hops"), F.col("record_id").alias("id")).alias("best"))
    direct = pairs.select("node", choice("rank", 0, "near").alias("best")).union(own).groupBy("node").agg(F.min("best").alias("best"))
    further = pairs.where("rank = 2").join(direct.withColumnRenamed("node", "near"), "near")
    further = further.select("node", choice("best.rank", 1, "best.id").alias("best"))
    return direct.union(further).groupBy("node").agg(F.min("best")["id"].alias("capture_id"))


def _is_main() -> Column:
    return F.coalesce(F.col("record_type").isin(*MAIN_TYPES), F.lit(False))


def _node() -> Column:
    """A record's id; without one, its links after a blank, so that it is no id."""
    return F.coalesce("record_id", F.concat(F.lit(" "), F.coalesce("concurrent_to", F.lit(""))))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture: one row with its response, requests and metadata.

    ``records`` has ``record_id``, ``record_type``, ``concurrent_to`` (ids with blanks
    between them) and any other columns, all of which are in the nested records.  A
    response, revisit or resource is the ``capture``.  Records that name it as concurrent
    or that it names, and those linked in the same way to one of these, belong to it as
    ``requests`` and ``metadata`` (others are in ``metadata`` too).  Records whose capture
    is absent come together in a row with a null ``capture``; those without links have
    their own id as ``capture_id``.
    """
    record = F.struct(*records.columns)
    main = records.where(_is_main()).select(F.col("record_id").alias("capture_id"), record.alias("capture"))
    others = records.where(~_is_main()).select(_node().alias("node"), record.alias("record"))
    others = others.join(_capture_ids(records), "node", "left")
    request = F.col("record.record_type") == "request"
    others = others.groupBy("capture_id").agg(
        F.collect_list(F.when(request, F.col("record"))).alias("requests"),
        F.collect_list(F.when(~F.coalesce(request, F.lit(False)), F.col("record"))).alias("metadata"),
    )
    return main.join(others, "capture_id", "full")
