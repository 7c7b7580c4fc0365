"""Raw yearly files of stations: ``<root>/.../<year>/<station>.csv.gz``.

Each file names its columns in its first line, and files differ in their choice and
order.  Files with the same header are read in one scan by Spark's CSV reader; the scans
are then stacked by column name, so no value ends up in another column.
"""

from __future__ import annotations

import csv
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources.feeds import union_years

STATION_FILE = "^.*/([0-9]{4})/([0-9]+)[.]csv[.]gz$"
_STEP = 1 << 16


def _first_line(content: bytes) -> str:
    """The first line of a gzipped text, of which no more than needed is unpacked."""
    unpacked, reader = b"", zlib.decompressobj(wbits=31)
    while b"\n" not in unpacked and not reader.eof:
        more = reader.decompress(content, _STEP)
        content = reader.unconsumed_tail
        if not more and not content:
            break
        unpacked += more
    return unpacked.split(b"\n")[0].decode("utf-8", "replace").removeprefix("\ufeff").rstrip("\r")


def station_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file: ``path``, ``station_id``, ``year`` and ``header``, its first line (empty for an empty file)."""

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array([_first_line(content.as_py()) for content in batch.column("content")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("path"), lines], ["path", "header"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv.gz").load(root)
    files = files.where(F.col("path").rlike(STATION_FILE)).select("path", "content").mapInArrow(headers, "path string, header string")
    key = lambda group, kind: F.regexp_extract("path", STATION_FILE, group).cast(kind)
    return files.select("path", key(2, "long").alias("station_id"), key(1, "int").alias("year"), "header")


def missing_station_files(files: DataFrame) -> DataFrame:
    """Years between the first and the last delivered one for which a station has no file."""
    span = files.agg(F.sequence(F.min("year"), F.max("year")).alias("years"))
    wanted = files.select("station_id").distinct().join(F.broadcast(span)).select("station_id", F.explode("years").alias("year"))
    return wanted.join(files, ["station_id", "year"], "left_anti")


def read_station_files(spark: SparkSession, files: DataFrame) -> DataFrame | None:
    """All lines but the headers, stacked by column name, with ``station_id`` and ``year`` of the file.

    ``files`` is the stored output of :func:`station_files`.  Values are text as it is in
    the file without enclosing quotes, and null where the file lacks the column or the
    value is empty.  Names are in lower case.  None if no file has a header.  The
    paths pass through the driver, as they do in any scan of these files.
    """
    layouts = files.where("header != ''").groupBy("header").agg(F.collect_list("path").alias("paths")).orderBy("header")
    years = []
    for layout in layouts.toLocalIterator():
        names = [name.strip().lower() for name in next(csv.reader([layout.header]))]
        schema = ", ".join(f"`{name}` string" for name in names)
        read = spark.read.schema(schema).option("header", True).option("escape", '"').csv(layout.paths)
        path = F.col("_metadata.file_path")
        years.append(
            read.select(
                F.regexp_extract(path, STATION_FILE, 2).cast("long").alias("station_id"),
                F.regexp_extract(path, STATION_FILE, 1).cast("int").alias("year"),
                *(F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names),
            )
        )
    return union_years(years) if years else None
