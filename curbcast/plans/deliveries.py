"""Jobs on raw text deliveries: lines of comma-separated files, as ``feed_lines`` holds them.

The first line of a file names its columns, and files differ in their order, so
every value is looked up by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.plans import common
from curbcast.sources import feeds, station_files, store, tables

FEED_LINES = "feed_lines"
STATION_FILE = "^.*/([0-9]{4})/([0-9]+)[.]csv$"
PAY_STATION_FILE = "/pay_stations.csv"
# Columns of the readings beside station, time and counts, with their types.
READING_DETAILS = {
    "blockfacename": "string",
    "sideofstreet": "string",
    "parkingtimelimitcategory": "int",
    "paidparkingarea": "string",
    "paidparkingsubarea": "string",
    "paidparkingrate": "double",
    "parkingcategory": "string",
    "location": "string",
}
COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
US_TIME = "^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)$"


def file_records(lines: DataFrame) -> DataFrame:
    """All lines but the headers, with the ``names`` and ``values`` of their columns."""
    # the pattern looks ahead from every comma, which only lines with quotes need
    values = F.when(F.contains("line", F.lit('"')), F.split("line", COMMA_OUTSIDE_QUOTES)).otherwise(F.split("line", ","))
    values = F.transform(values, lambda v: F.trim(F.regexp_replace(F.trim(v), '^"|"$', "")))
    headers = lines.where("line_no = 1").select("file_path", F.transform(values, F.lower).alias("names"))
    return lines.where("line_no > 1").withColumn("values", values).join(headers, "file_path")


def value_of(name: str) -> Column:
    """The value of the named column in a record; null if it is empty or the file has no such column."""
    place = F.array_position("names", name.lower()).cast("int")
    return F.nullif(F.when(place > 0, F.get("values", place - 1)), F.lit(""))


def readable_count(text: Column) -> Column:
    """A count written as 4 or 4.0; null if it is neither."""
    number = text.try_cast("double")
    return F.when(number == F.floor(number), number.try_cast("int"))


def readable_time(text: Column) -> Column:
    """A wall-clock time in either of the two written forms; null if it is in neither."""
    # the parts of an American time stand at fixed places: MM/DD/YYYY hh:mm:ss AM
    part = lambda place, length: F.substring(text, place, length)
    hour = part(12, 2).try_cast("int") % 12 + F.when(part(21, 2) == "PM", 12).otherwise(0)
    us = F.concat(part(7, 4), F.lit("-"), part(1, 2), F.lit("-"), part(4, 2), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), part(14, 6))
    return F.when(text.rlike(US_TIME), us).otherwise(text).try_cast("timestamp_ntz")


def count_of(name: str) -> Column:
    return readable_count(value_of(name))


def time_of(name: str) -> Column:
    return readable_time(value_of(name))


def ingest_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-station text files of several years into one stored history.

    Readings without a readable time or count go to ``<history>_set_aside`` with
    their file and reason, and ``<history>_missing`` names the years between the
    first and last delivered one for which a station has no file.
    """
    lines = tables.read_table(spark, data_dir, FEED_LINES).where(F.col("file_path").rlike(STATION_FILE))
    location = store.table_location(spark, data_dir, "station_file_history")
    fields = ("occupancydatetime", "paidoccupancy", "parkingspacecount")
    records = file_records(lines).select(
        "file_path",
        "line_no",
        "line",
        F.regexp_extract("file_path", STATION_FILE, 2).cast("long").alias("station_id"),
        time_of(fields[0]).alias(fields[0]),
        count_of(fields[1]).alias(fields[1]),
        count_of(fields[2]).alias(fields[2]),
    )
    reason = F.coalesce(*(F.when(F.col(f).isNull(), F.lit(f"{f} is missing or unreadable")) for f in fields))
    # parsed once for both tables
    records = store.checkpointer(spark)(records.withColumn("reason", reason))
    good = records.where("reason is null").select("station_id", *fields, F.year(fields[0]).alias("year"))
    store.write_table(good, location, ["year"])
    store.write_table(records.where("reason is not null").select("file_path", "line_no", "line", "reason"), location + "_set_aside")
    key = lambda group, kind: F.regexp_extract("file_path", STATION_FILE, group).cast(kind)
    files = lines.select("file_path").distinct().select(key(2, "long").alias("station_id"), key(1, "int").alias("year"))
    store.write_table(station_files.missing_station_files(files.distinct()), location + "_missing")
    return spark.read.parquet(location).select("station_id", *fields, "year")


def stack_station_years(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Stack the raw yearly files under ``root`` with the valid readings of the reading table.

    Keeps every column of :data:`READING_DETAILS`, null where a file lacks it or its value
    is empty or unreadable, and every repeated reading.  File readings without a
    readable time or count are left out.  Station years without a file are listed in
    the stored table ``station_years_without_file``.
    """
    files = store.checkpointer(spark)(station_files.station_files(spark, root))
    store.write_table(station_files.missing_station_files(files), store.table_location(spark, data_dir, "station_years_without_file"))
    later = common.valid_readings(spark, data_dir, *READING_DETAILS)
    lines = station_files.read_station_files(spark, files)
    if lines is None:
        return later
    text = lambda name: F.col(name) if name in lines.columns else F.lit(None).cast("string")
    readable = {
        "string": lambda name: text(name),
        "int": lambda name: readable_count(F.trim(text(name))),
        "double": lambda name: F.trim(text(name)).try_cast("double"),
    }
    earlier = lines.select(
        "station_id",
        readable_time(F.trim(text("occupancydatetime"))).alias("occupancydatetime"),
        *(readable["int"](name).alias(name) for name in ("paidoccupancy", "parkingspacecount")),
        *(readable[kind](name).alias(name) for name, kind in READING_DETAILS.items()),
    ).na.drop(subset=["occupancydatetime", "paidoccupancy", "parkingspacecount"])
    return feeds.union_years([earlier, later])


def coordinates_from_station_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coordinate file that searches read, from the raw pay-station file.

    A station's first record in order of file and line counts, even if it lacks a coordinate.
    """
    lines = tables.read_table(spark, data_dir, FEED_LINES).where(F.endswith("file_path", F.lit(PAY_STATION_FILE)))
    place = F.struct(value_of("SHAPE_LAT").try_cast("double").alias("latitude"), value_of("SHAPE_LNG").try_cast("double").alias("longitude"))
    records = file_records(lines).select(value_of("ELMNTKEY").try_cast("long").alias("station_id"), place.alias("place"), F.struct("file_path", "line_no").alias("order"))
    first = records.where("station_id is not null").groupBy("station_id").agg(F.min_by("place", "order").alias("place"))
    coordinates = first.select("station_id", "place.*")
    feeds.write_station_coords(coordinates, store.table_location(spark, data_dir, "station_coordinates_csv"))
    return coordinates
