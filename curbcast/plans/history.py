"""History jobs: ingest readings, resample them, attach weather, store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.config import HISTORY_FIRST_YEAR, HISTORY_LAST_YEAR
from curbcast.operators import features, readings
from curbcast.plans import common
from curbcast.sources import store, tables

HISTORY_COLUMNS = ["station_id", "occupancydatetime", "paidoccupancy", "parkingspacecount", "year"]


def _ordered_for_storage(valid: DataFrame, load_id: str) -> DataFrame:
    """Valid readings laid out by year, ordered by station and time.

    A range partitioning on (year, station, time) splits a busy station's
    year over several files instead of one task, and keeps files in order.
    """
    df = valid.withColumns({"year": F.year("occupancydatetime"), "load_id": F.lit(load_id)})
    return readings.sort_chronological(df)


def store_history(
    spark: SparkSession, raw: DataFrame, location: str, load_id: str = "base", replace_all: bool = True
) -> None:
    """Write valid readings partitioned by year and load, and set the rest aside.

    ``replace_all`` rewrites the whole table (a first load); otherwise only the
    (year, load) partitions this load touches are replaced, so applying the
    same load again leaves the table unchanged.  Invalid rows go, unchanged
    and with a reason, to a quarantine table partitioned by load.
    """
    valid = readings.valid_readings(raw)
    store.write_table(
        _ordered_for_storage(valid, load_id), location, ["year", "load_id"], dynamic=not replace_all
    )
    bad = raw.where(~readings.is_valid_reading()).withColumn("reason", readings.invalid_reason())
    store.write_table(
        bad.withColumn("load_id", F.lit(load_id)), location + "_quarantine", ["load_id"], dynamic=not replace_all
    )


def read_history(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location).select(*HISTORY_COLUMNS)


def ingest_occupancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid readings as a history table partitioned by year.

    Repeated rows are kept; invalid rows are quarantined.  The table is
    replaced whole, so a rerun leaves exactly the same rows.
    """
    location = store.table_location(spark, data_dir, "occupancy_history")
    store_history(spark, tables.occupancy_readings(spark, data_dir), location)
    return read_history(spark, location)


def append_history_increment(spark: SparkSession, increment: DataFrame, location: str, load_id: str) -> DataFrame:
    """Merge one load of raw readings into a stored history, rerunnably.

    Only the (year, load) partitions of this load are rewritten, so applying
    it again, for example after a stop, neither doubles nor loses rows.
    """
    store_history(spark, increment, location, load_id=load_id, replace_all=False)
    return read_history(spark, location)


def validate_occupancy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings that cannot be used, each with the first missing field."""
    return readings.quarantined_readings(tables.occupancy_readings(spark, data_dir))


def ingest_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per date with the median of each measure."""
    location = store.table_location(spark, data_dir, "weather_daily")
    store.write_table(common.daily_weather(spark, data_dir).repartition(1), location)
    return spark.read.parquet(location)


def prepare_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 5-minute buckets (was a space ever free?) with daily weather."""
    location = store.table_location(spark, data_dir, "station_history")
    hist = common.station_history(spark, data_dir).withColumn("year", F.year("occupancydatetime"))
    store.write_table(readings.sort_chronological(hist), location, ["year"])
    return spark.read.parquet(location).drop("year")


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows of every 5-minute station bucket."""
    return common.training_rows(spark, data_dir)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading with the daily weather of its date attached."""
    return readings.attach_daily_weather(common.valid_readings(spark, data_dir), common.daily_weather(spark, data_dir))


def resample_occupancy_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly buckets per station: mean paid, largest capacity, readings."""
    return readings.hourly_mean(common.valid_readings(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each 5-minute bucket start."""
    b = common.station_buckets(spark, data_dir).select("station_id", "occupancydatetime")
    return features.with_calendar_parts(b)


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's valid readings with their position in time order."""
    return readings.chronological_position(common.valid_readings(spark, data_dir)).select(
        "station_id", "occupancydatetime", "paidoccupancy", "parkingspacecount", "seq"
    )


def station_capacity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and reported capacity: first and last seen, readings."""
    return readings.capacity_periods(common.valid_readings(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-minutes whose valid readings disagree on paid occupancy."""
    return readings.conflicting_readings(common.valid_readings(spark, data_dir))


def overfull_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: valid readings reporting more paid vehicles than spaces."""
    return readings.overfull_readings(common.valid_readings(spark, data_dir))


def capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue stations whose readings report another capacity than the limits.

    Readings are first reduced to counts per (station, capacity), so the
    join with the catalogue works on a small table.
    """
    per_cap = common.valid_readings(spark, data_dir).groupBy("station_id", "parkingspacecount").agg(
        F.count(F.lit(1)).alias("n")
    )
    cat = common.catalogue(spark, data_dir).select("station_id", "space_count")
    j = per_cap.join(cat, "station_id")
    g = j.groupBy("station_id", "space_count").agg(
        F.min("parkingspacecount").alias("min_capacity"),
        F.max("parkingspacecount").alias("max_capacity"),
        F.sum(F.when(F.col("parkingspacecount") != F.col("space_count"), F.col("n")).otherwise(0)).cast("long").alias("n_differing"),
    )
    return g.where(F.col("n_differing") > 0)


def missing_station_years(
    spark: SparkSession, data_dir: str, first_year: int = HISTORY_FIRST_YEAR, last_year: int = HISTORY_LAST_YEAR
) -> DataFrame:
    """Catalogue stations and years with no readings at all."""
    raw = tables.occupancy_readings(spark, data_dir)
    found = (
        raw.where(F.col("sourceelementkey").isNotNull() & F.col("occupancydatetime").isNotNull())
        .select(F.col("sourceelementkey").alias("station_id"), F.year("occupancydatetime").alias("year"))
        .distinct()
    )
    wanted = common.catalogue(spark, data_dir).select(
        "station_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    return wanted.join(found, ["station_id", "year"], "left_anti")


def capacity_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a station's reported capacity, with the times before and after.

    ``is_new`` tells a real change from the return after a passing 0.  Readings are
    reduced to one per station and minute first, so a busy station's window is no
    longer than its history.
    """
    valid = readings.valid_readings(tables.occupancy_readings(spark, data_dir))
    times = valid.groupBy("station_id", "occupancydatetime").agg(F.max("parkingspacecount").alias("capacity_after"))
    by_time = Window.partitionBy("station_id").orderBy("occupancydatetime")
    positive = F.when(F.col("capacity_after") > 0, F.col("capacity_after"))
    last_positive = F.last(positive, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    steps = times.select(
        "station_id",
        F.col("occupancydatetime").alias("changed_at"),
        F.lag("occupancydatetime").over(by_time).alias("previous_at"),
        F.lag("capacity_after").over(by_time).alias("capacity_before"),
        "capacity_after",
        F.coalesce(positive != last_positive, F.lit(False)).alias("is_new"),
    )
    return steps.where("capacity_before != capacity_after")
