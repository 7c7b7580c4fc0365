"""Occupancy readings: validation, resampling, ordering and weather joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

READING_COLUMNS = ("occupancydatetime", "sourceelementkey", "paidoccupancy", "parkingspacecount")


def is_valid_reading() -> Column:
    """A reading is usable when its time, station and both counts are set.

    Paid occupancy above capacity, a capacity of 0 and odd hours are valid.
    """
    return (
        F.col("occupancydatetime").isNotNull()
        & F.col("sourceelementkey").isNotNull()
        & F.col("paidoccupancy").isNotNull()
        & F.col("parkingspacecount").isNotNull()
    )


def invalid_reason() -> Column:
    """Why a reading cannot be used: the first missing field, or null."""
    return (
        F.when(F.col("occupancydatetime").isNull(), F.lit("null_time"))
        .when(F.col("sourceelementkey").isNull(), F.lit("null_station"))
        .when(F.col("paidoccupancy").isNull(), F.lit("null_paid"))
        .when(F.col("parkingspacecount").isNull(), F.lit("null_capacity"))
    )


def valid_readings(readings: DataFrame, *extra: str) -> DataFrame:
    """Valid readings keyed by ``station_id``; repeated rows are kept.

    ``extra`` names further raw columns to carry along (for example the
    paid parking area).
    """
    return readings.where(is_valid_reading()).select(
        F.col("sourceelementkey").alias("station_id"),
        "occupancydatetime",
        "paidoccupancy",
        "parkingspacecount",
        *extra,
    )


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Raw rows that cannot be used, unchanged, each with its reason."""
    return readings.where(~is_valid_reading()).select(
        "source_file",
        "sourceelementkey",
        "occupancydatetime",
        "paidoccupancy",
        "parkingspacecount",
        invalid_reason().alias("reason"),
    )


def _aggregate(method, c: str, order: str) -> Column:
    if callable(method):
        return method(F.col(c))
    simple = {
        "min": F.min,
        "max": F.max,
        "mean": F.avg,
        "avg": F.avg,
        "median": F.median,
        "sum": F.sum,
        "count": F.count,
        "std": F.stddev_samp,
        "var": F.var_samp,
    }
    if method in simple:
        return simple[method](c)
    if method == "first":
        return F.min_by(c, order)
    if method == "last":
        return F.max_by(c, order)
    raise ValueError(f"unknown resampling method: {method!r}")


def resample(
    readings: DataFrame,
    freq: str = "5 minutes",
    method: str | Callable[[Column], Column] = "min",
    time_col: str = "occupancydatetime",
    keys: tuple[str, ...] = ("station_id",),
    label: str = "occupancydatetime",
) -> DataFrame:
    """Tumbling buckets per station, labelled by their start.

    Buckets are epoch-aligned (so 5-minute and hourly buckets start at
    midnight), closed on the left.  ``method`` aggregates paid occupancy
    (``min`` asks whether a space was ever free); capacity takes ``max``.
    Buckets without readings do not appear, and buckets whose aggregate is
    missing are dropped.  The aggregation is partial before the shuffle, so a
    station with a large share of the readings is spread over many tasks.
    """
    bucket = F.window(time_col, freq).start
    out = readings.groupBy(*keys, bucket.alias(label)).agg(
        _aggregate(method, "paidoccupancy", time_col).alias("paidoccupancy"),
        F.max("parkingspacecount").alias("parkingspacecount"),
    )
    return out.dropna(subset=["paidoccupancy", "parkingspacecount"])


def hourly_mean(readings: DataFrame) -> DataFrame:
    """Hourly buckets with mean paid occupancy, largest capacity and count."""
    return readings.groupBy("station_id", F.window("occupancydatetime", "1 hour").start.alias("bucket_start")).agg(
        F.avg("paidoccupancy").alias("paidoccupancy"),
        F.max("parkingspacecount").alias("parkingspacecount"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def with_open_spots(buckets: DataFrame) -> DataFrame:
    """Open spots (capacity minus paid, not clipped) and the availability label."""
    return buckets.withColumns(
        {
            "open_spots": F.col("parkingspacecount") - F.col("paidoccupancy"),
            "available": F.col("paidoccupancy") < F.col("parkingspacecount"),
        }
    )


def chronological_position(readings: DataFrame) -> DataFrame:
    """Each station's readings with ``seq``: 1 + readings strictly earlier.

    Readings at the same time share a ``seq``.  Readings are first counted
    per (station, minute) with a partial aggregate, and the running count
    runs over those distinct minutes, whose number per station is bounded by
    the length of its history rather than by the volume of readings.  The
    counts are joined back on (station, minute), so a station with a large
    share of the readings is never held by one task.
    """
    per_minute = readings.groupBy("station_id", "occupancydatetime").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("station_id").orderBy("occupancydatetime").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seqs = per_minute.select(
        "station_id",
        "occupancydatetime",
        (F.lit(1) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).cast("long").alias("seq"),
    )
    return readings.join(seqs, ["station_id", "occupancydatetime"])


def sort_chronological(readings: DataFrame) -> DataFrame:
    """Order rows by ``year``, station and time, for writing in that order.

    Range partitioning keeps each partition a contiguous run of the order and
    splits a busy station over several partitions.
    """
    order = ["year", "station_id", "occupancydatetime"]
    return readings.repartitionByRange(*order).sortWithinPartitions(*order)


def attach_daily_weather(df: DataFrame, daily: DataFrame, time_col: str = "occupancydatetime") -> DataFrame:
    """Left-join the daily weather of each row's calendar date.

    Daily weather has one row per calendar date, so its size is bounded by
    the span of the weather record, not by the readings; it is broadcast.
    Rows on days without weather keep null measures.
    """
    measures = [c for c in daily.columns if c != "date"]
    joined = df.join(F.broadcast(daily.withColumnRenamed("date", "_wdate")), F.to_date(F.col(time_col)) == F.col("_wdate"), "left")
    return joined.select(*df.columns, *measures)


def capacity_periods(readings: DataFrame) -> DataFrame:
    """Per station and reported capacity: first and last seen, and readings."""
    return readings.groupBy("station_id", "parkingspacecount").agg(
        F.min("occupancydatetime").alias("first_seen"),
        F.max("occupancydatetime").alias("last_seen"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Station-minutes whose readings disagree on paid occupancy."""
    g = readings.groupBy("station_id", "occupancydatetime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("paidoccupancy").alias("min_paid"),
        F.max("paidoccupancy").alias("max_paid"),
    )
    return g.where(F.col("min_paid") != F.col("max_paid"))


def overfull_readings(readings: DataFrame) -> DataFrame:
    """Per station: readings, readings with more paid vehicles than spaces."""
    g = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("paidoccupancy") > F.col("parkingspacecount"), 1)).alias("n_overfull"),
    )
    return g.withColumn("share_overfull", F.col("n_overfull") / F.col("n_readings"))
