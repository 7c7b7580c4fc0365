"""Occupancy reports over the 5-minute station buckets.

Every report aggregates with a partial step before the shuffle; the busiest
station is therefore reduced on many map tasks, and only one row per group
and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curbcast.config import SLOT_FIRST_MINUTE, SLOT_MINUTES, SLOTS_PER_DAY
from curbcast.functions.calendar import minutes_of_day, slot_label
from curbcast.operators import readings
from curbcast.plans import common



def _available() -> F.Column:
    """1.0 when a bucket had a free space (paid below capacity), else 0.0."""
    return (F.col("paidoccupancy") < F.col("parkingspacecount")).cast("double")


def _rate() -> F.Column:
    """Occupancy rate of a bucket with capacity, not clipped; null otherwise."""
    return F.when(F.col("parkingspacecount") > 0, F.col("paidoccupancy") / F.col("parkingspacecount"))


def area_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute buckets per paid area and station (area text as stored)."""
    valid = common.valid_readings(spark, data_dir, "paidparkingarea").where(F.col("paidparkingarea").isNotNull())
    return readings.resample(valid, "5 minutes", "min", keys=("paidparkingarea", "station_id"))


def daily_occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: buckets, share with a free space, peak occupancy rate."""
    b = common.station_buckets(spark, data_dir)
    return b.groupBy("station_id", F.to_date("occupancydatetime").alias("date")).agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg(_available()).alias("share_available"),
        F.max(_rate()).alias("peak_rate"),
    )


def station_open_spots_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean open spots per station in each slot of the parking day."""
    b = common.station_buckets(spark, data_dir)
    m = minutes_of_day("occupancydatetime")
    last = SLOT_FIRST_MINUTE + (SLOTS_PER_DAY - 1) * SLOT_MINUTES
    b = b.where(m.between(SLOT_FIRST_MINUTE, last))
    return b.groupBy("station_id", slot_label("occupancydatetime").alias("slot_label")).agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg(F.col("parkingspacecount") - F.col("paidoccupancy")).alias("mean_open_spots"),
        F.avg(_available()).alias("share_available"),
    )


def station_availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each station had a free space, by weekday and hour."""
    b = common.station_buckets(spark, data_dir)
    return b.groupBy(
        "station_id",
        F.weekday("occupancydatetime").alias("dow"),
        F.hour("occupancydatetime").alias("hr"),
    ).agg(F.count(F.lit(1)).alias("n_buckets"), F.avg(_available()).alias("share_available"))


def area_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of station buckets with a free space, per paid area and hour."""
    b = area_buckets(spark, data_dir)
    return b.groupBy("paidparkingarea", F.hour("occupancydatetime").alias("hr")).agg(
        F.count(F.lit(1)).alias("n_buckets"), F.avg(_available()).alias("share_available")
    )


def monthly_availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of station buckets with a free space, per paid area and month."""
    b = area_buckets(spark, data_dir)
    return b.groupBy("paidparkingarea", F.trunc(F.to_date("occupancydatetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_buckets"), F.avg(_available()).alias("share_available")
    )


def station_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: readings, buckets, occupancy rate, free share.

    Buckets also count their readings, so one aggregation pass gives both
    the reading and the bucket figures of a year.
    """
    valid = common.valid_readings(spark, data_dir)
    b = valid.groupBy("station_id", F.window("occupancydatetime", "5 minutes").start.alias("occupancydatetime")).agg(
        F.min("paidoccupancy").alias("paidoccupancy"),
        F.max("parkingspacecount").alias("parkingspacecount"),
        F.count(F.lit(1)).alias("n"),
    )
    return b.groupBy("station_id", F.year("occupancydatetime").alias("year")).agg(
        F.sum("n").cast("long").alias("n_readings"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg(_rate()).alias("occupancy_rate"),
        F.avg(_available()).alias("share_available"),
    )


def weather_effect_on_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buckets with a free space on wet, dry and unknown days, by hour."""
    h = common.station_history(spark, data_dir)
    kind = (
        F.when(F.col("prcp").isNull(), F.lit("unknown"))
        .when(F.col("prcp") > 0, F.lit("wet"))
        .otherwise(F.lit("dry"))
    )
    return h.groupBy(kind.alias("day_kind"), F.hour("occupancydatetime").alias("hr")).agg(
        F.count(F.lit(1)).alias("n_buckets"), F.avg(_available()).alias("share_available")
    )


def busiest_stations_top10(spark: SparkSession, data_dir: str, k: int = 10, min_buckets: int = 100) -> DataFrame:
    """The ``k`` stations with the highest mean occupancy rate (top-k report)."""
    b = common.station_buckets(spark, data_dir).where(F.col("parkingspacecount") > 0)
    per = b.groupBy("station_id").agg(
        F.avg(F.col("paidoccupancy") / F.col("parkingspacecount")).alias("occupancy_rate"),
        F.count(F.lit(1)).alias("n_buckets"),
    ).where(F.col("n_buckets") >= min_buckets)
    top = per.orderBy(F.col("occupancy_rate").desc(), "station_id").limit(k)
    # The window runs over the k rows of the top-k result only.
    w = Window.orderBy(F.col("occupancy_rate").desc(), "station_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "station_id", "occupancy_rate", "n_buckets")


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each station's bucket rate.

    ``percentile_approx`` returns a rate that occurs, within ``1/accuracy`` of
    the station's buckets from the exact rank, in bounded memory per group.
    """
    b = common.station_buckets(spark, data_dir).where(F.col("parkingspacecount") > 0)
    rate = F.col("paidoccupancy") / F.col("parkingspacecount")
    return b.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.percentile_approx(rate, 0.5, accuracy).alias("p50"),
        F.percentile_approx(rate, 0.9, accuracy).alias("p90"),
    )


def approx_daily_active_stations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations reporting each day (HyperLogLog++)."""
    valid = common.valid_readings(spark, data_dir)
    return valid.groupBy(F.to_date("occupancydatetime").alias("date")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("active_stations"),
        F.count(F.lit(1)).alias("n_readings"),
    )
