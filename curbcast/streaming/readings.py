"""Streams of occupancy readings: live buckets and a live status board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.operators import readings
from curbcast.sources import store, tables
from curbcast.streaming.common import MERGE_EVERY, input_stream, run_until_caught_up, store_batch, stored_batches


def merged_buckets(buckets: DataFrame) -> DataFrame:
    """One row per station and bucket: the least paid vehicles, the largest capacity."""
    return buckets.groupBy("station_id", "bucket_start").agg(
        F.min("paidoccupancy").alias("paidoccupancy"), F.max("parkingspacecount").alias("parkingspacecount")
    )


def update_buckets(location: str, merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` handler that stores the 5-minute buckets of each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        buckets = readings.resample(readings.valid_readings(batch), "5 minutes", "min", label="bucket_start")
        store_batch(buckets, location, batch_id, merged_buckets, merge_every)

    return handle


def stream_occupancy_buckets(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep 5-minute station buckets current while readings stream in."""
    location = store.table_location(spark, data_dir, "live_buckets")
    stream = input_stream(spark, data_dir, tables.OCCUPANCY_READINGS, max_files_per_trigger)
    run_until_caught_up(stream, update_buckets(location), location + "_checkpoint")
    return merged_buckets(stored_batches(spark, location))


def latest_readings(rows: DataFrame) -> DataFrame:
    """Each station's latest reading; of several at one time, that with more paid vehicles, then more capacity."""
    best = F.max(F.struct("occupancydatetime", "paidoccupancy", "parkingspacecount")).alias("b")
    return rows.groupBy("station_id").agg(best).select("station_id", "b.*")


def update_latest(location: str, merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` handler that stores the latest reading of each station in a batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(latest_readings(readings.valid_readings(batch)), location, batch_id, latest_readings, merge_every)

    return handle


def stream_station_latest_reading(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live status board: each station's most recent valid reading."""
    location = store.table_location(spark, data_dir, "live_station_status")
    stream = input_stream(spark, data_dir, tables.OCCUPANCY_READINGS, max_files_per_trigger)
    run_until_caught_up(stream, update_latest(location), location + "_checkpoint")
    open_spots = (F.col("parkingspacecount") - F.col("paidoccupancy")).alias("open_spots")
    return latest_readings(stored_batches(spark, location)).select("*", open_spots)
