"""Typed readers for the six input tables.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers return the raw
columns; selecting fewer columns downstream prunes the Parquet scan, and
simple filters are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OCCUPANCY_READINGS = "occupancy_readings"
WEATHER_OBSERVATIONS = "weather_observations"
PAY_STATION_RECORDS = "pay_station_records"
STATION_LIMITS = "station_limits"
SEARCH_REQUESTS = "search_requests"
STATION_MODELS = "station_models"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def occupancy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings: one row per paid-occupancy reading of a station."""
    return read_table(spark, data_dir, OCCUPANCY_READINGS)


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily gauge summaries, several rows per date."""
    return read_table(spark, data_dir, WEATHER_OBSERVATIONS)


def pay_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pay-station records in file order (objectid rises with it)."""
    return read_table(spark, data_dir, PAY_STATION_RECORDS)


def station_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time limits and capacity per station key."""
    return read_table(spark, data_dir, STATION_LIMITS)


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """User searches: destination, walking distance, date and arrival time."""
    return read_table(spark, data_dir, SEARCH_REQUESTS)


def station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model weights, one row per station and feature."""
    return read_table(spark, data_dir, STATION_MODELS)
