"""Shared lazy building blocks: each returns a DataFrame plan, runs nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.config import MILES_PER_BLOCK
from curbcast.operators import features, readings, scoring, search, stations, weather
from curbcast.sources import tables


Years = tuple[int, int]


def valid_readings(spark: SparkSession, data_dir: str, *extra: str, years: Years | None = None) -> DataFrame:
    """Usable readings keyed by station (time, station and counts present).

    ``years`` names the first and last year to read.  It is a range on the raw
    time, so readings of other years are left out at the scan.
    """
    raw = tables.occupancy_readings(spark, data_dir)
    if years is not None:
        start, end = (F.lit(f"{y}-01-01").cast("timestamp_ntz") for y in (years[0], years[1] + 1))
        raw = raw.where((F.col("occupancydatetime") >= start) & (F.col("occupancydatetime") < end))
    return readings.valid_readings(raw, *extra)


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date with the median of each measure over all gauges."""
    return weather.daily_weather(tables.weather_observations(spark, data_dir))


def station_buckets(spark: SparkSession, data_dir: str, years: Years | None = None) -> DataFrame:
    """5-minute buckets per station: minimum paid, maximum capacity."""
    return readings.resample(valid_readings(spark, data_dir, years=years), "5 minutes", "min")


def station_history(spark: SparkSession, data_dir: str, years: Years | None = None) -> DataFrame:
    """5-minute buckets with the daily weather of the bucket's date."""
    return readings.attach_daily_weather(station_buckets(spark, data_dir, years), daily_weather(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str, years: Years | None = None) -> DataFrame:
    """Model rows of every bucket: harmonics, weather, capacity and label."""
    return features.training_rows(station_history(spark, data_dir, years))


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_coordinates(tables.pay_station_records(spark, data_dir))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searchable stations: first-record coordinates joined to limits."""
    return stations.station_catalog(station_coordinates(spark, data_dir), tables.station_limits(spark, data_dir))


def search_requests(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """The given requests, or the stored search table when none are given."""
    return tables.search_requests(spark, data_dir) if requests is None else requests


def requests_with_radius(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    req = search_requests(spark, data_dir, requests)
    return req.withColumn("radius", F.col("blocks") * F.lit(MILES_PER_BLOCK))


def _stations_in_reach(
    spark: SparkSession, data_dir: str, stations: DataFrame, requests: DataFrame | None, keep: tuple[str, ...], **order
) -> DataFrame:
    req = requests_with_radius(spark, data_dir, requests).select(
        "request_id", *keep, "latitude", "longitude", "radius"
    )
    return search.stations_within_radius(req, stations, keep=keep, **order)


def nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue stations within each request's radius, with ``position``."""
    return _stations_in_reach(spark, data_dir, catalogue(spark, data_dir), None, ())


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.station_models(spark, data_dir)


def modelled_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue stations that have at least one weight in the model store, with their space count."""
    stations = catalogue(spark, data_dir).select("station_id", "latitude", "longitude", "space_count")
    return stations.join(model_weights(spark, data_dir).select("station_id").distinct(), "station_id", "left_semi")


def ranked_stations(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), ranks: tuple[int, int] | None = None
) -> DataFrame:
    """Nearby stations that have a model, numbered 1..N per request, nearest first.

    Stations bring their space count.  They are matched with the models before the search,
    where each occurs once, and not after it, where a popular one occurs often.
    """
    stations = modelled_stations(spark, data_dir)
    found = _stations_in_reach(spark, data_dir, stations, None, keep, position="station_rank", ranks=ranks)
    return found.drop("latitude", "longitude")


def modelled_places(spark: SparkSession, data_dir: str, models: DataFrame) -> DataFrame:
    """Catalogue stations that have a model, with their position, space count and weights."""
    stations = catalogue(spark, data_dir).select("station_id", "latitude", "longitude", "space_count")
    return stations.join(scoring.wide_weights(models), "station_id")


def scorable_stations(
    spark: SparkSession,
    data_dir: str,
    models: DataFrame,
    requests: DataFrame | None = None,
    keep: tuple[str, ...] = (),
    ranks: tuple[int, int] | None = None,
) -> DataFrame:
    """As :func:`ranked_stations`, each station bringing its weights as well.

    So nothing has to be looked up by station after the search.
    """
    stations = modelled_places(spark, data_dir, models)
    found = _stations_in_reach(spark, data_dir, stations, requests, keep, position="station_rank", ranks=ranks)
    return found.drop("latitude", "longitude")


def weather_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal normal weather for each day of year 1 to 366."""
    return weather.normals_by_day_of_year(spark, daily_weather(spark, data_dir))
