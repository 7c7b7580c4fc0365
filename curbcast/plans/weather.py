"""Weather jobs: seasonal normals, windows, gaps and gauge completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators import weather
from curbcast.plans import common
from curbcast.sources import tables


def impute_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal normal weather of each search's target date."""
    req = tables.search_requests(spark, data_dir)
    out = weather.impute_for_dates(req, common.weather_normals(spark, data_dir))
    return out.select("target_date", "n_days", "tmax", "tmin", "prcp", "snow", "snwd")


def season_window_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-weather dates inside each target date's seasonal window."""
    return weather.season_window_days(tables.search_requests(spark, data_dir), common.daily_weather(spark, data_dir))


def weather_normals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal normal weather for every day of year, as a lookup table."""
    return common.weather_normals(spark, data_dir).select("doy", "n_days", "tmax", "tmin", "prcp", "snow", "snwd")


def weather_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates in the weather record's span without complete daily weather."""
    obs = tables.weather_observations(spark, data_dir)
    return weather.weather_gap_days(obs, weather.daily_weather(obs))


def weather_gauge_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gauge and year: rows, dates and missing share of each measure."""
    return weather.gauge_completeness(tables.weather_observations(spark, data_dir))
