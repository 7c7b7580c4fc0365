"""Daily weather, seasonal normals and weather coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.config import SEASON_WINDOW_DAYS, WEATHER_MEASURES


def daily_weather(observations: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """One row per date: the exact median of each measure over all gauges.

    Nulls are skipped, repeated rows count as often as they occur, and an even
    count gives the mean of the two middle values.  A measure with no value on
    a date is null, and the date keeps its row.  Rows without a date are
    dropped.  The median holds one date's values in memory; a date has a
    handful of gauge rows.
    """
    obs = observations.where(F.col("date").isNotNull())
    return obs.groupBy("date").agg(*[F.median(m).cast("double").alias(m) for m in measures])


def _doy_partials(daily: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """Per day of year: dates, and sum and count of each measure's medians."""
    aggs = [F.count(F.lit(1)).alias("n_days")]
    for m in measures:
        aggs += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"cnt_{m}")]
    return daily.groupBy(F.dayofyear("date").alias("wdoy")).agg(*aggs)


def normals_by_day_of_year(
    spark: SparkSession, daily: DataFrame, window_days: int = SEASON_WINDOW_DAYS, measures=WEATHER_MEASURES
) -> DataFrame:
    """Seasonal normal weather for every day of year 1 to 366.

    For day ``d``: the mean over all daily-weather dates whose day of year
    differs from ``d`` by at most ``window_days`` (no wrap at New Year; leap
    years shift later days by one) of that date's median, nulls skipped.
    Daily weather is first reduced to at most 366 partial sums, so the window
    join works on bounded tables whatever the span of the record.
    """
    partials = _doy_partials(daily, measures)
    days = spark.range(1, 367).select(F.col("id").cast("int").alias("doy"))
    offsets = days.select(
        "doy", F.explode(F.sequence(F.col("doy") - window_days, F.col("doy") + window_days)).alias("wdoy")
    )
    joined = offsets.join(F.broadcast(partials), "wdoy", "left")
    aggs = [F.coalesce(F.sum("n_days"), F.lit(0)).cast("long").alias("n_days")]
    for m in measures:
        aggs.append((F.sum(f"sum_{m}") / F.sum(f"cnt_{m}")).alias(m))
    return joined.groupBy("doy").agg(*aggs)


def impute_for_dates(dates: DataFrame, normals: DataFrame, date_col: str = "target_date") -> DataFrame:
    """Seasonal normals for each distinct date: a lookup by its day of year.

    ``normals`` has one row per day of year (366 at most), so it is broadcast.
    """
    d = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    out = d.join(F.broadcast(normals), F.dayofyear(date_col) == F.col("doy"), "left")
    return out.drop("doy")


def season_window_days(dates: DataFrame, daily: DataFrame, window_days: int = SEASON_WINDOW_DAYS, date_col: str = "target_date") -> DataFrame:
    """Pairs of target date and daily-weather date within the seasonal window.

    ``doy_gap`` is the weather date's day of year minus the target's.  Each
    target probes its 21 days of year, an equi-join on day of year.
    """
    targets = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    probes = targets.select(
        date_col,
        F.explode(F.sequence(F.lit(-window_days), F.lit(window_days))).alias("doy_gap"),
    ).withColumn("wdoy", F.dayofyear(date_col) + F.col("doy_gap"))
    wdates = daily.select("date").distinct().withColumn("wdoy", F.dayofyear("date"))
    return probes.join(wdates, "wdoy").select(date_col, "date", F.col("doy_gap").cast("int"))


def weather_gap_days(observations: DataFrame, daily: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """Dates in the record's span that lack daily weather or some measures.

    The span runs from the earliest to the latest non-null observation date;
    its length is bounded by the calendar, not by the data.
    """
    span = observations.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    missing = sum(F.when(F.col(m).isNull(), 1).otherwise(0) for m in measures)
    marked = daily.select("date", F.lit(True).alias("has_row"), missing.alias("missing_measures"))
    out = days.join(marked, "date", "left").select(
        "date",
        F.coalesce("has_row", F.lit(False)).alias("has_row"),
        F.coalesce("missing_measures", F.lit(len(measures))).cast("int").alias("missing_measures"),
    )
    return out.where(F.col("missing_measures") > 0)


def gauge_completeness(observations: DataFrame, measures=WEATHER_MEASURES) -> DataFrame:
    """Per gauge and year: rows, distinct dates and share of each measure missing."""
    obs = observations.where(F.col("date").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.countDistinct("date").alias("n_dates")]
    aggs += [F.avg(F.col(m).isNull().cast("double")).alias(f"null_{m}") for m in measures]
    return obs.groupBy("station", F.year("date").alias("year")).agg(*aggs)
