"""Comparison of calendar periods for the stations' models."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.config import HARMONIC_PLAN, TEST_YEAR, TRAIN_FIRST_YEAR, TRAIN_LAST_YEAR, WEATHER_MEASURES
from curbcast.operators import readings, training
from curbcast.operators.pipeline import CalendarSplitter, HarmonicExpander
from curbcast.plans import common
from curbcast.plans.models import held_out_quality
from curbcast.sources import store

# With whole weeks and days, weekend days and evening hours have places of their own.
PLANS = {
    "default": dict(HARMONIC_PLAN),
    "full_week": dict(HARMONIC_PLAN) | {"dow": 7.0, "hr": 24.0},
}


def feature_steps(periods: dict[str, float]) -> PipelineModel:
    """The steps from a bucket's time to its calendar features."""
    plan = [f"{column}:{period}" for column, period in periods.items()]
    return PipelineModel([CalendarSplitter(), HarmonicExpander(plan=plan, keepInputs=False)])


def compare_feature_plans(spark: SparkSession, data_dir: str, plans: dict[str, dict[str, float]] = PLANS) -> DataFrame:
    """Fit every station's model under each plan of periods, and test it on the next year.

    A plan's steps are stored beside its weights, and the test rows pass through the
    stored steps, as they would in any later scoring.
    """
    checkpoint = store.checkpointer(spark)
    location = f"{store.table_location(spark, data_dir, 'feature_plans')}/{store.new_version()}"
    history = readings.with_open_spots(common.station_history(spark, data_dir, (TRAIN_FIRST_YEAR, TEST_YEAR)))
    history = checkpoint(
        history.select("station_id", "occupancydatetime", *WEATHER_MEASURES, F.col("parkingspacecount").alias("space_count"), "available")
    )
    train = history.where(F.year("occupancydatetime") <= TRAIN_LAST_YEAR)
    test = history.where(F.year("occupancydatetime") == TEST_YEAR)
    results = []
    for name, periods in plans.items():
        steps_at, weights_at = f"{location}/{name}/steps", f"{location}/{name}/weights"
        steps = feature_steps(periods)
        steps.save(steps_at)
        training.fit_logistic_per_station(steps.transform(train), checkpoint).write.parquet(weights_at)
        stored = PipelineModel.load(steps_at)
        quality = held_out_quality(train, stored.transform(test), spark.read.parquet(weights_at))
        results.append(quality.withColumn("plan", F.lit(name)))
    return reduce(DataFrame.unionByName, results)
