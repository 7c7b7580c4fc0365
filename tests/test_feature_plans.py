"""Plans of calendar periods: stored steps and the comparison of models."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel

from curbcast.operators import features
from curbcast.plans import feature_plans
from tests.conftest import data_root


def test_stored_steps_give_the_training_features(spark, scratch_dir):
    path = os.path.join(scratch_dir, "steps")
    feature_plans.feature_steps(feature_plans.PLANS["default"]).save(path)
    times = spark.createDataFrame([(dt.datetime(2023, 6, 3, 21, 35),)], "occupancydatetime timestamp_ntz")
    got = PipelineModel.load(path).transform(times).first().asDict()
    wanted = features.with_harmonics(times).first().asDict()
    assert {name: got[name] for name in wanted} == wanted


def test_full_week_tells_saturday_from_monday(spark):
    days = [(dt.datetime(2023, 6, day, 9, 0),) for day in (3, 5)]
    times = spark.createDataFrame(days, "occupancydatetime timestamp_ntz")
    sines = {
        name: [row.sin_dow_1 for row in feature_plans.feature_steps(periods).transform(times).collect()]
        for name, periods in feature_plans.PLANS.items()
    }
    assert sines["default"][0] == pytest.approx(sines["default"][1])  # a working week of five days wraps around
    assert sines["full_week"] == pytest.approx([math.sin(2 * math.pi * 5 / 7), 0.0])


def test_plans_are_tested_on_the_same_rows(spark):
    rows = feature_plans.compare_feature_plans(spark, os.path.join(data_root(), "odd")).collect()
    tested = {
        name: {(r.station_id, r.n_test, round(r.baseline_brier, 9)) for r in rows if r["plan"] == name}
        for name in feature_plans.PLANS
    }
    assert tested["default"] and tested["default"] == tested["full_week"]
    assert len(rows) == 2 * len(tested["default"])
